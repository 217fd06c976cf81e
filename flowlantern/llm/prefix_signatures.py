"""Prefix filtering with token combinations (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

A set's tokens are processed in ascending frequency order. Each rare token is a signature by itself. Frequent tokens
would generate too many candidates, so they are partitioned into groups, and only combinations of ``k`` tokens within
a group are signatures. The prefix is extended until a candidate sharing no signature would have to be missing more
tokens than the threshold allows. Two similar sets therefore always share a signature.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from operator import xor

# Tokens in at least 2**4 documents are indexed in pairs, and those in at least 2**10 in triples.
CLASS_LEVELS = (4, 10)


def signatures(
    size: int, tokens: Sequence[int], levels: Sequence[int], threshold_pct: int
) -> Iterator[tuple[int, bool]]:
    """Yield the signatures of a set of ``size`` tokens, of which only the ordered ``tokens`` occur in other sets.

    Each signature is paired with a flag indicating whether it is *indexed*. Two similar sets always share an indexed
    signature of the smaller set: a match of equal or larger size can miss fewer tokens, so a shorter prefix suffices.
    """
    min_candidate_size = -(-size * threshold_pct // 100)
    max_missing = size - min_candidate_size
    max_missing_if_larger = size + (-size * 2 * threshold_pct // (100 + threshold_pct))
    # Both sets must partition their tokens the same way, so both use the grouping for the smaller set's size.
    for band in range(min_candidate_size.bit_length(), size.bit_length() + 1):
        num_groups, is_own_band = (
            _choose_group_count(2 ** (band - 1), threshold_pct),
            band == size.bit_length(),
        )
        # Coverage is the number of tokens a candidate must be missing to share none of the signatures so far.
        coverage, tokens_by_group = size - len(tokens), defaultdict(list)
        for token, level in zip(tokens, levels, strict=True):
            if coverage > max_missing:
                break
            if num_extra_tokens := (
                bisect_right(CLASS_LEVELS, level) if num_groups else 0
            ):
                group_tokens = tokens_by_group[num_extra_tokens, token % num_groups]
                new_signatures = [
                    reduce(xor, combo, token)
                    for combo in combinations(group_tokens, num_extra_tokens)
                ]
                group_tokens.append(token)
            else:
                new_signatures = [token]
            yield from (
                (signature, is_own_band and coverage <= max_missing_if_larger)
                for signature in new_signatures
            )
            coverage += bool(new_signatures)


def _choose_group_count(size: int, threshold_pct: int) -> int:
    """Return a group count high enough to limit combinations, but low enough for the extended prefix to fit the set."""
    unused_per_group = sum(range(len(CLASS_LEVELS) + 1))
    return size * threshold_pct // (100 * (unused_per_group + 1))
