"""Restores words obfuscated by leetspeak (``1d10t``), spacing (``i d i o t``) or repetition (``idiooot``).

Obfuscation is modeled as a noisy channel. Each candidate span becomes a lattice with one column of candidate
decodings per character run, and the Viterbi algorithm finds the path that minimizes channel cost plus
language-model cost. All other text is left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from flowlantern.llm.arrays import find_true_runs
from flowlantern.llm.character_model import (
    ORDER,
    SYMBOL_BITS,
    SYMBOLS,
    build_symbol_table,
)
from flowlantern.llm.texts import UnicodeTables, concat_code_points

# Maps each leetspeak character to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Treated as ordinary punctuation unless followed by another word character.
INTRAWORD_SYMBOLS = "!|+*"
# Separators that may be inserted between the letters of a word. The last four are invisible.
SEPARATORS = " .-_/~\u00ad\u200b\u200c\u200d"

# Channel costs in nats: decoding a leetspeak character, keeping it, collapsing a repetition, removing a gap.
LEET_COST = 1.0
SIGN_COST = 4.0
REPEAT_COST = 3.0
GAP_COST = 0.5

_OTHER, _SPACER, _INNER, _SIGN, _LETTER = range(5)
_HISTORY_MASK = SYMBOLS ** (ORDER - 1) - 1
_MAX_GAP = 3
_MAX_CACHED_CHARACTERS = 2**21


class Deobfuscator:
    """Deobfuscates text using the n-gram ``costs`` of a character language model."""

    def __init__(self, costs: np.ndarray):
        self.unicode = unicode = UnicodeTables()
        self._cost_of = costs.item
        self._symbol_of = build_symbol_table(unicode)
        self._class_of = np.where(unicode.is_letter, _LETTER, _OTHER).astype(np.uint8)
        for chars, char_class in (
            ("".join(LEET), _SIGN),
            (INTRAWORD_SYMBOLS, _INNER),
            (SEPARATORS, _SPACER),
        ):
            self._class_of[list(map(ord, chars))] = char_class
        self._memo: dict[str, str] = {}
        self._memo_characters = 0

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the texts with each candidate span replaced by its most likely decoding."""
        code_points, offsets = concat_code_points(texts)
        starts, ends = self._suspicious(code_points)
        span_offsets = np.searchsorted(starts, offsets).tolist()
        restored = list(texts)
        for i in np.flatnonzero(np.diff(span_offsets)).tolist():
            text = texts[i]
            spans = slice(span_offsets[i], span_offsets[i + 1])
            parts = []
            cursor = 0
            for start, end in (
                np.column_stack([starts[spans], ends[spans]]) - offsets[i]
            ).tolist():
                parts += text[cursor:start], self._remembered(text[start:end])
                cursor = end
            restored[i] = "".join([*parts, text[cursor:]])
        return restored

    def decode(self, span: str) -> str:
        """Return the Viterbi decoding of one span. Each state encodes the last three symbols of the current word."""
        ngram_cost = self._cost_of
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in [*self._lattice(span), [("", (0,), 0.0)]]:
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for history, (path_cost, backpointer) in paths.items():
                for segment, symbols, channel_cost in candidates:
                    state, cost = history, path_cost + channel_cost
                    for symbol in symbols:
                        if ngram := state << SYMBOL_BITS | symbol:
                            cost += ngram_cost(ngram)
                        state = ngram & _HISTORY_MASK if symbol else 0
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (segment, backpointer)
            paths = next_paths
        segments, (_, backpointer) = [], paths[0]
        while backpointer:
            segment, backpointer = backpointer
            segments.append(segment)
        return "".join(reversed(segments))

    def _lattice(self, span: str) -> Iterator[list[tuple[str, tuple[int, ...], float]]]:
        """Yield the (decoding, symbols, channel cost) candidates for each run of one character or of separators."""
        for char, run in groupby(
            span, lambda char: "" if char in SEPARATORS else char.lower()
        ):
            run = "".join(run)
            if not char:
                yield [(run, (0,), 0.0), ("", (), GAP_COST)]
                continue
            is_leet = char in LEET
            candidates = [(run, (0,), SIGN_COST)] if is_leet else []
            for letter in LEET.get(char, run[0]):
                symbol = self._symbol_of.item(ord(letter))
                for count in sorted({1, min(2, len(run)), len(run)}):
                    cost = LEET_COST * count * is_leet + REPEAT_COST * (
                        count < len(run)
                    )
                    candidates.append(
                        (
                            letter * count if is_leet else run[:count],
                            (symbol,) * count,
                            cost,
                        )
                    )
            yield candidates

    def _remembered(self, span: str) -> str:
        if span not in self._memo:
            if self._memo_characters > _MAX_CACHED_CHARACTERS:
                self._memo, self._memo_characters = {}, 0
            self._memo[span] = self.decode(span)
            self._memo_characters += len(span)
        return self._memo[span]

    def _suspicious(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find spans that contain a letter plus a leetspeak character, a tripled letter or joinable tokens."""
        classes = self._class_of[code_points]
        intraword_idx = np.flatnonzero(classes == _INNER)
        classes[intraword_idx] = np.where(
            classes[intraword_idx + 1] >= _SIGN, _SIGN, _OTHER
        )
        starts, ends = find_true_runs(classes >= _SIGN)
        if not len(starts):
            return starts, ends
        joinable = _joinable_gap_mask(code_points, classes, starts, ends)
        lower = self.unicode.lower[code_points]
        tripled = (
            (lower[2:] == lower[1:-1])
            & (lower[1:-1] == lower[:-2])
            & (classes[2:] == _LETTER)
        )
        match_idx = np.concatenate(
            [
                np.flatnonzero(classes == _SIGN),
                np.flatnonzero(tripled),
                starts[1:][joinable],
            ]
        )
        starts = starts[np.append(True, ~joinable)]
        ends = ends[np.append(~joinable, True)]
        span_idx = np.unique(np.searchsorted(starts, match_idx, "right") - 1)
        starts, ends = starts[span_idx], ends[span_idx]
        has_letter = (
            np.maximum.reduceat(classes, np.column_stack([starts, ends]).ravel())[::2]
            == _LETTER
        )
        return starts[has_letter], ends[has_letter]


def _joinable_gap_mask(
    code_points: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag gaps that are a single non-space separator or lie within a run of three single-character tokens."""
    gap_starts = ends[:-1]
    widths = starts[1:] - ends[:-1]
    joinable = (
        (widths == 1)
        & (classes[gap_starts] == _SPACER)
        & (code_points[gap_starts] != ord(" "))
    )
    is_single_char = ends - starts == 1
    gap_idx = np.flatnonzero(
        is_single_char[:-1] & is_single_char[1:] & (widths <= _MAX_GAP)
    )
    for offset in range(_MAX_GAP):
        gap_idx = gap_idx[
            classes[gap_starts[gap_idx] + np.minimum(offset, widths[gap_idx] - 1)]
            == _SPACER
        ]
    joinable[gap_idx[np.isin(gap_idx - 1, gap_idx) | np.isin(gap_idx + 1, gap_idx)]] = (
        True
    )
    return joinable
