"""Normalises texts into templates: token sequences with typed placeholders for numbers, names and units."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flowlantern.llm.arrays import (
    HashIndex,
    run_start_mask,
    hash_pairs,
    hash_spans,
    hash_windows,
    mix64,
    positions_within_runs,
)
from flowlantern.llm.texts import UnicodeTables, concat_code_points

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Words treated as units when they follow a number. Each also matches with a trailing "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yard mile acre hectare mg g kg gram kilogram oz ounce lb pound ton tonne ml l liter litre cup pint quart gallon
    sec second min minute h hr hour day week month year mph kph degree percent cent dollar euro yen rupee
""".split()
# Symbols treated as units when adjacent to a digit.
UNIT_SYMBOLS = "$€£¥%°"
# Pronouns vary with the name they refer to, so they all map to the same token.
PRONOUNS = "he she they him her them his hers their theirs".split()
# Common words that are never treated as names, even when capitalised.
COMMON_WORDS = """
    a after all an and are as at before but by calculate can did do does each every find for from given how if in is it
    let of on so suppose that the then there these this to was we what when where which while who why with you
""".split()

_LITERAL, _PLAIN, _PRONOUN, _NUMBER, _NAME, _UNIT = range(6)
_GAP, _LETTER, _DIGIT, _SIGN, _POINT = range(5)


@dataclass(frozen=True)
class Templates:
    """Flattened template tokens for a batch of texts, with each text's offsets in ``bounds``.

    ``values`` holds the hash of each placeholder's original value, and 0 for other tokens. ``word_counts`` holds each
    text's token count before consecutive names or numbers were merged.
    """

    tokens: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    word_counts: np.ndarray

    def windows(self, width: int, *, exact: bool = False) -> np.ndarray:
        """Hash every sliding window of ``width`` tokens, including those that ``usable`` would filter out.

        A window that is more than two thirds placeholders is too generic on its own, so its hash includes their
        values. With ``exact``, every hash includes them.
        """
        hashes = hash_windows(self.tokens, width)
        placeholder_cumsum = np.concatenate([[0], np.cumsum(self.values != 0)])
        exact_idx = np.flatnonzero(
            exact
            | (
                3 * (placeholder_cumsum[width:] - placeholder_cumsum[: len(hashes)])
                > 2 * width
            )
        )
        for offset in range(width):
            hashes[exact_idx] = hash_pairs(
                hashes[exact_idx], self.values[exact_idx + offset]
            )
        return hashes

    def usable(
        self, positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, text index and values of each window at ``positions`` that fits within one text."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        values = self.values[positions[:, None] + np.arange(width)]
        in_bounds = positions + width <= self.bounds[text_idx + 1]
        return positions[in_bounds], text_idx[in_bounds], values[in_bounds]


class Canonicaliser:
    """Converts texts to templates. Tokens are runs of letters or of digits; case, punctuation and spacing are ignored.

    A name is a word that starts with an uppercase letter followed by a lowercase one and is not in ``COMMON_WORDS``.
    This rule ignores sentence boundaries, so a passage has the same template in any context. Consecutive names are
    merged into one placeholder, as are consecutive numbers.
    """

    def __init__(self) -> None:
        self._unicode = unicode = UnicodeTables()
        self._class_of = np.zeros(len(unicode.lower), np.uint8)
        self._class_of[unicode.is_letter], self._class_of[unicode.is_digit] = (
            _LETTER,
            _DIGIT,
        )
        (
            self._class_of[unicode.marks(UNIT_SYMBOLS)],
            self._class_of[unicode.marks(".,")],
        ) = (_SIGN, _POINT)
        lexicon = (
            dict.fromkeys(
                [word + suffix for word in UNIT_WORDS for suffix in ("", "s")], _UNIT
            )
            | dict.fromkeys(NUMBER_WORDS, _NUMBER)
            | dict.fromkeys(PRONOUNS, _PRONOUN)
            | dict.fromkeys(COMMON_WORDS, _PLAIN)
        )
        code_points, offsets = concat_code_points(list(lexicon))
        self._listed = HashIndex(
            hash_spans(unicode.caseless(code_points), offsets[:-1], offsets[1:] - 1)
        )
        self._listed_kinds = np.array(list(lexicon.values()), np.uint8)

    def templates(self, texts: Sequence[str]) -> Templates:
        """Convert ``texts`` to templates."""
        code_points, offsets = concat_code_points(texts)
        starts, ends, classes = self._tokenize(code_points)
        hashes = hash_spans(self._unicode.caseless(code_points), starts, ends)
        text_starts = np.searchsorted(starts, offsets)
        kinds = self._kinds(
            hashes, classes, code_points[starts], code_points[starts + 1], text_starts
        )
        slots = np.flatnonzero(kinds >= _NUMBER)
        is_continuation = (
            (slots > 0)
            & (kinds[slots] == kinds[slots - 1])
            & (starts[slots] == ends[slots - 1] + 1)
        )
        is_continuation &= np.isin(
            code_points[starts[slots] - 1], list(b" -\n")
        ) & ~np.isin(starts[slots], offsets)
        run_starts = np.flatnonzero(~is_continuation)
        part_hashes = hash_pairs(
            positions_within_runs(np.diff(run_starts, append=len(slots))).view(
                np.uint64
            ),
            hashes[slots],
        )
        values = np.zeros(len(hashes), np.uint64)
        values[slots[run_starts]] = np.add.reduceat(
            part_hashes, run_starts
        ) | np.uint64(1)
        typed_idx = np.flatnonzero(kinds >= _PRONOUN)
        hashes[typed_idx] = mix64(kinds[typed_idx].astype(np.uint64))
        keep_idx = np.delete(np.arange(len(hashes)), slots[is_continuation])
        return Templates(
            hashes[keep_idx],
            values[keep_idx],
            np.searchsorted(starts[keep_idx], offsets),
            np.diff(text_starts),
        )

    def _tokenize(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        classes = self._class_of[code_points]
        symbols = np.flatnonzero(classes >= _SIGN)
        after_digit = classes[symbols - 1] == _DIGIT
        before_digit = classes[symbols + 1] == _DIGIT
        is_sign = classes[symbols] == _SIGN
        classes[symbols] = np.where(
            is_sign,
            _SIGN * (after_digit | before_digit),
            _DIGIT * (after_digit & before_digit),
        )
        run_starts = np.flatnonzero(run_start_mask(classes))
        token_runs = np.flatnonzero(classes[run_starts] != _GAP)
        starts = run_starts[token_runs]
        return starts, run_starts[token_runs + 1], classes[starts]

    def _kinds(
        self,
        hashes: np.ndarray,
        classes: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
        text_starts: np.ndarray,
    ) -> np.ndarray:
        """Classify tokens by hash, class and first two characters. ``text_starts`` indexes each text's first token."""
        is_upper = self._unicode.is_upper
        kinds = np.full(len(hashes), _LITERAL, np.uint8)
        capitalised = np.flatnonzero(is_upper[first])
        kinds[
            capitalised[
                self._unicode.is_letter[second[capitalised]]
                & ~is_upper[second[capitalised]]
            ]
        ] = _NAME
        positions, entries = self._listed.find(hashes)
        kinds[positions] = self._listed_kinds[entries]
        kinds[classes == _DIGIT] = _NUMBER
        units = np.flatnonzero(kinds == _UNIT)
        kinds[units[np.isin(units, text_starts) | (kinds[units - 1] != _NUMBER)]] = (
            _LITERAL
        )
        kinds[classes == _SIGN] = _UNIT
        return kinds
