"""Estimate how hard a value is to guess from its minimum-cost segmentation into common patterns.

Costs are in bits (log2 of the number of guesses), so segment costs are additive. The model
follows Wheeler, "zxcvbn: low-budget password strength estimation" (2016). Runtime is linear
in the length of the value.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

# Common passwords, placeholders and config file terms, ordered from most to least likely.
COMMON_WORDS = """
    password secret token admin test example changeme default key api user pass root guest demo
    sample dummy your my the here none null true false empty required optional string value
    placeholder redacted hidden unknown undefined invalid insert enter replace change me this new
    old access auth private public client login letmein welcome hello master dragon monkey shadow
    sunshine princess football baseball iloveyou love superman batman trustno hunter freedom
    whatever summer winter spring autumn local host server database config env get set name id
""".split()
# QWERTY rows as (unshifted, shifted). Each row is offset half a key right of the row above.
KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
# Per-segment overhead for choosing one of the five pattern types.
SEGMENT_BITS = math.log2(5)

_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_NORMALIZATION_MAP = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ013457@$!", "abcdefghijklmnopqrstuvwxyzoieastasi"
)
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# A regex for each date format, paired with the size of its search space.
_DATE_PATTERNS = [
    (re.compile(f"(?=({'[-/._]?'.join(parts)}))"), guesses)
    for parts, guesses in [
        ([_YEAR], 200),
        ([_YEAR, _MONTH, _DAY], 200 * 366),
        ([_DAY, _MONTH, _YEAR], 200 * 366),
        ([_MONTH, _DAY, _YEAR], 200 * 366),
        ([_DAY, _MONTH, "[0-9]{2}"], 100 * 366),
        ([_MONTH, _DAY, "[0-9]{2}"], 100 * 366),
    ]
]


class Segment(NamedTuple):
    """A span of a value, with the pattern it matches and its guess cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Guess cost estimator based on the ranked dictionary ``words`` and this module's patterns."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        vocabulary = dict.fromkeys(
            word.translate(_LEET_NORMALIZATION_MAP) for word in words
        )
        self.ranks = {word: rank for rank, word in enumerate(vocabulary, 1)}
        self.prefixes = {
            word[:end] for word in vocabulary for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty value."""
        return sum(
            SEGMENT_BITS + segment.bits for segment in self.cheapest_split(value)
        )

    def cheapest_split(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation into :meth:`patterns` and brute-force spans."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        # A character's brute-force cost is independent of where its span starts, so only the
        # cheapest span ending at the current position needs to be tracked.
        cost, backpointers = [0.0], [None]
        span_start, span_bits = 0, 0.0
        for end, character in enumerate(value, 1):
            if cost[end - 1] < cost[span_start] + span_bits:
                span_start, span_bits = end - 1, 0.0
            span_bits += character_bits(character)
            candidates = [
                *segments_by_end.pop(end, ()),
                Segment("brute_force", span_start, end, span_bits),
            ]
            best = min(
                candidates, key=lambda segment: cost[segment.start] + segment.bits
            )
            cost.append(cost[best.start] + SEGMENT_BITS + best.bits)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield dictionary word, date, repeat and keyboard walk matches, which may overlap."""
        yield from self._words(value)
        for date_pattern, guesses in _DATE_PATTERNS:
            for match in date_pattern.finditer(value):
                yield Segment("date", *match.span(1), math.log2(guesses))
        for match in _REPEAT_PATTERN.finditer(value):
            repeat_count = len(match[0]) // len(match[1])
            yield Segment(
                "repeat", *match.span(), self.bits(match[1]) + math.log2(repeat_count)
            )
        yield from _find_keyboard_walks(value)

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches, costing log2(rank) plus a bit per case or leet substitution."""
        normalized = value.translate(_LEET_NORMALIZATION_MAP)
        for start in range(len(normalized)):
            end = start + 1
            while (
                end <= len(normalized)
                and (word := normalized[start:end]) in self.prefixes
            ):
                if word in self.ranks:
                    substitutions = sum(map(str.__ne__, word, value[start:end]))
                    yield Segment(
                        "word", start, end, math.log2(self.ranks[word]) + substitutions
                    )
                end += 1


def character_bits(character: str) -> float:
    """Return the bits to brute-force a character's class: digit, single-case letter or symbol."""
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by start key, length and directions."""
    moves = [
        (curr[0] - prev[0], curr[1] - prev[1]) if prev and curr else None
        for prev, curr in pairwise(map(_KEY_POSITIONS.get, value))
    ]
    start = 0
    for is_adjacent, run in groupby(moves, _NEIGHBOUR_OFFSETS.__contains__):
        steps = list(run)
        if is_adjacent and len(steps) > 1:
            directions = sum(1 for _ in groupby(steps))
            bits = math.log2(len(_KEY_POSITIONS) * len(steps)) + directions * math.log2(
                len(_NEIGHBOUR_OFFSETS)
            )
            yield Segment("keyboard_walk", start, start + len(steps) + 1, bits)
        start += len(steps)
