"""Estimate the number of guesses needed to crack a password from its minimum-cost segmentation into common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). All costs are base-10 logarithms of a
guess count, so segment costs are additive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import inf, log10
from typing import NamedTuple

# Top passwords from public leak lists, most common first. Keyboard walks and repeats are matched separately.
COMMON_PASSWORDS = """
    password iloveyou admin welcome monkey dragon letmein login princess sunshine master shadow football baseball
    superman batman trustno1 hunter freedom whatever starwars hello charlie michael jessica jordan ashley soccer
    hockey killer pepper ginger cookie cheese summer winter spring autumn flower orange banana purple secret root
    guest default access love money computer internet matrix ninja mustang tigger buster pass
""".split()

# Words used as credential placeholders in documentation and templates.
PLACEHOLDER_WORDS = """
    your here example sample placeholder changeme redacted removed hidden insert replace dummy none null nil true
    false undefined empty todo string value required optional token key api env environ getenv config
""".split()

# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset).
KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)

JOIN_COST = 0.5
"""Penalty for each segment after the first, since its pattern type must also be guessed."""

_MIN_SEGMENT_LENGTH = 3
_MAX_DATE_LENGTH = 10
_N_YEARS = 140
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-3]\d)"
_DATE_PATTERN = re.compile(
    rf"(?:{_DAY}([-/._]?){_MONTH}\1|{_MONTH}([-/._]?){_DAY}\2)(?:{_YEAR}|\d\d)|{_YEAR}([-/._]?){_MONTH}\3{_DAY}",
    re.A,
)
_YEAR_PATTERN = re.compile(_YEAR, re.A)
_LEET_TRANSLATION_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_KEY_POSITIONS = {
    key: (row, offset + column, shifted)
    for row, (*layers, offset) in enumerate(KEYBOARD_LAYOUT)
    for shifted, layer in enumerate(layers)
    for column, key in enumerate(layer)
}


class Segment(NamedTuple):
    """The span `value[start:end]`, matched as a password, placeholder, word, date, repeat, walk or brute force."""

    kind: str
    start: int
    end: int
    cost: float


SegmentCandidate = tuple[Segment, Iterator[Segment]]
"""A keyboard walk or repeat, paired with an iterator over its extensions from the same start index."""


class GuessModel:
    """Estimates guess costs. `ranked_words` is a lowercase vocabulary sorted by descending frequency."""

    def __init__(self, ranked_words: Sequence[str] = ()):
        word_lists = (
            ("word", ranked_words),
            ("placeholder", PLACEHOLDER_WORDS),
            ("password", COMMON_PASSWORDS),
        )
        self._entries = {
            word: (kind, log10(rank))
            for kind, words in word_lists
            for rank, word in enumerate(words, 2)
        }
        self._prefixes = {
            word[:length]
            for word in self._entries
            for length in range(_MIN_SEGMENT_LENGTH, len(word) + 1)
        }
        self._longest_pattern = max(_MAX_DATE_LENGTH, *map(len, self._entries))

    def segment(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost of `value` and the corresponding segments.

        Runs in near-linear time, except that each distinct rotation of a repeated unit is segmented separately.
        """
        return self._segment(value, {})

    def _segment(
        self, value: str, unit_costs: dict[str, float]
    ) -> tuple[float, list[Segment]]:
        min_costs = [-JOIN_COST] + [inf] * len(value)
        backpointers: list[Segment | None] = [None] * (len(value) + 1)
        repeats = _find_repeats(value)
        # Keyboard walks and repeats waiting to be extended, keyed by end index and then by period.
        pending: dict[int, dict[int, list[SegmentCandidate]]] = defaultdict(
            lambda: defaultdict(list)
        )
        brute = Segment("brute", 0, 0, 0.0)
        for start, character in enumerate(value):
            # The cheapest brute-force span covering this character either extends the previous one or starts here.
            if min_costs[start] < min_costs[brute.start] + brute.cost:
                brute = Segment("brute", start, start, 0.0)
            brute = Segment(
                "brute", brute.start, start + 1, brute.cost + character_cost(character)
            )
            candidates = [
                brute,
                *self._words_at(value, start),
                *_match_dates(value, start),
            ]
            by_period = pending.pop(start, {})
            series = [
                (period, extensions)
                for period, group in by_period.items()
                for extensions in _prune_candidates(group, min_costs)
            ]
            series += self._series_at(value, start, repeats.get(start, ()), unit_costs)
            for period, extensions in series:
                if segment := next(extensions, None):
                    candidates.append(segment)
                    pending[segment.end][period].append((segment, extensions))
            for segment in candidates:
                total_cost = min_costs[segment.start] + JOIN_COST + segment.cost
                if total_cost < min_costs[segment.end]:
                    min_costs[segment.end], backpointers[segment.end] = (
                        total_cost,
                        segment,
                    )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = segments[-1].start
        return max(min_costs[-1], 0.0), segments[::-1]

    def patterns_at(
        self, value: str, start: int, unit_costs: dict[str, float]
    ) -> Iterator[Segment]:
        """Yield the non-brute-force segments starting at `start`. `unit_costs` caches the costs of repeated units."""
        yield from self._words_at(value, start)
        yield from _match_dates(value, start)
        for _, segments in self._series_at(
            value, start, _find_repeats(value).get(start, ()), unit_costs
        ):
            yield from segments

    def _series_at(
        self,
        value: str,
        start: int,
        repeats: Sequence[tuple[int, int]],
        unit_costs: dict[str, float],
    ) -> Iterator[tuple[int, Iterator[Segment]]]:
        """Yield (period, segments by increasing length) for the keyboard walk (period 0) and each repeat at `start`."""
        yield 0, _match_keyboard_walks(value, start)
        for period, end in repeats:
            cost = self._unit_cost(value[start : start + period], unit_costs)
            yield period, _generate_repeat_segments(start, end, period, cost)
            # A multi-copy unit can be cheaper than a single copy when a word or date spans the copies, as in 2020.
            for length in range(
                2 * period,
                min(period + self._longest_pattern, (end - start) // 2) + 1,
                period,
            ):
                combined_cost = self._unit_cost(
                    value[start : start + length], unit_costs
                )
                if combined_cost < cost + log10(length // period):
                    yield length, _generate_repeat_segments(
                        start, end, length, combined_cost
                    )

    def _unit_cost(self, unit: str, unit_costs: dict[str, float]) -> float:
        if unit not in unit_costs:
            unit_costs[unit] = self._segment(unit, unit_costs)[0]
        return unit_costs[unit]

    def _words_at(self, value: str, start: int) -> Iterator[Segment]:
        for end in range(start + _MIN_SEGMENT_LENGTH, len(value) + 1):
            token = value[start:end]
            lowercase = token.lower()
            variants = self._prefixes.intersection(
                (lowercase, lowercase.translate(_LEET_TRANSLATION_TABLE))
            )
            if not variants:
                return
            for word in sorted(variants & self._entries.keys()):
                kind, cost = self._entries[word]
                n_capitals = 1 if token.isupper() else sum(map(str.isupper, token))
                n_substitutions = sum(map(str.__ne__, lowercase, word))
                yield Segment(
                    kind, start, end, cost + log10(2) * (n_capitals + n_substitutions)
                )


def character_cost(character: str) -> float:
    """Return the brute-force cost of a character: 10 possibilities for a digit, about 26 for a letter or symbol."""
    return 1.0 if character.isdigit() else log10(26)


def _prune_candidates(
    candidates: list[SegmentCandidate], min_costs: list[float]
) -> list[Iterator[Segment]]:
    """Drop dominated candidates with the same period and end index, and return the extensions of the rest.

    Their costs grow equally from here, except for the log-length term, which grows more slowly for longer segments.
    """
    frontier: list[tuple[float, float, Iterator[Segment]]] = []
    for segment, extensions in sorted(
        candidates, key=lambda candidate: candidate[0].start
    ):
        total_cost = min_costs[segment.start] + segment.cost
        base_cost = total_cost - log10(segment.end - segment.start)
        while frontier and base_cost < frontier[-1][1]:
            frontier.pop()
        if not frontier or total_cost < frontier[-1][0]:
            frontier.append((total_cost, base_cost, extensions))
    return [extensions for _, _, extensions in frontier]


def _find_repeats(value: str) -> dict[int, list[tuple[int, int]]]:
    """Map each start index to the `(period, end)` of its tandem repeats whose unit is not itself a repeat.

    Two adjacent copies match at `period` consecutive positions, so one probe per period finds every repeat.
    """
    repeats = defaultdict(list)
    for period in range(1, len(value) // 2 + 1):
        for probe in range(0, len(value) - period, period):
            start, end = probe, probe + period
            if value[start] != value[end]:
                continue
            # A known repeat would have been recorded at this probe or the previous one.
            known_repeats = (*repeats.get(probe, ()), *repeats.get(probe - period, ()))
            if any(
                period % known_period == 0 and end < known_end
                for known_period, known_end in known_repeats
            ):
                continue
            while start and value[start - 1] == value[start - 1 + period]:
                start -= 1
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            for index in range(start, end - 2 * period + 1):
                repeats[index].append((period, end))
    return repeats


def _generate_repeat_segments(
    start: int, end: int, period: int, unit_cost: float
) -> Iterator[Segment]:
    for count in range(2, (end - start) // period + 1):
        yield Segment("repeat", start, start + count * period, unit_cost + log10(count))


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if not value[start].isdigit():
        return
    if _YEAR_PATTERN.match(value, start):
        yield Segment("date", start, start + 4, log10(_N_YEARS))
    for end in range(start + 6, min(start + _MAX_DATE_LENGTH, len(value)) + 1):
        if _DATE_PATTERN.fullmatch(value, start, end):
            n_separators = 1 if value[start:end].isdigit() else 4
            yield Segment("date", start, end, log10(365 * _N_YEARS * n_separators))


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the first key, length, direction changes and shift toggles."""
    cost = log10(len(_KEY_POSITIONS) / 2)
    prev_direction = None
    for end in range(start + 2, len(value) + 1):
        prev_key = _KEY_POSITIONS.get(value[end - 2])
        curr_key = _KEY_POSITIONS.get(value[end - 1])
        if not prev_key or not curr_key:
            return
        step = (curr_key[0] - prev_key[0], round(curr_key[1] - prev_key[1], 2))
        if step == (0, 0) or abs(step[0]) > 1 or abs(step[1]) > 1:
            return
        direction = (step[0], step[1] > 0)
        cost += log10(4) * (direction != prev_direction) + log10(2) * (
            prev_key[2] != curr_key[2]
        )
        prev_direction = direction
        if end - start >= _MIN_SEGMENT_LENGTH:
            yield Segment("walk", start, end, cost + log10(end - start))
