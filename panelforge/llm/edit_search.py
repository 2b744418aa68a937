"""Finding known passages in long texts, a limited number of edits apart.

With an error budget of k, a passage is cut into k + 1 pieces. At least one of
them must occur unchanged wherever the passage occurs with at most k edits, so
only places around exact hits of pieces are looked at. Of 2k + 2 smaller pieces,
k edits leave at least k + 2 as they are; places with fewer are passed over, such as
those that share no more than a common phrase. The others are compared in full.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick

WORD = re.compile(r"\w+")


def plain(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return " ".join(WORD.findall(text.lower()))


def closest(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into any part of ``text``, and the end
    of the first such part (Myers' bit-parallel search)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, errors = full, 0, size
    best = (errors, 0)
    for at, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up = minus | (full & ~(across | plus))
        low = plus & across
        errors += bool(up & top) - bool(low & top)
        up, low = up << 1 & full, low << 1 & full
        plus, minus = low | (full & ~(down | up)), up & down
        if errors < best[0]:
            best = (errors, at)
    return best


def letter_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for at, letter in enumerate(pattern):
        masks[letter] |= 1 << at
    return dict(masks)


def cut(text: str, pieces: int) -> list[tuple[int, str]]:
    """``text`` in ``pieces`` of nearly equal length, each with its place."""
    bounds = [len(text) * i // pieces for i in range(pieces + 1)]
    return [(start, text[start:end]) for start, end in zip(bounds, bounds[1:])]


class PassageFinder:
    """Searches texts for many passages at once.

    ``passages`` are ``(id, text)``. The budget of each is one edit per
    ``chars_per_edit`` characters of its plain text. The spaces before and after it
    are part of it, so a short passage matches whole words only.
    """

    def __init__(self, passages: list[tuple], chars_per_edit: int):
        self.passages = [(key, f" {text} ") for key, text in ((key, plain(t)) for key, t in passages)
                         if text]
        self.budgets = [(len(text) - 2) // chars_per_edit for _, text in self.passages]
        self.masks: dict[int, dict[str, int]] = {}
        self.small: dict[int, list[str]] = {}
        pieces = defaultdict(list)
        for number, ((_, text), budget) in enumerate(zip(self.passages, self.budgets)):
            for start, piece in cut(text, budget + 1):
                pieces[piece].append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple]:
        """``(passage id, edits, start, end)`` of the best match of each passage
        that occurs, with places in ``text`` as given."""
        if not self.passages:
            return []
        short = f" {plain(text)} "
        starts = defaultdict(set)
        for last, (size, places) in self.pieces.iter(short):
            for number, offset in places:
                if not self.budgets[number] and number in starts:
                    continue  # the first exact match is as good as any
                # Hits at nearly the same start belong to one place.
                at = last + 1 - size - offset
                starts[number].add(at // (self.budgets[number] + 1))
        found = []
        for number, places in starts.items():
            match = self._best(number, sorted(places), short)
            if match:
                found.append((self.passages[number][0], *match))
        return self._places_in(text, found) if found else []

    def _may_hold(self, number: int, part: str) -> bool:
        """Whether ``part`` has as many small pieces of a passage as any match must."""
        if number not in self.small:
            self.small[number] = [piece for _, piece in
                                  cut(self.passages[number][1], 2 * self.budgets[number] + 2)]
        left = self.budgets[number]
        for piece in self.small[number]:
            if piece not in part:
                left -= 1
                if left < 0:
                    return False
        return True

    def _best(self, number: int, places: list[int], text: str) -> tuple[int, int, int] | None:
        pattern, budget = self.passages[number][1], self.budgets[number]
        if number not in self.masks:
            self.masks[number] = letter_masks(pattern)
        masks, best = self.masks[number], None
        for place in places:
            start = max(0, place * (budget + 1) - budget)
            end = (place + 1) * (budget + 1) + len(pattern) + budget
            if not self._may_hold(number, text[start:end]):
                continue
            errors, stop = closest(pattern, masks, text[start:end])
            if errors <= budget and (best is None or errors < best[0]):
                best = (errors, start, start + stop)
        if best is None:
            return None
        errors, start, stop = best
        backwards = pattern[::-1]
        size = closest(backwards, letter_masks(backwards), text[start:stop][::-1])[1]
        return errors, stop - size, stop

    @staticmethod
    def _places_in(text: str, found: list[tuple]) -> list[tuple]:
        """Matches with their places in the plain text turned into places in
        ``text``, widened to whole words."""
        words, at = [], 0
        for m in WORD.finditer(text):
            size = len(m[0].lower())
            words.append((at + 1, at + 1 + size, m.start(), m.end()))
            at += size + 1
        return [(key, errors,
                 min(w[2] for w in words if w[1] > start),
                 max(w[3] for w in words if w[0] < end)) for key, errors, start, end in found]
