"""Byte-pair encoding of many pre-tokens at once, on ragged numpy arrays.

All pre-tokens of a batch lie end to end in one array of symbols. In every
step each pre-token merges its own lowest-ranked pair, all of them at the same
time; a pre-token with no pair left to merge leaves the array.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import regex

# The byte-level split pattern that goes with the vocabulary file.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int64).max
CACHED_PIECES = 400_000


def latin_pattern() -> str:
    """``WORD_PATTERN`` for texts of the first 256 characters, as small sets of
    them, which Python's own engine reads in half the time."""
    kinds: dict[str, str] = {"L": "", "N": "", " ": ""}
    for c in map(chr, range(256)):
        kind = " " if regex.match(r"\s", c) else unicodedata.category(c)[0]
        if kind in kinds:
            kinds[kind] += re.escape(c)
    letter, number, space = kinds.values()
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+"
            rf"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def word_splitter():
    """Function from a text to its pre-tokens."""
    latin, other = re.compile(latin_pattern()).findall, regex.compile(WORD_PATTERN).findall

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return other(text)
        return latin(text)

    return split


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """Ranks and results of all merges, looked up for whole arrays of pairs."""

    def __init__(self, content: bytes):
        data = json.loads(content)
        vocab = data["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in data.get("added_tokens", [])
                         if t["special"]}
        self.size = 1 + max([*vocab.values(), *self.specials.values()])
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in _byte_letters().items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def _alternate(hits: np.ndarray) -> np.ndarray:
    """Of hits in a row keep the first, third, and so on: such pairs overlap."""
    index = np.flatnonzero(hits)
    new_run = np.diff(index, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(new_run, index, 0))
    return index[(index - run_start) % 2 == 0]


def merge_all(table: MergeTable, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all (non-empty) pieces end to end, and how many each has."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ids = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), lengths)
    done_ids, done_owners = [ids[:0]], [owner[:0]]
    last = np.diff(owner, append=-1) != 0
    ranks = np.where(last, NO_RANK, table.rank(ids, np.append(ids[1:], 0)))
    while len(ids):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.minimum.reduceat(ranks, starts)
        sizes = np.diff(starts, append=len(ids))
        lowest = np.repeat(lowest, sizes)
        finished = lowest == NO_RANK
        done_ids.append(ids[finished])
        done_owners.append(owner[finished])
        at = _alternate((ranks == lowest) & ~finished)
        ids[at] = table.merged[ranks[at]]
        keep = ~finished
        keep[at + 1] = False
        # Only pairs that touch a merged symbol have a new rank.
        fresh = np.zeros(len(ids), bool)
        fresh[at] = True
        ids, owner, fresh = ids[keep], owner[keep], fresh[keep]
        ranks = ranks[keep]
        fresh[:-1] |= fresh[1:]
        at = np.flatnonzero(fresh)
        right = np.minimum(at + 1, len(ids) - 1)
        inner = (right > at) & (owner[right] == owner[at])
        ranks[at] = np.where(inner, table.rank(ids[at], ids[right]), NO_RANK)
    owner = np.concatenate(done_owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(done_ids)[order], np.bincount(owner, minlength=len(pieces))


def id_counts(ids: np.ndarray, counts: np.ndarray) -> list[int]:
    return counts.tolist()


class BatchEncoder:
    """Splits texts into pre-tokens and merges the new ones of a batch together.

    ``values`` turns the results of ``merge_all`` into what is remembered for
    each pre-token. The memory is emptied when it is full, which changes speed but no result.
    """

    def __init__(self, table: MergeTable, values):
        self.table, self.values = table, values
        self.split = word_splitter()
        self.special = re.compile("(" + "|".join(map(re.escape, table.specials)) + ")") \
            if table.specials else None
        self.known: dict[str, object] = {}

    def pieces(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return self.split(text)
        found: list[str] = []
        for part in self.special.split(text):
            found += [part] if part in self.table.specials else self.split(part)
        return found

    def encode(self, texts: Iterable[str]) -> list[list]:
        """For each text the remembered values of its pre-tokens, in order."""
        split = [self.pieces(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        if not self.known:
            ids = np.array(list(self.table.specials.values()), np.int64)
            self.known = dict(zip(self.table.specials, self.values(ids, np.ones(len(ids), int))))
        new = [piece for piece in set().union(*split) if piece not in self.known]
        if new:
            merged = merge_all(self.table, [piece.encode("utf-8", "replace") for piece in new])
            self.known.update(zip(new, self.values(*merged)))
        get = self.known.__getitem__
        return [list(map(get, pieces)) for pieces in split]
