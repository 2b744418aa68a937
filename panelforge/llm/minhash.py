"""Sets of word shingles and their circulant MinHash signatures."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

SHINGLE_WORDS = 5
UNIVERSE = 1 << 20
ROWS, BANDS = 6, 42    # two sets with similarity 0.8 miss each other 3 times in a million
CACHED_WORDS = 200_000
SHINGLES_AT_ONCE = 4096


def _constants(n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    draws = np.random.default_rng(2024).integers(0, 1 << 63, n, np.uint64)
    return draws * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with all their bits stirred; different ones stay so."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    A shingle is ``size`` words in a row. Words end at ASCII white space, and A-Z
    count as a-z. A text of fewer words has all its words as its one shingle.
    """

    def __init__(self, size: int = SHINGLE_WORDS):
        self.size = size
        self.known: dict[bytes, int] = {}
        self.factors = _constants(size + 1)

    def _word_hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        for word in words:
            if word not in self.known:
                digest = blake2b(word, digest_size=8).digest()
                self.known[word] = int.from_bytes(digest, "little")
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))

    def shingles(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes, size = self._word_hashes(words), min(len(words), self.size)
        total = np.full(len(words) - size + 1, size, np.uint64) * self.factors[-1]
        for i in range(size):
            total += hashes[i:len(words) - size + 1 + i] * self.factors[i]
        return np.unique(_mixed(total))


class CirculantMinHash:
    """Signatures from two permutations of a circle of 2^20 places.

    The first one gives each shingle its place. Coordinate k of a signature is
    the least value that the second one, turned by k places, has at any of them.
    The values of all turns at one place stand side by side, so one row of them
    is read for each shingle.
    """

    def __init__(self, size: int = ROWS * BANDS):
        rng = np.random.default_rng(7)
        self.places = rng.permutation(UNIVERSE).astype(np.int32)
        circle = rng.permutation(UNIVERSE).astype(np.uint32)
        circle = np.concatenate([circle, circle[:size]])
        self.turned = np.lib.stride_tricks.sliding_window_view(circle, size)
        self.factors = _constants(ROWS)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = np.unique(self.places[(shingles % np.uint64(UNIVERSE)).astype(np.int64)])
        parts = [self.turned[places[i:i + SHINGLES_AT_ONCE]].min(0)
                 for i in range(0, len(places), SHINGLES_AT_ONCE)]
        return np.min(parts, 0)

    def bands(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key per band of six coordinates."""
        rows = signature.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
        return _mixed((rows * self.factors).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
