"""A support vector machine on short stretches of text with a gapped-subsequence kernel.

Two stretches are alike if they share many runs of four letters in order, where one
other may stand between each letter and the next; each such gap weighs a run down.
Digits, signs and spaces between single letters don't count. So ``id.i0t``,
``idxiot`` and ``i d i o t`` stay close to ``idiot``. A stretch's
kernel value with itself is 1, and one without runs has 0 with all.

Some stretches serve as Nyström landmarks: each stretch is described by its kernel
values with them, and a linear machine is fitted to that. A kernel value is a sum
over shared runs, so the fitted machine folds into one weight for each run.
"""

from __future__ import annotations

from itertools import product

import numpy as np

LETTERS = 32          # codes; 0 stands for characters that don't count
SPACE = LETTERS - 1
RUNS = LETTERS ** 4
WIDTH = 24            # characters of a stretch; the next one starts half-way
STRIDE = WIDTH // 2
DECAY = 0.4
CHARS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 256
BLOCK_ROWS = 4_096
ROUNDING = 1e-5       # more than sums of single-precision weights can be off


def _letter_codes() -> np.ndarray:
    """Code of each of the first 65,536 characters: a to z have their own, and
    other letters share four."""
    codes = np.zeros(1 << 16, np.int32)
    for point in range(1 << 16):
        char = chr(point)
        if char.isspace():
            codes[point] = SPACE
        elif char.isalpha():
            codes[point] = point - 96 if 97 <= point < 123 else 27 + point % 4
    return codes


CODES = _letter_codes()
FULL = np.ones((LETTERS,) * 4, bool)   # runs without code 0
for axis in range(4):
    FULL[(slice(None),) * axis + (0,)] = False
FULL = FULL.ravel()


def letters(text: str) -> np.ndarray:
    """Codes of a text in lower case, with a space before and after. Characters that
    are neither letters nor spaces are passed over, spaces in a row count as one, and
    letters that stand apart (``i d i o t``) are joined. Zeros fill the last stretch."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = CODES[np.minimum(points, len(CODES) - 1)]
    codes = codes[codes > 0]
    codes = codes[np.concatenate([[True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)])]
    space = codes == SPACE
    apart = np.zeros(len(codes), bool)
    apart[2:-2] = space[2:-2] & space[:-4] & space[4:]
    codes = codes[~apart]
    filled = np.zeros((max(1, -(-len(codes) // STRIDE)) + 1) * STRIDE, np.int32)
    filled[:len(codes)] = codes
    return filled


def stretches(codes: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(codes, WIDTH)[::STRIDE]


def runs(codes: np.ndarray):
    """For every way to space four letters along the last axis: steps from the first
    to the last, gaps, and the number of the run that starts at each place."""
    pairs = {step: codes[..., :-step] * LETTERS + codes[..., step:] for step in (1, 2)}
    for a, b, c in product((1, 2), repeat=3):
        places = codes.shape[-1] - a - b - c
        yield (a + b + c, a + b + c - 3,
               pairs[a][..., :places] * LETTERS ** 2 + pairs[c][..., a + b:a + b + places])


def vectors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, run and value of every entry of the stretches' vectors of length 1."""
    found = np.sort(np.concatenate([run * 4 + gaps for _, gaps, run in runs(rows)], 1), 1)
    run = found >> 2
    value = DECAY ** np.arange(4)
    value = value[found & 3] * FULL[run]
    first = np.ones(run.shape, bool)
    first[:, 1:] = run[:, 1:] != run[:, :-1]
    at = np.flatnonzero(first)
    total, row = np.add.reduceat(value.ravel(), at), at // run.shape[1]
    length = np.sqrt(np.bincount(row, total ** 2, len(rows)))
    some = total > 0
    return row[some], run.ravel()[at][some], total[some] / length[row[some]]


def products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inner product of each stretch's vector with a weight for each run."""
    out = np.zeros(len(rows))
    for start in range(0, len(rows), ROWS_AT_ONCE):
        row, run, value = vectors(rows[start:start + ROWS_AT_ONCE])
        part = out[start:start + ROWS_AT_ONCE]
        part += np.bincount(row, value * weights[run], len(part))
    return out


class StretchFinder:
    """Finds the ``k`` stretches of a text whose vectors have the highest positive
    inner products with a weight for each run."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.both = (weights + 1j * FULL).astype(np.complex64)   # looked up together

    def _upper_bounds(self, codes: np.ndarray) -> np.ndarray:
        """At least the product of every stretch where that is positive: a vector is
        no shorter than if each of its runs occurred once."""
        start = np.arange(0, len(codes) - WIDTH + 1, STRIDE)
        by_span: dict[int, np.ndarray] = {}
        for span, _, run in runs(codes):
            found = self.both.take(run)
            by_span[span] = by_span[span] + found if span in by_span else found
        total, square = np.zeros(len(start)), np.full(len(start), 1e-12)
        for span, found in by_span.items():
            sums = np.concatenate([[0], np.cumsum(found, dtype=complex)])
            sums = sums[start + WIDTH - span] - sums[start]
            total += DECAY ** (span - 3) * sums.real
            square += DECAY ** (2 * span - 6) * sums.imag
        return total / np.sqrt(square) + ROUNDING

    def highest(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The highest products, filled up with 0, and their stretches. Only
        stretches whose bound is high enough are worked out, and texts of over a
        million characters are read in overlapping parts."""
        values, rows = np.zeros(self.k), np.zeros((self.k, WIDTH), np.int32)
        for at in range(0, max(1, len(text)), CHARS_AT_ONCE):
            codes = letters(text[at:at + CHARS_AT_ONCE + WIDTH])
            bounds, windows = self._upper_bounds(codes), stretches(codes)
            order = np.argsort(-bounds, kind="stable")
            start, size = 0, 2 * self.k
            while start < len(order) and bounds[order[start]] > max(values[-1], ROUNDING):
                some = windows[order[start:start + size]]
                found = np.concatenate([values, products(some, self.weights)])
                best = np.argsort(-found, kind="stable")[:self.k]
                values, rows = found[best], np.concatenate([rows, some])[best]
                start, size = start + size, min(4 * size, 4096)
        return values, rows


class Landmarks:
    """Describes stretches by their kernel values with a few of them, turned so that
    inner products of descriptions come near kernel values."""

    def __init__(self, rows: np.ndarray):
        mark, run, value = vectors(rows)
        order = np.argsort(run, kind="stable")
        self.size, self.mark, self.run, self.value = len(rows), mark[order], run[order], value[order]
        values, axes = np.linalg.eigh(self.kernel(rows))
        keep = values > 1e-4 * values.max()
        self.turn = axes[:, keep] / np.sqrt(values[keep])

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        """Kernel value of each stretch with each landmark, from their shared runs."""
        out = np.zeros((len(rows), self.size))
        for start in range(0, len(rows), ROWS_AT_ONCE):
            row, run, value = vectors(rows[start:start + ROWS_AT_ONCE])
            first = np.searchsorted(self.run, run)
            shared = np.searchsorted(self.run, run, "right") - first
            entry = np.repeat(np.arange(len(run)), shared)
            other = np.arange(len(entry)) + np.repeat(first - np.cumsum(shared) + shared, shared)
            block = out[start:start + ROWS_AT_ONCE]
            block += np.bincount(row[entry] * self.size + self.mark[other],
                                 value[entry] * self.value[other], block.size).reshape(block.shape)
        return out

    def describe(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), self.turn.shape[1]), np.float32)
        for start in range(0, len(rows), BLOCK_ROWS):
            at = slice(start, start + BLOCK_ROWS)
            out[at] = self.kernel(rows[at]) @ self.turn
        return out

    def run_weights(self, w: np.ndarray) -> np.ndarray:
        """A linear machine on descriptions as one weight for each run."""
        part = self.value * (self.turn @ w[:-1])[self.mark]
        return np.bincount(self.run, part, RUNS).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, use: np.ndarray, cost: float = 3.0,
                steps: int = 30) -> np.ndarray:
    """Weights of the columns of ``x``, and an offset, with the least squared hinge
    loss on the rows ``use``, by Newton steps on those inside the margin."""
    size = x.shape[1] + 1
    w = np.zeros(size)
    for _ in range(steps):
        square, right = np.eye(size) / cost, np.zeros(size)
        square[-1, -1] = 1e-6
        for start in range(0, len(x), BLOCK_ROWS):
            at = slice(start, start + BLOCK_ROWS)
            y = np.where(positive[at], 1.0, -1.0)
            inside = use[at] & (y * (x[at] @ w[:-1] + w[-1]) < 1)
            block = np.column_stack([x[at][inside], np.ones(inside.sum())])
            square += block.T @ block
            right += block.T @ y[inside]
        new = np.linalg.solve(square, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w
