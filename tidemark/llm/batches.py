"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters handled at once. Working arrays take some tens of bytes per character.
MAX_CHARS = 1_000_000


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_chars: int = MAX_CHARS
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most `max_chars` characters, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(int(np.searchsorted(ends, before + max_chars, side="right")), at + 1)
            yield batch.slice(at, end - at)
            at = end
    # The worker goes on to other tasks, which should find the memory free.
    pa.default_memory_pool().release_unused()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def gather_runs(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate source[s:s+n] for every (s, n)."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)]


class RunHasher:
    """64-bit hashes of runs of characters, from running sums over all characters of a batch."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.of_char = random.integers(0, 1 << 63, 0x110000, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(random.integers(1 << 40, 1 << 60)) * 8 + 5
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def __call__(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(chars):
            self.powers, self.inverses = (self._powers(b, len(chars) + 1) for b in (self.base, pow(self.base, -1, 2**64)))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(self.of_char[chars] * self.powers[: len(chars)], out=sums[1:])
        # A run's sum carries the power of its place, which its inverse takes away.
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)


@lru_cache(1)
def run_hasher() -> RunHasher:
    """One hasher for all operators of a worker, since its tables take tens of megabytes."""
    return RunHasher()


def characters(texts: list[str]) -> np.ndarray:
    """Code points of all texts, each text followed by a blank, with A-Z in lower case."""
    chars = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return np.where((chars >= 65) & (chars <= 90), chars + 32, chars)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def text_numbers(texts: list[str], places: np.ndarray) -> np.ndarray:
    """Number of the text that each place among the `characters` is in."""
    return np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), places, side="right")
