"""Words of whole texts as numpy arrays, for work inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; other white space belongs to words.  Texts arrive in
Arrow batches and are taken in blocks of bounded size, so a task's memory
follows the block (or the longest single text), not its share of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 2 << 20
SLICE = 1 << 19


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold at most ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


@lru_cache(maxsize=4)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k: 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
    return out


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair (in order); equal runs hash alike wherever they stand."""
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        origin = start[done]
        stop = max(done + 1, int(np.searchsorted(end, origin + SLICE, "right")))
        part = values[origin:end[stop - 1]].astype(np.uint64) + np.uint64(1)
        bits = max(SLICE.bit_length(), len(part).bit_length())
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(bits, BASE)[: len(part)], out=total[1:])
        a, b = start[done:stop] - origin, end[done:stop] - origin
        out[done:stop] = mix((total[b] - total[a]) * _powers(bits, pow(BASE, -1, 1 << 64))[a])
        done = stop
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """All words of some texts: byte ranges ``start``/``end`` in ``data``; row r holds words ``first[r]:first[r+1]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        rows = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"\n".join([*rows, b""]), np.uint8)
        if lower:
            self.data = LOWER[self.data]
        edges = np.flatnonzero(np.diff(SPACE[self.data], prepend=True))
        self.start, self.end = edges[0::2], edges[1::2]
        self.offset = np.cumsum([0, *(len(r) + 1 for r in rows)])
        self.first = np.searchsorted(self.start, self.offset)

    def __len__(self) -> int:
        return len(self.start)

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return run_hashes(self.data, self.start, self.end)

    def windows(self, length: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Of every ``length`` consecutive words of one row: the index of the first word, and a hash."""
        hashes = self.hashes() if hashes is None else hashes
        at = np.arange(len(self))
        at = at[at + length <= np.repeat(self.first[1:], np.diff(self.first))]
        return at, run_hashes(hashes, at, at + length)
