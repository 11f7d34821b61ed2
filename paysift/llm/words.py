"""Words of many texts at once, as numbers, for use inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  It is represented by a 64-bit
hash, so counting, joining and looking words up needs no string objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _table(name: str, base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept and extended between calls."""
    if len(_powers[name]) < size:
        steps = np.full(max(size, 1 << 21), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    texts = texts.fill_null(b"") if texts.null_count else texts
    wide = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    cuts = np.frombuffer(texts.buffers()[1], wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if cuts[-1] == cuts[0]:
        return np.zeros(0, np.uint8), cuts - cuts[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[cuts[0]:cuts[-1]], cuts - cuts[0]


def slices(texts: pa.Array, most: int = 1 << 21) -> Iterator[pa.Array]:
    """Runs of whole texts with about ``most`` bytes each, so that the arrays
    made from one run stay small; a longer text is a run of its own."""
    _, cuts = raw(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(cuts, cuts[at] + most, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end


class Words:
    """``hashes``: all words of the texts in order; ``cuts``: text i has words
    cuts[i] to cuts[i+1]; ``starts`` and ``ends``: their places in ``data``."""

    def __init__(self, texts: pa.Array):
        self.data, bounds = raw(texts)
        inside = ~SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins = bounds[:-1][bounds[:-1] < len(self.data)]
        first[begins] = inside[begins]
        finals = bounds[1:][bounds[1:] > 0] - 1
        last[finals] = inside[finals]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.cuts = np.searchsorted(self.starts, bounds)
        if not len(self.starts):
            self.hashes = np.zeros(0, np.uint64)
            return
        values = (LOWER[self.data].astype(np.uint64) + np.uint64(1)) * inside
        sums = np.add.reduceat(values * _table("up", _BASE, len(values)), self.starts)
        self.hashes = mixed(sums * _table("down", pow(_BASE, -1, 1 << 64), len(values))[self.starts])

    def __len__(self) -> int:
        return len(self.hashes)

    def tails(self) -> np.ndarray:
        """The last two bytes of each word (one byte if it has no more)."""
        low = LOWER[self.data].astype(np.int64)
        before = np.where(self.ends - self.starts > 1, low[np.maximum(self.ends - 2, 0)], 0)
        return before * 256 + low[self.ends - 1] if len(self) else np.zeros(0, np.int64)

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def lists(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    """An Arrow list per text from flat values."""
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))
