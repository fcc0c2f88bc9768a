"""Batches of texts as UTF-8 bytes: word bounds and substring hashes in numpy.

Arrow hands a text column over as one byte buffer with offsets. The helpers
here work on that buffer directly, so a task never builds a Python object per
word. White space means the bytes 0x20 and 0x09 to 0x0D; everything else
belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, 3 modulo 8: powers stay far apart
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Chunk:
    """Some consecutive texts: ``data`` their bytes, text i at ``offsets[i]:offsets[i+1]``,
    ``first`` the row of text 0 in its batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return np.where((self.data >= 65) & (self.data <= 90), self.data | 32, self.data).astype(np.uint8)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and bounds: text i has words ``bounds[i]:bounds[i+1]``."""
        d = self.data
        inner = ~((d == 32) | ((d >= 9) & (d <= 13)))
        after = np.empty(len(d) + 1, bool)  # a word may start where the byte before is none of its text
        after[1:] = ~np.append(inner, False)[:-1]
        after[self.offsets] = True
        starts = np.flatnonzero(inner & after[:-1])
        before = np.append(~inner, True)
        before[self.offsets] = True
        ends = np.flatnonzero(inner & before[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text or binary column into chunks of about ``limit`` bytes; a longer text is a
    chunk by itself. A null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any substring."""
    up, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``starts:ends``; equal substrings have equal hashes."""
    _, down = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
