"""Words of many texts at once: positions and 64-bit hashes as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are cut into blocks of a few megabytes, so the
arrays of one block stay small however long a batch is; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... base**(n - 1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.ones(1 << max(16, int(n).bit_length()), np.uint64)
        size, step = 1, base
        while size < len(known):
            known[size : 2 * size] = known[:size] * np.uint64(step)
            size, step = 2 * size, step * step % 2**64
        _POWERS[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _range_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal wherever the same values stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * powers(_INVERSE, len(values) + 1)[start])


@dataclass
class Words:
    """Words of one block of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self)) + size <= last)
        return at, _range_sums(self.hash, at, at + size)


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Row offset and slice of consecutive texts of about ``size`` bytes together."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, one after the other, and where each begins and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a slice that ``blocks`` gave; ``lower`` reads A-Z as a-z in the hashes."""
    data, offsets = buffers(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACES[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    edges = np.unique(offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    return Words(data, start, end, np.searchsorted(start, offsets), _range_sums(codes, start, end))
