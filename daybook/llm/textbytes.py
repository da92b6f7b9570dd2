"""Texts of an Arrow batch as one byte array: word bounds and hashes of any stretch.

Runs inside Python workers. Texts are handled in groups of a few megabytes, so
memory follows the group, or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from daybook.shipping import ship_by_value

ship_by_value(__name__)

#: Bytes of text handled together.
GROUP_BYTES = 1 << 20
#: An odd number: stretches are hashed as polynomials in it, modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for bytes in the ranges (both ends included)."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to ``n`` at least; the longest made so far are kept."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = 1 << max(20, n.bit_length())
        steps = [np.full(size + 1, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
        for x in steps:
            x[0] = 1
        _POWERS[:] = [np.multiply.accumulate(x) for x in steps]
    return _POWERS


class Hashes:
    """64-bit hashes of stretches of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverse = _powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as ``first row, end row, bytes, bounds``; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that don't cross texts: starts, ends, and the first run's number for each bound."""
    opens, closes = np.zeros(len(inside) + 1, bool), np.zeros(len(inside) + 1, bool)
    opens[1:-1] = inside[1:] & ~inside[:-1]
    closes[1:-1] = ~inside[1:] & inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(inside)]
    opens[at] = inside[at]
    last = bounds[1:][bounds[1:] > 0]
    closes[last] |= inside[last - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, bounds)
