"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

All word classes used here are decided by ASCII characters, so a text can be
cut into words on its UTF-8 bytes without decoding it.  Word hashes are 64-bit
polynomial rolling hashes: the hash of any byte range is a difference of two
prefix sums, so no loop over words is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93

SPACES = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(separators: bytes) -> np.ndarray:
    """A look-up table that is 1 for bytes inside words and 0 for ``separators``."""
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    return table


def spaced_words() -> np.ndarray:
    """Words are runs of anything but blanks, tabs and line ends."""
    return byte_table(SPACES)


def plain_words() -> np.ndarray:
    """Words are runs of letters, digits and characters beyond ASCII."""
    plain = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
    return byte_table(bytes(set(range(256)) - plain))


def lower_table() -> np.ndarray:
    """Maps the bytes of A-Z to a-z and leaves all others."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(_STEP)
    x ^= x >> np.uint64(32)
    x *= np.uint64(_STEP)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``n`` words that lies within one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))[:count]
        first = np.flatnonzero(np.arange(n, count + n) <= last)
        total = self.hashes[:count].copy()
        for k in range(1, n):
            total *= np.uint64(_BASE)
            total += self.hashes[k : k + count]
        return first, mix(total[first])


class RollingHash:
    """Hashes of byte ranges, from prefix sums of weighted bytes."""

    def __init__(self) -> None:
        self.values = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)
        self.size = 0

    def _grow(self, size: int) -> None:
        if size > self.size or not self.size:
            self.size = max(size, SLICE_BYTES)
            with np.errstate(over="ignore"):
                self.powers = np.full(self.size + 1, _BASE, np.uint64)
                self.inverses = np.full(self.size + 1, _BASE_INVERSE, np.uint64)
                for table in (self.powers, self.inverses):
                    table[0] = 1
                    np.cumprod(table, out=table)

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``SLICE_BYTES``: first and last row, their bytes and text offsets.

    Null texts count as empty.
    """
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, everything[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, rolling: RollingHash) -> Words:
    """The words of the texts that lie back to back in ``data``."""
    inside = table[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = 0
    starts = np.flatnonzero(inside > before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = 0
    ends = np.flatnonzero(inside > after) + 1
    return Words(rolling.ranges(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))
