"""Compact tables of word pairs and triples and their probabilities.

The first level holds the contexts, the second the words that follow each, both
in increasing order; triples have a third level below the pairs.  Such sequences take little room in Elias-Fano form: the
low bits of every number as they are, the high bits as a run of ones and zeros.
Pointers from a context to its first follower increase too.  Probabilities are
logarithms rounded to one byte.  All levels lie in one buffer and are used in
place, so a stored trie can be mapped into memory.
"""

from __future__ import annotations

import numpy as np

# Steps of log10 between two neighbouring one-byte codes.
STEP = 0.05


class Increasing:
    """Increasing numbers below 2**63 in Elias-Fano form."""

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray) -> None:
        self.size, self.width, self.low = size, np.uint64(width), low
        self.ones = np.flatnonzero(np.unpackbits(high)).astype(np.uint32)

    @staticmethod
    def pack(values: np.ndarray) -> list[np.ndarray]:
        """Header, low bits and high bits of ``values``."""
        n = len(values)
        width = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        values = values.astype(np.uint64)
        cells = np.zeros(n * width // 64 + 2, np.uint64)
        if width:
            at = np.arange(n, dtype=np.uint64) * np.uint64(width)
            cell, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            low = values & np.uint64((1 << width) - 1)
            np.bitwise_or.at(cells, cell, low << bit)
            over = bit + np.uint64(width) > np.uint64(64)
            np.bitwise_or.at(cells, cell[over] + 1, low[over] >> (np.uint64(64) - bit[over]))
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits)
        high = np.concatenate([high, np.zeros(-len(high) % 8, np.uint8)])
        return [np.array([n, width, len(cells), len(high)], np.int64), cells, high]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = (self.ones[at].astype(np.int64) - at).astype(np.uint64) << self.width
        if not self.width:
            return high
        bit = at.astype(np.uint64) * self.width
        cell, bit = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        # Shifting by 64 isn't defined, so the next cell moves in two steps.
        low = (self.low[cell] >> bit) | ((self.low[cell + 1] << (np.uint64(63) - bit)) << np.uint64(1))
        return high | (low & ((np.uint64(1) << self.width) - np.uint64(1)))

    def successor(self, wanted: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first place in ``first:end`` whose number is at least the wanted one, else ``end``."""
        if len(wanted) > self.size // 16:
            # Reading all numbers once takes less time than so many searches of their own.
            return np.clip(np.searchsorted(self[np.arange(self.size)], wanted), first, end)
        first, end = first.copy(), end.copy()
        while (open_ := np.flatnonzero(first < end)).size:
            middle = (first[open_] + end[open_]) >> 1
            below = self[middle] < wanted[open_]
            first[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
        return first


class PairTrie:
    """Finds the one-byte codes of pairs; a pair is one number with its context in the high 32 bits."""

    def __init__(self, buffer, at: int = 0) -> None:
        self.levels = []
        for _ in range(3):
            size, width, cells, high = np.frombuffer(buffer, np.int64, 4, at).tolist()
            at += 32
            self.levels.append(Increasing(size, width, np.frombuffer(buffer, np.uint64, cells, at), np.frombuffer(buffer, np.uint8, high, at + 8 * cells)))
            at += 8 * cells + high
        self.codes = np.frombuffer(buffer, np.uint8, self.levels[2].size, at)
        self.end = at + -(-len(self.codes) // 8) * 8

    @classmethod
    def open(cls, path: str) -> PairTrie:
        """A trie stored as a file, mapped into memory."""
        return cls(np.memmap(path, np.uint8, "r"))

    @staticmethod
    def pack(pairs: np.ndarray, codes: np.ndarray) -> bytes:
        """The buffer of a trie of increasing pairs."""
        contexts, first = np.unique(pairs >> np.uint64(32), return_index=True)
        # Followers stay in order over all contexts when each context starts above the last.
        rank = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(first, len(pairs))))
        followers = (rank << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF))
        parts = [x for level in (contexts, np.append(first, len(pairs)), followers) for x in Increasing.pack(level)]
        return b"".join(p.tobytes() for p in parts) + codes.astype(np.uint8).tobytes() + bytes(-len(codes) % 8)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The code of every pair, 0 where the trie doesn't have it."""
        places = self.places(pairs)
        found = np.zeros(len(pairs), np.uint8)
        found[places >= 0] = self.codes[places[places >= 0]]
        return found

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """The place of every pair among those of the trie, -1 where it doesn't have it."""
        contexts, pointers, followers = self.levels
        found = np.full(len(pairs), -1)
        if not contexts.size or not len(pairs):
            return found
        wanted, back = np.unique(pairs >> np.uint64(32), return_inverse=True)
        at = contexts.successor(wanted, np.zeros(len(wanted), np.int64), np.full(len(wanted), contexts.size))
        there = at < contexts.size
        there[there] = contexts[at[there]] == wanted[there]
        known = np.flatnonzero(there[back])
        rank = at[back[known]]
        first, end = (pointers[rank + k].astype(np.int64) for k in (0, 1))
        follower = (rank.astype(np.uint64) << np.uint64(32)) | (pairs[known] & np.uint64(0xFFFFFFFF))
        place = followers.successor(follower, first, end)
        hit = place < end
        hit[hit] = followers[place[hit]] == follower[hit]
        found[known[hit]] = place[hit]
        return found


class TripleTrie:
    """Finds the one-byte codes of triples, each given as the pair of its first two words and its last word.

    One pair trie holds the first two levels; another holds the last words
    below the places of those pairs.
    """

    def __init__(self, buffer) -> None:
        self.pairs = PairTrie(buffer)
        self.last = PairTrie(buffer, self.pairs.end)

    @staticmethod
    def pack(pairs: np.ndarray, words: np.ndarray, codes: np.ndarray) -> bytes:
        """The buffer of a trie of triples that increase by pair, then by word."""
        contexts, place = np.unique(pairs, return_inverse=True)
        # Only whole triples have codes.
        return PairTrie.pack(contexts, np.zeros(len(contexts))) + PairTrie.pack(_below(place, words), codes)

    def find(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of every triple, 0 where the trie doesn't have it."""
        places = self.pairs.places(pairs)
        known = places >= 0
        found = np.zeros(len(pairs), np.uint8)
        found[known] = self.last.find(_below(places[known], words[known]))
        return found


def _below(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (places.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)


def to_code(share: np.ndarray) -> np.ndarray:
    """The one-byte code, from 1 on, of shares in (0, 1]."""
    return np.clip(np.round(-np.log10(share) / STEP) + 1, 1, 255).astype(np.uint8)


def from_code(code: np.ndarray) -> np.ndarray:
    """The share a code stands for; 0 for code 0."""
    return np.where(code > 0, 10.0 ** (-STEP * (code.astype(np.float64) - 1)), 0.0)
