"""Compress token ids by predicting each from the ids before it.

Every block of ids is coded by itself and carries a checksum.  While a block is
read, three memories fill up: which id last followed the two ids before (order
2), which followed the one before (order 1), and which ids occurred at all
(order 0).  An id is coded as the first memory that has it.  How likely each
memory is to be right is learned in two contexts, whose predictions are mixed
and drive a range coder.  What no prediction can shorten, the place of an id in
the order-0 memory or an id that no memory has, follows as plain bytes.

All blocks of a file advance together, one id each, so the steps are numpy
operations over blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024

_MAGIC = b"TID2"
_CELLS = 1024
_SCALE = 15
_LEAST = 64
_WORD = np.uint64(16)
_TOP = np.uint64(1 << 32)
_LOW = np.uint64((1 << 32) - 1)
_FIELD, _BORDER = np.uint64(16), np.uint64(0xFFFF)


def _packed(borders: list[int]) -> np.uint64:
    return np.uint64(sum(border << (16 * k) for k, border in enumerate(borders)))


# What a sixteenth of each border can hold.
_SIXTEENTHS = _packed([0xFFF] * 3)


def _after_two(last: np.ndarray, last_but_one: np.ndarray) -> np.ndarray:
    return ((last * 40503 + last_but_one * 30011) >> 4) % _CELLS


def _place(ids: np.ndarray) -> np.ndarray:
    return (ids * 40503 >> 8) & 255


class _Chances:
    """How likely each of the four outcomes is, for every block: two predictions, mixed.

    A prediction is three borders between the outcomes.  They lie in one number,
    ``_FIELD`` bits each, so that one operation moves all three.
    """

    def __init__(self, blocks: int) -> None:
        self.tables = [np.full(blocks * n, _packed([k << (_SCALE - 2) for k in (1, 2, 3)])) for n in (16, 8)]
        self.first = [np.arange(blocks) * n for n in (16, 8)]
        goals = [[(1 << _SCALE) - _LEAST * (4 - k) if outcome < k else _LEAST * k for k in (1, 2, 3)] for outcome in range(4)]
        self.steps = np.array([_packed([g >> 4 for g in goal]) for goal in goals])
        self.shifts = np.arange(4, dtype=np.uint64) * _FIELD

    def predict(self, outcomes: np.ndarray, agree: np.ndarray) -> None:
        """Mix the borders, given the last two outcomes and whether orders 1 and 2 expect the same id."""
        self.at = [self.first[0] + outcomes, self.first[1] + (outcomes & 3) * 2 + agree]
        self.rows = [table[at] for table, at in zip(self.tables, self.at, strict=True)]
        self.mixed = self.rows[0] + self.rows[1]

    def outcome(self, code: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The outcome whose interval holds ``code``."""
        borders = self.mixed & _BORDER, (self.mixed >> _FIELD) & _BORDER, self.mixed >> (_FIELD + _FIELD)
        return sum((code >= part * border).astype(np.int64) for border in borders)

    def interval(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First border and width of each block's outcome, out of 2**16."""
        shift = self.shifts[outcome]
        start = ((self.mixed << _FIELD) >> shift) & _BORDER
        return start, ((self.mixed >> shift) - start) & _BORDER

    def learn(self, outcome: np.ndarray) -> None:
        """Move every prediction a sixteenth of the way to the outcome."""
        step = self.steps[outcome]
        for table, at, row in zip(self.tables, self.at, self.rows, strict=True):
            table[at] = row - ((row >> np.uint64(4)) & _SIXTEENTHS) + step


def _outcomes(now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first memory that has each id, or 3, and whether orders 1 and 2 agree; one column for each block."""
    steps, count = now.shape
    before = np.concatenate([np.zeros((2, count), np.int64), now])
    base = np.arange(count) * _CELLS
    cells = [base + _place(now), base + before[1:-1] % _CELLS, base + _after_two(before[1:-1], before[:-2])]
    now = now.astype(np.uint32)
    memories = np.zeros((3, count * _CELLS), np.uint32)
    expected = np.empty((3, steps, count), np.uint32)
    for k in range(steps):
        for memory, cell, found in zip(memories, cells, expected, strict=True):
            memory.take(cell[k], out=found[k], mode="clip")
            memory[cell[k]] = now[k]
    zero, one, two = expected
    return np.where(now == two, 0, np.where(now == one, 1, np.where(now == zero, 2, 3))), two == one


def encode(ids: np.ndarray) -> bytes:
    """The ids, each below 2**32, as one file of blocks."""
    count, steps = -(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids))
    width = 4 if len(ids) and ids.max() >= 1 << 16 else 2
    table = np.zeros((count, steps), np.int64)
    table.reshape(-1)[: len(ids)] = ids
    outcomes, agree = _outcomes(np.ascontiguousarray(table.T))
    words = np.zeros((steps + 4, count), np.uint32)
    flat, end = words.reshape(-1), np.arange(count)
    low, span = np.zeros(count, np.uint64), np.full(count, 1 << 48, np.uint64)
    chances, history = _Chances(count), np.zeros(count, np.int64)
    for outcome, same in zip(outcomes, agree, strict=True):
        chances.predict(history, same)
        start, size = chances.interval(outcome)
        part = span >> _WORD
        low, span = low + part * start, part * size
        chances.learn(outcome)
        history = (history * 4 + outcome) & 15
        flat[end] = low >> np.uint64(32)
        small = span < _TOP
        low, span, end = np.where(small, (low & _LOW) << _WORD, low), np.where(small, span << _WORD, span), end + small * count
    for _ in range(3):
        flat[end] = low >> np.uint64(32)
        low, end = (low & _LOW) << _WORD, end + count
    sizes = end // max(count, 1)
    words[np.arange(len(words))[:, None] >= sizes] = 0
    for k in range(len(words) - 1, 0, -1):
        # A word above 16 bits carries into the one before it.
        words[k - 1] += words[k] >> 16
    coded = words.T[np.arange(len(words)) < sizes[:, None]].astype("<u2").tobytes()
    outcome = outcomes.T
    lengths = np.array([0, 0, 1, width])[outcome]
    value = np.where(outcome == 2, _place(table), table).astype("<u4")
    plain = value.view(np.uint8).reshape(count, steps, 4)[np.arange(4) < lengths[:, :, None]].tobytes()
    data = ids.astype("<u4")
    sums = [zlib.crc32(data[k * BLOCK_IDS : (k + 1) * BLOCK_IDS]) for k in range(count)]
    index = np.array([sizes, lengths.sum(1), sums], "<u4").T
    return _MAGIC + struct.pack("<QI", len(ids), width) + index.tobytes() + coded + plain


def decode(file: bytes) -> np.ndarray:
    """The ids of a file; a damaged block raises ``ValueError``."""
    if file[:4] != _MAGIC:
        raise ValueError("not a file of token ids")
    total, width = struct.unpack_from("<QI", file, 4)
    count, steps = -(-total // BLOCK_IDS), min(BLOCK_IDS, total)
    index = np.frombuffer(file, "<u4", 3 * count, 16).reshape(-1, 3).astype(np.int64)
    ends = np.cumsum(index[:, :2], axis=0)
    begin = 16 + 12 * count
    middle = begin + 2 * int(index[:, 0].sum())
    # A damaged block may read beyond its end, but not beyond these.
    words = np.append(np.frombuffer(file, "<u2", (middle - begin) // 2, begin).astype(np.uint64), np.zeros(4, np.uint64))
    plain = np.append(np.frombuffer(file, np.uint8, offset=middle), np.zeros(4, np.uint8)).astype(np.int64)
    at, spot = (ends - index[:, :2]).T
    code = (words[at] << np.uint64(32)) + (words[at + 1] << _WORD) + words[at + 2]
    at, span = at + 3, np.full(count, 1 << 48, np.uint64)
    lengths = np.array([0, 0, 1, width])
    base, memories = np.arange(count) * _CELLS, np.zeros((3, count * _CELLS), np.uint32)
    last = last_but_one = history = np.zeros(count, np.int64)
    chances, table = _Chances(count), np.zeros((steps, count), np.int64)
    for k in range(steps):
        after_one, after_two = base + last % _CELLS, base + _after_two(last, last_but_one)
        one, two = memories[1][after_one], memories[2][after_two]
        chances.predict(history, two == one)
        part = span >> _WORD
        outcome = chances.outcome(code, part)
        start, size = chances.interval(outcome)
        code, span = code - part * start, part * size
        chances.learn(outcome)
        history = (history * 4 + outcome) & 15
        small = span < _TOP
        code = np.where(small, (code << _WORD) | words.take(at, mode="clip"), code)
        span, at = np.where(small, span << _WORD, span), at + small
        first = plain.take(spot, mode="clip")
        literal = first + sum(plain.take(spot + n, mode="clip") << (8 * n) for n in range(1, width))
        now = np.where(outcome == 0, two, np.where(outcome == 1, one, np.where(outcome == 2, memories[0][base + first], literal)))
        spot = spot + lengths[outcome]
        memories[0][base + _place(now)] = memories[1][after_one] = memories[2][after_two] = now
        last_but_one, last = last, now
        table[k] = now
    ids = table.T.reshape(-1)[:total].astype("<u4")
    for k in range(count):
        if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS]) != index[k, 2]:
            raise ValueError(f"block {k} is damaged")
    return ids
