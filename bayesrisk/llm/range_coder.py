"""An adaptive range coder for token ids that codes many blocks side by side.

All blocks start from one table of the ids' frequencies, their likeliest followers and
how often those come true.  Apart from it blocks are independent, and one numpy step
codes the next id of all of them.  Three predictions share the interval:

* order 2: what followed the last two ids when the block last had them, weighted by
  how often such guesses came true in the block so far;
* order 1: the last id's likeliest follower, weighted by its rate in the table;
* order 0: the frequencies of all ids, which take what is left.
"""

from __future__ import annotations

import numpy as np

#: Ids per block.
BLOCK_IDS = 2048
#: Slots in which a block remembers what followed two ids.
_SLOTS = 1024

_WORD = np.uint64(1 << 32)
_LOW = np.uint64((1 << 32) - 1)
_SHIFT = np.uint64(32)
#: The first step divides the interval into 2**16 parts, of which order 1 gets at most _MOST.
_BITS = np.uint64(16)
_PARTS = 1 << 16
_MOST = 64_000


class Table:
    """Statistics of a sequence of ids; ids are coded as their numbers in it.

    ``ids`` holds the distinct ids in ascending order, ``size`` the part of
    2**``bits`` that each gets, ``follower`` the number of its likeliest follower and
    ``rate`` how often, in 65,536ths, that one came next.
    """

    def __init__(self, ids: np.ndarray, size: np.ndarray, follower: np.ndarray, rate: np.ndarray):
        self.ids, self.size, self.follower, self.rate = ids, size, follower, rate
        self.bits = int(size.sum()).bit_length() - 1
        self.start = np.cumsum(size) - size

    @classmethod
    def of(cls, ids: np.ndarray) -> tuple[Table, np.ndarray]:
        """The table of a sequence with at least one id, and the sequence as numbers."""
        known, count = np.unique(ids, return_counts=True)
        if known[-1] >> 24:
            number = np.searchsorted(known, ids)
        else:  # the same, by look-up
            number_of = np.zeros(int(known[-1]) + 1, np.int64)
            number_of[known] = np.arange(len(known))
            number = number_of[ids]
        n = len(known)
        total = 1 << max(16, n.bit_length() + 3)
        size = 1 + count * (total - n) // len(ids)
        size[np.argmax(size)] += total - size.sum()
        pair = number[:-1] * n + number[1:]
        # 32 bits are sorted in half the time.
        pair, times = np.unique(pair.astype(np.uint32) if n <= 1 << 16 else pair, return_counts=True)
        pair = pair.astype(np.int64)
        last = pair // n
        order = np.lexsort((-times, last))
        best = order[np.flatnonzero(np.diff(last[order], prepend=-1))]
        follower, rate = np.zeros(n, np.int64), np.zeros(n, np.int64)
        follower[last[best]] = pair[best] % n
        rate[last[best]] = np.minimum(times[best] * _PARTS // count[last[best]], _MOST)
        return cls(known.astype(np.int64), size, follower, rate), number

    def to_bytes(self) -> bytes:
        return np.concatenate([self.ids, self.size, self.follower, self.rate]).astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        return cls(*np.frombuffer(data, "<u4").astype(np.int64).reshape(4, -1))


class _Model:
    """What a block's own ids say about the next one; encoder and decoder update it alike."""

    def __init__(self, table: Table, blocks: int):
        self.table, self.lane = table, np.arange(blocks)
        self.after_two = np.full(blocks * _SLOTS, -1)
        # The weight of order 2, one after a right guess and one after any other step.
        self.trust = np.full(2 * blocks, _PARTS // 4)
        self.was_right = np.zeros(blocks, bool)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids guessed by order 2 and 1, and the parts of the interval for order 2 and for both."""
        self.slot = self.lane * _SLOTS + ((self.last * 0x9E3779B1 + self.before * 0x85EBCA77 >> 12) & (_SLOTS - 1))
        two, one = self.after_two.take(self.slot), self.table.follower.take(self.last)
        self.context = self.lane + self.was_right * len(self.lane)
        for_two = self.trust.take(self.context) * (two >= 0)
        for_one = ((_PARTS - for_two) * self.table.rate.take(self.last) >> 16) * (one != two)
        return two, one, for_two, for_two + for_one

    def learn(self, number: np.ndarray, two: np.ndarray) -> None:
        right, guessed = number == two, two >= 0
        trust = self.trust.take(self.context)
        self.trust[self.context] = trust + guessed * ((right * (_PARTS - 64) - trust) >> 4) + (trust < 64)
        self.after_two[self.slot] = number
        self.was_right, self.before, self.last = right, self.last, number


class _Interval:
    """The current interval of every block; it never straddles what has been written."""

    def __init__(self, blocks: int):
        self.low, self.range = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)

    def narrow(self, unit: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Take a part of the interval; returns the blocks whose upper word is settled."""
        self.low += unit * start.astype(np.uint64)
        self.range = unit * size.astype(np.uint64)
        return np.flatnonzero(self.range < _WORD)

    def shift(self, at: np.ndarray) -> np.ndarray:
        """Give out the upper words of blocks ``at``, cutting intervals that reach past them."""
        low, size = self.low[at], self.range[at]
        past = (low ^ (low + size - np.uint64(1))) >= _WORD
        size = np.where(past, _WORD - (low & _LOW), size)
        self.low[at], self.range[at] = low << _SHIFT, size << _SHIFT
        return (low >> _SHIFT).astype(np.uint32)


def encode_blocks(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, list[bytes]]:
    """The table of the ids, and the ids coded in blocks of ``block``; the last one is filled up."""
    if len(ids) == 0:
        return b"", []
    table, number = Table.of(ids)
    blocks, block = -(-len(ids) // block), min(block, len(ids))
    numbers = np.zeros((blocks, block), np.int64)
    numbers.reshape(-1)[:len(ids)] = number
    model, interval = _Model(table, blocks), _Interval(blocks)
    out, size = np.zeros((blocks, 2 * block + 2), np.uint32), np.zeros(blocks, np.int64)
    bits, whole = np.uint64(table.bits), 1 << table.bits

    def write(at: np.ndarray) -> None:
        if len(at):
            out[at, size[at]] = interval.shift(at)
            size[at] += 1

    for row in np.ascontiguousarray(numbers.T):
        two, one, upto_two, upto_one = model.predict()
        by_two = row == two
        by_one = (row == one) & (upto_one > upto_two) & ~by_two
        rare = ~(by_two | by_one)
        start = by_one * upto_two + rare * upto_one
        write(interval.narrow(interval.range >> _BITS, start, by_two * upto_two + by_one * upto_one + rare * _PARTS - start))
        # A guessed id is settled; the others take their part of what is left.
        write(interval.narrow(interval.range >> (bits * rare), table.start.take(row) * rare, np.where(rare, table.size.take(row), 1)))
        model.learn(row, two)
    lanes = np.arange(blocks)
    out[lanes, size], out[lanes, size + 1] = (interval.low >> _SHIFT).astype(np.uint32), (interval.low & _LOW).astype(np.uint32)
    return table.to_bytes(), [out[i, :n + 2].astype("<u4").tobytes() for i, n in enumerate(size)]


def decode_blocks(table: bytes, coded: list[bytes], n_ids: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ``n_ids`` ids that :func:`encode_blocks` coded."""
    blocks, block = len(coded), min(block, n_ids)
    if not blocks:
        return np.zeros(0, np.uint32)
    known = Table.from_bytes(table)
    number_at, bits = np.repeat(np.arange(len(known.ids)), known.size), np.uint64(known.bits)
    words = np.zeros((blocks, max(map(len, coded)) // 4 + 1), np.uint64)
    for i, data in enumerate(coded):
        words[i, :len(data) // 4] = np.frombuffer(data, "<u4")
    code, position = (words[:, 0] << _SHIFT) | words[:, 1], np.full(blocks, 2)
    numbers = np.zeros((block, blocks), np.int64)
    model, interval = _Model(known, blocks), _Interval(blocks)

    def read(at: np.ndarray) -> None:
        if len(at):
            interval.shift(at)
            code[at] = (code[at] << _SHIFT) | words[at, position[at]]
            position[at] += 1

    for row in numbers:
        two, one, upto_two, upto_one = model.predict()
        unit = interval.range >> _BITS
        value = ((code - interval.low) // unit).astype(np.int64)
        by_two, rare = value < upto_two, value >= upto_one
        by_one = ~(by_two | rare)
        start = by_one * upto_two + rare * upto_one
        read(interval.narrow(unit, start, by_two * upto_two + by_one * upto_one + rare * _PARTS - start))
        unit = interval.range >> (bits * rare)
        number = number_at.take(((code - interval.low) // unit).astype(np.int64) * rare)
        read(interval.narrow(unit, known.start.take(number) * rare, np.where(rare, known.size.take(number), 1)))
        row[:] = number * rare + two * by_two + one * by_one
        model.learn(row, two)
    return known.ids[np.ascontiguousarray(numbers.T).reshape(-1)[:n_ids]].astype(np.uint32)
