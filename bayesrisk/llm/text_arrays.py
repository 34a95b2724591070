"""Words and word fingerprints of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
A word's fingerprint mixes its bytes eight at a time.  Phrases have a polynomial
over their words' fingerprints modulo the prime 2**61 - 1, so that any phrase of
any length costs two look-ups in a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one array operation works on; bounds a task's memory.
SLICE_BYTES = 1 << 20

#: Words of more bytes are hashed one by one.
_LONG_WORD = 64

_PRIME = np.uint64((1 << 61) - 1)
_PHRASE_STEP = 0x16E8FEB86659FD93
_SIZE_STEP = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_BYTES = np.arange(256)
_VISIBLE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
_LETTERS = np.array([b > 127 or chr(b).isalnum() for b in _BYTES])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def _fold(x: np.ndarray) -> np.ndarray:
    """Values below 2**64 modulo the prime."""
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime, from halves whose products fit 64 bits."""
    half, low = np.uint64(31), np.uint64((1 << 31) - 1)
    a_high, a_low, b_high, b_low = a >> half, a & low, b >> half, b & low
    middle = a_low * b_high + a_high * b_low
    return _fold((a_high * b_high << np.uint64(1)) + (middle >> np.uint64(30))
                 + ((middle & np.uint64((1 << 30) - 1)) << half) + a_low * b_low)


class _Powers:
    """Powers of a step modulo the prime, grown on demand."""

    def __init__(self, step: int):
        self.step = step
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            up = np.uint64(pow(self.step, len(self.values), int(_PRIME)))
            self.values = np.concatenate([self.values, _times(self.values, up)])
        return self.values[:n]


_PHRASE = _Powers(_PHRASE_STEP)
_PHRASE_BACK = _Powers(pow(_PHRASE_STEP, -1, int(_PRIME)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is usable as a hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def by_bytes(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


class Words:
    """The words of an Arrow string column, in order.

    ``start`` and ``end`` are byte positions in ``data``; ``first[i]`` is the
    index of text i's first word and ``first[-1]`` the number of words.  Null
    and empty texts have no words.  ``lower`` makes fingerprints treat A-Z as a-z,
    ``letters`` ends words at ASCII punctuation too.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, letters: bool = False):
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        texts = texts.fill_null("") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[at[0]:at[-1]]
        self.text_start = at - at[0]
        inside = (_LETTERS if letters else _VISIBLE)[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = self.text_start[(self.text_start > 0) & (self.text_start < len(self.data))]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, self.text_start)
        self.lower = lower

    def widen(self) -> None:
        """Let each word begin where the one before ends; white space at a text's end becomes a word."""
        self.end = np.union1d(self.end, self.text_start[1:])
        self.end = self.end[self.end > 0]
        self.start = np.concatenate([[0], self.end[:-1]]) if len(self.end) else self.end
        self.first = np.searchsorted(self.end, self.text_start, "right")

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def without(self, i: int, gone: np.ndarray) -> bytes:
        """Text i without the words that ``gone`` marks, each with the white space behind it."""
        a, b = self.first[i], self.first[i + 1]
        low, high = self.text_start[i], self.text_start[i + 1]
        edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        starts = np.append(self.start[a:b], high)
        out, at = [], low
        for begin, end in zip(edge[::2], edge[1::2]):
            out.append(self.data[at:starts[begin]].tobytes())
            at = starts[end]
        out.append(self.data[at:high].tobytes())
        return b"".join(out)

    def fingerprints(self) -> np.ndarray:
        """One 64-bit fingerprint per word."""
        out, at = np.empty(len(self), np.uint64), 0
        while at < len(self):
            base = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, base + SLICE_BYTES, "right")))
            part = self.data[base:self.end[to - 1]]
            data = np.concatenate([_LOWER[part] if self.lower else part, np.zeros(8, np.uint8)])
            out[at:to] = _word_prints(data, self.start[at:to] - base, self.end[at:to] - self.start[at:to])
            at = to
        return out


def _word_prints(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Fingerprints of the words at ``start``; eight more bytes must follow the last one."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = size.astype(np.uint64) * _SIZE_STEP
    out = mix(out ^ (eights[start] & _MASKS[np.minimum(size, 8)]))
    more = np.flatnonzero((size > 8) & (size <= _LONG_WORD))
    for done in range(8, _LONG_WORD, 8):
        more = more[size[more] > done]
        out[more] = mix(out[more] ^ (eights[start[more] + done] & _MASKS[np.minimum(size[more] - done, 8)]))
    for i in np.flatnonzero(size > _LONG_WORD).tolist():
        out[i] = int.from_bytes(blake2b(data[start[i]:start[i] + size[i]], digest_size=8).digest())
    return out


class Phrases:
    """Fingerprints of any phrases over a sequence of word fingerprints."""

    #: Phrases worked out at once, so that the steps in between stay in the processor's cache.
    BLOCK = 1 << 15

    def __init__(self, words: np.ndarray):
        self.sums, self.back = np.zeros(len(words) + 1, np.uint64), _PHRASE_BACK.upto(len(words) + 1)
        powers, total = _PHRASE.upto(len(words)), np.uint64(0)
        for at in range(0, len(words), self.BLOCK):
            terms = _times(_fold(words[at:at + self.BLOCK]), powers[at:at + self.BLOCK])
            high = np.cumsum(terms >> np.uint64(32))
            low = np.cumsum(terms & np.uint64((1 << 32) - 1))
            sums = _fold(_times(high, np.uint64(1 << 32)) + low + total)
            self.sums[at + 1:at + 1 + len(terms)] = sums
            total = sums[-1]

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the words from ``start`` up to, not including, ``end``."""
        out = np.empty(len(start), np.uint64)
        for at in range(0, len(start), self.BLOCK):
            a, b = start[at:at + self.BLOCK], end[at:at + self.BLOCK]
            own = _times(_fold(self.sums[b] + _PRIME - self.sums[a]), self.back[a])
            out[at:at + self.BLOCK] = mix(own ^ (b - a).astype(np.uint64) * _SIZE_STEP)
        return out


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """Start indexes of all runs of ``size`` words that lie within one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


class TableWords:
    """Word fingerprints of all texts of an Arrow table, worked out slice by slice.

    ``slices`` holds the rows with their :class:`Words`; text i has the words from
    ``first[i]`` up to ``first[i + 1]`` in ``prints``.
    """

    def __init__(self, table: pa.Table, text_column: str):
        self.slices = [(part, Words(part.column(text_column)))
                       for batch in table.combine_chunks().to_batches() for part in by_bytes(batch, text_column)]
        self.prints = np.concatenate([np.zeros(0, np.uint64), *[words.fingerprints() for _, words in self.slices]])
        self.first = np.cumsum(np.concatenate([[0], *[words.counts() for _, words in self.slices]]).astype(np.int64))
