"""Encodes many texts by giving every distinct word to the tokenizer once.

No tokenizer rule looks across the border between a word and the ASCII white space
behind it.  So a text's ids are those of its words one after the other: without white
space for vocabularies that drop it, else each word with the white space before it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bayesrisk.llm.text_arrays import Words
from bayesrisk.llm.token_counts import load_tokenizer

#: Words whose ids a worker remembers.
KNOWN_WORDS = 2_000_000
#: Longer words are left to the caller's ``long_word``.
LONG_WORD = 64 << 10
#: Other white space and separators, which a rule may join with ASCII white space.
OTHER_SPACE = (r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}\x{2060}\x{3000}\x{feff}]")


class WordEncoder:
    """Ids of texts, with the ids of all words seen before at hand."""

    def __init__(self, path: str, keep_space: bool, long_word=None):
        self.tokenizer, self.keep_space, self.long_word = load_tokenizer(path), keep_space, long_word
        self._forget()

    def _forget(self) -> None:
        # Fingerprints in ascending order and the number of each word; word n has ids[start[n]:start[n + 1]].
        self.prints, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded, = self.tokenizer.encode_batch([words], is_pretokenized=True, add_special_tokens=False)
        return np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)), np.array(encoded.ids, np.uint32)

    def _learn(self, prints: np.ndarray, words: list[str]) -> None:
        counts, ids, low = [np.zeros(0, np.int64)], [], 0
        while low < len(words):
            if self.long_word and len(words[low]) > LONG_WORD:
                ids.append(np.array(self.long_word(words[low]), np.uint32))
                counts.append(np.array([len(ids[-1])]))
                low += 1
                continue
            high = next((i for i in range(low, min(low + 1000, len(words))) if self.long_word and len(words[i]) > LONG_WORD), low + 1000)
            n, own = self._encode_words(words[low:high])
            counts.append(n)
            ids.append(own)
            low = high
        at = np.searchsorted(self.prints, prints)
        self.number = np.insert(self.number, at, len(self.prints) + np.arange(len(prints)))
        self.prints = np.insert(self.prints, at, prints)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text; null texts have none."""
        words = Words(texts)
        if self.keep_space:
            words.widen()
        prints, where, which = np.unique(words.fingerprints(), return_index=True, return_inverse=True)
        if len(self.prints) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.prints, prints)
        new = np.ones(len(prints), bool)
        inside = at < len(self.prints)
        new[inside] = self.prints[at[inside]] != prints[inside]
        if new.any():
            data, first = words.data.tobytes(), where[new]
            self._learn(prints[new], [data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())])
        number = self.number[np.searchsorted(self.prints, prints)][which]
        start, size = self.start[number], self.start[number + 1] - self.start[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])], np.diff(ends[words.first])


def has_other_space(texts: pa.Array) -> np.ndarray:
    """Which texts hold white space that only a look at the whole text can place."""
    return pc.fill_null(pc.match_substring_regex(texts, OTHER_SPACE), False).to_numpy(zero_copy_only=False)


@cache
def word_encoder(path: str, keep_space: bool, long_word=None) -> WordEncoder:
    """One encoder per Python worker, which keeps the words of earlier tasks."""
    return WordEncoder(path, keep_space, long_word)
