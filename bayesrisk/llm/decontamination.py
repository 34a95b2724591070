"""Finds benchmark items inside training documents.

Test items are held in an inverted index with BM25 impacts, as shares of the score
that an item reaches against its own text.  Every passage of every document is a
query.  As in block-max WAND, items are grouped into blocks whose largest impact per
word is known; a block is scored in full only where these maxima could add up to the
threshold, so all items above it are found.  A hit counts as a leak when the item's
question and its answer both recur in the document's words around the passage: as
phrases anywhere in them, or word by word in the place that the rest of the item gives.

Words are compared without case and punctuation.  Items of a few words have no parts
worth weighing and are found where all their words follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.llm.text_arrays import Phrases, Words, by_bytes, windows
from bayesrisk.sources.tables import read_table

#: Share of an item's own score from which a passage is looked at.
MIN_SCORE = 0.5
#: Share of a question's and of an answer's phrases, or of their words in place, that must recur.
MIN_OVERLAP = 0.6
#: Words of those phrases.
PHRASE_WORDS = 5
#: Words by which a question or an answer may be off its place.
MAX_SHIFT = 3
#: White space and punctuation beyond ASCII.
MARKS = r"[\x{A0}-\x{A9}\x{AB}-\x{B4}\x{B6}-\x{B9}\x{BB}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}]"
#: Shorter items must recur as a whole, as one run of words.
MIN_ITEM_WORDS = 8
#: Items per block of the index.
BLOCK_ITEMS = 4
#: Items held by one index; a larger benchmark is searched in several.
INDEX_ITEMS = 2000
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType())]))


def split_item(text: str) -> tuple[str, str]:
    """An item's question, up to the end of its first sentence or line, and the answer behind it."""
    end = re.search(r"[.?!]\s|\n", text.strip())
    return (text.strip()[:end.end()], text.strip()[end.end():]) if end else (text, "")


def bare_words(texts: pa.Array) -> Words:
    """The words of lower-cased texts, without punctuation."""
    return Words(pc.replace_substring_regex(pc.utf8_lower(texts), MARKS, " "), letters=True)


def shares_in_place(question: np.ndarray, answer: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Which shares of a question's and its answer's words stand in ``words`` where most of the item's word pairs do."""
    item = np.concatenate([question, answer])
    if min(len(item), len(words)) < 2:
        return 0.0, 0.0
    pairs = lambda w: Phrases(w).between(np.arange(len(w) - 1), np.arange(2, len(w) + 1))
    known, first = np.unique(pairs(words), return_index=True)
    wanted = pairs(item)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    starts, votes = np.unique((first[at] - np.arange(len(wanted)))[known[at] == wanted], return_counts=True)
    if not len(starts):
        return 0.0, 0.0

    def share(part: np.ndarray, start: int) -> float:
        place = start + np.arange(len(part))
        inside = (place >= 0) & (place < len(words))
        return float((inside & (words[np.clip(place, 0, len(words) - 1)] == part)).mean()) if len(part) else 1.0

    start, shifts = starts[votes.argmax()], range(-MAX_SHIFT, MAX_SHIFT + 1)
    return max(share(question, start + s) for s in shifts), max(share(answer, start + len(question) + s) for s in shifts)


class PartPhrases:
    """The distinct phrases of a question or an answer; a short one is a single phrase."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.size = min(PHRASE_WORDS, len(words))
        self.prints = self._of(words)

    def _of(self, words: np.ndarray) -> np.ndarray:
        at = windows(np.array([0, len(words)]), self.size) if self.size else np.zeros(0, np.int64)
        return np.unique(Phrases(words).between(at, at + self.size))

    def share_in(self, words: np.ndarray) -> float:
        """Which share of them recurs in ``words``; 1 for an empty part."""
        return float(np.isin(self.prints, self._of(words)).mean()) if self.size else 1.0


class ItemIndex:
    """BM25 impacts of a bounded number of items, with the maxima of each block."""

    def __init__(self, items: list[tuple[int, str]]):
        prints = lambda texts: [bare_words(pa.array([t])).fingerprints() for t in texts]
        words = prints([t for _, t in items])
        self.ids = [i for i, _ in items]
        parts = [split_item(t) for _, t in items]
        self.questions = [PartPhrases(w) for w in prints([q for q, _ in parts])]
        self.answers = [PartPhrases(w) for w in prints([a for _, a in parts])]
        self.longest = max(map(len, words))
        self.vocabulary, term = np.unique(np.concatenate(words), return_inverse=True)
        item = np.repeat(np.arange(len(items)), [len(w) for w in words])
        pair, count = np.unique(term * len(items) + item, return_counts=True)
        term, item = pair // len(items), pair % len(items)
        frequency = np.bincount(term)
        length = np.array([len(w) for w in words])
        impact = np.log(1 + (len(items) - frequency + 0.5) / (frequency + 0.5))[term] * count * (K1 + 1) / (
            count + K1 * (1 - B + B * length / length.mean())[item])
        impact = impact / np.bincount(item, impact)[item]
        self.first = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        self.item, self.impact = item, impact
        self.block_max = np.zeros((len(self.vocabulary), (len(items) - 1) // BLOCK_ITEMS + 1), np.float32)
        np.maximum.at(self.block_max, (term, item // BLOCK_ITEMS), impact.astype(np.float32))
        self.known = np.zeros(1 << 16, bool)
        self.known[self.vocabulary & np.uint64(0xFFFF)] = True

    def terms(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that any item has, and their numbers in the vocabulary."""
        at = np.flatnonzero(self.known[prints & np.uint64(0xFFFF)])
        term = np.minimum(np.searchsorted(self.vocabulary, prints[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[term] == prints[at]
        return at[same], term[same]

    def search(self, passage: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """All (passage, item, score) with a score of MIN_SCORE or more, from (passage, term) pairs."""
        if not len(passage):
            return
        pair = np.unique(passage * len(self.vocabulary) + term)
        passage, term = pair // len(self.vocabulary), pair % len(self.vocabulary)
        start = np.flatnonzero(np.diff(passage, prepend=-1))
        end = np.append(start[1:], len(passage))
        bound = np.add.reduceat(self.block_max[term], start)
        for p, block in zip(*np.nonzero(bound >= MIN_SCORE - 1e-4)):
            scores = np.zeros(BLOCK_ITEMS)
            for t in term[start[p]:end[p]][self.block_max[term[start[p]:end[p]], block] > 0]:
                items = self.item[self.first[t]:self.first[t + 1]]
                low, high = np.searchsorted(items, (block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS))
                scores[items[low:high] - block * BLOCK_ITEMS] += self.impact[self.first[t] + low:self.first[t] + high]
            for i in np.flatnonzero(scores >= MIN_SCORE):
                yield int(passage[start[p]]), int(block * BLOCK_ITEMS + i), float(scores[i])


class ShortItems:
    """Items of a few words each, by their number of words and the fingerprint of the whole."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids: dict[int, dict[int, list[int]]] = {}
        for i, words in items:
            whole = Phrases(words).between(np.array([0]), np.array([len(words)]))[0]
            self.ids.setdefault(len(words), {}).setdefault(int(whole), []).append(i)

    def leaks_in(self, words: Words, prints: np.ndarray) -> list[list[dict]]:
        """The items found in each text."""
        out: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
        phrases = Phrases(prints)
        for size, ids in self.ids.items():
            at = windows(words.first, size)
            runs = phrases.between(at, at + size)
            same = np.isin(runs, np.array(list(ids), np.uint64))
            text = np.searchsorted(words.first, at[same], "right") - 1
            for doc, run in sorted(set(zip(text.tolist(), runs[same].tolist()))):
                out[doc] += [{"item_id": i, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0} for i in ids[run]]
        return out


def leaks_in(index: ItemIndex, words: Words, prints: np.ndarray) -> list[list[dict]]:
    """The items found in each text, best passage first; a passage is twice as long as the longest item."""
    half = max(50, index.longest)
    halves = -(-words.counts() // half)
    offset = np.concatenate([[0], np.cumsum(np.maximum(halves, 1))])
    at, term = index.terms(prints)
    text = np.searchsorted(words.first, at, "right") - 1
    step = (at - words.first[text]) // half
    inner = step < np.maximum(halves[text] - 1, 1)  # the last half belongs to the passage before it only
    passage = np.concatenate([(offset[text] + step)[inner], (offset[text] + step - 1)[step > 0]])
    best: dict[tuple[int, int], dict] = {}
    for p, i, score in index.search(passage, np.concatenate([term[inner], term[step > 0]])):
        doc = int(np.searchsorted(offset, p, "right")) - 1
        begin = words.first[doc] + (p - offset[doc]) * half
        around = prints[max(words.first[doc], begin - half):min(words.first[doc + 1], begin + 3 * half)]
        question, answer = index.questions[i], index.answers[i]
        overlaps = tuple(map(max, (question.share_in(around), answer.share_in(around)), shares_in_place(question.words, answer.words, around)))
        if min(overlaps) >= MIN_OVERLAP and score > best.get((doc, i), {"score": 0})["score"]:
            best[doc, i] = {"item_id": index.ids[i], "score": score, "question_overlap": overlaps[0], "answer_overlap": overlaps[1]}
    out: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
    for (doc, _), leak in sorted(best.items(), key=lambda x: -x[1]["score"]):
        out[doc].append(leak)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", output: str = "leaks") -> DataFrame:
    """Add the benchmark items that each document contains, as an array; all rows and columns stay.

    ``benchmark`` has ``item_id`` and ``text``.  Upper and lower case are alike, and
    punctuation does not count.  Items shorter than ``MIN_ITEM_WORDS`` are found
    as a whole only, so an item of one word is in every document with that word.
    Items without any word are left out, items with equal texts are all reported,
    and null or empty documents contain none.  Indexes hold at most ``INDEX_ITEMS`` items each; a larger benchmark adds
    further passes over the rows in the same stage.
    """
    rest = docs.drop(output)
    at = rest.columns.index(text_column)
    items = benchmark.filter("text IS NOT NULL")
    parts = items.count() // INDEX_ITEMS + 1
    found = rest.withColumn(output, F.array().cast(LEAKS))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select(F.col("item_id").cast("long"), "text").collect()
        words = [bare_words(pa.array([r["text"]])).fingerprints() for r in rows]
        long = [tuple(r) for r, w in zip(rows, words) if len(w) >= MIN_ITEM_WORDS]
        short = [(r["item_id"], w) for r, w in zip(rows, words) if 0 < len(w) < MIN_ITEM_WORDS]
        searches = ([partial(leaks_in, ItemIndex(long))] if long else []) + ([ShortItems(short).leaks_in] if short else [])
        if not searches:
            continue

        def run(batches: Iterator[pa.RecordBatch], searches=searches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in by_bytes(batch, text_column):
                    words = bare_words(piece.column(at))
                    prints = words.fingerprints()
                    found = [search(words, prints) for search in searches]
                    leaks = [sum(parts, []) for parts in zip(piece.column(-1).to_pylist(), *found)]
                    yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(leaks, piece.schema.types[-1])], schema=piece.schema)

        found = found.mapInArrow(run, found.schema)
    return found


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
