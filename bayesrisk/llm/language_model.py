"""Stupid-backoff language-model scores of documents under a model of their own corpus.

The corpus is counted as words and word pairs.  Count tables are partitioned by the
n-grams' hash; documents are dealt into shards, and a shard asks each partition once
for every n-gram that its documents have, however often, so a frequent n-gram costs one
entry per shard.  Scores are summed per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.llm.text_arrays import Phrases, TableWords, windows
from bayesrisk.sources.tables import read_table

#: What backing off from a word pair to its last word costs.
BACKOFF = 0.4
#: Bytes of text in a shard of documents, on average.
SHARD_BYTES = 8 << 20
#: N-grams in a partition of the count tables, on average and at most.
PARTITION_NGRAMS = 2 << 20

#: An entry behind all others that counts the corpus's words.
_ALL_WORDS = np.uint64(2**64 - 1)


class _Ngrams:
    """Words and word pairs of a shard and, sorted, the distinct ones among them."""

    def __init__(self, docs: pa.Table):
        self.words = TableWords(docs, "text")
        self.pair_at = windows(self.words.first, 2)
        pairs = Phrases(self.words.prints).between(self.pair_at, self.pair_at + 2)
        self.all = np.concatenate([self.words.prints, pairs])
        self.distinct, self.which, self.counts = np.unique(self.all, return_inverse=True, return_counts=True)


def _ask(bits: int):
    """Rows (partition, shard, ngrams, counts) of a shard; partitions are ranges of the hash."""

    def run(docs: pa.Table) -> pa.Table:
        own = _Ngrams(docs)
        ngrams = np.append(own.distinct, _ALL_WORDS)
        counts = np.append(own.counts, len(own.words.prints)).astype(np.int64)
        partition = (ngrams >> np.uint64(64 - bits)).astype(np.int64)
        start = np.flatnonzero(np.diff(partition, prepend=-1))
        end = np.append(start[1:], len(ngrams))
        return pa.table({
            "partition": partition[start], "shard": np.full(len(start), docs.column("shard")[0].as_py()),
            "ngrams": pa.array([ngrams[a:b].tobytes() for a, b in zip(start, end)], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(start, end)], pa.binary())})

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """The corpus counts of the n-grams that each shard asked one partition for, in the same order."""
    ngrams = [np.frombuffer(n, np.uint64) for n in asked.column("ngrams").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in asked.column("counts").to_pylist()])
    _, which = np.unique(np.concatenate(ngrams), return_inverse=True)
    totals = np.bincount(which, counts)[which].astype(np.uint64)
    ends = np.cumsum([0, *map(len, ngrams)])
    return pa.table({"partition": asked.column("partition"), "shard": asked.column("shard"),
                     "totals": pa.array([totals[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    own = _Ngrams(docs)
    totals = np.frombuffer(b"".join(answers.sort_by("partition").column("totals").to_pylist()), np.uint64).astype(np.float64)
    words, first = len(own.words.prints), own.words.first
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    # What other documents say: corpus counts without the document's own occurrences.
    owner = np.concatenate([text, text[own.pair_at]])
    _, same, mine = np.unique(own.which + owner * len(own.distinct), return_inverse=True, return_counts=True)
    seen = totals[own.which] - mine[same]
    alone, pairs = seen[:words], seen[words:]
    rest = np.maximum(totals[-1] - sizes[text], 1.0)
    score = np.log10(BACKOFF * np.maximum(alone, 0.5) / rest)
    score[first[:-1][sizes > 0]] -= np.log10(BACKOFF)  # a text's first word has nothing to back off from
    hit = pairs > 0
    score[own.pair_at[hit] + 1] = np.log10(pairs[hit] / alone[own.pair_at[hit]])
    return pa.table({"id": docs.column("id"), "n_words": sizes, "log_score": np.bincount(text, score, len(sizes)),
                     "n_backed_off": sizes - np.bincount(text[own.pair_at[hit]], minlength=len(sizes))})


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stupid-backoff score of every text under the word pairs of all other texts.

    A word scores the share of its predecessor's occurrences that it follows; an
    unseen pair scores ``BACKOFF`` times the word's share of all words, an unseen word
    half an occurrence.  Returns the id, ``n_words``, ``log_score`` (sum of log10),
    ``n_backed_off`` and ``mean_log_score`` (null without words).  Null and empty texts
    have no words; copies of a text vouch for each other.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bits = max(1, int(size // 3 // PARTITION_NGRAMS).bit_length())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "shard", F.pmod(F.xxhash64("id", "text"), F.lit(size // SHARD_BYTES + 1)))
    asked = texts.groupBy("shard").applyInArrow(_ask(bits), "partition long, shard long, ngrams binary, counts binary")
    answers = asked.groupBy("partition").applyInArrow(_answer, "partition long, shard long, totals binary")
    kind = docs.schema[id_column].dataType.simpleString()
    scored = texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        _score, f"id {kind}, n_words long, log_score double, n_backed_off long")
    return scored.withColumnRenamed("id", id_column).withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document; very low scores hint at noise, very high ones at boilerplate."""
    return score_texts(read_table(spark, data_dir, "documents"))
