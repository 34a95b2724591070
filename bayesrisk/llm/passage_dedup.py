"""Removes passages that an earlier document already has.

A passage is any run of ``size`` consecutive words.  Comparing all of them would
move one row per word, so passages are found in three steps:

1. Each passage is named by its smallest phrase fingerprint (its anchor).  Equal
   passages have equal anchors, and neighbouring passages mostly share theirs, so
   a text becomes a few stretches per hundred words.  Stretches that are equal in
   several documents are confirmed at once.
2. Where different stretches share an anchor, the passages of one copy of each are
   compared one by one.
3. Documents are dealt into shards by id.  The passages confirmed for a shard are
   compiled into one Aho-Corasick automaton over words, and the shard's documents
   are streamed through it, which finds every occurrence.  A passage of which
   thousands of documents have a copy travels once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.llm.scratch import Scratch
from bayesrisk.llm.text_arrays import Phrases, TableWords, Words, by_bytes, windows
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import cut_lineage

#: Words of a passage.
PASSAGE_WORDS = 50
#: Words of the phrases that anchors are chosen from.
ANCHOR_WORDS = 10
#: Bytes of text in a shard, on average.
SHARD_BYTES = 2 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


class Passages:
    """All passages of a batch of texts with their anchors, grouped into stretches with one anchor."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = Words(texts)
        self.prints = self.words.fingerprints()
        self.phrases = Phrases(self.prints)
        self.at = windows(self.words.first, size)
        self.anchor = self.at.astype(np.uint64)
        if len(self.at):
            k = min(ANCHOR_WORDS, size)
            grams = np.arange(len(self.prints) - k + 1)
            self.anchor = _sliding_min(self.phrases.between(grams, grams + k), size - k + 1)[self.at]
        new = np.ones(len(self.at), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.at[1:] != self.at[:-1] + 1)
        self.begin = np.flatnonzero(new)
        self.count = np.diff(np.append(self.begin, len(self.at)))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_stretches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                p = Passages(part.column("text"), size)
                start = p.at[p.begin]
                text = np.searchsorted(p.words.first, start, "right") - 1
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays([
                    _signed(p.anchor[p.begin]), _signed(p.phrases.between(start, start + p.count + size - 1)),
                    part.column("shard").take(rows), part.column("id").take(rows), part.column("key").take(rows),
                    pa.array(start - p.words.first[text]), pa.array(p.count)],
                    names=["anchor", "content", "shard", "id", "key", "at", "n"])

    return run


class _Shard(TableWords):
    """The documents of one shard, found by their keys."""

    def __init__(self, docs: pa.Table, key_column: str, text_column: str):
        super().__init__(docs, text_column)
        keys = docs.column(key_column).to_numpy()
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def position(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where word ``at`` of the texts ``keys`` is among the shard's words."""
        return self.first[self.order[np.searchsorted(self.keys, keys)]] + at


def _compare_singly(size: int):
    """Split chosen stretches of a shard's documents into single passages."""
    names = ["anchor", "content", "shard", "id", "key", "at"]

    def run(docs: pa.Table, chosen: pa.Table) -> pa.Table:
        if not chosen.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        shard = _Shard(docs.filter(pc.is_in(docs.column("key"), chosen.column("key").combine_chunks())), "key", "text")
        c = {n: chosen.column(n).to_numpy() for n in ("anchor", "shard", "id", "key", "at", "n")}
        row = np.repeat(np.arange(len(c["n"])), c["n"])
        at = c["at"][row] + np.arange(len(row)) - np.repeat(np.cumsum(c["n"]) - c["n"], c["n"])
        start = shard.position(c["key"][row], at)
        content = Phrases(shard.prints).between(start, start + size)
        return pa.table({"anchor": c["anchor"][row], "content": _signed(content), "shard": c["shard"][row],
                         "id": c["id"][row], "key": c["key"][row], "at": at})

    return run


def _automaton(shard: _Shard, words: np.ndarray, passages: pa.Table, size: int):
    """An automaton over the shard's word numbers; each passage's value is (words, first document)."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    start = shard.position(passages.column("key").to_numpy(), passages.column("at").to_numpy())
    end = start + passages.column("n").to_numpy() + size - 1
    for a, b, first in zip(start.tolist(), end.tolist(), passages.column("first_id").to_pylist()):
        sequence = tuple(words[a:b].tolist())
        known = automaton.get(sequence, None)
        if known is None or first < known[1]:
            automaton.add_word(sequence, (b - a, first))
    automaton.make_automaton()
    return automaton


def _remove(size: int, id_column: str, text_column: str, schema: pa.Schema):
    """Stream a shard's documents through the automaton of its passages and cut what earlier documents have."""

    def run(docs: pa.Table, passages: pa.Table) -> pa.Table:
        shard = _Shard(docs, "__key", text_column)
        _, words = np.unique(shard.prints, return_inverse=True)
        automaton = _automaton(shard, words, passages, size) if passages.num_rows else None
        out, at = [], 0
        for part, own in shard.slices:
            texts, removed = part.column(text_column).to_pylist(), []
            for i, doc in enumerate(part.column(id_column).to_pylist()):
                n = int(own.first[i + 1] - own.first[i])
                gone = np.zeros(n, bool)
                if automaton is not None and doc is not None and n >= size:
                    for end, (length, first) in automaton.iter(tuple(words[at:at + n].tolist())):
                        if first < doc:
                            gone[end - length + 1:end + 1] = True
                if gone.any():
                    texts[i] = own.without(i, gone).decode()
                removed.append(int(gone.sum()))
                at += n
            columns = {n: part.column(n) for n in part.schema.names}
            columns |= {text_column: pa.array(texts, pa.string()), "n_words": pa.array(own.counts()), "n_removed": pa.array(removed, pa.int64())}
            out.append(pa.table({n: columns[n] for n in schema}))
        return pa.concat_tables(out)

    return run


def remove_repeats(docs: DataFrame, size: int = PASSAGE_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Cut every word that lies in a passage which a document with a smaller id also has.

    Passages are judged on the input, so the first document that has one keeps
    it.  All rows and columns stay; ``text_column`` holds what is left, in its own
    layout, and ``n_words`` and ``n_removed`` are added (replacing columns of
    those names).  Ids are integers.  Null and empty texts and texts shorter than a
    passage stay as they are, and so do rows without an id, which no other row is
    held against either; rows that repeat an id do not remove each other's text.  Column names that begin with two underscores are reserved.
    """
    docs = docs.drop("n_words", "n_removed")
    size_of = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    keyed = docs.withColumn("__key", F.xxhash64(id_column, text_column)).withColumn(
        "__shard", F.pmod("__key", F.lit(size_of // SHARD_BYTES + 1)))
    texts = keyed.select(F.col("__shard").alias("shard"), F.col(id_column).cast("long").alias("id"),
                         F.col("__key").alias("key"), F.col(text_column).alias("text")).filter("id IS NOT NULL")
    long = lambda names: ", ".join(f"{n} long" for n in names.split())

    with Scratch(docs.sparkSession, "passages") as scratch:
        # One row per stretch and shard, however many documents of the shard have it.
        one = F.struct("id", "key", "at", "n", "shard")
        stretches = scratch.keep(texts.mapInArrow(_find_stretches(size), long("anchor content shard id key at n")).groupBy(
            "anchor", "content", "shard").agg(F.min(one).alias("one"), F.max("id").alias("last_id")))
        contents = stretches.groupBy("anchor", "content").agg(F.min("one").alias("one"), F.max("last_id").alias("last_id"))
        anchors = contents.groupBy("anchor").agg(
            F.min("content").alias("low"), F.max("content").alias("high"),
            F.min("one.id").alias("first"), F.max("one.id").alias("latest_first"), F.max("last_id").alias("last"),
        ).filter("first < last").select("anchor", F.expr("low <> high AND first <> latest_first").alias("mixed"))
        recurring = scratch.keep(contents.join(anchors, "anchor"))
        repeated = recurring.filter(F.col("last_id") > F.col("one.id")).select("anchor", "content", F.col("one.id").alias("first_id"))
        confirmed = stretches.join(repeated, ["anchor", "content"]).filter(F.col("last_id") > F.col("first_id"))

        # Different stretches around one anchor may still share single passages.
        chosen = recurring.filter("mixed").select("anchor", "one.*")
        singles = scratch.keep(texts.groupBy("shard").cogroup(chosen.groupBy("shard")).applyInArrow(
            _compare_singly(size), long("anchor content shard id key at")))
        first = singles.groupBy("anchor", "content").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("last_id > first_id")
        confirmed_singly = singles.join(first.drop("last_id"), ["anchor", "content"]).filter(F.col("id") > F.col("first_id"))

        passages = cut_lineage(confirmed.select("shard", "one.key", "one.at", "one.n", "first_id").unionByName(
            confirmed_singly.select("shard", "key", "at", F.lit(1).cast("long").alias("n"), "first_id")))

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.groupBy("__shard").cogroup(passages.groupBy("shard")).applyInArrow(
        _remove(size, id_column, text_column, schema.names), schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those cut as repeats of earlier documents, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(rest.cast("binary"), 256).alias("kept_sha256"))
