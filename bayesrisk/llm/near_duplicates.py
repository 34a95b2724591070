"""Classes of near-duplicate documents by MinHash.

Texts are compared as sets of word shingles.  Equal sets are folded into one first,
so that thousands of copies cost as much as one.  Minima of many universal hash
functions, grouped into bands, put similar sets into common buckets; candidates are
checked on their full sets, and links are followed by connected components.  The number
of bands follows from the threshold, so that a link without a common bucket is as
unlikely at 50 % as at 80 %.

A bucket never emits all its pairs.  Each document is first compared with the
smallest one it shares a bucket with, then with one arbitrary member of each of its
buckets, and components are merged after each step.  Documents that still share a bucket
with other components are then compared with all members of the bucket's largest component
and with each other, in blocks of one matrix product each.  So no link that the buckets show
is lost, and a large class never turns into rows of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.llm.connected import components
from bayesrisk.llm.scratch import Scratch
from bayesrisk.llm.text_arrays import Phrases, Words, by_bytes, mix, windows
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import cut_lineage

SHINGLE_WORDS = 5
#: Percentage of shared shingles from which two documents are linked.
MIN_PERCENT = 80
#: Greatest chance that two sets which are just similar enough share no bucket.
MISSED = 1e-12
#: Minima in a band at most, and bands from which fewer minima are taken.  More minima keep unlike sets apart.
ROWS, MANY_BANDS = 5, 100

#: Documents on either side of a block, on average, and shingles in one matrix product.
BLOCK_DOCS, PRODUCT_SHINGLES = 1000, 16_000


def band_shape(min_percent: int) -> tuple[int, int]:
    """Bands, and minima in each, that find every pair of this similarity but for a share of ``MISSED``."""
    for rows in range(ROWS, 0, -1):
        equal = min(min_percent / 100, 1 - 1e-9) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-equal))
        if bands <= MANY_BANDS:
            break
    return bands, rows


class ShingleSets:
    """Sorted distinct shingle fingerprints of each text of a batch, A-Z taken as a-z."""

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, lower=True)
        at = windows(words.first, size)
        end = at + size
        counts = words.counts()
        short = (counts > 0) & (counts < size)  # the whole text is the only shingle
        text = np.concatenate([np.searchsorted(words.first, at, "right") - 1, np.flatnonzero(short)])
        at, end = np.concatenate([at, words.first[:-1][short]]), np.concatenate([end, words.first[1:][short]])
        prints = Phrases(words.fingerprints()).between(at, end)
        order = np.lexsort((prints, text))
        text, prints = text[order], prints[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])
        self.prints = prints[new]
        self.first = np.searchsorted(text[new], np.arange(len(counts) + 1))
        self.sizes = np.diff(self.first)
        self.filled = np.flatnonzero(self.sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.sizes), np.uint64)
        if len(self.filled):
            out[self.filled] = np.add.reduceat(values, self.first[self.filled])
        return out

    def minima(self, count: int) -> np.ndarray:
        """One row per hash function, one column per text that has shingles."""
        out = np.empty((count, len(self.filled)), np.uint64)
        if len(self.filled):
            factors = np.random.default_rng(7).integers(0, 1 << 63, (count, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            for i, (a, b) in enumerate(factors):
                out[i] = np.minimum.reduceat((self.prints * a + b) >> np.uint64(20), self.first[self.filled])
        return out


def _sketch(size: int, min_percent: int):
    n_bands, rows = band_shape(min_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = ShingleSets(part.column("text"), size)
                bands = np.zeros((len(sets.filled), n_bands), np.uint64)
                for row in sets.minima(n_bands * rows).reshape(n_bands, rows, -1).transpose(1, 2, 0):
                    bands = mix(bands + row + np.arange(1, n_bands + 1, dtype=np.uint64))
                offsets = np.concatenate([[0], np.cumsum(sets.sizes > 0)]) * n_bands
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(sets.sizes),
                    pa.array(sets.sums(mix(sets.prints)).view(np.int64)), pa.array(sets.sums(mix(~sets.prints)).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))],
                    names=["id", "n", "sum_a", "sum_b", "bands"])

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = ShingleSets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([sets.prints[a:b].tobytes() for a, b in zip(sets.first, sets.first[1:])], pa.binary())],
                    names=["id", "shingles"])

    return run


def _confirm(min_percent: int):
    """Pairs that are similar enough by their full sets."""

    def similar(u: bytes, v: bytes) -> bool:
        if 100 * min(len(u), len(v)) < min_percent * max(len(u), len(v)):
            return False
        both = np.concatenate([np.frombuffer(u, np.uint64), np.frombuffer(v, np.uint64)])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= min_percent * (len(both) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(n).to_pylist() for n in ("shingles_u", "shingles_v")])
            yield batch.select(["u", "v"]).filter(pa.array([similar(*r) for r in rows], pa.bool_()))

    return run


def _touching(min_percent: int):
    """Links between the components of two blocks of documents."""

    def rows(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]

    def presence(sets: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
        """A row per set with 1 for each shingle of the vocabulary it has."""
        row, shingles = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.minimum(np.searchsorted(vocabulary, shingles), len(vocabulary) - 1)
        known = vocabulary[at] == shingles
        out = np.zeros((len(sets), len(vocabulary)), np.float32)
        out[row[known], at[known]] = 1
        return out

    def run(outside: pa.Table, members: pa.Table) -> pa.Table:
        found: set[tuple[int, int]] = set()
        if outside.num_rows and members.num_rows:
            inner, outer = rows(members), rows(outside)
            inner_root, outer_root = members.column("root").to_numpy(), outside.column("root").to_numpy()
            low = 0
            while low < len(outer):
                ends = np.cumsum([len(s) for s in outer[low:low + 64]])
                high = low + max(1, int(np.searchsorted(ends, PRODUCT_SHINGLES, "right")))
                own = outer[low:high]
                vocabulary = np.unique(np.concatenate(own))
                left, size = presence(own, vocabulary), np.array([len(s) for s in own])[:, None]
                for at in range(0, len(inner), 128):
                    part = inner[at:at + 128]
                    shared = left @ presence(part, vocabulary).T
                    u, v = np.nonzero(100 * shared >= min_percent * (size + np.array([len(s) for s in part]) - shared))
                    found.update(zip(outer_root[low + u].tolist(), inner_root[at + v].tolist()))
                low = high
        links = [link for link in found if link[0] != link[1]]
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})

    return run


class _Linker:
    """Compares documents and keeps the component of every candidate."""

    def __init__(self, sets: DataFrame, min_percent: int):
        self.sets, self.min_percent = sets, min_percent
        self.roots: DataFrame | None = None

    def placed(self, docs: DataFrame) -> DataFrame:
        """Add the ``root`` of each document's component."""
        if self.roots is None:
            return docs.withColumn("root", F.col("id"))
        return docs.join(self.roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Links (u, v) between the components ``root_u`` and ``root_v`` of those pairs (u, v) that are similar."""
        side = lambda x: self.sets.select(F.col("id").alias(x), F.col("shingles").alias(f"shingles_{x}"))
        pairs = cut_lineage(pairs)
        linked = pairs.select("u", "v").join(side("u"), "u").join(side("v"), "v").mapInArrow(_confirm(self.min_percent), "u long, v long")
        return linked.join(pairs, ["u", "v"]).select(F.col("root_u").alias("u"), F.col("root_v").alias("v"))

    def compare_blocks(self, outside: DataFrame) -> DataFrame:
        """Links of documents (id, root) with members of the component ``target`` and with others that have this target."""
        outside = cut_lineage(outside)
        inside = self.placed(self.sets.select("id")).withColumn("target", F.col("root")).unionByName(outside)
        blocks = lambda df, name: df.groupBy("target").agg((F.count("*") / BLOCK_DOCS + 1).cast("long").alias(name))
        plan = cut_lineage(blocks(outside, "n_out").join(blocks(inside, "n_in"), "target"))
        dealt = lambda df, own, other, n_own, n_other: df.join(plan, "target").withColumn(
            own, F.pmod(F.xxhash64("id"), n_own)).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).join(
            self.sets.select("id", "shingles"), "id")
        left = dealt(outside, "a", "b", "n_out", "n_in").select("target", "a", "b", "root", "shingles")
        right = dealt(inside, "b", "a", "n_in", "n_out").select("target", "a", "b", "root", "shingles")
        return left.groupBy("target", "a", "b").cogroup(right.groupBy("target", "a", "b")).applyInArrow(_touching(self.min_percent), "u long, v long")

    def merge(self, links: DataFrame) -> None:
        """Join the linked components."""
        merged = components(links)
        if self.roots is not None:
            moved = merged.select(F.col("node").alias("root"), F.col("root").alias("new"))
            merged = merged.unionByName(self.roots.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root")))
        self.roots = cut_lineage(merged)


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of every document: documents joined by chains of links.

    Two documents are linked when they share at least ``min_percent`` percent of
    their distinct shingles (intersection over union), upper and lower case A-Z
    alike.  A text with fewer words than a shingle is one shingle; null texts and
    texts without words have none and stay alone.  Returns the id (an integer),
    ``n_shingles``, ``component_id`` (the class's smallest id) and ``kept`` (true for
    that document).  Rows that repeat an id are one document; rows without an id stay
    alone, kept and without a class.
    """
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        sketches = scratch.keep(texts.mapInArrow(_sketch(shingle_words, min_percent), "id long, n long, sum_a long, sum_b long, bands array<long>"))

        content = ["n", "sum_a", "sum_b"]
        distinct = sketches.filter("n > 0 AND id IS NOT NULL").groupBy(*content).agg(F.min(F.struct("id", "bands")).alias("one"))
        bucketed = distinct.select("one.id", F.explode("one.bands").alias("bucket"))
        shared = bucketed.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                                F.min_by("id", F.xxhash64("id", "bucket")).alias("any")).filter("low < high")
        members = scratch.keep(bucketed.join(shared, "bucket").select("bucket", "id", "low", "any"))
        sets = scratch.keep(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(
            _full_sets(shingle_words), "id long, shingles binary"))

        linker = _Linker(sets, min_percent)
        linker.merge(linker.compare(members.filter("low < id").groupBy("id").agg(F.min("low").alias("v")).select(
            F.col("id").alias("u"), "v", F.col("id").alias("root_u"), F.col("v").alias("root_v"))))

        placed = linker.placed(members)
        hubs = placed.filter("id = any").select("bucket", F.col("id").alias("v"), F.col("root").alias("root_v"))
        linker.merge(linker.compare(placed.join(hubs, "bucket").filter("root <> root_v").select(
            F.col("id").alias("u"), "v", F.col("root").alias("root_u"), "root_v").distinct()))

        placed = linker.placed(members)
        largest = placed.groupBy("bucket", "root").agg(F.count("*").alias("size")).groupBy("bucket").agg(
            F.max_by("root", F.struct("size", "root")).alias("target"), F.count("*").alias("parts")).filter("parts > 1")
        linker.merge(linker.compare_blocks(placed.join(largest, "bucket").filter("root <> target").select("id", "root", "target").distinct()))

        roots = linker.roots.withColumnRenamed("node", "copy_of")
        classes = distinct.select(*content, F.col("one.id").alias("copy_of")).join(roots, "copy_of", "left").select(
            *content, F.coalesce("root", "copy_of").alias("root"))
        component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
        return cut_lineage(sketches.select("id", *content).join(classes, content, "left").select(
            F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document on two-word shingles, the finest comparison that still ignores layout."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), shingle_words=2)
