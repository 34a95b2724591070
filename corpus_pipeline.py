"""Cleans a corpus of documents for training a language model.

``run(spark, folder)`` takes the table ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) through the stages in ``STAGES``.  Every stage
gets all that the one before it kept, and its result is written as Parquet and
read again, so that a lost executor costs one stage at most.  Stages keep the
columns of ``documents``; the last one adds the token ids.

Null and empty texts leave in the first stage, empty tables pass through all
of them, and further columns of ``documents`` are carried along.  Rows without
a ``doc_id`` and different texts with the same one are documents of their own;
rows that repeat both id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.llm.bpe_codec import encode
from bayesrisk.llm.decontamination import find_leaks
from bayesrisk.llm.near_duplicates import near_duplicate_classes
from bayesrisk.llm.passage_dedup import remove_repeats
from bayesrisk.llm.quality_rules import check_documents
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import cut_lineage, new_run_dir


def add_document_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, an integer per document: its id, where that is its own.

    Documents without an id, and all but one of the texts that share an id, get
    numbers from 2**62, behind the ids, made from their id and text.
    """
    content = F.xxhash64("text")
    shared = cut_lineage(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(content).alias("_first"), F.max(content).alias("_last")).filter("_first < _last").drop("_last"))
    if shared.isEmpty():
        own, keyed = F.col("doc_id").isNotNull(), docs
    else:
        own, keyed = F.col("doc_id").isNotNull() & (content == F.coalesce("_first", content)), docs.join(shared, "doc_id", "left")
    behind = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    return keyed.withColumn("_key", F.when(own, F.col("doc_id").cast("long")).otherwise(behind)).select(*docs.columns, "_key")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source does."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text", "source"))  # rows that agree in these get the same verdict
    kept = check_documents(keyed, id_column="_key").filter("kept").select("_key")
    return keyed.join(kept, "_key", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    keyed = add_document_key(docs)
    first = near_duplicate_classes(keyed, id_column="_key").filter("kept").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; every document stays."""
    cut = remove_repeats(add_document_key(docs), id_column="_key")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).filter(F.size("leaks") == 0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``."""
    return encode(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
