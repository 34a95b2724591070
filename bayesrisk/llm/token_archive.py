"""Token-id tables for training: range-coded blocks, in ascending document order.

An archive is a folder of Parquet files that Spark commits, so it can lie in any
store and survives lost executors.  Each row is a segment of whole documents:

* ``segment``    its place among the segments
* ``doc_ids``, ``n_tokens``  its documents and their ids' number, in order
* ``ids_table``  frequencies and followers of the ids, from which every block starts
* ``blocks``     the ids of all documents, coded in independent blocks
* ``checksums``  CRC-32 of the table and of each block
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesrisk.llm.range_coder import decode_blocks, encode_blocks
from bayesrisk.llm.text_arrays import by_bytes
from bayesrisk.llm.token_counts import tokenizer_path
from bayesrisk.llm.word_encoder import word_encoder
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import new_run_dir

#: Ids of a segment; a longer document makes a longer segment.
SEGMENT_IDS = 4 << 20
#: Id behind each document.
END_ID = 2

_ARCHIVE = "segment long, doc_ids array<long>, n_tokens array<long>, ids_table binary, blocks array<binary>, checksums array<long>"


def _segments(tokenizer_file: str | None, end_id: int):
    def pack(segment: int, docs: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        table, blocks = encode_blocks(np.concatenate(ids))
        row = [segment, pa.concat_arrays(docs), np.concatenate(sizes), table, blocks, [zlib.crc32(b) for b in (table, *blocks)]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                          names=["segment", "doc_ids", "n_tokens", "ids_table", "blocks", "checksums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file or tokenizer_path("word_bpe_49k.json"), keep_space=False)
        # Tasks are numbered in the order of the documents that they get.
        segment = TaskContext.get().partitionId() << 32
        docs, sizes, ids, held = [], [], [], 0
        for batch in batches:
            for part in by_bytes(batch, "text"):
                own, size = encoder.encode(part.column("text"))
                docs.append(part.column("id"))
                ids.append(np.insert(own, np.cumsum(size), end_id).astype(np.uint32))
                sizes.append(size + 1)
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield pack(segment, docs, sizes, ids)
                    segment, docs, sizes, ids, held = segment + 1, [], [], [], 0
        if docs:
            yield pack(segment, docs, sizes, ids)

    return run


def write_archive(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID,
                  id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text to a new archive at ``path``, in ascending id order.

    ``end_id`` follows each document, so a null or empty text has one id.  Rows that
    repeat an id are stored side by side, rows without one come first; other columns
    are ignored.  An empty
    table makes an empty archive.  ``tokenizer_file`` must be a vocabulary that
    drops white space and defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _segments(tokenizer_file, end_id), _ARCHIVE).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an archive: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  Every block is held
    against its checksum, and a damaged one fails the read.
    """
    archive = spark.read.schema(_ARCHIVE).parquet(path)
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    # One small row per segment of millions of ids passes through this window.
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = archive.select("segment", total.alias("total")).select("segment", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("segment_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in ("doc_ids", "n_tokens", "ids_table", "blocks", "checksums", "segment_start")}
                if [zlib.crc32(b) for b in (row["ids_table"], *row["blocks"])] != row["checksums"]:
                    raise ValueError(f"damaged block in the segment that begins with document {row['doc_ids'][0]}")
                ends = np.cumsum([0, *row["n_tokens"]])
                ids = decode_blocks(row["ids_table"], row["blocks"], int(ends[-1])).astype("<u4")
                for low in range(0, len(row["doc_ids"]), 1000):
                    cut = slice(low, low + 1000)
                    own = [ids[a:b].tobytes() for a, b in zip(ends[:-1][cut], ends[1:][cut])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][cut], pa.int64()), pa.array(ends[:-1][cut] + row["segment_start"]), pa.array(row["n_tokens"][cut]), pa.array(own, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "token_ids"])

    return archive.join(starts, "segment").mapInArrow(
        run, "doc_id long, start long, n_tokens long, token_ids binary")


def archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to an archive and list from it where each lies, with a checksum of its ids."""
    path = new_run_dir(spark, "token-archive")
    write_archive(read_table(spark, data_dir, "documents"), path)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
