"""Byte-pair encoding and decoding of whole texts, exact for texts of any length.

Ordinary text is encoded word by word, each distinct word once.  A long run that no
rule splits (base64, a pasted key, one endless word) is encoded as a tree: leaves
of it are encoded in parallel and neighbours are joined by encoding a window
around each joint again, widened until its outer tokens are the ones that both
sides already had.  Neighbouring tokens decide a byte-pair encoding, so the
joined ids are those of the whole run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.llm.text_arrays import by_bytes
from bayesrisk.llm.token_counts import BATCH_BYTES, load_tokenizer, pieces, tokenizer_path
from bayesrisk.llm.word_encoder import has_other_space, word_encoder
from bayesrisk.sources.tables import read_table

#: Characters of an unsplit run that one leaf of the tree holds.
LEAF_CHARS = 32 << 10
#: Tokens on each side of a joint in the first window.
FIRST_WINDOW = 16
#: Threads that encode leaves; the tokenizer runs outside the interpreter lock.
LEAF_THREADS = 2


@cache
def _merges_only(path: str):
    """The vocabulary's merges without any splitting rule."""
    from tokenizers import Tokenizer

    return Tokenizer(load_tokenizer(path).model)


def join_encodings(encode, left: list[int], right: list[int], symbols) -> list[int]:
    """Ids of two neighbouring stretches of one run, from the ids of each.

    ``encode`` gives the ids of a string and ``symbols`` the string of an id.
    The window's outer half on each side must come out unchanged.
    """
    width = FIRST_WINDOW
    while True:
        a, b = left[-width:], right[:width]
        window = encode("".join(map(symbols, a + b)))
        keep = width // 2
        if (len(left) <= width or window[:keep] == a[:keep]) and (len(right) <= width or window[-keep:] == b[-keep:]):
            return left[:-width] + window + right[width:]
        width *= 2


def encode_run(path: str, run: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of one unsplit run, given in the vocabulary's own byte symbols."""
    merges = _merges_only(path)
    encode = lambda text: merges.encode(text, add_special_tokens=False).ids
    with ThreadPoolExecutor(LEAF_THREADS) as pool:
        level = list(pool.map(encode, [run[i:i + leaf] for i in range(0, len(run), leaf)]))
        while len(level) > 1:
            pairs = list(pool.map(lambda p: join_encodings(encode, *p, merges.id_to_token), zip(level[::2], level[1::2])))
            level = pairs + level[len(pairs) * 2:]
    return level[0] if level else []


def encode_unsplit(path: str, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of a text without safe places to cut, the special tokens in it included."""
    tokenizer = load_tokenizer(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    parts = re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text) if special else [text]
    ids: list[int] = []
    for part in parts:
        if part in special:
            ids.append(special[part])
        elif part:
            for run, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part):
                ids += encode_run(path, run, leaf)
    return ids


@cache
def _unsplit(path: str):
    return partial(encode_unsplit, path)


def encode_texts(path: str, texts: pa.Array) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers; empty for null."""
    ids, sizes = word_encoder(path, True, _unsplit(path)).encode(texts)
    ends = np.cumsum([0, *sizes])
    out = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]
    for i in np.flatnonzero(has_other_space(texts)).tolist():
        parts = [load_tokenizer(path).encode(p, add_special_tokens=False).ids if len(p) <= 2 * LEAF_CHARS else encode_unsplit(path, p)
                 for p in pieces(texts[i].as_py())]
        out[i] = np.concatenate([np.array(p, "<u4") for p in parts]).tobytes()
    return out


def encode(docs: DataFrame, text_column: str = "text", tokenizer_file: str | None = None,
           output: str = "token_ids") -> DataFrame:
    """Add the ids of every text as a binary column of little-endian unsigned 32-bit integers.

    All rows and columns stay, a column named like ``output`` is replaced.  Null
    and empty texts get an empty value.  ``tokenizer_file`` is a byte-level
    vocabulary and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    rest = docs.drop(output)
    at = rest.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
        for batch in batches:
            for part in by_bytes(batch, text_column):
                packed = pa.array(encode_texts(path, part.column(at)), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, packed], names=[*part.schema.names, output])

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField(output, T.BinaryType())]))


def decode(encoded: DataFrame, ids_column: str = "token_ids", tokenizer_file: str | None = None,
           output: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, special tokens written out; null ids give an empty text."""
    rest = encoded.drop(output)
    at = rest.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file or tokenizer_path("byte_bpe_50k.json"))
        for batch in batches:
            for part in by_bytes(batch, ids_column, 4 * BATCH_BYTES):
                ids = [np.frombuffer(i or b"", "<u4").tolist() for i in part.column(at).to_pylist()]
                texts = pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, output])

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField(output, T.StringType())]))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare token stores with their source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(docs).drop("text")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
