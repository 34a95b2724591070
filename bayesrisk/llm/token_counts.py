"""Token counts of whole texts.

Texts are encoded in Arrow batches and only lengths leave the Python workers.
Batches are balanced by bytes rather than rows, and a long text is encoded in
pieces cut where no tokenizer rule can look across: between a visible character
and a following blank or line feed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bayesrisk.llm.text_arrays import by_bytes
from bayesrisk.sources.tables import read_table

#: Bytes of text that are encoded in one call of the tokenizer.
BATCH_BYTES = 256 << 10
#: Characters from which a text is encoded in pieces.
PIECE_CHARS = 16 << 10

_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, without truncation or padding, one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text at safe places into pieces of at least ``size`` characters; a run without such a place stays whole."""
    out, at = [], 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        out.append(text[at:cut.start()])
        at = cut.start()
    out.append(text[at:])
    return out


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty: no bytes, no
    tokens.  Repeated rows are counted each; other columns are ignored.
    ``tokenizer_file`` may be given relative to nothing: it is opened by every
    worker, and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file or tokenizer_path("byte_bpe_50k.json"))
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0)
                cut = [pieces(t or "") for t in part.column("text").to_pylist()]
                lengths = [len(e) for e in tokenizer.encode_batch_fast([p for ps in cut for p in ps], add_special_tokens=False)]
                starts = np.cumsum([0, *map(len, cut[:-1])])
                tokens = np.add.reduceat(np.array(lengths, np.int64), starts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), sizes.cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                    names=["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_column].dataType.simpleString()
    counted = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(
        count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, to plan batches and spot texts over 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"))
