"""Finds credentials in every version of every text, scanning each content and rule once.

A text is named by its content (SHA-256), however many paths, branches or copies
hold it.  A ledger in a folder remembers which rule versions have seen which
content, and what they found.  A scan looks up what is new, reads one copy of each
new content with the missing rules alone, adds that to the ledger and joins the
findings back to all rows.  So a nightly scan costs what was added since the last
one, and a changed rule scans old contents again by itself.

Each ledger row is valid alone: after a scan that broke off, the next one finds the
rows that were written and does the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.llm.text_arrays import by_bytes
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import new_run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has ``least`` characters or more.

    Matches are taken from left to right without overlap, before their length is
    judged.  ``screen`` is a pattern that every text with a counted match has.
    """

    name: str
    pattern: str
    screen: str
    least: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Name and content of the rule; an edited rule is a new version."""
        return f"{self.name}:{sha256(repr((self.pattern, self.least, self.group)).encode()).hexdigest()[:16]}"


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"

#: Assigned credentials, access keys and long hexadecimal strings; then formats that issuers fix.
RULES = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         rf"""{_NAMES}["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{8}}""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12}", 16),
    Rule("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-[A-Za-z0-9-]{10}"),
    Rule("login_url", r"[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9]", r"://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9]"),
)

_SPAN = T.StructType([T.StructField("rule", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
#: ``blob`` is the SHA-256 of a text, ``rules`` the versions that have scanned it, ``found`` what they found.
LEDGER = T.StructType([T.StructField("blob", T.BinaryType()), T.StructField("rules", T.ArrayType(T.StringType())),
                       T.StructField("found", T.ArrayType(_SPAN))])


def _scan(rules: Sequence[Rule]):
    patterns = {r.version: re.compile(r.pattern, re.ASCII) for r in rules}

    def spans(text: str, rule: Rule) -> list[dict]:
        return [{"rule": rule.version, "start": m.start(), "end": m.end()} for m in patterns[rule.version].finditer(text)
                if m.end(rule.group) - m.start(rule.group) >= rule.least]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                texts, todo = part.column("text"), part.column("rules").to_pylist()
                found: list[list[dict]] = [[] for _ in todo]
                for rule in rules:
                    hits = np.flatnonzero(pc.match_substring_regex(texts, rule.screen).to_numpy(zero_copy_only=False))
                    for i in hits.tolist():
                        if rule.version in todo[i]:
                            found[i] += spans(texts[i].as_py(), rule)
                yield pa.RecordBatch.from_arrays(
                    [part.column("blob"), part.column("rules"), pa.array(found, pa.list_(pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})))],
                    names=["blob", "rules", "found"])

    return run


def _ledger(df: DataFrame, path: str) -> DataFrame:
    """The ledger at ``path``; empty before its first scan."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def scan_texts(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """Add ``found`` to every row: its text's spans (``rule``, ``start``, ``end``), by start and order of the rules.

    Positions count characters, ``end`` is exclusive.  ``ledger`` is a folder that
    this function creates and adds to.  All rows and columns stay; a column named
    ``found`` is replaced.  Null and empty texts have no spans, rows that repeat a
    text share its spans, and an empty table gives an empty one.  Column names that
    begin with two underscores are reserved.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.drop("found").withColumn("__blob", F.unhex(F.sha2(text.cast("binary"), 256)))
    versions = F.array(*[F.lit(r.version) for r in rules])

    seen = _ledger(docs, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    # Copies of a text are dropped before the shuffle, so thousands of them cost one row per task.
    blobs = docs.filter(F.length(text_column) > 0).select(F.col("__blob").alias("blob"), F.col(text_column).alias("text")).dropDuplicates(["blob"])
    todo = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
    todo.filter(F.size("rules") > 0).select("blob", "text", "rules").mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)

    # Two scans at once may both have seen a text, hence the distinct spans.
    names = F.create_map(*[x for r in rules for x in (F.lit(r.version), F.lit(r.name))])
    ordered = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_list("found"))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(versions, s["rule"]).alias("order"), s["end"].alias("end"), names[s["rule"]].alias("rule"))))
    found = _ledger(docs, ledger).withColumn("found", F.filter("found", lambda s: F.array_contains(versions, s["rule"]))).filter(
        F.size("found") > 0).groupBy(F.col("blob").alias("__blob")).agg(ordered.alias("found"))
    spans = F.transform(F.coalesce("found", F.array().cast(found.schema["found"].dataType)), lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.join(found, "__blob", "left").withColumn("found", spans).drop("__blob")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three basic kinds, and the places of those and of all kinds."""
    found = scan_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), new_run_dir(spark, "secret-ledger"))
    basic = [r.name for r in RULES[:3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("found", lambda s: s["rule"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, basic),
                        F.sha2(listed(F.filter("found", lambda s: s["rule"].isin(basic))).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
