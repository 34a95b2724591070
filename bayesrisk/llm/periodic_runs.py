"""Finds words that keep repeating in a cycle inside a text, and cuts the repeats.

A run is a stretch of words that equals itself moved by ``period`` words and holds at
least four periods.  A run of period q therefore has many words in common with
itself moved by q.  Periods are searched in classes (1, 2, 3-4, 5-8, ...):

1. Phrases as long as the shortest such overlap of the class are indexed.
2. Each phrase is paired with its next occurrence in the same text.  The distance,
   the lag, is the run's period: a closer occurrence would mean a shorter one.
3. A pair is extended both ways along its lag.  A table of how far each lag is
   covered skips the many further pairs of the same run.

Texts without any phrase that recurs leave after the first class, so ordinary text
is sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.llm.text_arrays import Phrases, Words, by_bytes

#: A run holds its period at least this often.
MIN_PERIODS = 4
#: Words of the shortest run.
MIN_WORDS = 6
#: Words compared in the first step of an extension; each further step doubles it.
FIRST_STEP = 64

_RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _same_from(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays are the same."""
    at, step = 0, FIRST_STEP
    while at < len(a):
        same = a[at:at + step] == b[at:at + step]
        if not same.all():
            return at + int(np.argmin(same))
        at, step = at + step, 2 * step
    return len(a)


def _next_occurrences(phrases: Phrases, at: np.ndarray, size: int, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position, next position) of equal phrases of ``size`` words that lie in one text."""
    prints = phrases.between(at, at + size)
    order = np.argsort(prints, kind="stable")
    at, prints = at[order], prints[order]
    pair = np.flatnonzero((prints[1:] == prints[:-1]) & (text[at[1:]] == text[at[:-1]]))
    return at[pair], at[pair + 1]


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts, as rows (text, start, length, period) in that order.

    ``words`` holds the fingerprints of all words, text i has those from ``first[i]``
    up to ``first[i + 1]``.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    at, phrases, found = np.arange(len(words)), Phrases(words), []
    longest, low = int(np.diff(first).max(initial=0)), 1
    while low * MIN_PERIODS <= longest:  # periods from low to high
        high = max(1, 2 * (low - 1))
        overlap = max(MIN_WORDS, MIN_PERIODS * low) - low
        at = at[at + overlap <= end[at]]
        here, there = _next_occurrences(phrases, at, overlap, text)
        at = np.union1d(here, there)
        lag = there - here
        fit = (lag >= low) & (lag <= high)
        here, lag = here[fit], lag[fit]
        order = np.lexsort((here, lag))
        here, lag = here[order], lag[order]
        fresh = np.ones(len(here), bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (here[1:] != here[:-1] + 1)
        covered: dict[int, int] = {}
        for i, q in zip(here[fresh].tolist(), lag[fresh].tolist()):
            if i < covered.get(q, 0):
                continue
            a, b = int(first[text[i]]), int(end[i])
            start = i - _same_from(words[a:i][::-1], words[a + q:i + q][::-1])
            stop = i + _same_from(words[i:b - q], words[i + q:b])
            covered[q] = stop
            length = stop - start + q
            if length >= max(MIN_WORDS, MIN_PERIODS * q):
                found.append((int(text[i]), start - a, length, q))
        low = high + 1
    return np.array(sorted(found, key=lambda r: (r[0], r[1], r[3])), np.int64).reshape(-1, 4)


def _after_first_period(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a run, behind its first period."""
    edges = np.zeros(first[-1] + 1, np.int64)
    start = first[runs[:, 0]] + runs[:, 1]
    np.add.at(edges, start + runs[:, 3], 1)
    np.add.at(edges, start + runs[:, 2], -1)
    return np.cumsum(edges[:-1]) > 0


def _find(text_column: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, text_column):
                words = Words(part.column(text_column))
                runs = runs_of(words.fingerprints(), words.first)
                gone, collapsed = _after_first_period(runs, words.first), part.column(text_column)
                if len(runs):
                    texts = collapsed.to_pylist()
                    for i in np.unique(runs[:, 0]).tolist():
                        texts[i] = words.without(i, gone[words.first[i]:words.first[i + 1]]).decode()
                    collapsed = pa.array(texts, pa.string())
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                starts = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                columns = {n: part.column(n) for n in part.schema.names}
                columns |= {"runs": pa.ListArray.from_arrays(pa.array(starts), fields), "collapsed": collapsed}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return run


def find_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists each run of four periods and six words or more with its ``start``
    (word number from 0), ``length`` (words) and smallest ``period``, by start and
    period; a run reaches as far as its period holds.  ``collapsed`` is the text
    with only the first period of each run, in its own layout.

    All rows and columns stay, repeated rows too; columns named ``runs`` or
    ``collapsed`` are replaced.  Null and empty texts have no runs and stay as they
    are; an empty table gives an empty one.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", _RUNS), T.StructField("collapsed", T.StringType())])
    return docs.mapInArrow(_find(text_column, schema.names), schema)


def run_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its runs' number and longest one, and digests of all runs and of the collapsed text.

    The longest run is the one with most words, then the earliest, then the one with
    the shortest period; without runs its columns are null.
    """
    found = find_runs(docs.select(id_column, text_column), text_column)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rest = F.trim(F.regexp_replace(F.coalesce("collapsed", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        digest(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")).alias("runs_sha256"),
        digest(rest).alias("collapsed_sha256"))
