"""Seeded sampling, balancing, splitting and shuffling with exact sizes.

Every row gets a uniform 52-bit hash key from the seed, a salt naming the
purpose, and the row's identity: a unique id column or, when the table has none
(e.g. for re-delivered copies), its content and a number that tells copies apart.  A set
of exactly ``m`` rows is then "the ``m`` smallest keys", found with the exact
order statistics of :mod:`bayesrisk.operators.selection` instead of
``orderBy().limit()``, so no task ever ranks the whole table.  A second,
independent key breaks the (astronomically rare) ties at the cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesrisk.functions import uniform_key
from bayesrisk.operators.network import BROADCAST_ROWS
from bayesrisk.operators.ordering import running_sums
from bayesrisk.operators.selection import order_statistics_detail, smallest_cut_offs, value_stats
from bayesrisk.workspace import cut_lineage

KEY = "_key"
TIE = "_tie"
#: Fingerprints of rows with copies that are sent to every executor at most; with more, all rows are grouped.
BROADCAST_FINGERPRINTS = 2_000_000


def with_keys(df: DataFrame, seed: int, salt: str, id_cols: list[str] | None = None) -> DataFrame:
    """Add the sampling key and its tie-breaker.

    Without ``id_cols`` equal rows are counted and numbered, and content and
    number are the identity, so a draw does not depend on how the table is
    split into files or partitions.  Only fingerprints are shuffled to find rows
    with copies, then just these rows to number them, unless too many have some.
    The numbered rows are kept in the shared checkpoint folder, as several passes
    over them follow.
    """
    ident = [F.col(c) for c in id_cols or []]
    if not id_cols:
        columns = df.columns
        marked = df.withColumn("_content", F.xxhash64(*columns))
        repeated = cut_lineage(marked.groupBy("_content").count().filter("count > 1").select(F.col("_content").alias("_repeated")))
        single, several = None, marked
        if repeated.count() <= BROADCAST_FINGERPRINTS:
            found = marked.join(F.broadcast(repeated), F.col("_content") == F.col("_repeated"), "left")
            single, several = found.filter("_repeated IS NULL").drop("_repeated"), found.filter("_repeated IS NOT NULL").drop("_repeated")
        copies = several.groupBy(*columns, "_content").agg(F.count("*").alias("_copies"))
        numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")
        df = cut_lineage(numbered if single is None else single.withColumn("_copy", F.lit(1).cast("long")).unionByName(numbered))
        ident = [F.col("_content"), F.col("_copy")]
    keyed = (df.withColumn(KEY, uniform_key(seed, salt, *ident).cast("double"))
             .withColumn(TIE, uniform_key(seed, salt + ":tie", *ident).cast("double")))
    return keyed if id_cols else keyed.drop("_content", "_copy")


def _cut_offs(keyed: DataFrame, group: Column, counts: dict[object, list[int]]) -> dict[tuple[object, int], tuple[float, float]]:
    """For each group and size m: (key cut, tie cut) so that exactly m rows satisfy
    ``key < cut or (key == cut and tie <= tie_cut)``."""
    group = group.cast("string")
    found = smallest_cut_offs(keyed, F.col(KEY), group, counts)
    sizes = value_stats(keyed, {g: F.when(group == F.lit(g), F.col(KEY)) for g in counts}) if any(
        found[(g, m)] is None for g, ms in counts.items() for m in ms) else {}
    out: dict[tuple[object, int], tuple[float, float]] = {}
    for g, ms in counts.items():
        for m in ms:
            d = found[(g, m)]
            if d is None:
                n = sizes[g][0]
                out[(g, m)] = (math.inf, math.inf) if m >= n and m > 0 else (-math.inf, -math.inf)
                continue
            value, below, ties = d
            need = m - below
            if need >= ties:
                out[(g, m)] = (value, math.inf)
            else:
                tied = keyed.filter((group == F.lit(g)) & (F.col(KEY) == F.lit(value)))
                tcut = order_statistics_detail(tied, {"t": F.col(TIE)}, {"t": [need - 1]})[("t", need - 1)][0]
                out[(g, m)] = (value, tcut)
    return out


def _within(cut: tuple[float, float]) -> Column:
    key_cut, tie_cut = cut
    if key_cut == math.inf:
        return F.lit(True)
    if key_cut == -math.inf:
        return F.lit(False)
    inside = F.col(KEY) < F.lit(key_cut)
    if tie_cut == math.inf:
        return inside | (F.col(KEY) == F.lit(key_cut))
    return inside | ((F.col(KEY) == F.lit(key_cut)) & (F.col(TIE) <= F.lit(tie_cut)))


def with_content(df: DataFrame) -> DataFrame:
    """Add ``_content`` and ``_check``, two fingerprints of the whole row, missing cells included."""
    gaps = F.array(*[F.col(c).isNull() for c in df.columns])
    return df.select("*", F.xxhash64(gaps, *df.columns).alias("_content"), F.xxhash64(*df.columns, gaps).alias("_check"))


def sample_exact(df: DataFrame, n: int, seed: int = 42, salt: str = "sample",
                 id_cols: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    Without ``id_cols`` the draw is made among the rows' fingerprints, each with a
    number per copy, and the drawn rows are fetched in a second scan.  So only drawn
    rows are ever shuffled, and the draw does not depend on the table's layout.
    """
    if id_cols:
        keyed = with_keys(df, seed, salt, id_cols)
        return keyed.filter(_within(_cut_offs(keyed, F.lit("all"), {"all": [n]})[("all", n)])).drop(KEY, TIE)
    marks = ["_content", "_check"]
    marked = with_content(df)
    copies = marked.groupBy(*marks).agg(F.count("*").alias("_copies")).select(
        *marks, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy"))
    if n <= BROADCAST_ROWS:
        drawn = copies.orderBy(uniform_key(seed, salt, *map(F.col, [*marks, "_copy"])), *marks, "_copy").limit(n)
    else:
        keyed = with_keys(cut_lineage(copies), seed, salt, [*marks, "_copy"])
        drawn = keyed.filter(_within(_cut_offs(keyed, F.lit("all"), {"all": [n]})[("all", n)]))
    times = drawn.groupBy(*marks).agg(F.count("*").cast("int").alias("_times"))
    found = marked.join(F.broadcast(times) if n <= BROADCAST_ROWS else times, marks).dropDuplicates(marks)
    # Columns of their own, or Spark confuses the sample's with those of ``df`` when the two are subtracted.
    return found.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*[F.col(c).alias(c) for c in df.columns])


def mark_smallest(df: DataFrame, group: Column, sizes: dict[object, int], flag: str, seed: int = 42,
                  salt: str = "select", id_cols: list[str] | None = None) -> DataFrame:
    """Flag exactly ``sizes[g]`` random rows of each group ``g`` (all of them if fewer).

    Groups absent from ``sizes`` are never flagged.
    """
    keyed = with_keys(df, seed, salt, id_cols)
    cuts = _cut_offs(keyed, group, {g: [m] for g, m in sizes.items()})
    cond = F.lit(False)
    for g, m in sizes.items():
        cond = F.when(group.cast("string") == F.lit(g), _within(cuts[(g, m)])).otherwise(cond)
    return keyed.withColumn(flag, F.coalesce(cond, F.lit(False))).drop(KEY, TIE)


def downsample(df: DataFrame, label: str, ratio: float = 2.0, seed: int = 42,
               id_cols: list[str] | None = None) -> DataFrame:
    """All positive rows and exactly ``min(negatives, floor(positives * ratio))`` negatives.

    Rows whose label is neither 0 nor 1 are dropped.
    """
    lab = F.col(label).cast("double")
    counts = {r["c"]: int(r["n"]) for r in
              df.filter(lab.isin(0.0, 1.0)).groupBy(lab.cast("int").cast("string").alias("c")).count()
              .withColumnRenamed("count", "n").collect()}
    pos, neg = counts.get("1", 0), counts.get("0", 0)
    keep_neg = min(neg, math.floor(pos * ratio))
    group = F.when(lab.isin(0.0, 1.0), lab.cast("int").cast("string"))
    marked = mark_smallest(df, group, {"1": pos, "0": keep_neg}, "_keep", seed, "downsample", id_cols)
    return marked.filter(F.col("_keep")).drop("_keep")


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, id_cols: list[str] | None = None,
                     split_col: str = "split") -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_size * n)`` random rows, 'train' otherwise."""
    n = df.count()
    n_test = math.ceil(round(test_size * n, 9))
    marked = mark_smallest(df, F.lit("all"), {"all": n_test}, "_test", seed, "split", id_cols)
    return marked.withColumn(split_col, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def shuffle_positions(df: DataFrame, seed: int = 42, id_cols: list[str] | None = None,
                      position: str = "position") -> DataFrame:
    """Add ``position`` 0..n-1: a seeded uniform random permutation.

    Positions are running counts in key order, computed bucket by bucket
    (see :func:`bayesrisk.operators.ordering.running_sums`).
    """
    keyed = with_keys(df, seed, "shuffle", id_cols).withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(keyed, KEY, ["_one"], order_cols=[KEY, TIE] + (id_cols or []))
    return ranked.withColumn(position, (F.col("cum__one") - 1).cast("long")).drop(KEY, TIE, "_one", "cum__one")


def nested_samples(df: DataFrame, label: str, sizes: dict[object, tuple[int, int]], seed: int = 42,
                   salt: str = "sweep", id_cols: list[str] | None = None, set_col: str = "set") -> DataFrame:
    """Rows of several seeded sets, one per key of ``sizes`` = (positives, negatives).

    Each set holds the given numbers of random label-1 and label-0 rows drawn
    without replacement; all sets read the same random order, so smaller sets
    are subsets of larger ones.  Output: the rows of every set with ``set_col``.
    """
    keyed = with_keys(df, seed, salt, id_cols)
    cls = F.col(label).cast("int").cast("string")
    wanted = {"1": sorted({p for p, _ in sizes.values()}), "0": sorted({q for _, q in sizes.values()})}
    cuts = _cut_offs(keyed.filter(cls.isin("0", "1")), cls, wanted)
    parts = None
    for name, (p, q) in sizes.items():
        cond = F.when(cls == "1", _within(cuts[("1", p)])).when(cls == "0", _within(cuts[("0", q)])).otherwise(F.lit(False))
        part = keyed.filter(cond).withColumn(set_col, F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    return parts.drop(KEY, TIE)

