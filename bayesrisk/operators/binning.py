"""Equal-frequency discretisation with stored edges, into three bins unless told otherwise.

Fitting computes, per column, the median used to fill missing values and
the linearly interpolated edges at sorted positions ``(N - 1) i / bins`` of the
filled column.  The edges are stored, so new rows
are binned by the fitted edges rather than by their own batch.  Applying
the edges is a projection with literal thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.functions import as_double_missing, bin_state
from bayesrisk.operators.selection import order_statistics_detail, value_stats

#: Per column its median and the inner edges of its bins.
Edges = dict[str, tuple[float | None, ...]]

EDGES_SCHEMA = "column_name string, median double, edge1 double, edge2 double"


def _filled(c: str, median: float | None):
    v = as_double_missing(F.col(c))
    return F.coalesce(v, F.lit(float(median))) if median is not None else v


def fit_edges(df: DataFrame, columns: list[str], bins: int = 3) -> Edges:
    """(median, inner edges) per column, exact; see :func:`fit_each_edges`."""
    return fit_each_edges(df, columns, [bins])[0]


def fit_each_edges(df: DataFrame, columns: list[str], numbers: list[int]) -> list[Edges]:
    """(median, inner edges) per column for each number of bins, exact, in one order-statistics run.

    The median-filled column is the observed values plus ``M`` copies of the
    median ``m``.  Its k-th smallest value is the observed k-th smallest
    below ``m``, ``m`` itself inside the run of copies, and the observed
    (k - M)-th smallest above it.  So both candidate ranks of every edge are
    requested together with the median's ranks, and the right one is picked
    once ``m`` and the count of observed values below it are known.
    """
    exprs = {c: as_double_missing(F.col(c)) for c in columns}
    stats = value_stats(df, {**exprs, "__rows__": F.lit(0.0)})
    total = stats.pop("__rows__")[0]
    ranks: dict[str, list[int]] = {}
    plans = {}
    for c in columns:
        n = stats[c][0]
        if n == 0:
            continue
        missing = total - n
        med_lo, med_hi = (n - 1) // 2, n // 2
        edge_ranks = {}
        for bins in numbers:
            for i in range(1, bins):
                num = (total - 1) * i
                lo = num // bins
                hi = lo + 1 if num % bins else lo
                edge_ranks[bins, i] = (lo, hi, (num % bins) / bins)
        wanted = {med_lo, med_hi}
        for lo, hi, _ in edge_ranks.values():
            for k in (lo, hi):
                wanted.add(min(k, n - 1))
                if k - missing >= 0:
                    wanted.add(min(k - missing, n - 1))
        ranks[c] = sorted(wanted)
        plans[c] = (n, missing, med_lo, med_hi, edge_ranks)
    found = order_statistics_detail(df, exprs, ranks, stats=stats) if ranks else {}
    out: list[Edges] = [{} for _ in numbers]
    for c in columns:
        if c not in plans:
            for bins, fitted in zip(numbers, out):
                fitted[c] = (None,) * bins
            continue
        n, missing, med_lo, med_hi, edge_ranks = plans[c]
        a, a_below, a_ties = found[(c, med_lo)]
        b, b_below, _ = found[(c, med_hi)]
        median = a if a == b else a + 0.5 * (b - a)
        if median == a:
            below_m, equal_m = a_below, a_ties
        elif median == b:
            below_m, equal_m = b_below, found[(c, med_hi)][2]
        else:
            below_m, equal_m = b_below, 0

        def filled(k: int) -> float:
            if k < below_m:
                return found[(c, k)][0]
            if k < below_m + equal_m + missing:
                return median
            return found[(c, k - missing)][0]

        edges = {}
        for key, (lo, hi, frac) in edge_ranks.items():
            x, y = filled(lo), filled(hi)
            edges[key] = x if frac == 0 or x == y else x + frac * (y - x)
        for bins, fitted in zip(numbers, out):
            fitted[c] = (median, *[edges[bins, i] for i in range(1, bins)])
    return out


def fit_edges_approx(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> Edges:
    """Approximate (median, edge1, edge2): rank error at most ``N / accuracy``.

    Two passes of mergeable quantile sketches (``percentile_approx``); no
    exact selection.  For inputs where exact quantiles cost too much.
    """
    med = df.agg(*[F.percentile_approx(as_double_missing(F.col(c)), 0.5, accuracy).alias(f"m{i}")
                   for i, c in enumerate(columns)]).first()
    medians = {c: med[f"m{i}"] for i, c in enumerate(columns)}
    edges = df.agg(*[F.percentile_approx(_filled(c, medians[c]), [1 / 3, 2 / 3], accuracy).alias(f"e{i}")
                     for i, c in enumerate(columns)]).first()
    out: Edges = {}
    for i, c in enumerate(columns):
        e = edges[f"e{i}"]
        out[c] = (medians[c], e[0] if e else None, e[1] if e else None)
    return out


def edges_frame(spark: SparkSession, edges: Edges) -> DataFrame:
    return spark.createDataFrame([(c, *v) for c, v in edges.items()], EDGES_SCHEMA)


def collect_edges(frame: DataFrame) -> Edges:
    return {r["column_name"]: (r["median"], r["edge1"], r["edge2"]) for r in frame.collect()}


def apply_edges(df: DataFrame, edges: Edges) -> DataFrame:
    """Replace each fitted column by its state: missing values take the fitted median first."""
    out = df
    for c, (median, *inner) in edges.items():
        out = out.withColumn(c, bin_state(_filled(c, median), *inner))
    return out
