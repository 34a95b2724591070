"""Exact order statistics and quantiles without funnelling values into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and ``orderBy().limit()`` ranks everything in one task.
Both break at scale.  Here the k-th smallest value of each column (or group)
is selected in a few aggregation passes:

1. one wide aggregate gives count, min and max per column (optionally,
   mergeable ``percentile_approx`` sketches then bracket each wanted rank,
   and one more wide aggregate counts the values below and inside each
   bracket, checking that it holds the rank);
2. while a bracket still holds many values, one aggregate histograms every
   target's bracket into ``bins`` equal-width buckets (count, min, max) and
   the bracket shrinks to the bucket holding the rank;
3. once a bracket holds at most ``direct_limit`` values, its distinct values
   and their counts are fetched and the rank is read off.

Values are counted with NumPy, a batch of rows at a time, and only counts are
shuffled.  The
shuffles and the statistics returned to the Spark driver are bounded by
``targets x bins`` rows, never by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 512
DEFAULT_DIRECT_LIMIT = 2_000
MAX_ROUNDS = 64
SKETCH_ACCURACY = 10_000
#: Rows whose values are summarised at a time.
SUMMARISED_ROWS = 1 << 18


@dataclass
class _Target:
    tid: int
    group: object
    k: int
    lo: float
    hi: float
    below: int
    count: int
    value: float | None = None
    below_value: int = 0
    ties: int = 0


def _stats(df: DataFrame, exprs: dict[object, Column], probs: list[float] | None = None):
    keys = list(exprs)
    aggs = []
    for i, g in enumerate(keys):
        e = exprs[g].cast("double")
        aggs += [F.count(e).alias(f"n{i}"), F.min(e).alias(f"lo{i}"), F.max(e).alias(f"hi{i}")]
        if probs:
            aggs.append(F.percentile_approx(e, probs, SKETCH_ACCURACY).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    stats = {g: (int(row[f"n{i}"]), row[f"lo{i}"], row[f"hi{i}"]) for i, g in enumerate(keys)}
    sketches = {g: list(row[f"q{i}"]) for i, g in enumerate(keys)} if probs else {}
    return stats, sketches


def _bracket(df: DataFrame, exprs: dict[object, Column], targets: list[_Target]) -> None:
    """Count the values below and inside each target's bracket; widen any bracket that misses."""
    aggs = []
    for t in targets:
        e = exprs[t.group].cast("double")
        aggs += [F.count_if(e < F.lit(t.lo)).alias(f"b{t.tid}"),
                 F.count_if((e >= F.lit(t.lo)) & (e <= F.lit(t.hi))).alias(f"c{t.tid}")]
    row = df.agg(*aggs).first()
    for t in targets:
        t.below, t.count = int(row[f"b{t.tid}"]), int(row[f"c{t.tid}"])


def _interval_values(df: DataFrame, exprs: dict[object, Column], intervals: list[tuple], summary: Callable, schema: str) -> DataFrame:
    """Rows ``(i, *summary)`` about the values inside each interval ``i = (group, lo, hi)``.

    ``summary(values, lo, hi)`` turns a sorted array into equally long columns.  It gets a
    batch of rows at a time, so every value is looked at once and none is ever a row.
    """
    groups = list(dict.fromkeys(g for g, _, _ in intervals))
    bounds = [(groups.index(g), float(lo), float(hi)) for g, lo, hi in intervals]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def summarise() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            values = [np.sort(c.drop_null().to_numpy()) for c in table.columns]
            for i, (g, lo, hi) in enumerate(bounds):
                found = values[g][np.searchsorted(values[g], lo):np.searchsorted(values[g], hi, "right")]
                if len(found):
                    columns = summary(found, lo, hi)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), i, np.int32)), *map(pa.array, columns)], names=names)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SUMMARISED_ROWS:
                yield from summarise()
                held = []
        if held:
            yield from summarise()

    schema = f"i int, {schema}"
    names = [c.split()[0] for c in schema.split(", ")]
    return df.select(*[exprs[g].cast("double").alias(f"v{k}") for k, g in enumerate(groups)]).mapInArrow(run, schema)


def _histogram(bins: int) -> Callable:
    """Count, minimum and maximum of the values in each of ``bins`` equally wide buckets."""

    def summary(values: np.ndarray, lo: float, hi: float) -> tuple[np.ndarray, ...]:
        with np.errstate(invalid="ignore", over="ignore"):
            share = np.nan_to_num((values - lo) / (hi - lo), nan=0.0)
        bucket = np.minimum(share * bins, bins - 1).astype(np.int32)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        end = np.append(first[1:], len(values))
        return bucket[first], end - first, values[first], values[end - 1]

    return summary


def _resolve_directly(df: DataFrame, exprs: dict[object, Column], targets: list[_Target]) -> None:
    intervals: dict[tuple, list[_Target]] = {}
    for t in targets:
        intervals.setdefault((t.group, t.lo, t.hi), []).append(t)
    keys = list(intervals)
    distinct = lambda values, lo, hi: np.unique(values + 0.0, return_counts=True)  # -0.0 is 0.0
    rows = _interval_values(df, exprs, keys, distinct, "v double, n long").groupBy("i", "v").agg(F.sum("n").alias("n")).collect()
    found: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        found.setdefault(r["i"], []).append((r["v"], int(r["n"])))
    for i, ts in enumerate(intervals.values()):
        vals = sorted(found.get(i, []))
        for t in ts:
            need = t.k - t.below
            acc = 0
            for v, n in vals:
                if acc + n > need:
                    t.value, t.below_value, t.ties = v, t.below + acc, n
                    break
                acc += n
            if t.value is None:
                raise RuntimeError("rank not found in its interval")


def _refine(df: DataFrame, exprs: dict[object, Column], targets: list[_Target], bins: int) -> None:
    # Targets that share an interval (e.g. several ranks of one column at the
    # start) share one histogram.
    intervals: dict[tuple, list[_Target]] = {}
    for t in targets:
        intervals.setdefault((t.group, t.lo, t.hi), []).append(t)
    keys = list(intervals)
    buckets = _interval_values(df, exprs, keys, _histogram(bins), "b int, n long, least double, most double")
    rows = buckets.groupBy("i", "b").agg(F.sum("n").alias("n"), F.min("least").alias("bmin"), F.max("most").alias("bmax")).collect()
    hist: dict[int, list] = {}
    for r in rows:
        hist.setdefault(r["i"], []).append((r["b"], int(r["n"]), r["bmin"], r["bmax"]))
    for i, ts in enumerate(intervals.values()):
        buckets = sorted(hist.get(i, []))
        for t in ts:
            acc = t.below
            for b, n, bmin, bmax in buckets:
                if acc + n > t.k:
                    t.lo, t.hi, t.below, t.count = bmin, bmax, acc, n
                    break
                acc += n
            else:
                raise RuntimeError("rank not found in histogram")


def order_statistics_detail(df: DataFrame, exprs: dict[object, Column], ranks: dict[object, list[int]],
                            bins: int = DEFAULT_BINS, direct_limit: int = DEFAULT_DIRECT_LIMIT,
                            sketch: bool = False, stats: dict | None = None
                            ) -> dict[tuple[object, int], tuple[float, int, int]]:
    """Exact k-th smallest non-NULL value (0-based ``k``) of each expression.

    Returns ``{(g, k): (value, rows_below_value, rows_equal_to_value)}``;
    ranks outside ``[0, n)`` are skipped.  ``stats`` may pass (count, min,
    max) per expression from an earlier pass.  With ``sketch`` the first
    brackets come from ``percentile_approx`` instead of the full range, which
    saves refinement rounds on very large inputs.
    """
    if stats is None:
        stats, _ = _stats(df, exprs)
    targets: list[_Target] = []
    for g, ks in ranks.items():
        n, lo, hi = stats.get(g, (0, None, None))
        for k in sorted(set(ks)):
            if 0 <= k < n:
                targets.append(_Target(len(targets), g, k, lo, hi, 0, n))
    big = [t for t in targets if t.count > direct_limit and t.lo != t.hi]
    if sketch and big:
        # Bracket each rank between two sketch quantiles whose rank errors cannot reach it.
        margin = 3.0 / SKETCH_ACCURACY
        wanted: dict[object, list[float]] = {}
        for t in big:
            n = stats[t.group][0]
            p = t.k / max(n - 1, 1)
            wanted.setdefault(t.group, []).extend([max(0.0, p - margin), min(1.0, p + margin)])
        probs = sorted({round(p, 12) for ps in wanted.values() for p in ps})
        _, sketches = _stats(df, {g: exprs[g] for g in wanted}, probs)
        for t in big:
            n = stats[t.group][0]
            p = t.k / max(n - 1, 1)
            q = dict(zip(probs, sketches[t.group]))
            lo = q[round(max(0.0, p - margin), 12)]
            hi = q[round(min(1.0, p + margin), 12)]
            if lo is not None and hi is not None and lo <= hi:
                t.lo, t.hi = lo, hi
        _bracket(df, exprs, big)
        for t in big:
            if not (t.below <= t.k < t.below + t.count):
                n, lo, hi = stats[t.group]
                t.lo, t.hi, t.below, t.count = lo, hi, 0, n
    for _ in range(MAX_ROUNDS):
        active = []
        for t in targets:
            if t.value is None and t.lo == t.hi:
                t.value, t.below_value, t.ties = t.lo, t.below, t.count
            if t.value is None:
                active.append(t)
        if not active:
            break
        small = [t for t in active if t.count <= direct_limit]
        large = [t for t in active if t.count > direct_limit]
        if small:
            _resolve_directly(df, exprs, small)
        if large:
            _refine(df, exprs, large, bins)
    else:
        raise RuntimeError("order statistics did not converge; values span too many scales")
    return {(t.group, t.k): (t.value, t.below_value, t.ties) for t in targets}


def order_statistics(df: DataFrame, exprs: dict[object, Column], ranks: dict[object, list[int]],
                     bins: int = DEFAULT_BINS, direct_limit: int = DEFAULT_DIRECT_LIMIT) -> dict[tuple[object, int], float]:
    """Exact k-th smallest value per expression and rank: ``{(g, k): value}``."""
    detail = order_statistics_detail(df, exprs, ranks, bins, direct_limit)
    return {key: d[0] for key, d in detail.items()}


def value_stats(df: DataFrame, exprs: dict[object, Column]) -> dict[object, tuple[int, float, float]]:
    """(non-NULL count, min, max) per expression, in one pass."""
    return _stats(df, exprs)[0]


def interpolated_quantiles(df: DataFrame, exprs: dict[str, Column], fractions: list[tuple[int, int]],
                           stats: dict | None = None) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles of several columns.

    ``fractions`` are ``(i, b)`` pairs meaning the quantile ``i / b``; its
    0-based sorted position ``(N - 1) * i / b`` is computed with integers so
    values on a bin edge do not move with floating-point rounding.  NULLs are
    ignored; a column without values gives ``None``.
    """
    stats = stats if stats is not None else value_stats(df, exprs)
    ranks: dict[str, list[int]] = {}
    plan: dict[str, list[tuple[int, int, float]]] = {}
    for name, (n, _, _) in stats.items():
        if n == 0:
            continue
        for i, b in fractions:
            num = (n - 1) * i
            lo = num // b
            frac = (num % b) / b
            hi = lo + 1 if num % b else lo
            ranks.setdefault(name, []).extend([lo, hi])
            plan.setdefault(name, []).append((lo, hi, frac))
    detail = order_statistics_detail(df, exprs, ranks, stats=stats) if ranks else {}
    found = {key: d[0] for key, d in detail.items()}
    out: dict[str, list[float | None]] = {}
    for name in exprs:
        if name not in plan:
            out[name] = [None] * len(fractions)
            continue
        res = []
        for lo, hi, frac in plan[name]:
            a, b = found[(name, lo)], found[(name, hi)]
            res.append(a if frac == 0 or a == b else a + frac * (b - a))
        out[name] = res
    return out


def smallest_cut_offs(df: DataFrame, key: Column, group: Column, sizes: dict[object, list[int]]
                      ) -> dict[tuple[object, int], tuple[float, int, int] | None]:
    """For each group and size m: detail of the m-th smallest ``key`` in the group
    (``None`` when m is 0 or at least the group's size)."""
    exprs = {g: F.when(group == F.lit(g), key) for g in sizes}
    stats = value_stats(df, exprs)
    counts = {g: s[0] for g, s in stats.items()}
    ranks = {g: [m - 1 for m in ms if 0 < m < counts.get(g, 0)] for g, ms in sizes.items()}
    ranks = {g: ks for g, ks in ranks.items() if ks}
    found = order_statistics_detail(df, exprs, ranks, stats=stats) if ranks else {}
    out: dict[tuple[object, int], tuple[float, int, int] | None] = {}
    for g, ms in sizes.items():
        for m in ms:
            out[(g, m)] = found.get((g, m - 1)) if 0 < m < counts.get(g, 0) else None
    return out

