"""Edge cases and laws of the reusable operators, on small hand-built rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayesrisk.functions import adjust_probability, lgamma
from bayesrisk.operators import binning, impute, metrics, sampling, selection


def test_lgamma_matches_python(spark):
    xs = [1e-4, 0.0046, 0.5, 1.0, 2.5, 7.0, 10.3, 123.4, 98765.4321]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["g"] for r in df.select(lgamma(F.col("x")).alias("g")).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-11)


def test_adjustment_examples(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.29, 0.3, 0.7, 0.71, 1.0]], "p double")
    got = [r["a"] for r in df.select(adjust_probability(F.col("p")).alias("a")).collect()]
    assert got == pytest.approx([0.05, 0.3045, 0.3, 0.7, 0.6958, 0.95], abs=1e-12)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert impute.column_modes(df, ["s"]) == {"s": "a"}
    filled = impute.fill_modes(df, ["s"]).collect()
    assert sorted(r["s"] for r in filled) == ["a", "a", "a", "b", "b"]


@pytest.mark.parametrize("values,edges,sizes", [
    (list(range(1, 7)), (8 / 3, 13 / 3), {"low": 2, "med": 2, "high": 2}),
    (list(range(1, 8)), (3.0, 5.0), {"low": 3, "med": 2, "high": 2}),
    ([0, 0, 0, 0, 1, 1, 1], (0.0, 1.0), {"low": 4, "med": 3}),
])
def test_quantile_bins(spark, values, edges, sizes):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    fitted = binning.fit_edges(df, ["x"])
    assert fitted["x"][1] == pytest.approx(edges[0], abs=1e-12)
    assert fitted["x"][2] == pytest.approx(edges[1], abs=1e-12)
    counts = {r["x"]: r["count"] for r in binning.apply_edges(df, fitted).groupBy("x").count().collect()}
    assert counts == sizes


def test_one_new_row_uses_stored_edges(spark):
    train = spark.createDataFrame([(float(v),) for v in range(1, 8)], "x double")
    fitted = binning.fit_edges(train, ["x"])
    new = spark.createDataFrame([(4.0,), (None,)], "x double")
    assert [r["x"] for r in binning.apply_edges(new, fitted).collect()] == ["med", "med"]


def test_order_statistics_match_numpy(spark):
    rng = random.Random(7)
    values = [float(rng.choice([rng.random() * 1000, rng.randint(0, 20), -3.5])) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ks = [0, 1, 17, 2499, 2500, 4998, 4999]
    got = selection.order_statistics(df, {0: F.col("v")}, {0: ks}, bins=16, direct_limit=50)
    ordered = sorted(values)
    for k in ks:
        assert got[(0, k)] == ordered[k]


def test_order_statistics_without_sketch_refine_by_histogram(spark):
    rng = random.Random(5)
    values = [rng.choice([0.5, 1e6, -2.0]) + rng.random() for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = selection.order_statistics_detail(df, {"v": F.col("v")}, {"v": [0, 1500, 2999]}, bins=8,
                                            direct_limit=40, sketch=False)
    ordered = sorted(values)
    for k in (0, 1500, 2999):
        value, below, ties = got[("v", k)]
        assert value == ordered[k] and below == ordered.index(value) and ties == ordered.count(value)


def test_order_statistics_are_counted_and_never_exploded(spark, monkeypatch):
    values = [None, -0.0, 0.0, 5.0, 5.0, -7.5, float("inf")] * 40 + [float(i) for i in range(300)]
    monkeypatch.setattr(selection, "SUMMARISED_ROWS", 50)  # several parts in each task
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    finite = F.when(F.col("v") < 1e9, F.col("v"))
    want = sorted(v for v in values if v is not None and v < 1e9)
    ks = [0, 50, 119, 200, len(want) - 1]
    assert selection.order_statistics(df, {0: finite}, {0: ks}, bins=8, direct_limit=30) == {(0, k): want[k] for k in ks}
    found = selection._interval_values(df, {0: finite}, [(0, -8.0, 400.0)], selection._histogram(8), "b int, n long, least double, most double")
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.agg(F.sum("n")).first()[0] == len(want)


def test_interpolated_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=1001)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    q = selection.interpolated_quantiles(df, {"x": F.col("x")}, [(1, 3), (1, 2), (2, 3)])["x"]
    assert q == pytest.approx(np.quantile(xs, [1 / 3, 1 / 2, 2 / 3]), abs=1e-12)


def test_sample_exact_size_and_submultiset(spark):
    rows = [(i % 40, float(i)) for i in range(300)] + [(1, 1.0)] * 5  # repeated copies
    df = spark.createDataFrame(rows, "id long, x double")
    s = sampling.sample_exact(df, 100, seed=42).collect()
    assert len(s) == 100
    pool = {}
    for r in rows:
        pool[r] = pool.get(r, 0) + 1
    for r in s:
        key = (r["id"], r["x"])
        pool[key] -= 1
        assert pool[key] >= 0
    assert len(sampling.sample_exact(df, 1000).collect()) == len(rows)


def test_split_is_exact_and_stable_under_repartition(spark):
    df = spark.range(0, 11).withColumnRenamed("id", "row_id")
    a = sampling.train_test_split(df, 0.2, 42, ["row_id"])
    b = sampling.train_test_split(df.repartition(5), 0.2, 42, ["row_id"])
    assert a.filter(F.col("split") == "test").count() == 3
    assert sorted(a.collect()) == sorted(b.collect())


def test_downsample_keeps_everything_when_negatives_are_few(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 6 else 0.0) for i in range(10)], "id long, y double")
    assert sampling.downsample(df, "y", 2.0, 42, ["id"]).count() == 10


def test_downsample_exact_ratio(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 10 else (0.0 if i < 95 else None)) for i in range(100)],
                               "id long, y double")
    out = sampling.downsample(df, "y", 2.0, 42, ["id"])
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts == {1.0: 10, 0.0: 20}


def test_shuffle_positions_are_a_permutation(spark):
    df = spark.range(0, 257).withColumnRenamed("id", "row_id")
    out = sampling.shuffle_positions(df, 42, ["row_id"]).collect()
    assert sorted(r["position"] for r in out) == list(range(257))
    assert sorted(r["row_id"] for r in out) == list(range(257))
    assert [r["row_id"] for r in sorted(out, key=lambda r: r["position"])] != list(range(257))


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "y int, p int")
    m = metrics.classification_metrics(df, "y", "p").first()
    assert m["precision"] == 0.0 and m["f1"] == 0.0 and m["recall"] == 0.0


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] is None


def test_roc_curve_laws_and_brute_force(spark):
    rng = random.Random(11)
    data = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(data, "y int, s double")
    pts = sorted(metrics.roc_curve(df, "y", "s").collect(), key=lambda r: r["point"])
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and math.isinf(pts[0]["threshold"])
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == pytest.approx((1.0, 1.0))
    assert [p["point"] for p in pts] == list(range(len(pts)))
    P = sum(y for y, _ in data)
    N = len(data) - P
    for p in pts[1:]:
        t = p["threshold"]
        assert p["tpr"] == pytest.approx(sum(1 for y, s in data if y == 1 and s >= t) / P)
        assert p["fpr"] == pytest.approx(sum(1 for y, s in data if y == 0 and s >= t) / N)
    for a, b in zip(pts, pts[1:]):
        assert b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"]
