"""Priors, thresholds and errors by group against plain counting; all rows are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bayesrisk.plans import decisions


def test_leave_one_out(spark):
    cases = [("a", 0), ("a", 0), ("a", 1), ("b", 1), ("c", 0), ("c", 0), (None, 1)]
    added = [("none", 0.0), ("one", 1.0), ("again", 1.0)]
    got = {r["setting"]: r for r in decisions.leave_one_out(spark.createDataFrame(cases, "x string, y int"), ["x"], "y", added).collect()}
    used = [c for c in cases if c[0]]
    for name, a in added:
        p = []
        for case in used:
            same = [c for c in used if c[0] == case[0]]
            others = len(same) - 1 + 2 * a
            p.append((same.count(case) - 1 + a) / others if others else 0.5)
        assert got[name]["cases"] == 6
        assert got[name]["log_loss"] == (math.inf if 0 in p else pytest.approx(sum(-math.log(v) for v in p) / 6))
        assert got[name]["brier"] == pytest.approx(sum((1 - v) ** 2 for v in p) / 6)
    assert [got[n]["best"] for n, _ in added] == [False, True, False]


def test_leave_one_out_without_cases(spark):
    got = decisions.leave_one_out(spark.createDataFrame([], "x string, y int"), ["x"], "y", [("one", 1.0)]).collect()
    assert [tuple(r) for r in got] == [("one", 0, None, None, False)]


def test_cheapest_thresholds(spark):
    scored = [(0.9, 1), (0.9, 0), (0.7, 0), (0.7, 0), (0.6, 1), (0.2, 0), (0.1, 0)]
    got = decisions.cheapest_thresholds(spark.createDataFrame(scored, "p double, y int"), "y", "p", 0.65, [1, 2, 5])
    cost = lambda t, r: sum(p >= t and y == 0 for p, y in scored) + r * sum(p < t and y == 1 for p, y in scored)
    for row in got.collect():
        r = row["cost_ratio"]
        best = min([0.9, 0.7, 0.6, 0.2, 0.1, math.inf], key=lambda t: (cost(t, r), -t))
        assert (row["threshold"], row["cost"], row["usual_cost"]) == (best, cost(best, r), cost(0.65, r))


def test_errors_by_group(spark):
    rows = [("x", 0, 1), ("x", 0, 0), ("x", 1, 0), (None, 0, 0), ("y", 1, 1)]
    got = decisions.errors_by_group(spark.createDataFrame(rows, "g string, y int, p int"), {"g": F.col("g"), "all": F.lit("all")}, "y", "p")
    third = pytest.approx(1 / 3)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == {
        ("g", "x"): (3, 1, 1, 1, 0.5, 1.0, pytest.approx(1.5)), ("g", "missing"): (1, 0, 0, 0, 0.0, None, 0.0),
        ("g", "y"): (1, 1, 0, 0, None, 0.0, None), ("all", "all"): (5, 2, 1, 1, third, 0.5, 1.0)}


def test_false_alarms_job_covers_all_known_outcomes(spark, sf_small):
    rows = decisions.false_alarms_by_group_job(spark, sf_small).collect()
    totals = {f: tuple(sum(r[c] for r in rows if r["feature"] == f) for c in ("rows", "frauds", "false_alarms", "missed")) for f in {r["feature"] for r in rows}}
    known = spark.read.parquet(f"{sf_small}/incoming_applications.parquet").filter("fraud_Cases IN (0, 1)").count()
    assert len(totals) == 4 and len(set(totals.values())) == 1 and totals["income"][0] == known
