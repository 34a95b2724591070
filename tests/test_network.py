"""A hand-worked three-node network: CPTs, scores, inference and metrics.

Schema ``a, b, y`` with DAG a->b, a->y, b->y.  Ten rows:

    a     b     rows with y=1   rows with y=0
    low   low   3               1
    low   high  1               1
    high  high  0               4
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bayesrisk.functions import adjust_probability
from bayesrisk.operators import inference, metrics, network, structure

DAG = {"a": [], "b": ["a"], "y": ["a", "b"]}
CELLS = [("low", "low", 1, 3), ("low", "low", 0, 1), ("low", "high", 1, 1), ("low", "high", 0, 1),
         ("high", "high", 0, 4)]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(a, b, str(y)) for a, b, y, n in CELLS for _ in range(n)]
    return spark.createDataFrame(data, "a string, b string, y string")


def fitted(rows, estimator, prior="BDeu"):
    states = network.collect_states(network.state_domains(rows, ["a", "b", "y"]))
    cpts = network.fit_cpts(network.family_counts(rows, DAG), DAG, states, estimator, ess=5.0, prior=prior)
    return inference.Network(DAG, states, cpts, estimator)


def probs(rows, net, observed=("a", "b")):
    grid = rows.sparkSession.createDataFrame(
        [("low", "low"), ("low", "high"), ("high", "high"), ("high", "low")], "a string, b string")
    out = inference.posterior(grid.select(*observed), net, "y", list(observed)).collect()
    return {tuple(r[c] for c in observed): r["prob"] for r in out}


@pytest.mark.parametrize("estimator,prior,expected", [
    ("mle", "BDeu", {("low", "low"): 3 / 4, ("low", "high"): 1 / 2, ("high", "high"): 0.0, ("high", "low"): 1 / 2}),
    ("bayes", "K2", {("low", "low"): 2 / 3, ("low", "high"): 1 / 2, ("high", "high"): 1 / 6, ("high", "low"): 1 / 2}),
    ("bayes", "BDeu", {("low", "low"): 29 / 42, ("low", "high"): 1 / 2, ("high", "high"): 5 / 42,
                       ("high", "low"): 1 / 2}),
])
def test_posterior_per_estimator(rows, estimator, prior, expected):
    got = probs(rows, fitted(rows, estimator, prior))
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-12)


def test_cpt_rows_sum_to_one(rows):
    cpts = fitted(rows, "bayes").cpts
    sums = cpts.groupBy("node", "parent_states").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)


def test_adjusted_bdeu_value(rows):
    net = fitted(rows, "bayes")
    p = probs(rows, net)[("high", "high")]
    adj = rows.sparkSession.range(1).select(adjust_probability(F.lit(p)).alias("p")).first()["p"]
    assert adj == pytest.approx(1 / 8, abs=1e-12)


def test_partial_evidence_sums_out_missing_parent(rows):
    net = fitted(rows, "mle")
    got = probs(rows, net, observed=("a",))
    assert got[("low",)] == pytest.approx(2 / 3, abs=1e-12)


def test_unknown_evidence_falls_back_to_first_state(rows):
    net = fitted(rows, "mle")
    df = rows.sparkSession.createDataFrame([("other", "high")], "a string, b string")
    out = inference.posterior(df, net, "y", ["a", "b"]).first()
    assert out["a"] == "high" and out["prob"] == 0.0


def test_partial_matches_brute_force_enumeration(rows):
    net = fitted(rows, "bayes")
    table = {(r["node"], tuple(r["parent_states"]), r["state"]): r["prob"] for r in net.cpts.collect()}

    def p(node, parents, state):
        return table.get((node, tuple(parents), state), 1 / len(net.states[node]))

    for a in net.states["a"]:
        mass = {}
        for y in ("0", "1"):
            mass[y] = sum(p("a", [], a) * p("b", [a], b) * p("y", [a, b], y) for b in net.states["b"])
        want = mass["1"] / (mass["0"] + mass["1"])
        assert probs(rows, net, observed=("a",))[(a,)] == pytest.approx(want, abs=1e-12)


def scorer(rows, kind):
    return structure.FamilyScorer(network.joint_counts(rows, ["a", "b", "y"]), ["a", "b", "y"], kind, 10.0)


def test_bdeu_scores(rows):
    s = scorer(rows, "bdeu")
    assert s.dag_score({"a": [], "b": [], "y": []}) == pytest.approx(-21.555447, abs=1e-6)
    assert s.dag_score(DAG) == pytest.approx(-19.996250, abs=1e-6)


def test_bic_scores(rows):
    s = scorer(rows, "bic")
    assert s.dag_score({"a": [], "b": [], "y": []}) == pytest.approx(-23.644228, abs=1e-6)
    assert s.dag_score(DAG) == pytest.approx(-22.243884, abs=1e-6)


def test_score_of_empty_table_is_nan(spark):
    empty = spark.createDataFrame([], "a string, b string, y string")
    s = structure.FamilyScorer(network.joint_counts(empty, ["a", "b", "y"]), ["a", "b", "y"])
    assert math.isnan(s.dag_score(DAG))


def scored_rows(rows, estimator, threshold, adjust):
    net = fitted(rows, estimator, "BDeu")
    out = inference.posterior(rows, net, "y", ["a", "b"], prob_col="raw")
    prob = adjust_probability(F.col("raw")) if adjust else F.col("raw")
    return out.withColumn("prob", prob).withColumn("pred", (F.col("prob") >= threshold).cast("int"))


def test_confusion_counts(rows):
    bayes = metrics.confusion_counts(scored_rows(rows, "bayes", 0.65, True), "y", "pred").first()
    assert (bayes["tn"], bayes["fp"], bayes["fn"], bayes["tp"]) == (5, 1, 1, 3)
    mle = metrics.confusion_counts(scored_rows(rows, "mle", 0.5, False), "y", "pred").first()
    assert (mle["tn"], mle["fp"], mle["fn"], mle["tp"]) == (4, 2, 0, 4)


@pytest.mark.parametrize("estimator", ["mle", "bayes"])
def test_auc(rows, estimator):
    scored = scored_rows(rows, estimator, 0.5, estimator == "bayes")
    assert metrics.roc_auc(scored, "y", "prob").first()["auc"] == pytest.approx(0.875, abs=1e-12)


def test_learned_structure_is_a_local_optimum(rows):
    s = scorer(rows, "bdeu")
    dag, trace = structure.hill_climb(s, ["a", "b", "y"])
    for m in structure.score_moves(s, dag, ["a", "b", "y"]):
        assert m.delta <= 1e-9
    for prev, cur in zip(trace, trace[1:]):
        assert cur.score > prev.score
    # acyclic: every node reachable ordering exists
    order, remaining = [], dict(dag)
    while remaining:
        ready = [n for n, ps in remaining.items() if all(p in order for p in ps)]
        assert ready, "cycle in learned DAG"
        order.extend(ready)
        for n in ready:
            remaining.pop(n)
