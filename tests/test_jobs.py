"""Job-level laws: restartable streams, lossless round trips, shuffle-free scoring."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from bayesrisk.plans import evaluation, feed, models, structure
from bayesrisk.schema import LABEL
from bayesrisk.sources import model_store, tables
from bayesrisk.streaming import jobs as streaming
from bayesrisk.workspace import shared_root
from table_rows import rows_of


def fresh(spark, name):
    return f"{shared_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_stream_scoring_restarts_without_loss_or_repeats(spark, sf_small):
    out = fresh(spark, "stream_score")
    first = rows_of(streaming.stream_score_cases(spark, sf_small, out).collect())
    again = rows_of(streaming.stream_score_cases(spark, sf_small, out).collect())
    batch = rows_of(models.score_cases_job(spark, sf_small).collect())
    assert first == again == batch


def test_stream_binning_equals_batch(spark, sf_small):
    got = rows_of(streaming.stream_bin_incoming(spark, sf_small, fresh(spark, "stream_bin")).collect())
    assert got == rows_of(feed.transform_new_data_numeric_job(spark, sf_small).collect())


def test_saved_model_round_trip_scores_identically(spark, sf_small):
    net = models.saved_network(spark, sf_small, "naive_label_bayes")
    path = fresh(spark, "model")
    model_store.save_network(net, path)
    back = model_store.load_network(spark, path)
    assert back.parents == net.parents and back.states == net.states
    cases = tables.read_cases(spark, sf_small)
    a = models.score_with(cases, net).select("row_id", "prob")
    b = models.score_with(cases, back).select("row_id", "prob")
    assert rows_of(a.collect(), 15) == rows_of(b.collect(), 15)


def test_csv_round_trip_is_lossless(spark, sf_small):
    got = feed.export_prepared_csv_job(spark, sf_small)
    want = tables.load_applications(spark, sf_small).select("application_id", "received_at", "device_os", LABEL)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_scoring_plan_broadcasts_the_model_and_runs_no_python(spark, sf_small):
    scored = models.score_cases_job(spark, sf_small)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan  # the cases are not shuffled


def test_validated_feed_has_no_nan(spark, odd_dir):
    df = feed.load_applications_job(spark, odd_dir)
    doubles = [f.name for f in df.schema.fields if f.dataType.simpleString() == "double"]
    nan = df.agg(*[F.count_if(F.isnan(c)).alias(c) for c in doubles]).first()
    assert all(nan[c] == 0 for c in doubles)
    assert df.count() == tables.read_applications(spark, odd_dir).count()


def test_missing_label_column_fails(spark, sf_small):
    folder = fresh(spark, "unlabelled")
    tables.read_table(spark, sf_small, "account_applications").drop(LABEL).write.parquet(f"{folder}/account_applications.parquet")
    with pytest.raises(ValueError, match=LABEL):
        tables.read_applications(spark, folder, require_label=True)
    assert tables.read_applications(spark, folder, require_label=False).filter(F.col(LABEL).isNotNull()).count() == 0


def test_train_and_evaluate_laws(spark, sf_small):
    rec = evaluation.train_and_evaluate_bayes_job(spark, sf_small).first()
    n = tables.read_cases(spark, sf_small).count()
    assert rec["test_rows"] == -(-n // 5)
    assert rec["tn"] + rec["fp"] + rec["fn"] + rec["tp"] == rec["test_rows"]
    for m in ("accuracy", "precision", "recall", "f1", "specificity"):
        assert 0.0 <= rec[m] <= 1.0


def test_prevalence_sweep_sizes(spark, sf_small):
    rows = {r["ratio"]: r for r in evaluation.prevalence_sweep_job(spark, sf_small).collect()}
    counts = {r[LABEL]: r["count"] for r in tables.read_cases(spark, sf_small).groupBy(LABEL).count().collect()}
    for ratio in evaluation.SWEEP_RATIOS:
        pos = int(500 * ratio + 1e-9)
        # a small table may hold fewer cases of a class than a set asks for
        want_pos, want_neg = min(pos, counts[1]), min(500 - pos, counts[0])
        assert rows[ratio]["positives"] == want_pos
        assert rows[ratio]["rows"] == want_pos + want_neg


def test_learned_structure_on_cases_is_a_local_optimum(spark, sf_small):
    from bayesrisk.operators.structure import hill_climb, score_moves

    scorer = structure.case_scorer(spark, sf_small)
    dag, trace = hill_climb(scorer, scorer.nodes)
    assert all(m.delta <= 1e-9 for m in score_moves(scorer, dag, scorer.nodes))
    assert [s.step for s in trace] == list(range(len(trace)))
    for prev, cur in zip(trace, trace[1:]):
        assert cur.score == pytest.approx(prev.score + cur.delta) and cur.delta > 1e-9


def test_posterior_partial_equals_brute_force(spark, sf_small):
    net = models.saved_network(spark, sf_small, "naive_label_bayes")
    table = {(r["node"], tuple(r["parent_states"]), r["state"]): r["prob"] for r in net.cpts.collect()}
    got = {r["row_id"]: r["prob"] for r in models.posterior_partial_job(spark, sf_small).collect()}
    cases = tables.read_cases(spark, sf_small).select("row_id", "PCA_0", "PCA_1", "PCA_3").collect()
    for c in cases:
        mass = {}
        for y in net.states[LABEL]:
            m = table.get((LABEL, (), y), 1 / len(net.states[LABEL]))
            for node in ("PCA_0", "PCA_1", "PCA_3"):
                v = c[node] if c[node] in net.states[node] else net.states[node][0]
                m *= table.get((node, (y,), v), 1 / len(net.states[node]))
            mass[y] = m
        total = sum(mass.values())
        want = mass["1"] / total if total > 0 else 0.5
        assert got[c["row_id"]] == pytest.approx(want, abs=1e-12)
