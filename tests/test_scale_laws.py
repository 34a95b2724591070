"""Laws that must hold whatever a table's layout, units or vocabulary."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayesrisk.operators import impute, sampling
from bayesrisk.plans import feed, models, structure, workflows
from bayesrisk.schema import ID, LABEL
from bayesrisk.sources import tables
from bayesrisk.streaming import jobs as streaming
from bayesrisk.workspace import new_run_dir
from table_rows import rows_of


def test_imputer_recovers_a_relation_between_columns_of_any_scale(spark):
    rng = np.random.default_rng(3)
    b, big = rng.normal(size=400), rng.normal(size=400) * 5000
    rows = [(i, float(x), float(y), None if i % 7 == 0 else float(10 * x)) for i, (x, y) in enumerate(zip(b, big))]
    out = impute.iterative_impute(spark.createDataFrame(rows, "i int, b double, big double, c double"), ["b", "big", "c"])
    assert max(abs(r["c"] - 10 * r["b"]) for r in out.collect()) < 1e-3


def test_samples_do_not_depend_on_partitions(spark):
    df = spark.range(300).select((F.col("id") % 120).alias("k"), F.lit("x").alias("s"))
    draws = [rows_of(sampling.sample_exact(df.repartition(n), 50, 42).collect()) for n in (1, 4, 16)]
    assert draws[0] == draws[1] == draws[2] and len(draws[0]) == 50


def test_split_size_is_exact_when_ids_repeat(spark):
    df = spark.range(63).select(F.floor(F.col("id") / 3).alias("k"))
    assert sampling.train_test_split(df).filter("split = 'test'").count() == 13


STREAMS = [
    (streaming.stream_bin_incoming, "incoming_applications"), (streaming.stream_score_cases, "case_states"),
    (streaming.stream_null_profile, "incoming_applications"), (streaming.stream_outcome_balance, "incoming_applications"),
    (streaming.stream_family_counts, "case_states"),
]


@pytest.mark.parametrize("job,table", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_takes_up_added_files(spark, sf_small, job, table):
    folder, whole = new_run_dir(spark, "tables"), tables.read_table(spark, sf_small, table)
    for name in {"account_applications", "network_edges", "saved_cpts"} - {table}:
        tables.read_table(spark, sf_small, name).write.parquet(f"{folder}/{name}.parquet")
    key = whole.columns[0]
    whole.filter(F.col(key) % 3 == 0).write.parquet(f"{folder}/{table}.parquet")
    out = new_run_dir(spark, "stream")
    job(spark, folder, out).collect()
    whole.filter(F.col(key) % 3 != 0).write.mode("append").parquet(f"{folder}/{table}.parquet")
    assert rows_of(job(spark, folder, out).collect()) == rows_of(job(spark, sf_small, new_run_dir(spark, "stream")).collect())


@pytest.mark.parametrize("job,count", [(streaming.stream_outcome_balance, "n"), (streaming.stream_null_profile, "rows")])
def test_small_files_share_a_micro_batch(spark, sf_small, job, count):
    folder, out = new_run_dir(spark, "tables"), new_run_dir(spark, "stream")
    whole = tables.read_table(spark, sf_small, "incoming_applications")
    whole.repartition(6).write.parquet(f"{folder}/incoming_applications.parquet")
    counts = [r[count] for r in job(spark, folder, out).collect()]
    assert whole.count() in (sum(counts), max(counts))
    assert spark.read.parquet(f"{out}/table").select("epoch").distinct().count() == 1


def test_family_counts_take_small_files_together(spark, sf_small):
    folder, out = new_run_dir(spark, "tables"), new_run_dir(spark, "stream")
    tables.read_table(spark, sf_small, "network_edges").write.parquet(f"{folder}/network_edges.parquet")
    tables.read_table(spark, sf_small, "case_states").repartition(6).write.parquet(f"{folder}/case_states.parquet")
    assert rows_of(streaming.stream_family_counts(spark, folder, out).collect()) == rows_of(models.family_counts_job(spark, sf_small).collect())
    assert spark.read.parquet(f"{out}/table").select("epoch").distinct().count() == 1


def test_family_terms_add_up_to_the_score(spark, sf_small):
    terms = structure.family_score_breakdown_job(spark, sf_small).groupBy("dag_name").agg(F.sum("bdeu").alias("bdeu"), F.sum("bic").alias("bic"))
    got = {r["dag_name"]: r for r in terms.collect()}
    for kind, job in (("bdeu", structure.score_bdeu_job), ("bic", structure.score_bic_job)):
        for r in job(spark, sf_small).collect():
            assert got[r["dag_name"]][kind] == pytest.approx(r["score"], nan_ok=True)


def test_reasons_add_up_to_the_case_odds(spark, sf_small):
    reasons = {}
    for r in models.explain_case_scores_job(spark, sf_small).collect():
        reasons.setdefault(r["row_id"], []).append(r)
    prior = {r["state"]: r["prob"] for r in models.saved_network(spark, sf_small, "naive_label_bayes").cpts.filter(F.col("node") == LABEL).collect()}
    for r in models.posterior_label_with_children_job(spark, sf_small).collect():
        own = sorted(reasons[r["row_id"]], key=lambda x: x["reason"])
        assert [x["reason"] for x in own] == [1, 2, 3, 4, 5, 6] and own == sorted(own, key=lambda x: (-x["weight"], x["component"]))
        total = sum(x["weight"] for x in own) + math.log(prior["1"] / prior["0"])
        assert total == pytest.approx(math.log(r["prob"] / (1 - r["prob"])), abs=1e-6)


def test_bands_hold_every_case(spark, sf_small):
    cases = tables.read_cases(spark, sf_small)
    want = (cases.count(), cases.filter(F.col(LABEL) == 1).count())
    bands = models.calibration_by_score_band_job(spark, sf_small).groupBy("score").agg(F.sum("cases").alias("n"), F.sum("frauds").alias("f")).collect()
    assert {r["score"]: (r["n"], r["f"]) for r in bands} == dict.fromkeys(["mle", "bayes_raw", "bayes_adjusted"], want)


def test_prepared_dataset_is_a_full_sample(spark, sf_mid):
    prepared = workflows.prepare_dataset_job(spark, sf_mid)
    assert prepared.count() == 5000
    assert prepared.filter(F.col("income").isNull() | F.col("device_os").isNull()).count() == 0


def test_prepared_features_have_an_exact_test_share(spark, sf_small):
    split = {r["split"]: r["count"] for r in workflows.prepare_features_job(spark, sf_small).groupBy("split").count().collect()}
    assert split["test"] == -(-sum(split.values()) // 5)


def test_end_to_end_scores_or_quarantines_every_application(spark, sf_small):
    scored = feed.score_incoming_end_to_end_job(spark, sf_small)
    incoming = tables.load_incoming(spark, sf_small)
    unseen = feed.unseen_categories_job(spark, sf_small).collect()
    assert 0 < scored.count() < incoming.count() and unseen
    values = {(r["column_name"], r["value"]) for r in unseen}
    clean = [r[ID] for r in incoming.collect() if not any((c, r[c]) in values for c in {c for c, _ in values})]
    assert sorted(r[ID] for r in scored.collect()) == sorted(clean)
