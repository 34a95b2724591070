"""Queries without a fixed answer, checked by brute force, stated error bounds or laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayesrisk.operators import impute, structure
from bayesrisk.plans import evaluation, feed
from bayesrisk.plans import structure as structure_jobs
from bayesrisk.schema import CASE_NODES, ID, NUMERIC_FEATURES, STRING_FEATURES
from bayesrisk.sources import tables


def test_edge_move_deltas_equal_full_rescoring(spark, sf_small):
    moves = {r["move_order"]: r for r in structure_jobs.score_edge_moves_job(spark, sf_small).collect()}
    scorer = structure_jobs.case_scorer(spark, sf_small)
    from bayesrisk.plans.models import template_dag

    start = template_dag(spark, sf_small)
    dag = {n: start.get(n, []) for n in CASE_NODES}
    base = scorer.dag_score(dag)
    legal = structure.legal_moves(dag, CASE_NODES)
    assert len(legal) == len(moves)
    for m in legal:
        after = structure.apply_move(dag, m)
        assert moves[m.order]["delta"] == pytest.approx(scorer.dag_score(after) - base, abs=1e-6)
    best = [r for r in moves.values() if r["best"]]
    assert len(best) == 1
    top = max(r["delta"] for r in moves.values())
    assert best[0]["delta"] >= top - 1e-9
    assert all(r["delta"] < top - 1e-9 for r in moves.values() if r["move_order"] < best[0]["move_order"])


def test_approx_cardinality_within_bounds(spark, sf_small):
    got = {r["column_name"]: r for r in feed.column_cardinality_approx_job(spark, sf_small).collect()}
    df = tables.read_applications(spark, sf_small)
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
    for c in df.columns:
        n = exact[c]
        if n <= 100:
            assert got[c]["approx_distinct"] == n, c
        else:
            assert abs(got[c]["approx_distinct"] - n) <= 0.05 * n, c
        assert got[c]["too_wide"] == (got[c]["approx_distinct"] > 1000)


def test_approx_bins_close_to_exact(spark, sf_mid):
    exact = feed.quantile_bins_job(spark, sf_mid).alias("e")
    approx = feed.quantile_bins_approx_job(spark, sf_mid).alias("a")
    n = exact.count()
    both = exact.withColumn("_r", F.monotonically_increasing_id()).join(
        approx.withColumn("_r", F.monotonically_increasing_id()), "_r")
    diffs = both.agg(*[F.count_if(F.col(f"e.{c}") != F.col(f"a.{c}")).alias(c) for c in NUMERIC_FEATURES]).first()
    for c in NUMERIC_FEATURES:
        assert diffs[c] <= 0.002 * n, c


def test_pca_matches_numpy(spark, sf_small):
    prepared, model = feed.fit_feed_pca(spark, sf_small)
    x = np.array([[r[c] for c in NUMERIC_FEATURES] for r in prepared.collect()])
    vals = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert model.eigenvalues == pytest.approx(np.clip(vals, 0, None), abs=1e-10)
    spectrum = sorted(feed.pca_spectrum_job(spark, sf_small).collect(), key=lambda r: r["component"])
    assert sum(r["ratio"] for r in spectrum) == pytest.approx(1.0)
    k = sum(r["kept"] for r in spectrum)
    assert 4 <= k <= 10
    proj = feed.pca_project_job(spark, sf_small)
    stats = {r["component"]: r for r in proj.groupBy("component").agg(
        F.avg("value").alias("m"), F.var_samp("value").alias("v")).collect()}
    white = {r["component"]: r for r in feed.pca_project_whitened_job(spark, sf_small).groupBy("component").agg(
        F.avg("value").alias("m"), F.var_samp("value").alias("v")).collect()}
    for i in range(k):
        assert stats[i]["m"] == pytest.approx(0.0, abs=1e-9)
        assert stats[i]["v"] == pytest.approx(model.eigenvalues[i], rel=1e-9)
        assert white[i]["v"] == pytest.approx(1.0, rel=1e-9)


def test_encoded_features_laws(spark, sf_small):
    enc = feed.encode_features_job(spark, sf_small)
    rows = tables.read_applications(spark, sf_small).count()
    per_row = enc.groupBy(ID).count()
    assert per_row.agg(F.sum("count")).first()[0] == enc.count()
    # Re-delivered copies share an id, so sums are taken per copy.
    copies = tables.read_applications(spark, sf_small).groupBy(ID).agg(F.count("*").alias("k"))
    for c in STRING_FEATURES:
        sums = (enc.filter(F.col("feature").startswith(c + "_")).groupBy(ID).agg(F.sum("value").alias("s"))
                .join(copies, ID).withColumn("s", F.col("s") / F.col("k")))
        assert sums.filter(~F.col("s").isin(0.0, 1.0)).count() == 0
    assert enc.select("feature").distinct().count() * rows == enc.count()


def test_encoding_deals_out_the_rows_of_a_single_file(spark, sf_small):
    """A row becomes hundreds, so a small file must not end up in one task."""
    assert tables.read_applications(spark, sf_small).rdd.getNumPartitions() == 1
    sizes = feed.encode_features_job(spark, sf_small).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_iterative_imputation_recovers_a_linear_relation(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=400)
    b = rng.normal(size=400)
    c = 2.0 * a - 3.0 * b + 1.0
    data = [(int(i), float(a[i]), float(b[i]), None if i % 10 == 0 else float(c[i])) for i in range(400)]
    df = spark.createDataFrame(data, "id long, a double, b double, c double")
    out = {r["id"]: r for r in impute.iterative_impute(df, ["a", "b", "c"]).collect()}
    for i in range(400):
        assert out[i]["a"] == a[i] and out[i]["b"] == b[i]
        assert out[i]["c"] == pytest.approx(c[i], abs=1e-3)


def test_compare_estimators_law(spark, sf_small):
    rows = evaluation.compare_estimators_job(spark, sf_small).collect()
    assert [r["metric"] for r in rows] == ["accuracy", "precision", "recall", "f1", "roc_auc"]
    for r in rows:
        if r["mle"] is not None and r["bayes"] is not None:
            assert r["difference"] == pytest.approx(r["bayes"] - r["mle"])
            assert r["better"] == ("bayes" if r["difference"] > 0 else "mle" if r["difference"] < 0 else "tie")
