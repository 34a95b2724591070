"""The saved feature preparation, and the jobs that fit, test and reuse it."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayesrisk.operators import binning
from bayesrisk.plans import evaluation, workflows
from bayesrisk.schema import CASE_COMPONENTS, ID, LABEL
from bayesrisk.sources import tables
from bayesrisk.workspace import new_run_dir


@pytest.fixture(scope="module")
def many_spellings(spark, sf_small):
    """The feed many times over; most rows have a device spelling of their own, made up for the test."""
    feed = tables.load_applications(spark, sf_small)
    copies = -(-15_000 // feed.count())
    own = F.concat(F.lit("os "), F.col(ID).cast("string"), F.lit("/"), F.col("copy").cast("string"))
    return (feed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            .withColumn("device_os", F.when(F.col("copy") > 1, own).otherwise(F.col("device_os"))).drop("copy"))


def test_edges_of_several_numbers_of_bins_are_those_of_each(spark):
    rows = spark.createDataFrame([(None if i % 7 == 0 else float(i * i % 101), float(i % 3)) for i in range(200)], "x double, y double")
    numbers = [2, 3, 5]
    for bins, edges in zip(numbers, binning.fit_each_edges(rows, ["x", "y"], numbers)):
        for c in ("x", "y"):
            known = [r[c] for r in rows.collect() if r[c] is not None]
            filled = known + [np.median(known)] * (200 - len(known))
            assert edges[c] == pytest.approx((np.median(known), *np.quantile(filled, [i / bins for i in range(1, bins)])))


def test_daily_run_scores_quarantines_or_refuses(spark, sf_small):
    out = new_run_dir(spark, "daily")
    workflows.save_scoring_model(tables.load_applications(spark, sf_small), f"{out}/model")
    incoming = tables.load_incoming(spark, sf_small)
    odd = incoming.limit(1).withColumn("payment_type", F.lit("never seen")).withColumn("device_os", F.lit(None).cast("string"))
    scored = {r[ID]: r for r in workflows.score_with_saved(incoming, f"{out}/model", f"{out}/all").collect()}
    quarantined = spark.read.parquet(f"{out}/all/quarantined").count()
    assert scored and workflows.score_with_saved(incoming, f"{out}/model", f"{out}/again").count() + quarantined == incoming.count()
    few = workflows.score_with_saved(incoming.filter(F.col(ID) % 7 == 0), f"{out}/model", f"{out}/few").collect()
    assert few and all(scored[r[ID]] == r for r in few)
    for r in scored.values():
        a = 5 / (2 * 3 ** len(r["states"]))
        p = (r["support_frauds"] + a) / (r["support"] + 2 * a)
        assert r["prob"] == pytest.approx(min(0.95, 0.98 * p) if p > 0.7 else max(0.05, 1.05 * p) if p < 0.3 else p)
    with pytest.raises(ValueError, match="payment_type.*never seen"):
        workflows.score_with_saved(odd, f"{out}/model", f"{out}/refused", refuse_unseen=True)


def test_backtest_uses_earlier_months_only(spark, sf_small):
    cases = [r for r in tables.read_cases(spark, sf_small).collect() if r["case_time"] is not None]
    month = lambda r: r["case_time"].strftime("%Y-%m-01")
    parents = sorted(CASE_COMPONENTS)
    got = {str(r["month"]): r for r in evaluation.backtest_by_month_job(spark, sf_small).collect()}
    assert sorted(got) == sorted({month(r) for r in cases})[1:]
    for tested, row in got.items():
        train = [r for r in cases if month(r) < tested]
        states = {c: sorted({r[c] for r in train if r[c] is not None}) for c in parents}
        a = 5 / (2 * np.prod([len(s) for s in states.values()]))
        seen = Counter((tuple(r[c] for c in parents), r[LABEL]) for r in train if None not in [r[c] for c in parents])
        confusion = Counter()
        for r in (r for r in cases if month(r) == tested):
            key = tuple(r[c] if r[c] in states[c] else states[c][0] for c in parents)
            frauds, others = seen[key, 1], seen[key, 0]
            p = (frauds + a) / (frauds + others + 2 * a) if len({r[LABEL] for r in train}) == 2 else 0.5
            confusion[r[LABEL], int((min(0.95, 0.98 * p) if p > 0.7 else p) >= 0.65)] += 1
        assert row["train_rows"] == len(train)
        assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (confusion[0, 0], confusion[0, 1], confusion[1, 0], confusion[1, 1])


def test_structures_share_the_test_rows(spark, sf_small):
    rows = {r["structure"]: r for r in evaluation.compare_structures_job(spark, sf_small).collect()}
    template, learned = rows["template"], rows["learned"]
    assert template["test_rows"] == learned["test_rows"] == sum(learned[c] for c in ("tn", "fp", "fn", "tp"))
    assert template["tn"] + template["fp"] == learned["tn"] + learned["fp"]
    assert learned["train_bdeu"] >= template["train_bdeu"]


def test_both_estimators_share_the_split(spark, sf_small):
    feed = tables.load_applications(spark, sf_small)
    labels = Counter(r[0] for r in feed.select(LABEL).collect())
    n = labels[1.0] + min(labels[0.0], 2 * labels[1.0])
    rows = workflows.train_both_estimators(feed).collect()
    assert [r["test_rows"] for r in rows] == [-(-n // 5)] * 2 and [r["train_rows"] for r in rows] == [n - -(-n // 5)] * 2
    assert len({r["tn"] + r["fp"] for r in rows}) == 1
