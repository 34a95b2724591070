"""Draws of whole rows: exact sizes, all columns, and no dependence on the table's layout."""

from collections import Counter

from pyspark.sql import functions as F

from bayesrisk.operators import sampling
from bayesrisk.plans import evaluation
from bayesrisk.sources import tables


def test_sample_keeps_rows_whole_whatever_the_layout(spark):
    rows = [(i % 40, None if i % 3 else i % 5, "x" * (i % 2), None) for i in range(200)]  # rows repeat, with gaps
    df = spark.createDataFrame(rows, "a long, b long, c string, d double")
    draws = [Counter(map(tuple, sampling.sample_exact(d, 60, 7).collect())) for d in (df.repartition(1), df.repartition(5, "c"), df.orderBy("b"))]
    assert draws[0] == draws[1] == draws[2] and sum(draws[0].values()) == 60
    assert not draws[0] - Counter(rows) and draws[0] != Counter(map(tuple, sampling.sample_exact(df, 60, 8).collect()))
    assert Counter(map(tuple, sampling.sample_exact(df, 999, 7).collect())) == Counter(rows)
    assert sampling.sample_exact(df.limit(0), 5).collect() == []


def test_rows_that_differ_only_in_where_they_have_gaps_are_different(spark):
    df = spark.createDataFrame([(1, None), (None, 1)] * 10, "a long, b long")
    assert Counter(map(tuple, sampling.sample_exact(df, 20).collect())) == {(1, None): 10, (None, 1): 10}


def test_sampling_jobs_return_all_columns(spark, odd_dir, sf_small):
    feed, cases = tables.read_applications(spark, sf_small), tables.read_cases(spark, odd_dir)
    sample = evaluation.sample_exact_job(spark, sf_small)
    assert sample.schema == feed.schema and sample.count() == min(5000, feed.count()) and sample.exceptAll(feed).count() == 0
    shuffled = evaluation.shuffle_rows_job(spark, odd_dir)
    assert shuffled.columns == ["position", *cases.columns] and shuffled.drop("position").exceptAll(cases).count() == 0
    assert sorted(r[0] for r in shuffled.select("position").collect()) == list(range(cases.count()))


def test_only_rows_with_copies_are_moved_to_be_numbered(spark, monkeypatch):
    df = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id")).otherwise(-1).alias("a"), F.lit("x").alias("b"))
    keyed = sampling.with_keys(df, 7, "test").collect()
    single = [r["a"] for r in keyed if r["a"] >= 0]
    assert single == list(range(990)) and len(keyed) == 1000  # in the order of the table
    assert len({r[sampling.KEY] for r in keyed}) == 1000  # copies too have keys of their own
    monkeypatch.setattr(sampling, "BROADCAST_FINGERPRINTS", 0)
    assert Counter(map(tuple, sampling.with_keys(df, 7, "test").collect())) == Counter(map(tuple, keyed))
