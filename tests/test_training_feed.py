"""Activity before an application and the clean feed, on rows made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bayesrisk.operators import activity, spelling
from bayesrisk.plans import training_feed
from table_rows import rows_of

START = dt.datetime(2026, 1, 1)
APPLICATION = "origin string, application_id long, applied_at timestamp, received_at timestamp, device_id long, fraud boolean"


def brute_force(rows: list[tuple]) -> list[tuple]:
    out = []
    for origin, key, made, _, device, _ in rows:
        known = [r for r in rows if (r[0], r[1]) != (origin, key) and r[3] < made]
        within = lambda h: sum(made - r[3] <= dt.timedelta(hours=h) for r in known) / h
        same = [r for r in known if r[4] == device]
        of_device = [None] * 3 if device is None else [
            len(same), sum(bool(r[5]) for r in same), (made - max(r[3] for r in same)) / dt.timedelta(hours=1) if same else None]
        out.append((origin, key, within(6), within(24), within(672), *of_device))
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_activity_equals_brute_force(spark, partitions):
    """A busy device, ties in time, applications received before they were made, and exact window ends."""
    rows = []
    for i in range(160):
        made = START + dt.timedelta(hours=(i * 37) % 900 if i % 4 else 100)
        received = made + dt.timedelta(hours=[-3, 0, 5, 6, 24][i % 5])
        rows.append(("feed" if i % 3 else "incoming", i // 2, made, received, None if i % 11 == 0 else 1 if i % 3 else i % 7, i % 4 == 0 if i % 13 else None))
    rows = list({r[:2]: r for r in rows}.values())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = activity.activity_before(spark.createDataFrame(rows, APPLICATION)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_of(got) == rows_of(brute_force(rows))


def test_no_applications(spark):
    assert activity.activity_before(spark.createDataFrame([], APPLICATION)).collect() == []


def test_spellings(spark):
    rows = [("Visa",), (" visa ",), ("visa",), ("VISA",), ("VISA",), (" ",), ("b",), ("B",), ("x y",), ("x  y",), (None,)]
    bare = spark.createDataFrame(rows, "kind string").withColumn("kind", spelling.trimmed("kind"))
    out = spelling.unify_spellings(bare, ["kind"], spelling.spellings_to_replace(bare, ["kind"]))
    counts = {r["kind"]: r["count"] for r in out.groupBy("kind").count().collect()}
    assert counts == {"VISA": 5, None: 2, "B": 2, "x y": 1, "x  y": 1}


def test_clean_feed_is_stable_and_ignores_order(spark, odd_dir):
    feed = training_feed.tables.load_applications(spark, odd_dir)
    once = training_feed.clean_feed(feed)
    assert rows_of(training_feed.clean_feed(once).collect()) == rows_of(once.collect())
    assert rows_of(training_feed.clean_feed(feed.union(feed).orderBy(F.desc("application_id"))).collect()) == rows_of(once.collect())
