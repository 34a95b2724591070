"""Released models and the network over named features."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from test_elimination import random_network, summed

from bayesrisk.operators import binning, network, tree_network
from bayesrisk.plans import releases as plans
from bayesrisk.schema import FEATURES, ID
from bayesrisk.sources import releases, tables


def test_only_whole_releases_exist(spark, tmp_path):
    store, write = f"{tmp_path}/store", lambda n: lambda path: spark.range(n).write.parquet(f"{path}/table")
    with pytest.raises(LookupError):
        releases.find(spark, store, "bayes")
    assert releases.publish(spark, store, "bayes", write(1)) == 1

    def breaks_off(path):
        write(5)(path)
        assert releases.versions(spark, store, "bayes") == [1]  # not seen while it is written
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        releases.publish(spark, store, "bayes", breaks_off)
    assert releases.publish(spark, store, "bayes", write(3)) == 3 and releases.publish(spark, store, "mle", write(2)) == 1
    other = spark.newSession()
    assert releases.versions(other, store, "bayes") == [1, 3]
    read = lambda *which: other.read.parquet(releases.find(other, store, "bayes", *which)[1] + "/table").count()
    assert (read(), read(1)) == (3, 1)
    with pytest.raises(LookupError):
        releases.find(other, store, "bayes", 2)


def test_counts_of_pairs_hold_states_and_families(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(*[rng.choice(["x", "y", "é"][:k]) for k in (3, 2, 1, 3)], str(rng.randrange(2))) for _ in range(300)]
    df, features = spark.createDataFrame(rows, "a string, c string, n string, z string, m string").repartition(3), ["z", "a", "n", "c"]
    monkeypatch.setattr(tree_network, "COUNTED_ROWS", 40)  # several parts in each task
    pairs = tree_network.pair_counts(df, features, "m")
    as_set = lambda counts: {tuple(map(str, r)) for r in counts.select("node", "parent_states", "state", "n").collect()}
    for dag in ({"m": [], "z": ["m"], "a": ["m", "z"], "n": ["a", "m"], "c": ["m", "z"]}, {"m": [], "a": ["m"], "z": ["a", "m"], "n": ["m"], "c": ["a", "m"]}):
        assert as_set(tree_network.family_counts(pairs, features, "m", dag)) == as_set(network.family_counts(df, dag))
    assert network.collect_states(tree_network.feature_states(pairs, features)) == network.collect_states(network.state_domains(df, features))


def test_best_forest_has_the_highest_score(spark):
    rng, rows = random.Random(1), []
    for _ in range(400):
        y, a = rng.randrange(2), rng.randrange(3)
        b = a if rng.random() < 0.7 else rng.randrange(3)
        rows.append((str(y), str(a), str(b), str(rng.randrange(2)), str((b + y) % 3 if rng.random() < 0.5 else 0)))
    df = spark.createDataFrame(rows, "y string, a string, b string, c string, d string")
    features = list("abcd")
    dag = tree_network.best_forest(features, "y", tree_network.edge_gains(df, features, "y"))
    families = [(f, ("y",)) for f in features] + [(f, tuple(sorted(("y", g)))) for f, g in itertools.permutations(features, 2)]
    score = network.family_scores(network.joint_counts(df, ["y", *features]), families, {"y": 2, "a": 3, "b": 3, "c": 2, "d": 3})
    has_cycle = lambda up: any(len({f, up[f], up.get(up[f]), up.get(up.get(up[f]))}) < 4 and f in (up[f], up.get(up[f]), up.get(up.get(up[f])), up.get(up.get(up.get(up[f])))) for f in features if up[f])
    best = max(sum(score[f, tuple(sorted(["y", *([g] if g else [])]))] for f, g in zip(features, ups))
               for ups in itertools.product([None, *features], repeat=4)
               if all(f != g for f, g in zip(features, ups)) and not has_cycle(dict(zip(features, ups))))
    assert dag["y"] == [] and sum(score[f, tuple(dag[f])] for f in features) == pytest.approx(best, abs=1e-6)


def test_unknown_features_are_summed_out(spark, monkeypatch):
    monkeypatch.setattr(tree_network, "CELLS", 20)  # several slices of rows
    parents = {"y": [], "a": ["y"], "b": ["a", "y"], "c": ["b", "y"], "d": ["b", "y"], "e": ["y"]}
    net, joint = random_network(spark, parents, {"a": 3, "b": 4, "c": 2, "d": 3, "e": 2}, 5, missing=0.2)
    rng = random.Random(6)
    rows = [tuple(rng.choice([None, "never seen", *net.states[n], *net.states[n]]) for n in "abcde") for _ in range(60)] + [(None,) * 5]
    scored = tree_network.posterior_with_gaps(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in "abcde")), net, "y").collect()
    assert len(scored) == 61
    for r in scored:
        known = {n: r[n] for n in "abcde" if r[n] in net.states[n]}
        assert r["known"] == len(known) and r["prob"] == pytest.approx(summed(net, joint, known), abs=1e-12)


def test_newest_release_decides_like_its_model(spark, sf_small):
    both = plans.score_with_newest_release_job(spark, sf_small).collect()
    key = lambda r: (r[ID], r["prob"], r["pred"])
    assert sorted(map(key, both)) == sorted(map(key, plans.score_named_features_job(spark, sf_small).collect()))
    assert {(r["version"], r["old_version"]) for r in both} == {(2, 1)} and all(r["changed"] == (r["pred"] != r["old_pred"]) for r in both)
    assert len(both) == tables.load_incoming(spark, sf_small).count()


def test_odd_feed_can_be_scored(spark, odd_dir):
    feed = tables.load_applications(spark, odd_dir).withColumn("income", F.lit(None).cast("double"))
    incoming = tables.load_incoming(spark, odd_dir).select(ID, *FEATURES)
    model = plans.fit(feed)
    assert "income" not in model.net.nodes
    rows = plans.score(incoming, model).collect()
    assert len(rows) == incoming.count() and all(0 < r["prob"] < 1 and r["known"] < 30 for r in rows)


def test_features_are_binned_while_they_are_counted(spark):
    numbers = [None, float("nan"), 1.0, 2.0, 2.5, 9.0]
    df = spark.createDataFrame([(x, "ab"[i % 2], str(i % 2)) for i, x in enumerate(numbers)], "x double, s string, y string")
    edges = {"x": (2.0, 1.0, 2.5)}
    binned = binning.apply_edges(df, edges)
    assert set(tree_network.pair_counts(df, ["x", "s"], "y", edges).collect()) == set(tree_network.pair_counts(binned, ["x", "s"], "y").collect())


def test_fitting_writes_counts_and_no_rows(spark, sf_small):
    feed = tables.load_applications(spark, sf_small)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    written = []
    for copies in (1, 40):
        before = size()
        plans.fit(feed.crossJoin(spark.range(copies).select()))
        written.append(size() - before)
    assert written[1] < 3 * written[0]
