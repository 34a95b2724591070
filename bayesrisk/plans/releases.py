"""Scoring applications on their named features, with models that are released under a name.

A model is everything fitted on a feed: fills, bin edges, network and tables.  It is
released as a numbered version (:mod:`bayesrisk.sources.releases`), so that a daily
run finds the newest one by name, and a retrained one can be compared with the
version that it replaces before anybody relies on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.functions import adjust_probability
from bayesrisk.operators import binning, inference, network, tree_network
from bayesrisk.plans.models import BAYES_THRESHOLD
from bayesrisk.schema import FEATURES, ID, LABEL, NUMERIC_FEATURES, STRING_FEATURES
from bayesrisk.sources import model_store, releases, tables
from bayesrisk.workspace import new_run_dir


@dataclass
class FeatureModel:
    """Bin edges with medians, most frequent strings, and the network over the binned features."""

    edges: binning.Edges
    modes: dict[str, str | None]
    net: inference.Network


def fit(feed: DataFrame) -> FeatureModel:
    """Fit on a feed: fills and edges on all rows, the network on those with an outcome.

    A feature without any value is no node of the network.
    """
    edges = binning.fit_edges(feed, NUMERIC_FEATURES)
    modes = network.column_modes(feed, STRING_FEATURES)
    features = [f for f in FEATURES if (edges.get(f, (None,))[0] if f in edges else modes[f]) is not None]
    strings = {f: F.coalesce(f, F.lit(modes[f])) for f in STRING_FEATURES if f in features}
    rows = feed.filter(F.col(LABEL).isin(0.0, 1.0)).select(*[strings.get(f, F.col(f)).alias(f) for f in features], F.col(LABEL).cast("byte").alias(LABEL))
    # Everything else follows from the counts, in which the rows are read once.
    pairs = tree_network.pair_counts(rows, features, LABEL, edges) if features else None
    states = network.collect_states(tree_network.feature_states(pairs, features)) if features else {}
    if states:
        dag = tree_network.best_forest(features, LABEL, tree_network.edge_gains(rows, features, LABEL, pairs=pairs))
        counts = tree_network.family_counts(pairs, features, LABEL, dag)
    else:  # no feature, or no row with an outcome
        dag = tree_network.best_forest([], LABEL, {})
        counts = network.family_counts(rows, dag)
    states[LABEL] = ["0", "1"]
    return FeatureModel(edges, modes, inference.Network(dag, states, network.fit_cpts(counts, dag, states, "bayes"), "bayes"))


def save(model: FeatureModel, path: str) -> None:
    spark = model.net.cpts.sparkSession
    binning.edges_frame(spark, model.edges).coalesce(1).write.parquet(f"{path}/bins")
    spark.createDataFrame(list(model.modes.items()), "column_name string, mode string").coalesce(1).write.parquet(f"{path}/modes")
    model_store.save_network(model.net, f"{path}/network")


def load(spark: SparkSession, path: str) -> FeatureModel:
    modes = {r["column_name"]: r["mode"] for r in spark.read.parquet(f"{path}/modes").collect()}
    return FeatureModel(binning.collect_edges(spark.read.parquet(f"{path}/bins")), modes, model_store.load_network(spark, f"{path}/network"))


def score(applications: DataFrame, model: FeatureModel, prefix: str = "") -> DataFrame:
    """Add ``known``, ``prob`` and ``pred``, each behind ``prefix``, to every application.

    Gaps and values that the model has never seen are summed out, so every row gets a
    decision and none depends on the others.
    """
    known, prob = f"{prefix}known", f"{prefix}prob"
    scored = tree_network.posterior_with_gaps(applications, model.net, LABEL, prob_col=prob, known_col=known, edges=model.edges)
    scored = scored.withColumn(prob, adjust_probability(F.col(prob))).withColumn(f"{prefix}pred", (F.col(prob) >= BAYES_THRESHOLD).cast("int"))
    return scored.select(*applications.columns, known, prob, f"{prefix}pred")


def score_named_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming applications on their own features, whatever is missing or new in them."""
    out = new_run_dir(spark, "score_named_features")
    save(fit(tables.load_applications(spark, data_dir)), f"{out}/model")
    incoming = tables.load_incoming(spark, data_dir).select(ID, *FEATURES)
    score(incoming, load(spark, f"{out}/model")).select(ID, "known", "prob", "pred").write.parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def before_latest_month(feed: DataFrame) -> DataFrame:
    """Applications from before the latest calendar month (UTC) in which any was made."""
    month = F.date_trunc("month", F.to_utc_timestamp("applied_at", F.current_timezone()))
    latest = feed.agg(F.max(month).alias("_latest"))
    return feed.join(F.broadcast(latest), month < F.col("_latest")).drop("_latest")  # one row


def compare_releases(applications: DataFrame, store: str, name: str) -> DataFrame:
    """Decisions of the newest release of a model, and of the one before, on every application.

    ``changed`` tells where they differ; with a single release it and the ``old_``
    columns are null.
    """
    spark = applications.sparkSession
    version, path = releases.find(spark, store, name)
    scored = score(applications, load(spark, path)).withColumn("version", F.lit(version))
    earlier = [v for v in releases.versions(spark, store, name) if v < version]
    if earlier:
        old, path = releases.find(spark, store, name, earlier[-1])
        scored = score(scored, load(spark, path), "old_").withColumn("old_version", F.lit(old))
    else:
        scored = scored.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("old_version", "int"), ("old_prob", "double"), ("old_pred", "int"))])
    return scored.select(ID, "version", "prob", "pred", "old_version", "old_prob", "old_pred", (F.col("pred") != F.col("old_pred")).alias("changed"))


def score_with_newest_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a model fitted before the latest month and a retrained one, and show which decisions the new one changes."""
    out = new_run_dir(spark, "score_with_newest_release")
    feed = tables.load_applications(spark, data_dir)
    earlier = before_latest_month(feed)
    for training in ([feed] if earlier.isEmpty() else [earlier, feed]):
        releases.publish(spark, f"{out}/models", "bayes", lambda path: save(fit(training), path))
    incoming = tables.load_incoming(spark, data_dir).select(ID, *FEATURES)
    compare_releases(incoming, f"{out}/models", "bayes").write.parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")
