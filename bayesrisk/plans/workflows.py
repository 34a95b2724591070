"""End-to-end workflows: dataset preparation, feature preparation, transforming
new applications, and learning plus evaluating a network.

The feature preparation (:mod:`bayesrisk.operators.preparation`) is fitted once,
saved with the network and applied to new rows exactly as to the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.functions import adjust_probability
from bayesrisk.operators import impute, inference, metrics, network, preparation, profile, sampling, structure
from bayesrisk.plans import models
from bayesrisk.plans.evaluation import RATES, RATES_SCHEMA
from bayesrisk.schema import APPLICATION_SCHEMA, BIN_LABELS, ID, LABEL, NUMERIC_FEATURES, STRING_FEATURES
from bayesrisk.sources import model_store, sinks, tables
from bayesrisk.workspace import cut_lineage, new_run_dir

SEED = 42


def prepare_cases(spark: SparkSession, data_dir: str, **options) -> tuple[preparation.Preparation, DataFrame]:
    """Prepared discrete cases of the feed with a seeded 20% test split."""
    fitted, cases = preparation.fit(tables.load_applications(spark, data_dir), seed=SEED, **options)
    return fitted, cut_lineage(sampling.train_test_split(cases, 0.2, SEED))


def prepare_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit roles, scaling, one-hot, downsampling, PCA and bins on the feed; discrete train and test cases."""
    fitted, split = prepare_cases(spark, data_dir)
    return split.select(ID, "split", *fitted.components, LABEL)


def prepare_features_fixed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older fixed form on the feed: named categoricals, every number scaled, ratio 2, seven components."""
    fitted, split = prepare_cases(spark, data_dir, n_components=7, scale_all=True, first=1)
    return split.select(ID, "split", *fitted.components, LABEL)


def write_known(rows: DataFrame, path: str) -> DataFrame:
    """Write prepared rows with a category that was never fitted to ``path``; returns the others."""
    rows = cut_lineage(rows)
    rows.filter("_unseen").drop("_unseen").write.parquet(path)
    return rows.filter("NOT _unseen").drop("_unseen")


def transform_new_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the preparation fitted on the feed to incoming applications; unseen categories are quarantined."""
    out = new_run_dir(spark, "transform_new_data")
    fitted, _ = preparation.fit(tables.load_applications(spark, data_dir), seed=SEED)
    known = write_known(preparation.apply(tables.load_incoming(spark, data_dir), fitted), f"{out}/quarantined")
    known.select(ID, LABEL, *fitted.components).write.parquet(f"{out}/cases")
    return spark.read.parquet(f"{out}/cases")


def fit_label(cases: DataFrame, components: list[str], estimator: str) -> inference.Network:
    """A network in which every component is a parent of the label, fitted on binned cases."""
    dag = {**{c: [] for c in components}, LABEL: sorted(components)}
    states = {**{c: sorted(BIN_LABELS) for c in components}, LABEL: ["0", "1"]}
    counts = network.family_counts(network.node_frame(cases, list(dag)), dag)
    return inference.Network(dag, states, network.fit_cpts(counts, dag, states, estimator), estimator)


def save_scoring_model(feed: DataFrame, path: str) -> None:
    """Fit the preparation and the label's network on labelled applications and save both below ``path``."""
    fitted, cases = preparation.fit(feed, seed=SEED)
    preparation.save(fitted, f"{path}/preparation")
    model_store.save_network(fit_label(cases, fitted.components, "bayes"), f"{path}/network", cpt_counts=True)


def score_with_saved(incoming: DataFrame, path: str, out: str, refuse_unseen: bool = False) -> DataFrame:
    """Score applications from a saved model alone and write the decisions below ``out``.

    Rows with a category that was never fitted go to ``quarantined``; with
    ``refuse_unseen`` they stop the batch with a ``ValueError`` instead.
    """
    spark = incoming.sparkSession
    fitted = preparation.load(spark, f"{path}/preparation")
    known = write_known(preparation.apply(incoming, fitted, refuse_unseen), f"{out}/quarantined")
    fraud = F.col("state") == "1"
    # At most three states to the power of ten components.
    table = F.broadcast(model_store.read_cpt_table(spark, f"{path}/network").filter(F.col("node") == LABEL).groupBy("parent_states").agg(
        F.sum("n").alias("support"), F.sum(F.when(fraud, F.col("n"))).alias("support_frauds"), F.max(F.when(fraud, F.col("prob"))).alias("raw")))
    none = F.lit(0).cast("long")
    prob = adjust_probability(F.coalesce("raw", F.lit(0.5)))
    scored = known.withColumn("parent_states", F.array(*sorted(fitted.components))).join(table, "parent_states", "left").select(
        ID, F.array(*fitted.components).alias("states"), F.coalesce("support", none).alias("support"),
        F.coalesce("support_frauds", none).alias("support_frauds"), prob.alias("prob"),
        (prob >= models.BAYES_THRESHOLD).cast("int").alias("pred"))
    scored.write.parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def score_with_saved_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save everything fitted on the feed, then score incoming applications from the saved tables, as a daily run does."""
    out = new_run_dir(spark, "score_with_saved_preparation")
    save_scoring_model(tables.load_applications(spark, data_dir), f"{out}/model")
    return score_with_saved(tables.load_incoming(spark, data_dir), f"{out}/model", out)


def train_both_estimators(feed: DataFrame) -> DataFrame:
    """Prepare labelled applications, fit both estimators on one split and report each one's test metrics.

    Saves both networks, and writes each record and the differences (bayes minus mle) as JSON.
    """
    spark = feed.sparkSession
    out = new_run_dir(spark, "train_both_estimators")
    fitted, cases = preparation.fit(feed, seed=SEED)
    preparation.save(fitted, f"{out}/preparation")
    split = cut_lineage(sampling.train_test_split(cases, 0.2, SEED))
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    schema = f"estimator string, train_rows long, {RATES_SCHEMA}, threshold double"
    for estimator, threshold in (("mle", models.MLE_THRESHOLD), ("bayes", models.BAYES_THRESHOLD)):
        net = fit_label(train, fitted.components, estimator)
        model_store.save_network(net, f"{out}/{estimator}", cpt_counts=True)
        record = metrics.metrics_record(models.score_with(test, net, fitted.components), LABEL, "pred", "prob")
        sinks.write_json(record.select(F.lit(train.count()).alias("train_rows"), F.col("rows").alias("test_rows"), *RATES,
                                       F.lit(threshold).alias("threshold")), f"{out}/metrics/estimator={estimator}", single_file=True)
    records = sinks.read_json(spark, f"{out}/metrics", schema).select("estimator", "train_rows", "test_rows", *RATES, "threshold")
    mle, bayes = (records.filter(F.col("estimator") == e) for e in ("mle", "bayes"))
    sinks.write_json(metrics.compare_metric_rows(mle, bayes).orderBy("_order").drop("_order"), f"{out}/comparison", single_file=True)
    return records


def learn_and_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the feed, learn a network on training cases, fit BDeu CPTs, evaluate on test cases, save all."""
    out = new_run_dir(spark, "learn_and_evaluate")
    fitted, split = prepare_cases(spark, data_dir)
    preparation.save(fitted, f"{out}/preparation")
    nodes = fitted.components + [LABEL]
    train = network.node_frame(split.filter(F.col("split") == "train"), nodes)
    scorer = structure.FamilyScorer(network.joint_counts(network.fill_with_modes(train, nodes), nodes), nodes)
    dag, trace = structure.hill_climb(scorer, nodes)
    scorer.joint.unpersist()
    states = network.collect_states(network.state_domains(network.node_frame(split, nodes), nodes))
    cpts = network.fit_cpts(network.family_counts(train, dag), dag, states, "bayes", ess=5.0)
    net = inference.Network(dag, states, cpts, "bayes")
    model_store.save_network(net, f"{out}/model")
    test = split.filter(F.col("split") == "test")
    scored = inference.posterior(test, net, LABEL, fitted.components, prob_col="raw_prob")
    scored = scored.withColumn("prob", adjust_probability(F.col("raw_prob")))
    scored = scored.withColumn("pred", (F.col("prob") >= F.lit(models.BAYES_THRESHOLD)).cast("int"))
    preds = scored.select(ID, F.col(LABEL).cast("int").alias("y_true"), F.col("prob").alias("y_prob"),
                          F.col("pred").alias("y_pred"))
    sinks.write_json(preds, f"{out}/predictions")
    preds = sinks.read_json(spark, f"{out}/predictions", "application_id long, y_true int, y_prob double, y_pred int")
    rec = metrics.metrics_record(preds, "y_true", "y_pred", "y_prob").withColumn(
        "edges", F.lit(sum(len(p) for p in dag.values())))
    sinks.write_json(rec, f"{out}/metrics", single_file=True)
    spark.createDataFrame([(s.step, s.move, s.parent, s.child, s.delta, s.score) for s in trace],
                          "step int, move string, parent string, child string, delta double, score double") \
        .coalesce(1).write.json(f"{out}/search_trace")
    return sinks.read_json(spark, f"{out}/metrics", sinks.METRICS_RECORD_SCHEMA + ", edges long")


def prepare_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, profile missing cells, sample 5,000 rows, fill by chained regression and mode, write CSV, report balance."""
    out = new_run_dir(spark, "prepare_dataset")
    feed = tables.load_applications(spark, data_dir)
    profile.null_profile(tables.read_applications(spark, data_dir)).coalesce(1).write.json(f"{out}/null_profile")
    sample = cut_lineage(sampling.sample_exact(feed, 5000, SEED))
    filled = impute.iterative_impute(sample, NUMERIC_FEATURES)
    filled = impute.fill_modes(filled, STRING_FEATURES)
    filled = filled.select(*[F.col(f.name).cast(f.dataType) if f.name not in NUMERIC_FEATURES else F.col(f.name)
                             for f in APPLICATION_SCHEMA.fields])
    sinks.write_csv(filled, f"{out}/prepared")
    prepared = sinks.read_csv(spark, f"{out}/prepared", filled.schema)
    profile.class_balance(prepared, LABEL).coalesce(1).write.json(f"{out}/class_balance")
    return prepared
