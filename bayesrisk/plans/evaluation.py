"""Sampling jobs and train / evaluate jobs over the discretised cases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.operators import inference, metrics, network, sampling, structure
from bayesrisk.plans import models
from bayesrisk.plans.structure import SCORE_ESS, score_frame
from bayesrisk.schema import CASE_NODES, ID, LABEL
from bayesrisk.sources import model_store, sinks, tables
from bayesrisk.workspace import cut_lineage, new_run_dir

SEED = 42
SAMPLE_ROWS = 5000
TEST_SIZE = 0.2
SWEEP_RATIOS = [0.05, 0.1, 0.2, 0.3, 0.4]
SWEEP_ROWS = 500


# ---------------------------------------------------------------------------
# Sampling


def sample_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of exactly 5,000 feed rows without replacement (all rows if fewer)."""
    df = tables.read_applications(spark, data_dir)
    return sampling.sample_exact(df, SAMPLE_ROWS, SEED)


def downsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud row plus exactly two random non-fraud rows per fraud row (when available)."""
    df = tables.read_applications(spark, data_dir).select(ID, LABEL)
    return sampling.downsample(df, LABEL, 2.0, SEED)


def shuffle_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random permutation of the cases with fresh positions 0..n-1."""
    cases = tables.read_cases(spark, data_dir)
    return sampling.shuffle_positions(cases, SEED, ["row_id"]).select("position", *cases.columns)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified split with exactly ceil(20%) test cases."""
    cases = tables.read_cases(spark, data_dir)
    return sampling.train_test_split(cases, TEST_SIZE, SEED, ["row_id"]).select("row_id", "split")


# ---------------------------------------------------------------------------
# Train and evaluate the template network


def split_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with a seeded train / test split, checkpointed so both sides read one split."""
    cases = tables.read_cases(spark, data_dir)
    return cut_lineage(sampling.train_test_split(cases, TEST_SIZE, SEED, ["row_id"]))


def fit_on(split: DataFrame, dag: network.Dag, estimator: str, ess: float = 5.0) -> inference.Network:
    """Fit the network on the training cases; nodes have the states that these hold."""
    train = network.node_frame(split.filter(F.col("split") == "train"), CASE_NODES)
    states = network.collect_states(network.state_domains(train, list(dag)))
    cpts = network.fit_cpts(network.family_counts(train, dag), dag, states, estimator, ess=ess)
    return inference.Network(dag, states, cpts, estimator)


RATES = ["tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "specificity", "roc_auc"]
RATES_SCHEMA = "test_rows long, tn long, fp long, fn long, tp long, " + ", ".join(f"{c} double" for c in RATES[4:])
PREDICTION_SCHEMA = "row_id long, y_true int, y_prob double, y_pred int"


def evaluate_on_test(split: DataFrame, net: inference.Network, out: str) -> DataFrame:
    """Write per-row test predictions to ``out`` and return the one-row metrics record.

    The metrics read the written predictions, so scoring runs once.
    """
    spark = split.sparkSession
    test = split.filter(F.col("split") == "test")
    scored = models.score_with(test, net)
    preds = scored.select("row_id", F.col(LABEL).cast("int").alias("y_true"),
                          F.col("prob").alias("y_prob"), F.col("pred").alias("y_pred"))
    sinks.write_json(preds, out)
    preds = sinks.read_json(spark, out, PREDICTION_SCHEMA)
    threshold = models.BAYES_THRESHOLD if net.estimator == "bayes" else models.MLE_THRESHOLD
    rec = metrics.metrics_record(preds, "y_true", "y_pred", "y_prob").withColumnRenamed("rows", "test_rows")
    return rec.withColumn("threshold", F.lit(threshold))


def split_bdeu(split: DataFrame, dag: network.Dag, part: str = "test") -> float:
    """BDeu (ess 10) of the DAG on the train or test rows after mode filling."""
    frame = score_frame(split.filter(F.col("split") == part))
    scorer = structure.FamilyScorer(network.joint_counts(frame, CASE_NODES), CASE_NODES, "bdeu", SCORE_ESS)
    value = scorer.dag_score({n: dag.get(n, []) for n in CASE_NODES})
    scorer.joint.unpersist()
    return value


def train_and_evaluate(spark: SparkSession, data_dir: str, estimator: str, split: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """Fit the template network on the training cases and report test metrics.

    Writes per-row test predictions and the metrics record as JSON, and for
    the Bayesian estimator the fitted model tables.
    """
    out = out or new_run_dir(spark, f"train_and_evaluate_{estimator}")
    split = split if split is not None else split_cases(spark, data_dir)
    dag = models.template_dag(spark, data_dir)
    net = fit_on(split, dag, estimator)
    rec = evaluate_on_test(split, net, f"{out}/predictions")
    cols = ["test_rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "specificity",
            "roc_auc", "threshold"]
    schema = ("test_rows long, tn long, fp long, fn long, tp long, accuracy double, precision double, "
              "recall double, f1 double, specificity double, roc_auc double, threshold double")
    if estimator == "bayes":
        rec = rec.withColumn("bdeu_score_test_set", F.lit(split_bdeu(split, dag)))
        cols.append("bdeu_score_test_set")
        schema += ", bdeu_score_test_set double"
        model_store.save_network(net, f"{out}/model", cpt_counts=True)
    sinks.write_json(rec.select(*cols), f"{out}/metrics", single_file=True)
    return sinks.read_json(spark, f"{out}/metrics", schema)


def train_and_evaluate_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cases, fit BDeu CPTs of the template network, evaluate held-out cases at 0.65."""
    return train_and_evaluate(spark, data_dir, "bayes")


def train_and_evaluate_mle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cases, fit maximum-likelihood CPTs, evaluate held-out cases at 0.5."""
    return train_and_evaluate(spark, data_dir, "mle")


def compare_estimators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both estimators on one split: five metrics side by side, bayes minus mle, the better one."""
    out = new_run_dir(spark, "compare_estimators")
    split = split_cases(spark, data_dir)
    mle = train_and_evaluate(spark, data_dir, "mle", split, f"{out}/mle")
    bayes = train_and_evaluate(spark, data_dir, "bayes", split, f"{out}/bayes")
    cmp = metrics.compare_metric_rows(mle, bayes)
    sinks.write_json(cmp.orderBy("_order").drop("_order"), f"{out}/comparison", single_file=True)
    return sinks.read_json(spark, f"{out}/comparison",
                           "metric string, mle double, bayes double, difference double, better string")


def compare_structures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The template network and one learned from the training cases, fitted and measured on one split.

    Writes the learned edges, each network's test predictions and the comparison as JSON.
    """
    out = new_run_dir(spark, "compare_structures")
    split = split_cases(spark, data_dir)
    scorer = structure.FamilyScorer(network.joint_counts(score_frame(split.filter(F.col("split") == "train")), CASE_NODES),
                                    CASE_NODES, "bdeu", SCORE_ESS)
    learned, _ = structure.hill_climb(scorer, CASE_NODES)
    scorer.joint.unpersist()
    template = models.template_dag(spark, data_dir)
    for name, found in (("template", template), ("learned", learned)):
        dag = {n: found.get(n, []) for n in CASE_NODES}
        edges = [(parent, child) for child, parents in dag.items() for parent in parents]
        if name == "learned":
            sinks.write_json(spark.createDataFrame(edges, "parent string, child string"), f"{out}/learned_edges", single_file=True)
        record = evaluate_on_test(split, fit_on(split, dag, "bayes"), f"{out}/predictions/{name}")
        sinks.write_json(record.select(
            F.lit(name).alias("structure"), F.lit(len(edges)).alias("edges"), F.lit(split_bdeu(split, dag, "train")).alias("train_bdeu"),
            F.lit(split_bdeu(split, dag)).alias("test_bdeu"), "test_rows", *RATES), f"{out}/comparison/structure={name}", single_file=True)
    return sinks.read_json(spark, f"{out}/comparison", "structure string, edges long, train_bdeu double, test_bdeu double, " + RATES_SCHEMA).select(
        "structure", "edges", "train_bdeu", "test_bdeu", "test_rows", *RATES)


def backtest_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month but the first: fit on all earlier months' cases, score the month, report its metrics.

    The cases are read once and counted per month and combination of states; every
    fit and every metric works on these counts.  Months are UTC calendar months.
    """
    month = F.trunc(F.to_utc_timestamp("case_time", F.current_timezone()), "month").alias("month")
    states = [F.col(n).cast("string").alias(n) for n in CASE_NODES]
    counts = cut_lineage(tables.read_cases(spark, data_dir).filter(F.col("case_time").isNotNull())
                         .groupBy(month, *states).agg(F.count("*").alias("n")))
    dag = models.template_dag(spark, data_dir)
    months = sorted(r["month"] for r in counts.select("month").distinct().collect())
    columns = ["month", "train_rows", "prob", "pred", LABEL, "n"]
    scored = spark.createDataFrame([], "month date, train_rows long, prob double, pred int, fraud_Cases string, n long")
    for tested in months[1:]:
        train, test = counts.filter(F.col("month") < F.lit(tested)), counts.filter(F.col("month") == F.lit(tested))
        found = network.collect_states(network.state_domains(train, list(dag)))
        if len(found.get(LABEL, [])) < 2:
            result = test.withColumn("prob", F.lit(0.5)).withColumn("pred", F.lit(0))
        else:
            cpts = network.fit_cpts(network.family_counts(train, dag, weight="n"), dag, found, "bayes")
            result = models.score_with(test, inference.Network(dag, found, cpts, "bayes"))
        total = train.agg(F.sum("n").alias("train_rows"))
        scored = scored.unionByName(result.join(F.broadcast(total)).select(columns))
    y, p = F.col(LABEL) == "1", F.col("pred") == 1
    scored = cut_lineage(scored.withColumn("pos", F.when(y, F.col("n")).otherwise(0)).withColumn("neg", F.col("n") - F.col("pos")))
    rates = scored.groupBy("month", "train_rows").agg(
        F.sum("n").alias("test_rows"), F.sum(F.when(~p, F.col("neg")).otherwise(0)).alias("tn"), F.sum(F.when(p, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~p, F.col("pos")).otherwise(0)).alias("fn"), F.sum(F.when(p, F.col("pos")).otherwise(0)).alias("tp"))
    by_score = scored.groupBy("month", F.col("prob").alias("score")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return rates.select("*", *metrics.rate_columns(*map(F.col, ("tn", "fp", "fn", "tp")))).join(metrics.auc_by(by_score, "month"), "month")


# ---------------------------------------------------------------------------
# Prevalence sweep


def prevalence_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the saved template_k6_bayes model on 500-case sets at fraud ratios 5% to 40%."""
    out = new_run_dir(spark, "prevalence_sweep")
    cases = tables.read_cases(spark, data_dir)
    sizes = {}
    for r in SWEEP_RATIOS:
        pos = math.floor(round(SWEEP_ROWS * r, 9))
        sizes[str(r)] = (pos, SWEEP_ROWS - pos)
    sets = sampling.nested_samples(cases, LABEL, sizes, SEED, "sweep", ["row_id"], "ratio")
    net = models.saved_network(spark, data_dir, "template_k6_bayes")
    scored = models.score_with(sets, net)
    by_ratio = (scored.withColumn("ratio", F.col("ratio").cast("double"))
                .withColumn("_y", F.col(LABEL).cast("int")))
    y, p = F.col("_y"), F.col("pred")
    counts = by_ratio.groupBy("ratio").agg(
        F.count("*").alias("rows"), F.count_if(y == 1).alias("positives"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))
    rates = counts.select("ratio", "rows", "positives",
                          *metrics.rate_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")))
    auc = metrics.roc_auc_by(by_ratio, LABEL, "prob", "ratio")
    result = rates.join(auc, "ratio", "left").select(
        "ratio", F.col("rows").cast("long").alias("rows"), F.col("positives").cast("long").alias("positives"),
        "accuracy", "precision", "recall", "f1", "roc_auc")
    sinks.write_json(result.orderBy("ratio"), f"{out}/sweep", single_file=True)
    return sinks.read_json(spark, f"{out}/sweep", "ratio double, rows long, positives long, accuracy double, "
                           "precision double, recall double, f1 double, roc_auc double")

