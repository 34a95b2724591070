"""Jobs that fit, score and evaluate networks over the discretised cases.

Inputs: ``case_states`` (one discretised case per row), ``network_edges``
(named DAGs) and ``saved_cpts`` (fitted models).  The label column
``fraud_Cases`` is a node with states '0' and '1'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesrisk.functions import adjust_probability
from bayesrisk.operators import inference, metrics, network
from bayesrisk.schema import CASE_COMPONENTS, CASE_NODES, LABEL
from bayesrisk.sources import model_store, sinks, tables
from bayesrisk.workspace import new_run_dir

TEMPLATE_DAG = "template_k6"
BAYES_THRESHOLD = 0.65
MLE_THRESHOLD = 0.5


# ---------------------------------------------------------------------------
# Fitting


def template_dag(spark: SparkSession, data_dir: str, dag_name: str = TEMPLATE_DAG) -> network.Dag:
    return network.collect_dag(tables.read_edges(spark, data_dir, dag_name))


def case_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node columns of ``case_states`` as strings (the label as '0' / '1')."""
    return network.node_frame(tables.read_cases(spark, data_dir), CASE_NODES)


def state_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted state list of every case node with position, cardinality and fallback flag."""
    return network.state_domains(tables.read_cases(spark, data_dir), CASE_NODES).select(
        "node", "state", "position", "cardinality", "is_fallback")


def family_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (node, parent states, state) for each node of the template network."""
    dag = template_dag(spark, data_dir)
    return network.family_counts(case_nodes(spark, data_dir), dag).select("node", "parent_states", "state", "n")


def fit_template_cpts(spark: SparkSession, data_dir: str, estimator: str, prior: str = "BDeu",
                      ess: float = 5.0, cases: DataFrame | None = None) -> DataFrame:
    """CPTs of the template network fitted on ``cases`` (default: all cases)."""
    dag = template_dag(spark, data_dir)
    frame = case_nodes(spark, data_dir) if cases is None else network.node_frame(cases, CASE_NODES)
    states = network.collect_states(network.state_domains(case_nodes(spark, data_dir), list(dag)))
    counts = network.family_counts(frame, dag)
    return network.fit_cpts(counts, dag, states, estimator, ess=ess, prior=prior)


def cpt_mle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood CPTs of the template network over all cases."""
    return fit_template_cpts(spark, data_dir, "mle").select("node", "parent_states", "state", "prob")


def cpt_bayes_bdeu_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BDeu-smoothed CPTs (equivalent sample size 5) of the template network."""
    return fit_template_cpts(spark, data_dir, "bayes", "BDeu", 5.0).select("node", "parent_states", "state", "prob")


def cpt_bayes_k2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K2-smoothed CPTs (one pseudo-count per cell) of the template network."""
    return fit_template_cpts(spark, data_dir, "bayes", "K2").select("node", "parent_states", "state", "prob")


# ---------------------------------------------------------------------------
# Scoring with saved models


def saved_network(spark: SparkSession, data_dir: str, model_name: str) -> inference.Network:
    return inference.network_from_cpt_rows(tables.read_saved_cpts(spark, data_dir, model_name))


def score_with(cases: DataFrame, net: inference.Network, observed: list[str] | None = None,
               adjust: bool | None = None, threshold: float | None = None) -> DataFrame:
    """Add ``raw_prob``, ``prob`` and ``pred`` to cases.

    ``adjust`` defaults to on for the ``bayes`` estimator; the threshold is
    0.65 for ``bayes`` and 0.5 for ``mle`` unless given.
    """
    if adjust is None:
        adjust = net.estimator == "bayes"
    if threshold is None:
        threshold = BAYES_THRESHOLD if net.estimator == "bayes" else MLE_THRESHOLD
    observed = observed if observed is not None else [c for c in CASE_COMPONENTS if c in cases.columns]
    scored = inference.posterior(cases, net, LABEL, observed, prob_col="raw_prob")
    prob = adjust_probability(F.col("raw_prob")) if adjust else F.col("raw_prob")
    return scored.withColumn("prob", prob).withColumn("pred", (F.col("prob") >= F.lit(threshold)).cast("int"))


def clean_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case components as valid evidence for template_k6_bayes; unknown values become the fallback."""
    net = saved_network(spark, data_dir, "template_k6_bayes")
    cases = tables.read_cases(spark, data_dir)
    return inference.clean_evidence(cases, net, CASE_COMPONENTS).select("row_id", *CASE_COMPONENTS)


def posterior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted fraud probability of every case under template_k6_mle."""
    net = saved_network(spark, data_dir, "template_k6_mle")
    scored = score_with(tables.read_cases(spark, data_dir), net, adjust=False)
    return scored.select("row_id", F.col("raw_prob").alias("prob"))


def posterior_label_with_children_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted fraud probability under naive_label_bayes, where the label is every component's parent."""
    net = saved_network(spark, data_dir, "naive_label_bayes")
    scored = score_with(tables.read_cases(spark, data_dir), net, adjust=False)
    return scored.select("row_id", F.col("raw_prob").alias("prob"))


def posterior_partial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability under naive_label_bayes seeing only PCA_0, PCA_1 and PCA_3."""
    net = saved_network(spark, data_dir, "naive_label_bayes")
    cases = tables.read_cases(spark, data_dir).select("row_id", "PCA_0", "PCA_1", "PCA_3")
    scored = score_with(cases, net, observed=["PCA_0", "PCA_1", "PCA_3"], adjust=False)
    return scored.select("row_id", F.col("raw_prob").alias("prob"))


def adjust_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and adjusted fraud probability of every case under template_k6_bayes."""
    net = saved_network(spark, data_dir, "template_k6_bayes")
    scored = score_with(tables.read_cases(spark, data_dir), net, adjust=True)
    return scored.select("row_id", "raw_prob", F.col("prob").alias("adjusted"))


def explain_case_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly every component of a case speaks for fraud under naive_label_bayes, strongest first.

    A component's weight is the log ratio of its state's probabilities among
    frauds and others; with the label's prior log odds they add up to the case's.
    """
    net = saved_network(spark, data_dir, "naive_label_bayes")
    label = F.element_at("parent_states", 1)
    stored = net.cpts.filter(F.col("node").isin(CASE_COMPONENTS)).groupBy(
        F.col("node").alias("component"), "state").agg(*[F.max(F.when(label == y, F.col("prob"))).alias(f"p{y}") for y in "01"])
    cases = inference.clean_evidence(tables.read_cases(spark, data_dir), net, CASE_COMPONENTS)
    items = [F.struct(F.lit(c).alias("component"), F.col(c).alias("state"), F.lit(1 / len(net.states[c])).alias("even")) for c in CASE_COMPONENTS]
    long = cases.select("row_id", F.inline(F.array(*items))).join(F.broadcast(stored), ["component", "state"], "left")  # a row per state
    p1, p0 = F.coalesce("p1", "even"), F.coalesce("p0", "even")
    weight = (F.when((p1 == 0) & (p0 == 0), 0.0).when(p0 == 0, float("inf")).when(p1 == 0, float("-inf")).otherwise(F.log(p1 / p0)))
    order = Window.partitionBy("row_id").orderBy(F.desc("weight"), "component")
    return long.select("row_id", "component", "state", weight.alias("weight")).withColumn("reason", F.row_number().over(order))


def calibration_by_score_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed fraud rate per tenth, for the mle score and the bayes score before and after adjustment."""
    cases = tables.read_cases(spark, data_dir)
    mle = score_with(cases, saved_network(spark, data_dir, "template_k6_mle"), adjust=False).select(
        LABEL, F.lit("mle").alias("score"), F.col("raw_prob").alias("p"))
    bayes = score_with(cases, saved_network(spark, data_dir, "template_k6_bayes"), adjust=True).select(
        LABEL, F.inline(F.array(F.struct(F.lit("bayes_raw").alias("score"), F.col("raw_prob").alias("p")),
                                F.struct(F.lit("bayes_adjusted").alias("score"), F.col("prob").alias("p")))))
    # Compared with the bounds themselves: 10 * p may round up across one.
    band = sum(((F.col("p") >= b / 10).cast("int") for b in range(1, 10)), F.lit(0))
    banded = mle.unionByName(bayes).groupBy("score", band.alias("band")).agg(
        F.count("*").alias("cases"), F.count_if(F.col(LABEL) == 1).alias("frauds"), F.avg("p").alias("mean_prob"))
    rate = F.col("frauds") / F.col("cases")
    return banded.select("*", rate.alias("fraud_rate"), (F.col("mean_prob") - rate).alias("gap"))


def score_cases(spark: SparkSession, data_dir: str, model_name: str = "template_k6_bayes") -> DataFrame:
    """row_id, label, prob, pred of every case under a saved model."""
    net = saved_network(spark, data_dir, model_name)
    scored = score_with(tables.read_cases(spark, data_dir), net)
    return scored.select("row_id", F.col(LABEL).cast("int").alias("label"), "prob", "pred")


def score_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every case with template_k6_bayes: evidence cleaning, posterior, adjustment, decision at 0.65."""
    return score_cases(spark, data_dir, "template_k6_bayes")


def classify_mle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud decision at 0.5 from the unadjusted template_k6_mle posterior."""
    return score_cases(spark, data_dir, "template_k6_mle").select("row_id", "prob", "pred")


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the template_k6_bayes decisions against the case labels."""
    return metrics.confusion_counts(score_cases_job(spark, data_dir), "label", "pred").select("tn", "fp", "fn", "tp")


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and specificity of the template_k6_bayes decisions."""
    m = metrics.classification_metrics(score_cases_job(spark, data_dir), "label", "pred")
    return m.select("accuracy", "precision", "recall", "f1", "specificity",
                    F.lit(BAYES_THRESHOLD).alias("threshold"))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the template_k6_bayes probabilities."""
    return metrics.roc_auc(score_cases_job(spark, data_dir), "label", "prob")


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of the template_k6_bayes probabilities."""
    return metrics.roc_curve(score_cases_job(spark, data_dir), "label", "prob")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """template_k6_mle against template_k6_bayes on all cases; written as JSON."""
    mle = score_cases(spark, data_dir, "template_k6_mle")
    bayes = score_cases(spark, data_dir, "template_k6_bayes")
    cmp = metrics.compare_metric_rows(
        metrics.metrics_record(mle, "label", "pred", "prob"),
        metrics.metrics_record(bayes, "label", "pred", "prob"))
    out = new_run_dir(spark, "compare_models")
    sinks.write_json(cmp.orderBy("_order").drop("_order"), f"{out}/comparison", single_file=True)
    return sinks.read_json(spark, f"{out}/comparison", "metric string, mle double, bayes double, difference double, better string")


def evaluate_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics record of template_k6_bayes on every case, loaded from model tables and written as JSON."""
    out = new_run_dir(spark, "evaluate_saved_model")
    net = saved_network(spark, data_dir, "template_k6_bayes")
    model_store.save_network(net, f"{out}/model")
    loaded = model_store.load_network(spark, f"{out}/model")
    scored = score_with(tables.read_cases(spark, data_dir), loaded)
    rec = metrics.metrics_record(scored, LABEL, "pred", "prob").select(
        "rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "specificity", "roc_auc")
    sinks.write_json(rec, f"{out}/metrics", single_file=True)
    return sinks.read_json(spark, f"{out}/metrics", sinks.METRICS_RECORD_SCHEMA)


def write_scored_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-case predictions of template_k6_mle written as JSON lines, plus one metrics record."""
    out = new_run_dir(spark, "write_scored_predictions")
    scored = score_cases(spark, data_dir, "template_k6_mle").select(
        "row_id", F.col("label").alias("y_true"), F.col("prob").alias("y_prob"), F.col("pred").alias("y_pred"))
    sinks.write_json(scored, f"{out}/predictions")
    predictions = sinks.read_json(spark, f"{out}/predictions", "row_id long, y_true int, y_prob double, y_pred int")
    rec = metrics.metrics_record(predictions, "y_true", "y_pred", "y_prob").withColumn(
        "threshold", F.lit(MLE_THRESHOLD))
    sinks.write_json(rec, f"{out}/metrics", single_file=True)
    return predictions


def reload_model_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """naive_label_bayes probabilities after writing the model tables and reading them back."""
    out = new_run_dir(spark, "reload_model_and_score")
    net = saved_network(spark, data_dir, "naive_label_bayes")
    model_store.save_network(net, f"{out}/model")
    loaded = model_store.load_network(spark, f"{out}/model")
    return score_with(tables.read_cases(spark, data_dir), loaded).select("row_id", "prob")


def save_model_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit BDeu CPTs of template_k6 on all cases, save edges, states and CPTs, return the saved CPTs."""
    out = new_run_dir(spark, "save_model_tables")
    dag = template_dag(spark, data_dir)
    frame = case_nodes(spark, data_dir)
    states = network.collect_states(network.state_domains(frame, list(dag)))
    cpts = network.fit_cpts(network.family_counts(frame, dag), dag, states, "bayes", ess=5.0)
    net = inference.Network(dag, states, cpts, "bayes")
    model_store.save_network(net, f"{out}/model", cpt_counts=True)
    return model_store.read_cpt_table(spark, f"{out}/model").select("node", "parent_states", "state", "n", "prob")


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the case jobs with a fixed answer.  Tables are
# registered as views under their own names.

_NODE_LIST = ", ".join(CASE_COMPONENTS)

_CASE_FAMILIES = f"""
cs AS (SELECT row_id, {_NODE_LIST}, CAST(fraud_Cases AS VARCHAR) AS fraud_Cases FROM case_states),
long AS (UNPIVOT cs ON {_NODE_LIST}, fraud_Cases INTO NAME node VALUE state),
e AS (SELECT DISTINCT parent, child FROM network_edges WHERE dag_name = 'template_k6'),
nodes AS (SELECT parent AS node FROM e UNION SELECT child FROM e),
np AS (SELECT n.node, count(e.parent) AS k FROM nodes n LEFT JOIN e ON e.child = n.node GROUP BY n.node),
pv AS (SELECT e.child AS node, l.row_id, list(l.state ORDER BY e.parent) AS parent_states, count(*) AS k
       FROM e JOIN long l ON l.node = e.parent GROUP BY e.child, l.row_id),
fc AS (SELECT l.node, coalesce(pv.parent_states, []::VARCHAR[]) AS parent_states, l.state, CAST(count(*) AS BIGINT) AS n
       FROM long l JOIN np ON np.node = l.node
       LEFT JOIN pv ON pv.node = l.node AND pv.row_id = l.row_id
       WHERE coalesce(pv.k, 0) = np.k
       GROUP BY ALL),
st AS (SELECT DISTINCT node, state FROM long),
r AS (SELECT node, count(*) AS r FROM st GROUP BY node),
q AS (SELECT n.node, coalesce(product(r.r), 1) AS q FROM nodes n LEFT JOIN e ON e.child = n.node
      LEFT JOIN r ON r.node = e.parent GROUP BY n.node),
nj AS (SELECT node, parent_states, sum(n) AS n_j FROM fc GROUP BY ALL)
"""

FAMILY_COUNTS_SQL = f"WITH {_CASE_FAMILIES}\nSELECT node, parent_states, state, n FROM fc"


def _cpt_sql(alpha: str) -> str:
    return (f"WITH {_CASE_FAMILIES}\nSELECT nj.node, nj.parent_states, st.state, "
            f"(coalesce(fc.n, 0) + {alpha}) / (nj.n_j + r.r * {alpha}) AS prob "
            "FROM nj JOIN st ON st.node = nj.node JOIN r ON r.node = nj.node JOIN q ON q.node = nj.node "
            "LEFT JOIN fc ON fc.node = nj.node AND fc.parent_states = nj.parent_states AND fc.state = st.state")


CPT_MLE_SQL = _cpt_sql("0.0")
CPT_BAYES_BDEU_SQL = _cpt_sql("(5.0 / (q.q * r.r))")
CPT_BAYES_K2_SQL = _cpt_sql("1.0")

STATE_DOMAINS_SQL = f"""
WITH {_CASE_FAMILIES}
SELECT node, state, CAST(row_number() OVER (PARTITION BY node ORDER BY state) - 1 AS INT) AS position,
       CAST(count(*) OVER (PARTITION BY node) AS INT) AS cardinality,
       row_number() OVER (PARTITION BY node ORDER BY state) = 1 AS is_fallback
FROM (SELECT DISTINCT node, state FROM long)
"""


def _clean(c: str, model: str) -> str:
    return (f"CASE WHEN {c} IN (SELECT state FROM saved_cpts WHERE model_name = '{model}' AND node = '{c}') THEN {c} "
            f"ELSE (SELECT min(state) FROM saved_cpts WHERE model_name = '{model}' AND node = '{c}') END")


CLEAN_EVIDENCE_SQL = ("SELECT row_id, " + ", ".join(f"{_clean(c, 'template_k6_bayes')} AS {c}" for c in CASE_COMPONENTS)
                      + " FROM case_states")


def _label_lookup_sql(model: str) -> str:
    """P(fraud_Cases = '1' | PCA_0..PCA_5) stored for the row's cleaned parents, or 1/2."""
    key = "[" + ", ".join(_clean(c, model) for c in CASE_COMPONENTS) + "]"
    return (f"WITH cpt AS (SELECT parent_states, prob FROM saved_cpts WHERE model_name = '{model}' "
            f"AND node = 'fraud_Cases' AND state = '1'),\n"
            f"c AS (SELECT row_id, fraud_Cases, {key} AS k FROM case_states)\n"
            "SELECT c.row_id, c.fraud_Cases, coalesce(cpt.prob, 0.5) AS p FROM c LEFT JOIN cpt ON c.k = cpt.parent_states")


def _adjust(p: str) -> str:
    return (f"CASE WHEN {p} > 0.7 THEN least(0.95, 0.98 * {p}) WHEN {p} < 0.3 THEN greatest(0.05, 1.05 * {p}) "
            f"ELSE {p} END")


POSTERIOR_SQL = f"SELECT row_id, p AS prob FROM ({_label_lookup_sql('template_k6_mle')})"
CLASSIFY_MLE_SQL = f"SELECT row_id, p AS prob, CAST(p >= 0.5 AS INT) AS pred FROM ({_label_lookup_sql('template_k6_mle')})"
ADJUST_PROBABILITY_SQL = (f"SELECT row_id, p AS raw_prob, {_adjust('p')} AS adjusted "
                          f"FROM ({_label_lookup_sql('template_k6_bayes')})")
SCORE_CASES_SQL = (f"SELECT row_id, CAST(fraud_Cases AS INT) AS label, {_adjust('p')} AS prob, "
                   f"CAST({_adjust('p')} >= 0.65 AS INT) AS pred FROM ({_label_lookup_sql('template_k6_bayes')})")

CONFUSION_MATRIX_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE label = 0 AND pred = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE label = 0 AND pred = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND pred = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 1 AND pred = 1) AS BIGINT) AS tp
FROM ({SCORE_CASES_SQL})
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
                / nullif(coalesce(tp / nullif(tp + fp, 0), 0) + coalesce(tp / nullif(tp + fn, 0), 0), 0), 0) AS f1,
       coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
       CAST(0.65 AS DOUBLE) AS threshold
FROM (SELECT CAST(tn AS DOUBLE) AS tn, CAST(fp AS DOUBLE) AS fp, CAST(fn AS DOUBLE) AS fn, CAST(tp AS DOUBLE) AS tp
      FROM ({CONFUSION_MATRIX_SQL}))
"""

ROC_AUC_SQL = f"""
WITH h AS (SELECT prob, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({SCORE_CASES_SQL}) GROUP BY prob),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM h)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""


def _naive_mass_sql(model: str, observed: list[str]) -> str:
    """P(fraud) under a model where the label is the only parent of the observed components."""
    cleaned = ", ".join(f"{_clean(c, model)} AS {c}" for c in observed)
    factors = " * ".join(
        f"coalesce((SELECT prob FROM saved_cpts p WHERE p.model_name = '{model}' AND p.node = '{c}' "
        f"AND p.parent_states = [ys.y] AND p.state = cs.{c}), 1.0 / 3)" for c in observed)
    return (f"WITH cs AS (SELECT row_id, fraud_Cases, {cleaned} FROM case_states),\n"
            "ys AS (SELECT unnest(['0', '1']) AS y),\n"
            f"m AS (SELECT cs.row_id, cs.fraud_Cases, ys.y, coalesce((SELECT prob FROM saved_cpts p WHERE "
            f"p.model_name = '{model}' AND p.node = 'fraud_Cases' AND p.state = ys.y), 0.5) * {factors} AS mass "
            "FROM cs, ys)\n"
            "SELECT row_id, any_value(fraud_Cases) AS fraud_Cases, CASE WHEN sum(mass) > 0 THEN "
            "sum(CASE WHEN y = '1' THEN mass ELSE 0 END) / sum(mass) ELSE 0.5 END AS p FROM m GROUP BY row_id")


POSTERIOR_LABEL_WITH_CHILDREN_SQL = f"SELECT row_id, p AS prob FROM ({_naive_mass_sql('naive_label_bayes', CASE_COMPONENTS)})"
POSTERIOR_PARTIAL_SQL = (f"SELECT row_id, p AS prob FROM "
                         f"({_naive_mass_sql('naive_label_bayes', ['PCA_0', 'PCA_1', 'PCA_3'])})")
RELOAD_MODEL_AND_SCORE_SQL = (f"SELECT row_id, {_adjust('p')} AS prob FROM "
                              f"({_naive_mass_sql('naive_label_bayes', CASE_COMPONENTS)})")

WRITE_SCORED_PREDICTIONS_SQL = (f"SELECT row_id, CAST(fraud_Cases AS INT) AS y_true, p AS y_prob, "
                                f"CAST(p >= 0.5 AS INT) AS y_pred FROM ({_label_lookup_sql('template_k6_mle')})")

ROC_CURVE_SQL = f"""
WITH h AS (SELECT prob AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({SCORE_CASES_SQL}) GROUP BY prob),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM h),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp,
             row_number() OVER (ORDER BY t DESC) AS idx FROM h
      UNION ALL SELECT 'Infinity'::DOUBLE, 0, 0, 0),
nb AS (SELECT t, tp, fp, idx, lag(tp) OVER (ORDER BY idx) AS tp0, lag(fp) OVER (ORDER BY idx) AS fp0,
              lead(tp) OVER (ORDER BY idx) AS tp2, lead(fp) OVER (ORDER BY idx) AS fp2 FROM c),
kept AS (SELECT * FROM nb WHERE tp0 IS NULL OR tp2 IS NULL
         OR CAST(fp - fp0 AS HUGEINT) * CAST(tp2 - tp AS HUGEINT) <> CAST(tp - tp0 AS HUGEINT) * CAST(fp2 - fp AS HUGEINT))
SELECT CAST(row_number() OVER (ORDER BY idx) - 1 AS INT) AS point, t AS threshold,
       fp / nullif(CAST(N AS DOUBLE), 0) AS fpr, tp / nullif(CAST(P AS DOUBLE), 0) AS tpr
FROM kept, tot
"""

SAVE_MODEL_TABLES_SQL = (f"WITH {_CASE_FAMILIES}\nSELECT nj.node, nj.parent_states, st.state, "
                         "CAST(coalesce(fc.n, 0) AS BIGINT) AS n, "
                         "(coalesce(fc.n, 0) + (5.0 / (q.q * r.r))) / (nj.n_j + r.r * (5.0 / (q.q * r.r))) AS prob "
                         "FROM nj JOIN st ON st.node = nj.node JOIN r ON r.node = nj.node JOIN q ON q.node = nj.node "
                         "LEFT JOIN fc ON fc.node = nj.node AND fc.parent_states = nj.parent_states AND fc.state = st.state")


def _metric_record(source: str) -> str:
    from bayesrisk.plans.feed import metrics_record_sql

    return metrics_record_sql(source, "label", "pred", "prob")


EVALUATE_SAVED_MODEL_SQL = _metric_record(SCORE_CASES_SQL)

_MLE_DECISIONS = (f"SELECT CAST(fraud_Cases AS INT) AS label, CAST(p >= 0.5 AS INT) AS pred, p AS prob "
                  f"FROM ({_label_lookup_sql('template_k6_mle')})")

COMPARE_MODELS_SQL = f"""
WITH a AS ({_metric_record(_MLE_DECISIONS)}),
b AS ({_metric_record(SCORE_CASES_SQL)}),
l AS (SELECT 'accuracy' AS metric, a.accuracy AS mle, b.accuracy AS bayes FROM a, b
      UNION ALL SELECT 'precision', a.precision, b.precision FROM a, b
      UNION ALL SELECT 'recall', a.recall, b.recall FROM a, b
      UNION ALL SELECT 'f1', a.f1, b.f1 FROM a, b
      UNION ALL SELECT 'roc_auc', a.roc_auc, b.roc_auc FROM a, b)
SELECT metric, mle, bayes, bayes - mle AS difference,
       CASE WHEN bayes - mle > 0 THEN 'bayes' WHEN bayes - mle < 0 THEN 'mle' WHEN bayes - mle = 0 THEN 'tie' END AS better
FROM l
"""


def _structure_score_sql(kind: str) -> str:
    """BDeu (ess 10) or BIC score of every stored DAG on the mode-filled cases."""
    if kind == "bdeu":
        per_j = ("lgamma(10.0 / q) - lgamma(10.0 / q + n_j) + "
                 "sum(lgamma(10.0 / (q * r) + n) - lgamma(10.0 / (q * r)))")
        per_node = "sum(t)"
    else:
        per_j = "sum(n * ln(n)) - n_j * ln(n_j)"
        per_node = "sum(t) - 0.5 * ln((SELECT count(*) FROM case_states)) * any_value(q) * (any_value(r) - 1)"
    return f"""
WITH cs AS (SELECT row_id, {_NODE_LIST}, CAST(fraud_Cases AS VARCHAR) AS fraud_Cases FROM case_states),
raw AS ({" UNION ALL ".join(f"SELECT row_id, '{n}' AS node, {n} AS state FROM cs" for n in CASE_NODES)}),
modes AS (SELECT node, state AS mode FROM (SELECT node, state, row_number() OVER (PARTITION BY node
          ORDER BY count(*) DESC, state) AS rn FROM raw WHERE state IS NOT NULL GROUP BY node, state) WHERE rn = 1),
long AS (SELECT r.row_id, r.node, coalesce(r.state, m.mode) AS state FROM raw r JOIN modes m USING (node)),
card AS (SELECT node, count(DISTINCT state) AS r FROM long GROUP BY node),
e AS (SELECT DISTINCT dag_name, parent, child FROM network_edges),
dn AS (SELECT dag_name, parent AS node FROM e UNION SELECT dag_name, child FROM e),
bad AS (SELECT DISTINCT dag_name FROM dn WHERE node NOT IN (SELECT node FROM card)),
ok AS (SELECT * FROM dn WHERE dag_name NOT IN (SELECT dag_name FROM bad)),
q AS (SELECT ok.dag_name, ok.node, coalesce(product(card.r), 1) AS q FROM ok
      LEFT JOIN e ON e.dag_name = ok.dag_name AND e.child = ok.node LEFT JOIN card ON card.node = e.parent
      GROUP BY ok.dag_name, ok.node),
pv AS (SELECT e.dag_name, e.child AS node, l.row_id, list(l.state ORDER BY e.parent) AS ps
       FROM e JOIN long l ON l.node = e.parent WHERE e.dag_name NOT IN (SELECT dag_name FROM bad)
       GROUP BY e.dag_name, e.child, l.row_id),
cells AS (SELECT ok.dag_name, ok.node, coalesce(pv.ps, []::VARCHAR[]) AS ps, l.state, count(*) AS n
          FROM ok JOIN long l ON l.node = ok.node
          LEFT JOIN pv ON pv.dag_name = ok.dag_name AND pv.node = ok.node AND pv.row_id = l.row_id
          GROUP BY ALL),
js AS (SELECT c.dag_name, c.node, c.ps, any_value(q.q) AS q, any_value(card.r) AS r, sum(c.n) AS n_j
       FROM cells c JOIN q USING (dag_name, node) JOIN card USING (node) GROUP BY c.dag_name, c.node, c.ps),
jt AS (SELECT js.dag_name, js.node, js.q, js.r, {per_j} AS t
       FROM js JOIN cells c USING (dag_name, node, ps) GROUP BY js.dag_name, js.node, js.ps, js.q, js.r, js.n_j),
nodes_score AS (SELECT dag_name, node, {per_node} AS s FROM jt GROUP BY dag_name, node)
SELECT d.dag_name, CAST(count(DISTINCT d.node) AS INT) AS nodes,
       CASE WHEN d.dag_name IN (SELECT dag_name FROM bad) THEN 'NaN'::DOUBLE
            ELSE (SELECT sum(s) FROM nodes_score ns WHERE ns.dag_name = d.dag_name) END AS score
FROM dn d GROUP BY d.dag_name
"""


SCORE_BDEU_SQL = _structure_score_sql("bdeu")
SCORE_BIC_SQL = _structure_score_sql("bic")
