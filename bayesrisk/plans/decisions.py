"""Jobs that help to settle how a model decides: its prior, its threshold, and whom its errors hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.functions import as_double_missing, bin_state
from bayesrisk.operators import metrics, network
from bayesrisk.operators.ordering import running_sums
from bayesrisk.plans import models, releases
from bayesrisk.schema import CASE_COMPONENTS, LABEL
from bayesrisk.sources import tables

# Equivalent sample sizes that the prior is tried with.
SAMPLE_SIZES = [1, 5, 10, 50, 100, 500, 1000]
COST_RATIOS = [1, 2, 5, 10, 20, 50]


def leave_one_out(cases: DataFrame, parents: list[str], label: str, added: list[tuple[str, float]]) -> DataFrame:
    """Judge each case's outcome under tables fitted on all other cases, per setting.

    ``added`` names the settings and what each adds to every count.  Equal cases are
    judged as one, so only counts per combination of the parents' states are kept.
    Cases with a null parent take no part.  Columns: ``setting``, ``cases``,
    ``log_loss``, ``brier`` and ``best``; without cases, the losses are null and none is best.
    """
    outcomes = {k: F.count_if(F.col(label) == k) for k in (0, 1)}
    counts = cases.dropna(subset=parents).groupBy(*parents).agg(*[n.cast("double").alias(f"_n{k}") for k, n in outcomes.items()])
    settings = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(a)).alias("a")) for i, (_, a) in enumerate(added)])
    together = F.col("_n0") + F.col("_n1")
    others = together - 1 + 2 * F.col("a")

    def loss(of: Column, k: int) -> Column:
        return F.when(F.col(f"_n{k}") > 0, F.col(f"_n{k}") * of(F.col(f"_p{k}"))).otherwise(F.lit(0.0))

    surprise = lambda p: F.when(p <= 0, F.lit(float("inf"))).otherwise(-F.log(p))
    square = lambda p: (1 - p) * (1 - p)
    tried = counts.select("_n0", "_n1", F.inline(settings)).select(
        "*", *[F.coalesce(F.try_divide(F.col(f"_n{k}") - 1 + F.col("a"), others), F.lit(0.5)).alias(f"_p{k}") for k in (0, 1)])
    sums = {r["i"]: r for r in tried.groupBy("i").agg(  # one row per setting
        F.sum(together).alias("cases"), *[F.sum(loss(f, 0) + loss(f, 1)).alias(n) for n, f in (("log", surprise), ("square", square))]).collect()}
    best = min(sums, key=lambda i: (sums[i]["log"], i), default=None)
    rows = [(name, int(sums[i]["cases"]), sums[i]["log"] / sums[i]["cases"], sums[i]["square"] / sums[i]["cases"], i == best)
            if i in sums else (name, 0, None, None, False) for i, (name, _) in enumerate(added)]
    return cases.sparkSession.createDataFrame(rows, "setting string, cases long, log_loss double, brier double, best boolean")


def choose_prior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of each prior and strength on every case, judged by a model fitted on all others."""
    cases = tables.read_cases(spark, data_dir)
    states = network.state_domains(cases, CASE_COMPONENTS).groupBy("node").count().collect()
    combinations = 1.0
    for row in states:
        combinations *= row["count"]
    added = [("mle", 0.0), ("K2", 1.0)] + [(f"BDeu {size}", size / (2 * combinations)) for size in SAMPLE_SIZES]
    return leave_one_out(cases, CASE_COMPONENTS, LABEL, added)


def cheapest_thresholds(scored: DataFrame, truth: str, score: str, usual: float, ratios: list[int]) -> DataFrame:
    """The threshold with the lowest cost for each price of a missed fraud, a false alarm costing 1.

    Rows from the threshold up are flagged; infinity flags none.  Among equally cheap
    thresholds the highest wins.  Columns: ``cost_ratio``, ``threshold``, ``fp``,
    ``fn``, ``cost`` and ``usual_cost``, the cost at ``usual``.
    """
    counts = metrics.score_histogram(scored, truth, score).cache()
    above = F.col("score") >= usual
    totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("_frauds"), F.coalesce(F.sum(F.when(above, F.col("neg"))), F.lit(0)).alias("_usual_fp"),
                        F.coalesce(F.sum(F.when(~above, F.col("pos"))), F.lit(0)).alias("_usual_fn"))
    flagged = running_sums(counts, "score", ["pos", "neg"], descending=True).select("score", "cum_pos", "cum_neg")
    none = totals.select(F.lit(float("inf")).alias("score"), F.lit(0).cast("long").alias("cum_pos"), F.lit(0).cast("long").alias("cum_neg"))
    ratio, fp, fn = F.col("cost_ratio"), F.col("cum_neg"), F.col("_frauds") - F.col("cum_pos")
    candidates = (flagged.unionByName(none).join(F.broadcast(totals))  # one row
                  .select("*", F.explode(F.array(*[F.lit(r) for r in ratios])).alias("cost_ratio")))
    best = F.min(F.struct((fp + ratio * fn).alias("cost"), (-F.col("score")).alias("below"), fp.alias("fp"), fn.alias("fn")))
    usual_cost = F.first(F.col("_usual_fp") + ratio * F.col("_usual_fn"))
    chosen = candidates.groupBy("cost_ratio").agg(best.alias("_b"), usual_cost.alias("usual_cost"))
    return chosen.select("cost_ratio", (-F.col("_b.below")).alias("threshold"), "_b.fp", "_b.fn", "_b.cost", "usual_cost")


def cheapest_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both saved template models' cheapest thresholds at six prices of a missed fraud."""
    cases = tables.read_cases(spark, data_dir)
    plain = models.score_with(cases, models.saved_network(spark, data_dir, "template_k6_mle"), adjust=False)
    adjusted = models.score_with(cases, models.saved_network(spark, data_dir, "template_k6_bayes"))
    parts = [cheapest_thresholds(scored, LABEL, score, usual, COST_RATIOS).select(F.lit(name).alias("model"), "*")
             for name, scored, score, usual in (("mle", plain, "raw_prob", 0.5), ("bayes", adjusted, "prob", models.BAYES_THRESHOLD))]
    return parts[0].unionByName(parts[1])


def errors_by_group(decided: DataFrame, groups: dict[str, Column], truth: str, pred: str) -> DataFrame:
    """False alarms and missed frauds in every group of each feature, and the rate relative to that of all rows.

    ``groups`` gives each feature's group as a string; null is the group ``missing``.
    """
    items = [F.struct(F.lit(f).alias("feature"), F.coalesce(g, F.lit("missing")).alias("customer_group")) for f, g in groups.items()]
    fraud, flagged = F.col(truth) == 1, F.col(pred) == 1
    flags = decided.select(fraud.alias("_fraud"), flagged.alias("_flagged"), F.explode(F.array(*items)).alias("_g")).select("_fraud", "_flagged", "_g.*")
    counted = flags.groupBy("feature", "customer_group").agg(
        F.count("*").alias("rows"), F.count_if("_fraud").alias("frauds"),
        F.count_if(~F.col("_fraud") & F.col("_flagged")).alias("false_alarms"), F.count_if(F.col("_fraud") & ~F.col("_flagged")).alias("missed"))
    overall = decided.agg(F.try_divide(F.count_if(~fraud & flagged), F.count_if(~fraud)).alias("_overall"))
    rate = F.try_divide(F.col("false_alarms"), F.col("rows") - F.col("frauds"))
    return counted.join(F.broadcast(overall)).select(  # one row
        *counted.columns, rate.alias("false_alarm_rate"), F.try_divide("missed", "frauds").alias("missed_rate"), F.try_divide(rate, F.col("_overall")).alias("relative_rate"))


def false_alarms_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on incoming applications with known outcome, by age, income, employment and housing."""
    model = releases.fit(tables.load_applications(spark, data_dir))
    known = tables.load_incoming(spark, data_dir).filter(F.col(LABEL).isin(0.0, 1.0))
    binned = {f: bin_state(as_double_missing(f), *model.edges[f][1:]) for f in ("customer_age", "income")}
    return errors_by_group(releases.score(known, model), binned | {f: F.col(f) for f in ("employment_status", "housing_status")}, LABEL, "pred")


_ADDED = "\n  UNION ALL ".join(["SELECT 0 AS i, 'mle' AS setting, 0.0::DOUBLE AS a", "SELECT 1, 'K2', 1.0"]
                               + [f"SELECT {i}, 'BDeu {size}', {size} / (2.0 * (SELECT {' * '.join(f'count(DISTINCT {c})' for c in CASE_COMPONENTS)} FROM case_states))"
                                  for i, size in enumerate(SAMPLE_SIZES, 2)])

CHOOSE_PRIOR_SQL = f"""
WITH used AS (SELECT * FROM case_states WHERE {" AND ".join(f"{c} IS NOT NULL" for c in CASE_COMPONENTS)}),
counted AS (SELECT count(*) OVER (PARTITION BY {", ".join(CASE_COMPONENTS)}) AS nj,
                   count(*) OVER (PARTITION BY {", ".join(CASE_COMPONENTS)}, {LABEL}) AS njk FROM used),
added AS ({_ADDED}),
judged AS (SELECT i, setting, CASE WHEN nj - 1 + 2 * a = 0 THEN 0.5 ELSE (njk - 1 + a) / (nj - 1 + 2 * a) END AS p FROM counted, added),
losses AS (SELECT i, setting, count(*) AS cases, avg(CASE WHEN p = 0 THEN 'Infinity'::DOUBLE ELSE -ln(CASE WHEN p > 0 THEN p ELSE 1 END) END) AS log_loss,
                  avg((1 - p) * (1 - p)) AS brier FROM judged GROUP BY ALL)
SELECT setting, cases, log_loss, brier, row_number() OVER (ORDER BY log_loss, i) = 1 AS best FROM losses
"""

CHEAPEST_THRESHOLDS_SQL = f"""
WITH scored AS (SELECT 'mle' AS model, 0.5 AS usual, prob, {LABEL} AS y FROM ({models.POSTERIOR_SQL}) JOIN case_states USING (row_id)
                UNION ALL SELECT 'bayes', 0.65, prob, label FROM ({models.SCORE_CASES_SQL})),
counts AS (SELECT model, usual, prob, count(*) FILTER (y = 0) AS neg, count(*) FILTER (y = 1) AS pos FROM scored GROUP BY ALL
           UNION ALL SELECT DISTINCT model, usual, 'Infinity'::DOUBLE, 0, 0 FROM scored),
candidates AS (SELECT a.model, a.usual, a.prob AS t, sum(b.neg) FILTER (b.prob >= a.prob) AS fp, coalesce(sum(b.pos) FILTER (b.prob < a.prob), 0) AS fn
               FROM counts a JOIN counts b USING (model) GROUP BY ALL),
usual AS (SELECT model, coalesce(sum(neg) FILTER (prob >= usual), 0) AS ufp, coalesce(sum(pos) FILTER (prob < usual), 0) AS ufn FROM counts GROUP BY ALL),
costs AS (SELECT *, fp + r * fn AS cost FROM candidates, (SELECT unnest({COST_RATIOS}) AS r))
SELECT model, r AS cost_ratio, t AS threshold, fp::BIGINT, fn::BIGINT, cost::BIGINT, (ufp + r * ufn)::BIGINT AS usual_cost
FROM costs JOIN usual USING (model) QUALIFY row_number() OVER (PARTITION BY model, r ORDER BY cost, t DESC) = 1
"""
