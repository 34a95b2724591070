"""Jobs over the labelled application feed and the incoming applications.

``account_applications`` is the labelled feed (label ``fraud_Cases``,
1.0 fraud, 0.0 not, sometimes NULL); ``incoming_applications`` is a batch of
new applications with mostly unknown outcomes.  Both carry the 30 features
of :mod:`bayesrisk.schema`, with NULLs, NaN, re-delivered copies and dirty
category spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.functions import adjust_probability, ratio_or_zero
from bayesrisk.operators import binning, encode, impute, inference, metrics, network, pca, profile
from bayesrisk.schema import APPLICATION_SCHEMA, BIN_LABELS, FEATURES, ID, LABEL, NUMERIC_FEATURES, STRING_FEATURES
from bayesrisk.sources import sinks, tables
from bayesrisk.workspace import cut_lineage, new_run_dir

ALL_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]


# ---------------------------------------------------------------------------
# Loading and writing


def load_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed (declared schema, label required, NaN as NULL), write it and read it back."""
    out = new_run_dir(spark, "load_applications")
    tables.load_applications(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.schema(APPLICATION_SCHEMA).parquet(out)


def load_incoming_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming applications (label optional), write all columns, report missing cells per row."""
    out = new_run_dir(spark, "load_incoming_applications")
    raw = tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)
    validated = tables.nan_to_null(raw)
    validated.write.mode("errorifexists").parquet(out)
    back = spark.read.schema(APPLICATION_SCHEMA).parquet(out)
    return back.select(ID, "received_at", LABEL, tables.missing_cells(back).cast("int").alias("missing_cells"))


def export_prepared_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as a headed CSV folder (NaN and NULL as empty fields) and read it back."""
    out = new_run_dir(spark, "export_prepared_csv")
    sinks.write_csv(tables.load_applications(spark, data_dir), out)
    back = sinks.read_csv(spark, out, APPLICATION_SCHEMA)
    return back.select(ID, "received_at", "device_os", LABEL)


# ---------------------------------------------------------------------------
# Profiling and selection


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (NULL, or NaN in DOUBLE columns) per feed column plus the total."""
    return profile.null_profile(tables.read_applications(spark, data_dir))


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each label value of the feed, NULL included."""
    return profile.class_balance(tables.read_applications(spark, data_dir), LABEL)


def detect_column_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role (categorical, binary, numerical) and distinct count of each feature column."""
    return profile.column_roles(tables.read_applications(spark, data_dir), FEATURES)


def column_cardinality_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct count per feed column and whether it is too wide to one-hot encode."""
    return profile.approx_cardinality(tables.read_applications(spark, data_dir), ALL_COLUMNS)


def select_numeric_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 non-string features and the label, values untouched."""
    return tables.read_applications(spark, data_dir).select(*NUMERIC_FEATURES, LABEL)


def filter_fraud_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows labelled fraud."""
    df = tables.read_applications(spark, data_dir)
    return df.filter(F.col(LABEL) == 1.0).select(ID, "device_id", "applied_at", LABEL)


def labelled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 35 columns of the feed and of the labelled incoming rows, with ``origin``."""
    feed = tables.read_applications(spark, data_dir).withColumn("origin", F.lit("feed"))
    incoming = (tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)
                .filter(F.col(LABEL).isNotNull()).withColumn("origin", F.lit("incoming")))
    return feed.unionByName(incoming)


def union_labelled_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed stacked with incoming applications whose outcome is known, duplicates kept."""
    return labelled_union(spark, data_dir).select(ID, "origin", LABEL, "payment_type")


def device_risk_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: applications, labelled rows, frauds, fraud rate, mean missing cells and share of the feed.

    Shared devices (an emulator farm can sit behind a tenth of all rows) stand
    out by volume and fraud rate.  The grouping aggregates partially in every
    task before the shuffle, so one hot device costs no more than any other.
    Rows without a device form their own group.
    """
    df = tables.read_applications(spark, data_dir)
    label = F.col(LABEL)
    per_device = df.groupBy("device_id").agg(
        F.count("*").alias("applications"),
        F.count_if(label.isin(0.0, 1.0)).alias("labelled"),
        F.count_if(label == 1.0).alias("frauds"),
        F.avg(tables.missing_cells(df)).alias("mean_missing_cells"))
    total = per_device.agg(F.sum("applications").alias("_total")).withColumn("_k", F.lit(1))
    return per_device.withColumn("_k", F.lit(1)).join(total, "_k").select(
        "device_id", F.col("applications").cast("long").alias("applications"),
        F.col("labelled").cast("long").alias("labelled"), F.col("frauds").cast("long").alias("frauds"),
        ratio_or_zero(F.col("frauds"), F.col("labelled")).alias("fraud_rate"),
        "mean_missing_cells",
        (F.col("applications") / F.col("_total")).alias("share"))


# ---------------------------------------------------------------------------
# Imputation


def impute_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """String features with NULLs replaced by the column mode (ties to the smallest value)."""
    df = tables.read_applications(spark, data_dir)
    return impute.fill_modes(df, STRING_FEATURES).select(ID, *STRING_FEATURES)


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features as DOUBLE with NULL / NaN replaced by the exact column median."""
    df = tables.read_applications(spark, data_dir)
    return impute.fill_medians(df, NUMERIC_FEATURES).select(ID, *NUMERIC_FEATURES)


def impute_iterative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with missing values refilled by chained regression, up to ten rounds."""
    df = tables.load_applications(spark, data_dir).select(ID, *NUMERIC_FEATURES)
    return impute.iterative_impute(df, NUMERIC_FEATURES).select(ID, *NUMERIC_FEATURES)


# ---------------------------------------------------------------------------
# Scaling and encoding


def numerical_ranges(df: DataFrame) -> DataFrame:
    roles = profile.collect_roles(profile.column_roles(df, NUMERIC_FEATURES))
    numerical = [c for c in NUMERIC_FEATURES if roles[c] == "numerical"]
    return encode.minmax_ranges(df, numerical)


def minmax_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted min-max scaler (min, max, divisor) of the numerical feed features."""
    return numerical_ranges(tables.read_applications(spark, data_dir))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerical features scaled to 0..1; binary features unchanged as DOUBLE."""
    df = tables.read_applications(spark, data_dir)
    ranges = encode.collect_ranges(numerical_ranges(df))
    cols = [encode.scale_expr(c, ranges[c]).alias(c) if c in ranges else F.col(c).cast("double").alias(c)
            for c in NUMERIC_FEATURES]
    return df.select(ID, *cols)


def one_hot_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted categories per string feature (after mode filling), the dropped one and indicator names."""
    df = impute.fill_modes(tables.read_applications(spark, data_dir), STRING_FEATURES)
    return encode.vocabulary(df, STRING_FEATURES)


def one_hot_drop_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every row and string feature, the indicator set to 1 (NULL for the dropped first category)."""
    df = impute.fill_modes(tables.read_applications(spark, data_dir), STRING_FEATURES)
    vocab = encode.vocabulary(df, STRING_FEATURES)
    firsts = vocab.filter(F.col("dropped")).select("column_name", F.col("category").alias("_first"))
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in STRING_FEATURES]
    long = df.select(ID, F.explode(F.array(*items)).alias("_e")).select(ID, "_e.column_name", "_e.value")
    joined = long.join(F.broadcast(firsts), "column_name", "left")
    onehot = F.when(F.col("value").isNull() | (F.col("value") == F.col("_first")), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.col("column_name"), F.lit("_"), F.col("value")))
    return joined.select(ID, "column_name", "value", onehot.alias("onehot_column"))


def encoded_features(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Impute (mode, median), scale numerical columns, and list the encoded features.

    Returns the rows with ``_numbers`` and ``_strings``, arrays in the order of
    ``NUMERIC_FEATURES`` and ``STRING_FEATURES``, and a table of the features: ``feature``,
    ``place`` in one of the arrays and, for an indicator, its ``category``.
    """
    filled = impute.fill_medians(impute.fill_modes(df, STRING_FEATURES), NUMERIC_FEATURES)
    roles = profile.collect_roles(profile.column_roles(filled, NUMERIC_FEATURES))
    numerical = [c for c in NUMERIC_FEATURES if roles[c] == "numerical"]
    ranges = encode.collect_ranges(encode.minmax_ranges(filled, numerical))
    numbers = [encode.scale_expr(c, ranges[c]) if c in ranges else F.col(c).cast("double") for c in NUMERIC_FEATURES]
    rows = filled.select(ID, F.array(*numbers).alias("_numbers"), F.array(*STRING_FEATURES).alias("_strings"))
    indicators = encode.vocabulary(filled, STRING_FEATURES).filter(~F.col("dropped")).select(
        F.col("onehot_column").alias("feature"), (F.array_position(F.array(*map(F.lit, STRING_FEATURES)), F.col("column_name")) - 1).cast("int").alias("place"), "category")
    plain = df.sparkSession.createDataFrame([(c, i, None) for i, c in enumerate(NUMERIC_FEATURES)], "feature string, place int, category string")
    return rows, cut_lineage(plain.unionByName(indicators).coalesce(1))


def encode_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, scaled and one-hot encoded features in long form (id, feature, value)."""
    rows, features = encoded_features(tables.read_applications(spark, data_dir))
    is_own = F.coalesce(F.col("_strings")[F.col("place")] == F.col("category"), F.lit(False))
    value = F.when(F.col("category").isNull(), F.col("_numbers")[F.col("place")]).otherwise(is_own.cast("double"))
    # A row becomes hundreds, so rows are dealt out evenly first.  That also parts the long code
    # which fills and scales them from the loop over the features, which is then short enough to be compiled.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.crossJoin(F.broadcast(features)).select(ID, "feature", value.alias("value"))


def unseen_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming string values the encoder fitted on the feed has never seen, with their row counts."""
    vocab = encode.vocabulary(tables.read_applications(spark, data_dir), STRING_FEATURES)
    incoming = tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)
    return encode.unseen_values(incoming, vocab, STRING_FEATURES)


# ---------------------------------------------------------------------------
# PCA over the prepared numeric matrix


def prepared_numeric(df: DataFrame) -> DataFrame:
    """Median-filled, min-max scaled numeric features (x - min when constant)."""
    medians, bounds = impute.column_medians_and_ranges(df, NUMERIC_FEATURES)
    filled = impute.fill_medians(df, NUMERIC_FEATURES, medians)
    ranges = {c: (lo, hi, None if lo is None else (1.0 if hi == lo else hi - lo)) for c, (lo, hi) in bounds.items()}
    return filled.select(ID, *[encode.scale_expr(c, ranges[c]).alias(c) for c in NUMERIC_FEATURES])


def covariance_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of every pair of prepared numeric features."""
    return pca.covariance_long(prepared_numeric(tables.read_applications(spark, data_dir)), NUMERIC_FEATURES)


def fit_feed_pca(spark: SparkSession, data_dir: str) -> tuple[DataFrame, pca.PcaModel]:
    prepared = prepared_numeric(tables.read_applications(spark, data_dir))
    return prepared, pca.fit_pca(prepared, NUMERIC_FEATURES)


def pca_spectrum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues, explained-variance ratios and kept components of the prepared features."""
    _, model = fit_feed_pca(spark, data_dir)
    return pca.spectrum_frame(model, spark)


def pca_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred projection of every prepared row onto the kept components, long form."""
    prepared, model = fit_feed_pca(spark, data_dir)
    return pca.project_long(prepared, model, ID)


def pca_project_whitened_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened projection (unit variance per component), long form."""
    prepared, model = fit_feed_pca(spark, data_dir)
    return pca.project_long(prepared, model, ID, whiten=True)


# ---------------------------------------------------------------------------
# Binning


def quantile_bin_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and exact three-bin edges of every numeric feed feature."""
    edges = binning.fit_edges(tables.read_applications(spark, data_dir), NUMERIC_FEATURES)
    return binning.edges_frame(spark, edges)


def quantile_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feed features as low / med / high by their own exact edges."""
    df = tables.read_applications(spark, data_dir)
    edges = binning.fit_edges(df, NUMERIC_FEATURES)
    return binning.apply_edges(df, edges).select(ID, *NUMERIC_FEATURES)


def quantile_bins_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feed features as low / med / high by approximate edges (rank error below 0.1%)."""
    df = tables.read_applications(spark, data_dir)
    edges = binning.fit_edges_approx(df, NUMERIC_FEATURES)
    return binning.apply_edges(df, edges).select(ID, *NUMERIC_FEATURES)


def transform_new_data_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming numeric features binned by medians and edges fitted on the feed."""
    edges = binning.fit_edges(tables.read_applications(spark, data_dir), NUMERIC_FEATURES)
    incoming = tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)
    return binning.apply_edges(incoming, edges).select(ID, *NUMERIC_FEATURES)


def incoming_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature and state: share of feed rows and of incoming rows in that bin.

    Both tables are binned by the edges fitted on the feed, so a shift in a
    bin's share flags drift before incoming applications are scored.
    Output: column_name, state, feed_rows, feed_share, incoming_rows,
    incoming_share, shift (incoming minus feed share); every state of every
    feature is listed, also when empty.
    """
    feed_df = tables.read_applications(spark, data_dir)
    edges = binning.fit_edges(feed_df, NUMERIC_FEATURES)
    incoming = tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)

    def long(df: DataFrame, origin: str) -> DataFrame:
        binned = binning.apply_edges(df, edges)
        items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("state")) for c in NUMERIC_FEATURES]
        return binned.select(F.explode(F.array(*items)).alias("_e")).select(
            "_e.column_name", "_e.state", F.lit(origin).alias("origin"))

    counts = long(feed_df, "feed").unionByName(long(incoming, "incoming")).groupBy("column_name", "state").agg(
        F.count_if(F.col("origin") == "feed").alias("feed_rows"),
        F.count_if(F.col("origin") == "incoming").alias("incoming_rows"))
    grid = F.broadcast(spark.createDataFrame([(c, s) for c in NUMERIC_FEATURES for s in BIN_LABELS],
                                             "column_name string, state string"))
    totals = (feed_df.agg(F.count("*").alias("_nf")).withColumn("_k", F.lit(1))
              .join(incoming.agg(F.count("*").alias("_ni")).withColumn("_k", F.lit(1)), "_k"))
    full = grid.join(counts, ["column_name", "state"], "left").withColumn("_k", F.lit(1)).join(totals, "_k")
    feed_rows = F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long")
    inc_rows = F.coalesce(F.col("incoming_rows"), F.lit(0)).cast("long")
    feed_share = ratio_or_zero(feed_rows, F.col("_nf"))
    inc_share = ratio_or_zero(inc_rows, F.col("_ni"))
    return full.select("column_name", "state", feed_rows.alias("feed_rows"), feed_share.alias("feed_share"),
                       inc_rows.alias("incoming_rows"), inc_share.alias("incoming_share"),
                       (inc_share - feed_share).alias("shift"))


def rebin_incoming_by_own_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming numeric features binned by the batch's own medians and edges."""
    incoming = tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)
    edges = binning.fit_edges(incoming, NUMERIC_FEATURES)
    return binning.apply_edges(incoming, edges).select(ID, *NUMERIC_FEATURES)


# ---------------------------------------------------------------------------
# Numeric template network: train on the feed, score incoming applications

SCORE_FEATURES = ["velocity_6h", "velocity_24h", "credit_risk_score", "name_email_similarity", "income", "customer_age"]


def numeric_template_dag(features: list[str] = SCORE_FEATURES) -> network.Dag:
    """Every feature points at the label; f0->f1, f1->f2, f3->f4 between features."""
    edges = [(f, LABEL) for f in features]
    links = [(0, 1), (1, 2), (3, 4)]
    edges += [(features[a], features[b]) for a, b in links if b < len(features)]
    return network.dag_from_edges(edges)


def fit_numeric_network(feed: DataFrame, features: list[str] = SCORE_FEATURES, ess: float = 5.0
                        ) -> tuple[inference.Network, binning.Edges]:
    """Bin the features by edges fitted on all feed rows and fit BDeu CPTs on labelled rows."""
    edges = binning.fit_edges(feed, features)
    binned = binning.apply_edges(feed, edges)
    labelled = binned.filter(F.col(LABEL).isin(0.0, 1.0)).withColumn(LABEL, F.col(LABEL).cast("int").cast("string"))
    dag = numeric_template_dag(features)
    states = {f: sorted(BIN_LABELS) for f in features}
    states[LABEL] = ["0", "1"]
    counts = network.family_counts(labelled, dag)
    cpts = network.fit_cpts(counts, dag, states, "bayes", ess=ess)
    return inference.Network(dag, states, cpts, "bayes"), edges


def score_numeric(df: DataFrame, net: inference.Network, edges: binning.Edges, threshold: float = 0.65) -> DataFrame:
    binned = binning.apply_edges(df, edges)
    scored = inference.posterior(binned, net, LABEL, list(edges), prob_col="raw_prob")
    return (scored.withColumn("prob", adjust_probability(F.col("raw_prob")))
            .withColumn("pred", (F.col("prob") >= F.lit(threshold)).cast("int")))


def scored_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = tables.read_applications(spark, data_dir)
    net, edges = fit_numeric_network(feed)
    incoming = tables.read_applications(spark, data_dir, "incoming_applications", require_label=False)
    return score_numeric(incoming.select(ID, LABEL, *SCORE_FEATURES), net, edges)


def score_new_applications_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability and decision of every incoming application under the numeric template network."""
    return scored_incoming(spark, data_dir).select(ID, "prob", "pred")


def evaluate_incoming_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the numeric template network on incoming applications with a known outcome."""
    scored = scored_incoming(spark, data_dir)
    return metrics.metrics_record(scored, LABEL, "pred", "prob")


def score_incoming_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scoring: validate, quarantine unseen categories, bin by stored edges, score, write decisions."""
    out = new_run_dir(spark, "score_incoming_end_to_end")
    feed = tables.read_applications(spark, data_dir)
    net, edges = fit_numeric_network(feed)
    known = encode.vocabulary(feed, STRING_FEATURES)
    flagged = encode.flag_unseen(tables.load_incoming(spark, data_dir), known, STRING_FEATURES, "_quarantined")
    flagged.filter(F.col("_quarantined")).drop("_quarantined").write.mode("errorifexists").parquet(f"{out}/quarantined")
    scored = score_numeric(flagged.filter(~F.col("_quarantined")), net, edges)
    scored.select(ID, "prob", "pred").write.mode("errorifexists").parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the feed jobs with a fixed answer.  Tables are
# registered as views under their own names.

def _nan(c: str) -> str:
    # Tested through the text form: DuckDB's isnan() can miss NaN inside row filters.
    return f"lower(CAST(CAST({c} AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan')"


def _double(c: str) -> str:
    return f"CASE WHEN {_nan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _missing(c: str, floating: bool) -> str:
    return f"({c} IS NULL OR {_nan(c)})" if floating else f"({c} IS NULL)"


_FLOATING = {f.name for f in APPLICATION_SCHEMA.fields if f.dataType.simpleString() == "double"}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
     f"CAST(count(*) FILTER (WHERE {_missing(c, c in _FLOATING)}) AS BIGINT) AS missing FROM account_applications"
     for c in ALL_COLUMNS]
    + ["SELECT '__total__' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST("
       + " + ".join(f"count(*) FILTER (WHERE {_missing(c, c in _FLOATING)})" for c in ALL_COLUMNS)
       + " AS BIGINT) AS missing FROM account_applications"])

CLASS_BALANCE_SQL = """
SELECT fraud_Cases AS label, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / (SELECT count(*) FROM account_applications) AS pct
FROM account_applications GROUP BY fraud_Cases
"""

DETECT_COLUMN_ROLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, CASE WHEN count(DISTINCT {_double(c)}) + max(CASE WHEN {_double(c)} IS NULL THEN 1 ELSE 0 END) = 2 "
     f"THEN 'binary' ELSE 'numerical' END AS role, "
     f"CAST(count(DISTINCT {_double(c)}) + max(CASE WHEN {_double(c)} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values "
     f"FROM account_applications" for c in NUMERIC_FEATURES]
    + [f"SELECT '{c}' AS column_name, 'categorical' AS role, "
       f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values "
       f"FROM account_applications" for c in STRING_FEATURES])

SELECT_NUMERIC_FEATURES_SQL = f"SELECT {', '.join(NUMERIC_FEATURES)}, fraud_Cases FROM account_applications"

FILTER_FRAUD_ROWS_SQL = """
SELECT application_id, device_id, applied_at, fraud_Cases FROM account_applications WHERE fraud_Cases = 1.0
"""

_MODES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS c, (SELECT {c} FROM account_applications WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS v" for c in STRING_FEATURES)

IMPUTE_MODE_SQL = (
    f"WITH m AS ({_MODES})\nSELECT application_id, "
    + ", ".join(f"coalesce({c}, (SELECT v FROM m WHERE c = '{c}')) AS {c}" for c in STRING_FEATURES)
    + " FROM account_applications")

IMPUTE_MEDIAN_SQL = (
    "WITH med AS (SELECT " + ", ".join(f"median({_double(c)}) AS {c}" for c in NUMERIC_FEATURES)
    + " FROM account_applications)\nSELECT a.application_id, "
    + ", ".join(f"coalesce({_double('a.' + c)}, med.{c}) AS {c}" for c in NUMERIC_FEATURES)
    + " FROM account_applications a, med")

UNSEEN_CATEGORIES_SQL = (
    "WITH feed AS (" + " UNION ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM account_applications WHERE {c} IS NOT NULL" for c in STRING_FEATURES)
    + "),\nnew AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM incoming_applications WHERE {c} IS NOT NULL" for c in STRING_FEATURES)
    + ")\nSELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM new "
    "WHERE (column_name, value) NOT IN (SELECT (column_name, value) FROM feed) GROUP BY column_name, value")

UNION_LABELLED_APPLICATIONS_SQL = """
SELECT application_id, 'feed' AS origin, fraud_Cases, payment_type FROM account_applications
UNION ALL
SELECT application_id, 'incoming' AS origin, fraud_Cases, payment_type FROM incoming_applications
WHERE fraud_Cases IS NOT NULL
"""

ONE_HOT_VOCABULARY_SQL = (
    "WITH v AS (" + " UNION ".join(
        f"SELECT '{c}' AS column_name, {c} AS category FROM account_applications WHERE {c} IS NOT NULL"
        for c in STRING_FEATURES)
    + ")\nSELECT column_name, category, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INT) AS position,\n"
    "row_number() OVER (PARTITION BY column_name ORDER BY category) = 1 AS dropped,\n"
    "CASE WHEN row_number() OVER (PARTITION BY column_name ORDER BY category) = 1 THEN NULL "
    "ELSE column_name || '_' || category END AS onehot_column FROM v")


def _numerical_filter() -> str:
    return " OR ".join(f"c = '{c}'" for c in NUMERIC_FEATURES)


MINMAX_RANGES_SQL = (
    "WITH s AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, min({_double(c)}) AS min_value, max({_double(c)}) AS max_value, "
        f"count(DISTINCT {_double(c)}) + max(CASE WHEN {_double(c)} IS NULL THEN 1 ELSE 0 END) AS k "
        f"FROM account_applications" for c in NUMERIC_FEATURES)
    + ")\nSELECT column_name, min_value, max_value, CASE WHEN max_value - min_value = 0 THEN 1.0 "
    "ELSE max_value - min_value END AS divisor FROM s WHERE k <> 2")


def _edges_sql(table: str) -> str:
    """Median and the exact edges at sorted positions (N-1)/3 and 2(N-1)/3 of the median-filled column,
    with the positions computed in integers."""
    parts = []
    for c in NUMERIC_FEATURES:
        parts.append(
            f"SELECT '{c}' AS column_name, m AS median, "
            f"xs[(n - 1) // 3 + 1] + (((n - 1) % 3) / 3.0) * (xs[(n - 1) // 3 + CASE WHEN (n - 1) % 3 = 0 THEN 1 ELSE 2 END] - xs[(n - 1) // 3 + 1]) AS edge1, "
            f"xs[(2 * (n - 1)) // 3 + 1] + (((2 * (n - 1)) % 3) / 3.0) * (xs[(2 * (n - 1)) // 3 + CASE WHEN (2 * (n - 1)) % 3 = 0 THEN 1 ELSE 2 END] - xs[(2 * (n - 1)) // 3 + 1]) AS edge2 "
            f"FROM (SELECT m, count(*) AS n, list_sort(list(coalesce({_double(c)}, m))) AS xs "
            f"FROM {table}, (SELECT median({_double(c)}) AS m FROM {table}) GROUP BY m)")
    return "\nUNION ALL\n".join(parts)


QUANTILE_BIN_EDGES_SQL = _edges_sql("account_applications")


def _binned_sql(fit_table: str, rows_table: str) -> str:
    states = ", ".join(
        f"CASE WHEN coalesce({_double('r.' + c)}, e_{i}.median) <= e_{i}.edge1 THEN 'low' "
        f"WHEN coalesce({_double('r.' + c)}, e_{i}.median) <= e_{i}.edge2 THEN 'med' ELSE 'high' END AS {c}"
        for i, c in enumerate(NUMERIC_FEATURES))
    joins = " ".join(f"JOIN e AS e_{i} ON e_{i}.column_name = '{c}'" for i, c in enumerate(NUMERIC_FEATURES))
    return f"WITH e AS ({_edges_sql(fit_table)})\nSELECT r.application_id, {states} FROM {rows_table} r {joins}"


QUANTILE_BINS_SQL = _binned_sql("account_applications", "account_applications")
TRANSFORM_NEW_DATA_NUMERIC_SQL = _binned_sql("account_applications", "incoming_applications")
REBIN_INCOMING_BY_OWN_QUANTILES_SQL = _binned_sql("incoming_applications", "incoming_applications")

LOAD_INCOMING_APPLICATIONS_SQL = (
    f"SELECT application_id, received_at, {_double('fraud_Cases')} AS fraud_Cases, "
    "CAST(" + " + ".join(f"CAST({_missing(c, c in _FLOATING)} AS INT)" for c in FEATURES)
    + " AS INT) AS missing_cells FROM incoming_applications")

NULL_PROFILE_INCOMING_SQL = NULL_PROFILE_SQL.replace("account_applications", "incoming_applications")

CLASS_BALANCE_INCOMING_SQL = CLASS_BALANCE_SQL.replace("account_applications", "incoming_applications")

LOAD_APPLICATIONS_SQL = "SELECT " + ", ".join(
    (f"{_double(c)} AS {c}" if c in _FLOATING else c) for c in ALL_COLUMNS) + " FROM account_applications"

EXPORT_PREPARED_CSV_SQL = (f"SELECT application_id, received_at, device_os, {_double('fraud_Cases')} AS fraud_Cases "
                           "FROM account_applications")

_RANGES = MINMAX_RANGES_SQL

MINMAX_SCALE_SQL = (
    f"WITH rg AS ({_RANGES})\nSELECT a.application_id, "
    + ", ".join(
        f"CASE WHEN (SELECT count(*) FROM rg WHERE column_name = '{c}') > 0 "
        f"THEN ({_double('a.' + c)} - (SELECT min_value FROM rg WHERE column_name = '{c}')) "
        f"/ (SELECT divisor FROM rg WHERE column_name = '{c}') ELSE CAST(a.{c} AS DOUBLE) END AS {c}"
        for c in NUMERIC_FEATURES)
    + " FROM account_applications a")

ONE_HOT_DROP_FIRST_SQL = (
    f"WITH m AS ({_MODES}),\nf AS (" + " UNION ALL ".join(
        f"SELECT application_id, '{c}' AS column_name, coalesce({c}, (SELECT v FROM m WHERE c = '{c}')) AS value "
        f"FROM account_applications" for c in STRING_FEATURES)
    + "),\nfirsts AS (SELECT column_name, min(value) AS first FROM f GROUP BY column_name)\n"
    "SELECT f.application_id, f.column_name, f.value, CASE WHEN f.value IS NULL OR f.value = firsts.first "
    "THEN NULL ELSE f.column_name || '_' || f.value END AS onehot_column FROM f JOIN firsts USING (column_name)")

_PREPARED = (
    "WITH med AS (SELECT " + ", ".join(f"median({_double(c)}) AS {c}" for c in NUMERIC_FEATURES)
    + " FROM account_applications),\nfilled AS (SELECT " + ", ".join(
        f"coalesce({_double('a.' + c)}, med.{c}) AS {c}" for c in NUMERIC_FEATURES)
    + " FROM account_applications a, med),\nrg AS (SELECT " + ", ".join(
        f"min({c}) AS lo_{c}, CASE WHEN max({c}) = min({c}) THEN 1.0 ELSE max({c}) - min({c}) END AS d_{c}"
        for c in NUMERIC_FEATURES)
    + " FROM filled),\nx AS (SELECT " + ", ".join(f"({c} - lo_{c}) / d_{c} AS {c}" for c in NUMERIC_FEATURES)
    + " FROM filled, rg)")

COVARIANCE_MATRIX_SQL = _PREPARED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, covar_samp({a}, {b}) AS covariance FROM x"
    for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES)

# Numeric template network: bins of six features fitted on the feed, BDeu
# estimate of P(fraud | six states) with a = 5 / (729 * 2), adjustment, 0.65.


def _six_binned(table: str) -> str:
    states = ", ".join(
        f"CASE WHEN coalesce({_double('r.' + c)}, e_{i}.median) <= e_{i}.edge1 THEN 'low' "
        f"WHEN coalesce({_double('r.' + c)}, e_{i}.median) <= e_{i}.edge2 THEN 'med' ELSE 'high' END AS f{i}"
        for i, c in enumerate(SCORE_FEATURES))
    joins = " ".join(f"JOIN e AS e_{i} ON e_{i}.column_name = '{c}'" for i, c in enumerate(SCORE_FEATURES))
    return f"SELECT r.application_id, {_double('r.fraud_Cases')} AS y, {states} FROM {table} r {joins}"


_SCORED_INCOMING = (
    f"WITH e AS ({_edges_sql('account_applications')}),\n"
    f"fb AS ({_six_binned('account_applications')}),\n"
    f"ib AS ({_six_binned('incoming_applications')}),\n"
    "cnt AS (SELECT f0, f1, f2, f3, f4, f5, count(*) AS n_j, count(*) FILTER (WHERE y = 1.0) AS n_1 "
    "FROM fb WHERE y IN (0.0, 1.0) GROUP BY ALL),\n"
    "raw AS (SELECT ib.application_id, ib.y, ib.f0, ib.f1, ib.f2, ib.f3, ib.f4, ib.f5, "
    "coalesce((cnt.n_1 + 5.0 / 1458) / (cnt.n_j + 2 * 5.0 / 1458), 0.5) AS p FROM ib LEFT JOIN cnt "
    "USING (f0, f1, f2, f3, f4, f5)),\n"
    "scored AS (SELECT application_id, y, f0, f1, f2, f3, f4, f5, CASE WHEN p > 0.7 THEN least(0.95, 0.98 * p) "
    "WHEN p < 0.3 THEN greatest(0.05, 1.05 * p) ELSE p END AS prob FROM raw)\n")

SCORE_NEW_APPLICATIONS_NUMERIC_SQL = (_SCORED_INCOMING
                                      + "SELECT application_id, prob, CAST(prob >= 0.65 AS INT) AS pred FROM scored")


def metrics_record_sql(source: str, truth: str, pred: str, score: str) -> str:
    """One metrics record (rows, counts, rates, AUC) over a scored relation."""
    return f"""
WITH s AS (SELECT CAST({truth} AS INT) AS y, CAST({pred} AS INT) AS p, {score} AS sc FROM ({source})
           WHERE CAST({truth} AS DOUBLE) IN (0.0, 1.0)),
c AS (SELECT CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE y = 0 AND p = 0) AS BIGINT) AS tn,
             CAST(count(*) FILTER (WHERE y = 0 AND p = 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE y = 1 AND p = 0) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE y = 1 AND p = 1) AS BIGINT) AS tp FROM s),
h AS (SELECT sc, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY sc),
hc AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY sc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h),
a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM hc)
SELECT rows, tn, fp, fn, tp,
       coalesce((tp + tn) / nullif(CAST(rows AS DOUBLE), 0), 0) AS accuracy,
       coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
       coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
       coalesce(2 * (tp / nullif(CAST(tp + fp AS DOUBLE), 0)) * (tp / nullif(CAST(tp + fn AS DOUBLE), 0))
                / nullif(coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) + coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0), 0), 0) AS f1,
       coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0) AS specificity,
       roc_auc
FROM c, a"""


EVALUATE_INCOMING_NUMERIC_SQL = metrics_record_sql(
    _SCORED_INCOMING + "SELECT y, CAST(prob >= 0.65 AS INT) AS pred, prob FROM scored", "y", "pred", "prob")

SCORE_INCOMING_END_TO_END_SQL = (
    _SCORED_INCOMING + ", vocab AS (" + " UNION ".join(
        f"SELECT '{c}' AS c, {c} AS v FROM account_applications WHERE {c} IS NOT NULL" for c in STRING_FEATURES)
    + "),\nbad AS (SELECT DISTINCT i.application_id FROM incoming_applications i WHERE "
    + " OR ".join(f"(i.{c} IS NOT NULL AND i.{c} NOT IN (SELECT v FROM vocab WHERE c = '{c}'))" for c in STRING_FEATURES)
    + ")\nSELECT application_id, prob, CAST(prob >= 0.65 AS INT) AS pred FROM scored "
    "WHERE application_id NOT IN (SELECT application_id FROM bad)")

DEVICE_RISK_PROFILE_SQL = (
    "SELECT device_id, CAST(count(*) AS BIGINT) AS applications, "
    "CAST(count(*) FILTER (WHERE fraud_Cases IN (0.0, 1.0)) AS BIGINT) AS labelled, "
    "CAST(count(*) FILTER (WHERE fraud_Cases = 1.0) AS BIGINT) AS frauds, "
    "coalesce(count(*) FILTER (WHERE fraud_Cases = 1.0) / nullif(CAST(count(*) FILTER (WHERE fraud_Cases IN (0.0, 1.0)) AS DOUBLE), 0), 0) AS fraud_rate, "
    "avg(" + " + ".join(f"CAST({_missing(c, c in _FLOATING)} AS INT)" for c in FEATURES) + ") AS mean_missing_cells, "
    "count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM account_applications) AS share "
    "FROM account_applications GROUP BY device_id")

INCOMING_DRIFT_SQL = (
    f"WITH fb AS ({QUANTILE_BINS_SQL}),\nib AS ({TRANSFORM_NEW_DATA_NUMERIC_SQL}),\n"
    "fl AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS state FROM fb" for c in NUMERIC_FEATURES) + "),\n"
    "il AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS state FROM ib" for c in NUMERIC_FEATURES) + "),\n"
    "grid AS (SELECT c AS column_name, s AS state FROM (SELECT unnest([" + ", ".join(f"'{c}'" for c in NUMERIC_FEATURES)
    + "]) AS c), (SELECT unnest(['low', 'med', 'high']) AS s)),\n"
    "fc AS (SELECT column_name, state, count(*) AS n FROM fl GROUP BY ALL),\n"
    "ic AS (SELECT column_name, state, count(*) AS n FROM il GROUP BY ALL),\n"
    "nf AS (SELECT count(*) AS n FROM account_applications), ni AS (SELECT count(*) AS n FROM incoming_applications)\n"
    "SELECT g.column_name, g.state, CAST(coalesce(fc.n, 0) AS BIGINT) AS feed_rows, "
    "coalesce(coalesce(fc.n, 0) / nullif(CAST(nf.n AS DOUBLE), 0), 0) AS feed_share, "
    "CAST(coalesce(ic.n, 0) AS BIGINT) AS incoming_rows, "
    "coalesce(coalesce(ic.n, 0) / nullif(CAST(ni.n AS DOUBLE), 0), 0) AS incoming_share, "
    "coalesce(coalesce(ic.n, 0) / nullif(CAST(ni.n AS DOUBLE), 0), 0) - coalesce(coalesce(fc.n, 0) / nullif(CAST(nf.n AS DOUBLE), 0), 0) AS shift "
    "FROM grid g LEFT JOIN fc USING (column_name, state) LEFT JOIN ic USING (column_name, state), nf, ni")
