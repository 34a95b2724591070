"""Structured Streaming jobs over arriving applications and cases.

Each job reads a table folder as a file stream, keeps its progress (and any
running aggregation state) in a checkpoint under its output folder, and
writes with exactly-once semantics:

* stateless jobs (binning, scoring) append to a Parquet file sink, whose
  commit log lets readers see each micro-batch exactly once;
* running counts keep their state in the checkpoint's state store and write
  the full count table of each micro-batch as its own epoch; a replayed
  micro-batch overwrites its own epoch, and readers take the newest one.

Restarting a job with the same output folder resumes from the checkpoint,
neither losing nor repeating rows.  No watermark is set: late rows are
counted and scored like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.functions import is_missing
from bayesrisk.operators import binning, network
from bayesrisk.plans import models
from bayesrisk.schema import APPLICATION_SCHEMA, CASE_NODES, CASE_SCHEMA, ID, LABEL, NUMERIC_FEATURES
from bayesrisk.sources import tables
from bayesrisk.workspace import new_run_dir


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                bytes_per_batch: int = 8 << 30) -> DataFrame:
    """A table as a stream of its Parquet files, be it one file or a folder to which files are added.

    Micro-batches are cut by size, not by number of files: each one costs a task per
    state partition, however few rows it brings.
    """
    # A pattern, since a stream's plain path must be a folder.
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def _run_append(stream: DataFrame, out: str, available_now: bool = True) -> None:
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .option("path", f"{out}/table"))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    query.start().awaitTermination()


def _run_counts(stream: DataFrame, out: str) -> None:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table/epoch={epoch}")

    (stream.writeStream.outputMode("complete").foreachBatch(write)
     .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """The count table of the newest epoch; only its files are read."""
    epochs = spark.read.parquet(f"{out}/table")
    return epochs.filter(F.col("epoch") == epochs.agg(F.max("epoch")).first()[0]).drop("epoch")


# ---------------------------------------------------------------------------


def stream_bin_incoming(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Bin arriving incoming applications by medians and edges fitted on the feed (static)."""
    edges = binning.fit_edges(tables.read_applications(spark, data_dir), NUMERIC_FEATURES)
    stream = read_stream(spark, data_dir, "incoming_applications", APPLICATION_SCHEMA)
    _run_append(binning.apply_edges(stream, edges).select(ID, *NUMERIC_FEATURES), out)
    return spark.read.parquet(f"{out}/table")


def stream_bin_incoming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin arriving incoming applications by feed-fitted edges; append to a table in a fresh folder."""
    return stream_bin_incoming(spark, data_dir, new_run_dir(spark, "stream_bin_incoming"))


def stream_score_cases(spark: SparkSession, data_dir: str, out: str, model_name: str = "template_k6_bayes") -> DataFrame:
    """Score arriving cases with a saved model; the model's lookup table is static and broadcast."""
    net = models.saved_network(spark, data_dir, model_name)
    stream = read_stream(spark, data_dir, "case_states", CASE_SCHEMA)
    scored = models.score_with(stream, net)
    _run_append(scored.select("row_id", F.col(LABEL).cast("int").alias("label"), "prob", "pred"), out)
    return spark.read.parquet(f"{out}/table")


def stream_score_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving cases with template_k6_bayes; append decisions to a table in a fresh folder."""
    return stream_score_cases(spark, data_dir, new_run_dir(spark, "stream_score_cases"))


def stream_null_profile(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Running missing-cell counts per column of arriving incoming applications."""
    stream = read_stream(spark, data_dir, "incoming_applications", APPLICATION_SCHEMA)
    cols = [f.name for f in APPLICATION_SCHEMA.fields]
    floating = {f.name: isinstance(f.dataType, T.DoubleType) for f in APPLICATION_SCHEMA.fields}
    items = [F.struct(F.lit(c).alias("column_name"), is_missing(F.col(c), floating[c]).cast("long").alias("m"))
             for c in cols]
    long = stream.select(F.explode(F.array(*items)).alias("_e")).select("_e.column_name", "_e.m")
    counts = long.groupBy("column_name").agg(F.count("*").alias("rows"), F.sum("m").alias("missing"))
    _run_counts(counts, out)
    latest = read_latest(spark, out)
    total = latest.agg(F.max("rows").alias("rows"), F.sum("missing").alias("missing")).select(
        F.lit("__total__").alias("column_name"), "rows", "missing")
    return latest.unionByName(total).select("column_name", F.col("rows").cast("long"), F.col("missing").cast("long"))


def stream_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running missing-cell counts of arriving incoming applications, kept in a fresh folder."""
    return stream_null_profile(spark, data_dir, new_run_dir(spark, "stream_null_profile"))


def stream_outcome_balance(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Running counts of known fraud, non-fraud and unknown outcomes of incoming applications."""
    stream = read_stream(spark, data_dir, "incoming_applications", APPLICATION_SCHEMA)
    counts = stream.groupBy(F.col(LABEL).alias("label")).agg(F.count("*").alias("n"))
    _run_counts(counts, out)
    latest = read_latest(spark, out)
    total = latest.agg(F.sum("n").alias("_total")).withColumn("_k", F.lit(1))
    return latest.withColumn("_k", F.lit(1)).join(total, "_k").select(
        "label", F.col("n").cast("long").alias("n"), (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"))


def stream_outcome_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of known and unknown outcomes of arriving incoming applications."""
    return stream_outcome_balance(spark, data_dir, new_run_dir(spark, "stream_outcome_balance"))


def stream_family_counts(spark: SparkSession, data_dir: str, out: str, dag_name: str = "template_k6") -> DataFrame:
    """Template-network family counts kept current as cases arrive."""
    dag = models.template_dag(spark, data_dir, dag_name)
    stream = network.node_frame(read_stream(spark, data_dir, "case_states", CASE_SCHEMA), CASE_NODES)
    counts = network.family_counts(stream, dag)
    _run_counts(counts, out)
    return read_latest(spark, out).select(
        "node", "parent_states", "state", F.col("n").cast("long").alias("n"))


def stream_family_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template-network family counts kept current as cases arrive, in a fresh folder."""
    return stream_family_counts(spark, data_dir, new_run_dir(spark, "stream_family_counts"))

