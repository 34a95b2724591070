"""Readers for the input tables, with declared schemas and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.functions import is_missing
from bayesrisk.schema import APPLICATION_SCHEMA, CASE_SCHEMA, FEATURES, LABEL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the file schema is not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every DOUBLE / FLOAT column; other columns are untouched.

    Spark's ``max`` and comparisons treat NaN as the largest value, so missing
    measurements must be NULL before any statistic is taken.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")
    return df


def read_applications(spark: SparkSession, data_dir: str, name: str = "account_applications",
                      require_label: bool = True) -> DataFrame:
    """Read an application table with the declared 35-column schema.

    Parquet is read with its own footer schema and then checked and cast
    to the declared types, so a file that lacks the label fails early.
    """
    raw = read_table(spark, data_dir, name)
    wanted = [f.name for f in APPLICATION_SCHEMA.fields]
    required = [c for c in wanted if c != LABEL or require_label]
    require_columns(raw, required)
    cols = []
    for f in APPLICATION_SCHEMA.fields:
        if f.name in raw.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def load_applications(spark: SparkSession, data_dir: str, name: str = "account_applications") -> DataFrame:
    """Validated labelled feed: declared schema, label required, NaN as NULL."""
    return nan_to_null(read_applications(spark, data_dir, name, require_label=True))


def load_incoming(spark: SparkSession, data_dir: str, name: str = "incoming_applications") -> DataFrame:
    """Validated batch to score: declared schema, label optional, NaN as NULL."""
    return nan_to_null(read_applications(spark, data_dir, name, require_label=False))


def missing_cells(df: DataFrame, columns: list[str] = FEATURES) -> F.Column:
    """Number of NULL or NaN cells among ``columns`` of each row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    total = F.lit(0)
    for c in columns:
        floating = isinstance(types[c], (T.DoubleType, T.FloatType))
        total = total + is_missing(F.col(c), floating).cast("int")
    return total


def read_cases(spark: SparkSession, data_dir: str, name: str = "case_states") -> DataFrame:
    """Discretised cases: ``row_id``, ``case_time``, ``PCA_0..PCA_5`` and the label."""
    raw = read_table(spark, data_dir, name)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_SCHEMA.fields if f.name in raw.columns])


def read_edges(spark: SparkSession, data_dir: str, dag_name: str | None = None) -> DataFrame:
    """Distinct (dag_name, parent, child) edges; repeated edges are ignored."""
    df = read_table(spark, data_dir, "network_edges").select("dag_name", "parent", "child")
    if dag_name is not None:
        df = df.filter(F.col("dag_name") == dag_name)
    return df.distinct()


def read_saved_cpts(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Saved CPT rows: model_name, estimator, node, parents, parent_states, state, prob."""
    df = read_table(spark, data_dir, "saved_cpts").select(
        "model_name", "estimator", "node", "parents", "parent_states", "state", "prob")
    if model_name is not None:
        df = df.filter(F.col("model_name") == model_name)
    return df
