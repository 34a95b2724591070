"""Jobs that turn raw applications into tables to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.operators import activity, spelling
from bayesrisk.schema import APPLICATION_SCHEMA, ID, LABEL, STRING_FEATURES
from bayesrisk.sources import tables
from bayesrisk.workspace import cut_lineage, new_run_dir


def one_per_application(applications: DataFrame) -> DataFrame:
    """One row per application; copies that differ leave their smallest row, whatever their order."""
    rest = [c for c in applications.columns if c != ID]
    return applications.groupBy(ID).agg(F.min(F.struct(*rest)).alias("_row")).select(ID, "_row.*").select(applications.columns)


def clean_feed(applications: DataFrame) -> DataFrame:
    """One row per application, with one spelling per category."""
    bare = applications.withColumns({c: spelling.trimmed(c) for c in STRING_FEATURES})
    single = cut_lineage(one_per_application(bare))
    return spelling.unify_spellings(single, STRING_FEATURES, cut_lineage(spelling.spellings_to_replace(single, STRING_FEATURES)))


def build_training_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean feed with known outcomes as a training table, and all other applications to ``quarantine`` beside it."""
    out = new_run_dir(spark, "build_training_feed")
    cleaned = clean_feed(tables.load_applications(spark, data_dir))
    known = F.coalesce(F.col(LABEL).isin(0.0, 1.0), F.lit(False))
    cleaned.filter(~known).write.parquet(f"{out}/quarantine")
    cleaned.filter(known).write.parquet(f"{out}/training")
    return spark.read.schema(APPLICATION_SCHEMA).parquet(f"{out}/training")


def activity_before_application_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy the feed and the applicant's device were before each application, from what was known then."""
    parts = []
    for origin, rows in (("feed", tables.read_applications(spark, data_dir)),
                         ("incoming", tables.read_applications(spark, data_dir, "incoming_applications", require_label=False))):
        narrow = rows.select(ID, "applied_at", "received_at", "device_id", F.coalesce(F.col(LABEL) == 1.0, F.lit(False)).alias("fraud"))
        parts.append(one_per_application(narrow).withColumn("origin", F.lit(origin)))
    return activity.activity_before(parts[0].unionByName(parts[1]))


ACTIVITY_BEFORE_APPLICATION_SQL = """
WITH a AS (
  SELECT DISTINCT 'feed' AS origin, application_id, applied_at, received_at, device_id, coalesce(fraud_Cases = 1, false) AS fraud FROM account_applications
  UNION ALL
  SELECT DISTINCT 'incoming', application_id, applied_at, received_at, device_id, coalesce(fraud_Cases = 1, false) FROM incoming_applications),
feed AS (
  SELECT x.origin, x.application_id,
         count(*) FILTER (y.received_at >= x.applied_at - INTERVAL 6 HOUR) AS h6,
         count(*) FILTER (y.received_at >= x.applied_at - INTERVAL 24 HOUR) AS h24, count(*) AS h672
  FROM a x JOIN a y ON y.received_at < x.applied_at AND y.received_at >= x.applied_at - INTERVAL 672 HOUR
   AND (x.origin, x.application_id) != (y.origin, y.application_id)
  GROUP BY ALL),
device AS (
  SELECT x.origin, x.application_id, count(*) AS n, count(*) FILTER (y.fraud) AS frauds, max(y.received_at) AS latest
  FROM a x JOIN a y ON y.device_id = x.device_id AND y.received_at < x.applied_at
   AND (x.origin, x.application_id) != (y.origin, y.application_id)
  GROUP BY ALL)
SELECT a.origin, a.application_id, coalesce(h6, 0) / 6.0 AS velocity_6h, coalesce(h24, 0) / 24.0 AS velocity_24h, coalesce(h672, 0) / 672.0 AS velocity_4w,
       CASE WHEN device_id IS NOT NULL THEN coalesce(n, 0) END AS device_applications,
       CASE WHEN device_id IS NOT NULL THEN coalesce(frauds, 0) END AS device_fraud_count,
       (epoch_us(applied_at) - epoch_us(latest)) / 3600000000.0 AS hours_since_device
FROM a LEFT JOIN feed USING (origin, application_id) LEFT JOIN device USING (origin, application_id)
"""

_TRIM = r"regexp_replace({c}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"

BUILD_TRAINING_FEED_SQL = f"""
WITH bare AS (SELECT DISTINCT ON (application_id) * REPLACE ({", ".join(f"nullif({_TRIM.format(c=c)}, '') AS {c}" for c in STRING_FEATURES)}) FROM account_applications),
{", ".join(f"usual_{c} AS (SELECT lower({c}) AS k, arg_min({c}, (-n, encode({c}))) AS v FROM (SELECT {c}, count(*) AS n FROM bare GROUP BY ALL) GROUP BY ALL)" for c in STRING_FEATURES)}
SELECT {", ".join(f"usual_{f.name}.v AS {f.name}" if f.name in STRING_FEATURES else f"CASE WHEN CAST({f.name} AS VARCHAR) != 'nan' THEN {f.name} END AS {f.name}" if f.dataType.typeName() == "double" else f"bare.{f.name}" for f in APPLICATION_SCHEMA.fields)}
FROM bare {" ".join(f"LEFT JOIN usual_{c} ON lower(bare.{c}) = usual_{c}.k" for c in STRING_FEATURES)}
WHERE CAST(fraud_Cases AS VARCHAR) IN ('0.0', '1.0')
"""
