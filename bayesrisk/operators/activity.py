"""How much had happened before a moment: counts over a time line that no single task has to hold.

Applications and the moments that they are judged at become rows of one time line.
It is cut into ranges of about equal size wherever the cuts fall, also within one
busy device or one second.  Each range is counted on its own, and a table with at
most one row per range carries the counts from one range into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayesrisk.workspace import cut_lineage

HOUR = 3_600_000_000  # microseconds
NOW, SIX_HOURS, DAY, FOUR_WEEKS, DEVICE, DEVICE_AT_RECEIPT = range(6)


def seen_before(timeline: DataFrame) -> DataFrame:
    """Answer the questions on a time line.

    Rows have a ``scope`` (may be null), a ``time``, a ``question`` (null for an
    event) and ``fraud``.  Returns the questions with ``seen`` and ``frauds``, the
    events and frauds of their scope before their time, and ``latest``, the time of
    the last one.
    """
    event = F.col("question").isNull()
    order = ["scope", "time", "_event", "_tie"]
    ranges = cut_lineage(timeline.withColumn("_event", event).withColumn("_tie", F.xxhash64(*timeline.columns))
                         .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    counts = {"seen": F.sum(event.cast("long")), "frauds": F.sum(F.when(event & F.col("fraud"), 1).otherwise(0)), "latest": F.max(F.when(event, F.col("time")))}
    earlier = Window.partitionBy("scope").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"seen": F.sum, "frauds": F.sum, "latest": F.max}
    carried = (ranges.groupBy("scope", "_range").agg(*[c.alias(n) for n, c in counts.items()])
               .select(F.col("scope").alias("_scope"), F.col("_range").alias("_into"), *[merge[n](n).over(earlier).alias(f"_{n}") for n in counts])
               .filter("_seen > 0"))
    within = Window.partitionBy("_range", "scope").orderBy("time", "_event", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.select(*timeline.columns, "_range", *[c.over(within).alias(n) for n, c in counts.items()]).filter("question IS NOT NULL")
    # Only a scope that began in an earlier range is carried into one: at most one row per range.
    answered = counted.join(F.broadcast(carried), (F.col("_range") == F.col("_into")) & F.col("scope").eqNullSafe(F.col("_scope")), "left")
    total = {n: F.col(n) + F.coalesce(f"_{n}", F.lit(0)) for n in ("seen", "frauds")}
    return answered.select(*timeline.columns, *[c.alias(n) for n, c in total.items()], F.coalesce("latest", "_latest").alias("latest"))


def activity_before(applications: DataFrame) -> DataFrame:
    """Activity known when each application was made.

    ``applications`` has ``origin`` and ``application_id`` (together unique),
    ``applied_at``, ``received_at``, ``device_id`` and ``fraud``.  An application
    knows all others received before it was made, fraud outcomes included.
    Returns the hourly rates over 6 hours, 24 hours and 28 days, and for its device
    the applications, the frauds and the hours since the latest one; these three are
    null without a device, the last also without an earlier application.
    """
    made, received = F.unix_micros("applied_at"), F.unix_micros("received_at")
    own = F.when(received < made, received)  # it must not count itself, even if clocks disagree
    device, everyone = F.col("device_id").cast("long"), F.lit(None).cast("long")
    row = lambda scope, time, question: F.struct(scope.alias("scope"), time.alias("time"), F.lit(question).cast("int").alias("question"))
    rows = [row(everyone, received, None), row(everyone, made, NOW), row(everyone, made - 6 * HOUR, SIX_HOURS),
            row(everyone, made - 24 * HOUR, DAY), row(everyone, made - 672 * HOUR, FOUR_WEEKS)]
    of_device = [row(device, received, None), row(device, made, DEVICE)]
    all_rows = F.when(device.isNull(), F.array(*rows)).when(own.isNull(), F.array(*rows, *of_device)).otherwise(
        F.array(*rows, *of_device, row(device, received, DEVICE_AT_RECEIPT)))
    timeline = applications.select("origin", "application_id", F.coalesce("fraud", F.lit(False)).alias("fraud"), own.alias("own"),
                                   F.explode(all_rows).alias("_row")).select("*", "_row.*").drop("_row")
    at = lambda question, column: F.max(F.when(F.col("question") == question, F.col(column)))
    per_application = seen_before(timeline).groupBy("origin", "application_id").agg(
        F.max("own").alias("own"), F.max("fraud").alias("fraud"), at(NOW, "time").alias("made"), at(NOW, "seen").alias("now"),
        at(SIX_HOURS, "seen").alias("h6"), at(DAY, "seen").alias("h24"), at(FOUR_WEEKS, "seen").alias("h672"),
        at(DEVICE, "seen").alias("of_device"), at(DEVICE, "frauds").alias("device_frauds"), at(DEVICE, "latest").alias("latest"),
        at(DEVICE_AT_RECEIPT, "seen").alias("before_own"), at(DEVICE_AT_RECEIPT, "latest").alias("latest_before_own"))
    known_self = F.col("own").isNotNull()
    rate = lambda hours: (F.col("now") - F.col(f"h{hours}") - F.coalesce(F.col("own") >= F.col("made") - hours * HOUR, F.lit(False)).cast("long")) / F.lit(float(hours))
    alone_since = known_self & (F.col("of_device") - F.col("before_own") == 1)
    latest = F.when(alone_since, F.col("latest_before_own")).otherwise(F.col("latest"))
    return per_application.select(
        "origin", "application_id", rate(6).alias("velocity_6h"), rate(24).alias("velocity_24h"), rate(672).alias("velocity_4w"),
        (F.col("of_device") - known_self.cast("long")).alias("device_applications"),
        (F.col("device_frauds") - (known_self & F.col("fraud")).cast("long")).alias("device_fraud_count"),
        ((F.col("made") - latest) / F.lit(float(HOUR))).alias("hours_since_device"))
