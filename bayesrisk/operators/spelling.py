"""One spelling per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed(c: Column | str) -> Column:
    """Without Unicode white space at both ends; null if nothing is left."""
    bare = F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.when(bare != "", bare)


def spellings_to_replace(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``spelling`` and the ``usual`` spelling, where the two differ.

    Spellings that differ only in case are one category.  The most frequent one is
    usual, the smallest in code-point order among equals.
    """
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    counts = df.select(F.explode(items).alias("_i")).select("_i.*").filter("spelling IS NOT NULL").groupBy("column_name", "spelling").count()
    keyed = counts.withColumn("_category", F.lower("spelling"))
    usual = keyed.groupBy("column_name", "_category").agg(F.min(F.struct(-F.col("count"), F.col("spelling").alias("usual")))["usual"].alias("usual"))
    return keyed.join(usual, ["column_name", "_category"]).filter("spelling != usual").select("column_name", "spelling", "usual")


def unify_spellings(df: DataFrame, columns: list[str], replacements: DataFrame) -> DataFrame:
    """Write every category in its usual spelling; all other columns stay."""
    out = df
    for c in columns:
        of_column = replacements.filter(F.col("column_name") == c).select(F.col("spelling").alias("_spelling"), F.col("usual").alias("_usual"))
        joined = out.join(of_column, F.col(c) == F.col("_spelling"), "left")
        out = joined.withColumn(c, F.coalesce("_usual", c)).drop("_spelling", "_usual")
    return out
