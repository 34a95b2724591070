"""Intermediate tables of one run, written to the shared folder and deleted when the run is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bayesrisk.workspace import new_run_dir


class Scratch:
    """A fresh folder for large intermediate tables, as compressed files that survive lost executors.

    Leaving the ``with`` block deletes the folder, so what is returned from it
    must no longer depend on these tables.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.tables = spark, new_run_dir(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
