"""Where jobs write their tables.

Jobs that persist results (validated tables, model tables, predictions,
streaming sinks and checkpoints) write below the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir`` or set with
``SparkContext.setCheckpointDir`` (a single-machine session without one gets
a scratch folder).  Every run gets a fresh sub-folder, so
jobs never overwrite or delete anything they did not create themselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A single-machine session (``local[...]`` master) without one gets a fresh
    scratch folder; any other session must name a folder every executor can
    reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/bayesrisk/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
