"""Output locations for jobs run from a tables folder.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(reachable from every executor, so written tables and checkpoints survive the
loss of any one machine). Each run takes a fresh sub-folder, so no run ever
replaces another run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when it is not set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlake-runs/{job}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/ledgerlake-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Persisting first lets the checkpoint write reuse the computed partitions
    instead of running the plan a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
