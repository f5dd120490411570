"""Exactly-once per-batch outputs for ``foreachBatch`` sinks.

Spark re-runs a micro-batch with the same id and the same input after a
failure. Each batch therefore writes into its own ``batch_id=N`` folder and
marks it complete with ``_SUCCESS``; a replay of a batch already complete is
skipped, and a replay after a partial write replaces only that batch's own
folder. Readers see a table partitioned by ``batch_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


# Rows per written file for per-batch outputs sized from a cached batch. One task
# reads them all from the cache, where a wide row takes some 400 bytes.
ROWS_PER_FILE = 200_000


def write_batch_once(
    df: DataFrame,
    root: str,
    batch_id: int,
    partition_by: tuple[str, ...] = (),
    size_by_count: bool = False,
) -> bool:
    """Write ``df`` as batch ``batch_id`` of the table at ``root``; False when already written.

    With ``size_by_count`` (for a cached ``df``, where a count is cheap) the
    output is merged into one task per ``ROWS_PER_FILE`` rows, so a small
    batch does not leave one file per shuffle partition.
    """
    folder = batch_folder(root, batch_id)
    if _exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return False
    if size_by_count:
        df = df.coalesce(max(1, -(-df.count() // ROWS_PER_FILE)))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return True


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All complete batches of the table at ``root`` (with a ``batch_id`` column), or None.

    A batch still being written, or left half-written by a failure, is not read.
    None means that no batch with a row was completed yet; any other fault is raised.
    """
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    folders = [status.getPath().getParent().toString() for status in found or []]
    if not folders:
        return None
    try:
        return spark.read.option("basePath", root).parquet(*folders)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a partitioned batch without rows has no file
            return None
        raise
