"""Reading and writing whole tables.

Paths are any Hadoop URI the session can reach (``file://``, ``hdfs://``,
``s3a://`` when the connector and ``spark.hadoop.fs.s3a.*`` are configured).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table; later filters and projections are pushed into the scan."""
    return spark.read.parquet(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header line, every column as text (no schema inference).

    Columns bind by header name, so select fields by name afterwards.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def overwrite_json(df: DataFrame, path: str) -> None:
    """Replace the JSON output at ``path``; NULL fields are written, not dropped.

    Meant for one-row reports: the output is one JSON object in one file.
    """
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)
