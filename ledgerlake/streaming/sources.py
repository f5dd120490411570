"""Raw transaction records as a stream.

Landing objects arrive as files in a folder; Spark's file source picks up new
files oldest first, ``maxFilesPerTrigger`` at a time, and records which files
each micro-batch consumed in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.schema import RAW_FIELDS

# The 13 text fields plus where and when each record landed.
RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)


def raw_record_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest files first."""
    return (
        spark.readStream.schema(RAW_RECORD_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")  # Spark would pass over files a week older than the newest
        .parquet(landing_path)
    )
