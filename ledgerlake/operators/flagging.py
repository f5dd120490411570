"""Typing and quality flagging of raw transaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import (
    epoch_seconds_to_timestamp,
    lenient_double,
    lenient_int,
    lenient_long,
    sentinel_double,
)
from ledgerlake.schema import (
    AMOUNT_SENTINEL,
    FLAG_AMOUNT,
    FLAG_REGION,
    FLAG_RISK,
    RAW_FIELDS,
    REGION_SENTINEL,
    RISK_SENTINEL,
)


def select_raw_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 raw text fields by name (any input order, extra columns dropped).

    A missing field fails analysis, before any data is read.
    """
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_FIELDS], *keep)


def flagged_columns() -> list:
    """The 17 typed and flagged columns, over raw text plus its parsed ``timestamp_unix``.

    Flags compare the *raw* text, so a NULL text gives a NULL flag and only the
    exact sentinel is flagged; 'None' or 'n/a' type to NULL with a false flag.
    """
    return [
        epoch_seconds_to_timestamp("timestamp_unix").alias("timestamp"),
        F.col("timestamp_unix"),
        F.col("sending_address"),
        F.col("receiving_address"),
        sentinel_double("amount", AMOUNT_SENTINEL).alias("amount"),
        F.col("transaction_type"),
        F.col("location_region"),
        lenient_double("ip_prefix").alias("ip_prefix"),
        lenient_int("login_frequency").alias("login_frequency"),
        lenient_int("session_duration").alias("session_duration"),
        F.col("purchase_pattern"),
        F.col("age_group"),
        sentinel_double("risk_score", RISK_SENTINEL).alias("risk_score"),
        F.col("anomaly"),
        (F.col("amount") == F.lit(AMOUNT_SENTINEL)).alias(FLAG_AMOUNT),
        (F.col("risk_score") == F.lit(RISK_SENTINEL)).alias(FLAG_RISK),
        (F.col("location_region") == F.lit(REGION_SENTINEL)).alias(FLAG_REGION),
    ]


def flag_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the 13 raw text fields and add one quality flag per rule.

    Every record is kept, repeats included. ``keep`` names extra input columns
    (such as ``received_at``) to carry through after the 17 typed columns.
    The event-time text is parsed in its own projection, so the parse runs
    once per row even though both ``timestamp`` and ``timestamp_unix`` use it.
    """
    parsed = raw.withColumn("timestamp_unix", lenient_long("timestamp"))
    return parsed.select(*flagged_columns(), *[F.col(c) for c in keep])


def raw_flag_counts(raw: DataFrame) -> DataFrame:
    """Records and true values of each flag before de-duplication (one row).

    A flag is true only for the exact sentinel text; NULL text is not counted.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("amount") == F.lit(AMOUNT_SENTINEL)).alias("flagged_amount"),
        F.count_if(F.col("risk_score") == F.lit(RISK_SENTINEL)).alias("flagged_risk_score"),
        F.count_if(F.col("location_region") == F.lit(REGION_SENTINEL)).alias("flagged_region"),
    )


def parse_epoch_text(raw: DataFrame) -> DataFrame:
    """How each distinct raw event-time text is read: epoch seconds and timestamp."""
    seconds = lenient_long("raw_value")
    return (
        raw.groupBy(F.col("timestamp").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "raw_value",
            seconds.alias("epoch_seconds"),
            epoch_seconds_to_timestamp(seconds).alias("event_time"),
            "records",
        )
    )


# DuckDB statements that restate the typing rules, used as independent checks.
# A whole-number text: optional sign, ASCII digits, optional fraction, white space around.
_WHOLE_SQL = r"'^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*$'"
# A decimal or scientific number, or NaN / Infinity, white space around.
_DOUBLE_SQL = r"'^[\x00-\x20]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)[\x00-\x20]*$'"
_EDGE_SPACE_SQL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def whole_number_sql(col: str, type_name: str) -> str:
    """DuckDB text -> whole number with a truncated fraction, else NULL."""
    return (
        f"CASE WHEN regexp_matches({col}, {_WHOLE_SQL}) "
        f"AND length(regexp_extract({col}, {_WHOLE_SQL}, 2)) + length(regexp_extract({col}, {_WHOLE_SQL}, 3)) > 0 "
        f"THEN TRY_CAST(regexp_extract({col}, {_WHOLE_SQL}, 1) || '0' || regexp_extract({col}, {_WHOLE_SQL}, 2) "
        f"AS {type_name}) END"
    )


def double_number_sql(col: str) -> str:
    """DuckDB text -> DOUBLE for decimal, scientific, NaN or Infinity text, else NULL."""
    stripped = f"regexp_replace({col}, {_EDGE_SPACE_SQL}, '', 'g')"
    return f"CASE WHEN regexp_matches({col}, {_DOUBLE_SQL}) THEN TRY_CAST({stripped} AS DOUBLE) END"


FLAGGED_SELECT_SQL = f"""
SELECT CASE WHEN ts_unix BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(ts_unix * 1000000) END AS timestamp,
       ts_unix AS timestamp_unix,
       sending_address, receiving_address,
       CASE WHEN amount = 'none' THEN NULL ELSE {double_number_sql('amount')} END AS amount,
       transaction_type, location_region,
       {double_number_sql('ip_prefix')} AS ip_prefix,
       {whole_number_sql('login_frequency', 'INTEGER')} AS login_frequency,
       {whole_number_sql('session_duration', 'INTEGER')} AS session_duration,
       purchase_pattern, age_group,
       CASE WHEN risk_score = 'none' THEN NULL ELSE {double_number_sql('risk_score')} END AS risk_score,
       anomaly,
       amount = 'none' AS dq_flag_amount,
       risk_score = 'none' AS dq_flag_risk_score,
       location_region = '0' AS dq_flag_region
FROM (SELECT *, {whole_number_sql('"timestamp"', 'BIGINT')} AS ts_unix FROM txn_raw) AS raw
"""

FLAG_TRANSACTIONS_SQL = FLAGGED_SELECT_SQL

RAW_FLAG_COUNTS_SQL = """
SELECT count(*)::BIGINT AS raw_rows,
       coalesce(count_if(amount = 'none'), 0)::BIGINT AS flagged_amount,
       coalesce(count_if(risk_score = 'none'), 0)::BIGINT AS flagged_risk_score,
       coalesce(count_if(location_region = '0'), 0)::BIGINT AS flagged_region
FROM txn_raw
"""

PARSE_EPOCH_TEXT_SQL = f"""
SELECT raw_value, epoch_seconds,
       CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(epoch_seconds * 1000000) END AS event_time,
       records
FROM (SELECT "timestamp" AS raw_value, {whole_number_sql('"timestamp"', 'BIGINT')} AS epoch_seconds,
             count(*)::BIGINT AS records
      FROM txn_raw GROUP BY "timestamp") AS t
"""
