"""Audits of raw records and of the Silver table: repeats, collapsed keys,
category variants, unreadable values, column profiles and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import epoch_seconds_to_timestamp, lenient_double, lenient_int, lenient_long
from ledgerlake.functions.predicates import is_fraud
from ledgerlake.operators.flagging import whole_number_sql
from ledgerlake.schema import (
    AMOUNT_SENTINEL,
    KNOWN_CATEGORIES,
    RAW_FIELDS,
    RISK_SENTINEL,
)


def replayed_records(raw: DataFrame) -> DataFrame:
    """Raw records (all 13 fields equal, NULL equal to NULL) that landed twice or more."""
    return (
        raw.groupBy(*RAW_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("source_files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
    )


_FIELDS_SQL = ", ".join(f'"{c}"' if c == "timestamp" else c for c in RAW_FIELDS)

REPLAYED_RECORDS_SQL = f"""
SELECT {_FIELDS_SQL}, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS source_files,
       timezone('UTC', min(received_at)) AS first_received, timezone('UTC', max(received_at)) AS last_received
FROM txn_raw GROUP BY ALL HAVING count(*) >= 2
"""


def dedup_audit(raw: DataFrame) -> DataFrame:
    """Raw keys (sender, receiver, parsed second) held by two or more records.

    Exact repeats are collapsed first (per key and full record), which also
    gives the distinct-record count without a separate distinct aggregate.
    """
    records = raw.groupBy(
        "sending_address",
        "receiving_address",
        lenient_long("timestamp").alias("timestamp_unix"),
        *[c for c in RAW_FIELDS if c not in ("sending_address", "receiving_address")],
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        records.groupBy("sending_address", "receiving_address", "timestamp_unix")
        .agg(
            F.sum("n").alias("records"),
            F.sum(F.when(is_fraud(), F.col("n")).otherwise(F.lit(0))).alias("fraud_records"),
            F.count(F.lit(1)).alias("distinct_records"),
        )
        .where(F.col("records") >= 2)
        .withColumn("fraud_wins", F.col("fraud_records") > 0)
    )


def category_census(raw: DataFrame) -> DataFrame:
    """Every distinct raw value of each categorical field, its count and whether it is known."""
    fields = list(KNOWN_CATEGORIES)
    long = raw.select(*fields).unpivot([], fields, "field", "raw_value")
    counts = long.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("records"))
    known = F.lit(False)
    for name, values in KNOWN_CATEGORIES.items():
        listed = F.coalesce(F.col("raw_value").isin(*values), F.lit(False))
        known = F.when(F.col("field") == F.lit(name), listed).otherwise(known)
    return counts.withColumn("known", known)


def _census_sql() -> str:
    parts = []
    for name, values in KNOWN_CATEGORIES.items():
        listed = ", ".join("'" + v + "'" for v in values)
        parts.append(
            f"SELECT '{name}' AS field, {name} AS raw_value, count(*)::BIGINT AS records, "
            f"coalesce({name} IN ({listed}), false) AS known FROM txn_raw GROUP BY {name}"
        )
    return "\nUNION ALL\n".join(parts)


CATEGORY_CENSUS_SQL = _census_sql()


def unflagged_invalid_values(raw: DataFrame) -> DataFrame:
    """Raw values that type to NULL although no flag marks them ('n/a', '1,234.50', ...)."""
    checks = {
        "timestamp": lenient_long("timestamp").isNull(),
        "amount": (F.col("amount") != F.lit(AMOUNT_SENTINEL)) & lenient_double("amount").isNull(),
        "ip_prefix": lenient_double("ip_prefix").isNull(),
        "login_frequency": lenient_int("login_frequency").isNull(),
        "session_duration": lenient_int("session_duration").isNull(),
        "risk_score": (F.col("risk_score") != F.lit(RISK_SENTINEL)) & lenient_double("risk_score").isNull(),
    }
    bad = raw.select(*[F.when(cond, F.col(c)).alias(c) for c, cond in checks.items()])
    long = bad.unpivot([], list(checks), "field", "raw_value").where(F.col("raw_value").isNotNull())
    return long.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("records"))


def late_arrivals(raw: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per UTC arrival day: records, records with an event time, late records, largest lag."""
    event = epoch_seconds_to_timestamp(lenient_long("timestamp"))
    lag_us = F.unix_micros("received_at") - F.unix_micros(event)
    arrival_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        raw.select(arrival_day.alias("arrival_day"), lag_us.alias("lag_us"))
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lag_us").alias("timed_records"),
            F.count_if(F.col("lag_us") > F.lit(late_after_seconds * 1_000_000)).alias("late_records"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .select(
            "arrival_day",
            "records",
            "timed_records",
            "late_records",
            F.expr("max_lag_us div 1000000").alias("max_lag_seconds"),
        )
    )


def column_profile(silver: DataFrame) -> DataFrame:
    """Per Silver column: rows, NULLs and distinct non-NULL values (NaN is one value)."""
    cols = silver.columns
    stats = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"nd_{i}") for i, c in enumerate(cols)],
    )
    entries = ", ".join(f"'{c}', rows - nn_{i}, nd_{i}" for i, c in enumerate(cols))
    return stats.selectExpr(
        f"stack({len(cols)}, {entries}) AS (column_name, nulls, distinct_values)", "rows"
    ).select("column_name", "rows", F.col("nulls").cast("bigint"), F.col("distinct_values").cast("bigint"))


_TS_UNIX_SQL = whole_number_sql('"timestamp"', "BIGINT")
_OTHER_FIELDS_SQL = ", ".join(c for c in RAW_FIELDS if c not in ("sending_address", "receiving_address"))
_OTHER_FIELDS_SQL = _OTHER_FIELDS_SQL.replace("timestamp", '"timestamp"')

DEDUP_AUDIT_SQL = f"""
WITH g AS (
  SELECT sending_address, receiving_address, {_TS_UNIX_SQL} AS timestamp_unix, {_OTHER_FIELDS_SQL},
         count(*) AS n
  FROM txn_raw GROUP BY ALL)
SELECT sending_address, receiving_address, timestamp_unix, sum(n)::BIGINT AS records,
       sum(CASE WHEN transaction_type IN ('scam', 'phishing') THEN n ELSE 0 END)::BIGINT AS fraud_records,
       count(*)::BIGINT AS distinct_records,
       sum(CASE WHEN transaction_type IN ('scam', 'phishing') THEN n ELSE 0 END) > 0 AS fraud_wins
FROM g GROUP BY 1, 2, 3 HAVING sum(n) >= 2
"""


def _unflagged_sql() -> str:
    from ledgerlake.operators.flagging import double_number_sql

    checks = {
        "timestamp": f"{_TS_UNIX_SQL} IS NULL",
        "amount": f"amount <> 'none' AND {double_number_sql('amount')} IS NULL",
        "ip_prefix": f"{double_number_sql('ip_prefix')} IS NULL",
        "login_frequency": f"{whole_number_sql('login_frequency', 'INTEGER')} IS NULL",
        "session_duration": f"{whole_number_sql('session_duration', 'INTEGER')} IS NULL",
        "risk_score": f"risk_score <> 'none' AND {double_number_sql('risk_score')} IS NULL",
    }
    parts = []
    for field, cond in checks.items():
        col = '"timestamp"' if field == "timestamp" else field
        parts.append(
            f"SELECT '{field}' AS field, {col} AS raw_value, count(*)::BIGINT AS records FROM txn_raw "
            f"WHERE {col} IS NOT NULL AND {cond} GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


UNFLAGGED_INVALID_VALUES_SQL = _unflagged_sql()

LATE_ARRIVALS_SQL = f"""
WITH e AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,
         CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN epoch_us(received_at) - s * 1000000 END
           AS lag_us
  FROM (SELECT received_at, {_TS_UNIX_SQL} AS s FROM txn_raw) AS t)
SELECT arrival_day, count(*)::BIGINT AS records, count(lag_us)::BIGINT AS timed_records,
       coalesce(count_if(lag_us > 86400000000), 0)::BIGINT AS late_records,
       CAST(trunc(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM e GROUP BY arrival_day
"""


def _column_profile_sql() -> str:
    from ledgerlake.schema import SILVER_COLUMNS

    parts = []
    for c in SILVER_COLUMNS:
        col = '"timestamp"' if c == "timestamp" else c
        parts.append(
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, (count(*) - count({col}))::BIGINT AS nulls, "
            f"count(DISTINCT {col})::BIGINT AS distinct_values FROM silver_txn"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
