"""Activity reports per address, address pair, hour, day and label.

All are single-pass hash aggregations: partial aggregates in every map task,
so an address holding a tenth of all rows still ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_fraud, round_half_up, unix_day, unix_hour, valid_amount
from ledgerlake.schema import SALE


def _valid_amount_sum() -> Column:
    """Sum of valid amounts; 0 when there are none."""
    return F.coalesce(F.sum(F.when(valid_amount(), F.col("amount"))), F.lit(0.0))


def _first_last() -> list[Column]:
    return [F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")]


def receiver_activity(silver: DataFrame) -> DataFrame:
    """Per receiving address: rows, sales, fraud rows, valid amount, first and last time."""
    return silver.groupBy("receiving_address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_type") == F.lit(SALE)).alias("sales"),
        F.count_if(is_fraud()).alias("fraud_rows"),
        _valid_amount_sum().alias("valid_amount"),
        *_first_last(),
    )


_VALID_SUM_SQL = (
    "coalesce(sum(CASE WHEN dq_flag_amount = false AND isfinite(amount) THEN amount END), 0.0)"
)

RECEIVER_ACTIVITY_SQL = f"""
SELECT receiving_address, count(*)::BIGINT AS rows,
       coalesce(count_if(transaction_type = 'sale'), 0)::BIGINT AS sales,
       coalesce(count_if(transaction_type IN ('scam', 'phishing')), 0)::BIGINT AS fraud_rows,
       {_VALID_SUM_SQL} AS valid_amount,
       timezone('UTC', min(timestamp)) AS first_time, timezone('UTC', max(timestamp)) AS last_time
FROM silver_txn GROUP BY receiving_address
"""


def _key_parts(key: str) -> list[Column]:
    """A nullable key as two non-null columns, so NULL can be joined like any value."""
    return [F.coalesce(F.col(key), F.lit("")).alias("__k"), F.col(key).isNull().alias("__k_null")]


def _distinct_partners(df: DataFrame, key: str, partner: str, name: str) -> DataFrame:
    """Distinct non-NULL ``partner`` values per ``key``: pairs first (collapsed map-side), then per key."""
    return (
        df.where(F.col(partner).isNotNull())
        .groupBy(*_key_parts(key), partner)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("__k", "__k_null")
        .agg(F.count(F.lit(1)).alias(name))
    )


def _per_key(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    grouped = df.groupBy(*_key_parts(key)).agg(*aggs)
    return grouped.withColumn(key, F.when(~F.col("__k_null"), F.col("__k")))


def _with_partner_count(totals: DataFrame, partners: DataFrame, name: str) -> DataFrame:
    # Both sides are hash-partitioned on (__k, __k_null) by their own
    # aggregation, so this equi-join needs no further shuffle.
    joined = totals.join(partners, ["__k", "__k_null"], "left")
    return joined.drop("__k", "__k_null").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def sender_activity(silver: DataFrame) -> DataFrame:
    """Per sending address: rows, distinct receivers, fraud rows, valid amount, first and last time."""
    totals = _per_key(
        silver,
        "sending_address",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_fraud()).alias("fraud_rows"),
        _valid_amount_sum().alias("valid_amount"),
        *_first_last(),
    )
    receivers = _distinct_partners(silver, "sending_address", "receiving_address", "receivers")
    return _with_partner_count(totals, receivers, "receivers").select(
        "sending_address", "rows", "receivers", "fraud_rows", "valid_amount", "first_time", "last_time"
    )


SENDER_ACTIVITY_SQL = f"""
SELECT sending_address, count(*)::BIGINT AS rows,
       count(DISTINCT receiving_address)::BIGINT AS receivers,
       coalesce(count_if(transaction_type IN ('scam', 'phishing')), 0)::BIGINT AS fraud_rows,
       {_VALID_SUM_SQL} AS valid_amount,
       timezone('UTC', min(timestamp)) AS first_time, timezone('UTC', max(timestamp)) AS last_time
FROM silver_txn GROUP BY sending_address
"""


def sender_receiver_pairs(silver: DataFrame) -> DataFrame:
    """Per (sender, receiver) pair with both addresses present."""
    return (
        silver.where(F.col("sending_address").isNotNull() & F.col("receiving_address").isNotNull())
        .groupBy("sending_address", "receiving_address")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_fraud()).alias("fraud_rows"),
            _valid_amount_sum().alias("valid_amount"),
            *_first_last(),
        )
    )


SENDER_RECEIVER_PAIRS_SQL = f"""
SELECT sending_address, receiving_address, count(*)::BIGINT AS rows,
       coalesce(count_if(transaction_type IN ('scam', 'phishing')), 0)::BIGINT AS fraud_rows,
       {_VALID_SUM_SQL} AS valid_amount,
       timezone('UTC', min(timestamp)) AS first_time, timezone('UTC', max(timestamp)) AS last_time
FROM silver_txn
WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL
GROUP BY sending_address, receiving_address
"""


def fraud_receivers(silver: DataFrame) -> DataFrame:
    """Receivers of scam or phishing rows: fraud rows, distinct senders, valid fraud amount."""
    fraud = silver.where(is_fraud())
    totals = _per_key(
        fraud,
        "receiving_address",
        F.count(F.lit(1)).alias("fraud_rows"),
        _valid_amount_sum().alias("fraud_amount"),
        *_first_last(),
    )
    senders = _distinct_partners(fraud, "receiving_address", "sending_address", "senders")
    return _with_partner_count(totals, senders, "senders").select(
        "receiving_address", "fraud_rows", "senders", "fraud_amount", "first_time", "last_time"
    )


FRAUD_RECEIVERS_SQL = f"""
SELECT receiving_address, count(*)::BIGINT AS fraud_rows,
       count(DISTINCT sending_address)::BIGINT AS senders,
       {_VALID_SUM_SQL} AS fraud_amount,
       timezone('UTC', min(timestamp)) AS first_time, timezone('UTC', max(timestamp)) AS last_time
FROM silver_txn WHERE transaction_type IN ('scam', 'phishing')
GROUP BY receiving_address
"""


def hourly_volume_by_type(silver: DataFrame) -> DataFrame:
    """Rows, valid rows and valid amount per UTC event hour and transaction type."""
    return (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy(unix_hour("timestamp").alias("hour"), "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(valid_amount()).alias("valid_rows"),
            _valid_amount_sum().alias("valid_amount"),
        )
    )


HOURLY_VOLUME_BY_TYPE_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, transaction_type,
       count(*)::BIGINT AS rows,
       coalesce(count_if(dq_flag_amount = false AND isfinite(amount)), 0)::BIGINT AS valid_rows,
       {_VALID_SUM_SQL} AS valid_amount
FROM silver_txn WHERE timestamp IS NOT NULL
GROUP BY 1, 2
"""


def amount_by_pattern_and_age(silver: DataFrame) -> DataFrame:
    """Count, mean (2 places) and largest valid amount per purchase pattern and age group."""
    return (
        silver.where(valid_amount())
        .groupBy("purchase_pattern", "age_group")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            round_half_up(F.avg("amount"), 2).alias("avg_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


AMOUNT_BY_PATTERN_AND_AGE_SQL = """
SELECT purchase_pattern, age_group, count(*)::BIGINT AS rows,
       round(CAST(avg(amount) AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_amount,
       max(amount) AS max_amount
FROM silver_txn WHERE dq_flag_amount = false AND isfinite(amount)
GROUP BY 1, 2
"""


def anomaly_type_crosstab(silver: DataFrame) -> DataFrame:
    """Rows per anomaly label and transaction type, and their share of all rows.

    The total is one global count (a scalar), so no step gathers the cells
    into a single task.
    """
    total = silver.count()
    cells = silver.groupBy("anomaly", "transaction_type").agg(F.count(F.lit(1)).alias("rows"))
    return cells.withColumn("share", round_half_up(F.col("rows") / F.lit(float(total) if total else None), 6))


ANOMALY_TYPE_CROSSTAB_SQL = """
SELECT anomaly, transaction_type, count(*)::BIGINT AS rows,
       round(CAST(count(*) / sum(count(*)) OVER () AS DECIMAL(38, 12)), 6)::DOUBLE AS share
FROM silver_txn GROUP BY 1, 2
"""


def behaviour_profile_by_label(silver: DataFrame) -> DataFrame:
    """Mean login frequency and session duration per anomaly label and fraud status."""
    return silver.groupBy("anomaly", is_fraud().alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(F.avg("login_frequency"), 2).alias("avg_login_frequency"),
        round_half_up(F.avg("session_duration"), 2).alias("avg_session_duration"),
    )


BEHAVIOUR_PROFILE_BY_LABEL_SQL = """
SELECT anomaly, coalesce(transaction_type IN ('scam', 'phishing'), false) AS is_fraud,
       count(*)::BIGINT AS rows,
       round(CAST(avg(login_frequency) AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_login_frequency,
       round(CAST(avg(session_duration) AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_session_duration
FROM silver_txn GROUP BY 1, 2
"""


def new_receivers_per_day(silver: DataFrame) -> DataFrame:
    """Receivers first seen on each UTC event day, and receivers active that day.

    One aggregation to (receiver, day) pairs feeds both counts; the final join
    is between two per-day results, whose size is the number of days.
    """
    days = (
        silver.where(F.col("receiving_address").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("receiving_address", unix_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    active = days.groupBy("day").agg(F.count(F.lit(1)).alias("active_receivers"))
    first = (
        days.groupBy("receiving_address")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_receivers"))
    )
    return first.join(active, "day").select("day", "new_receivers", "active_receivers")


NEW_RECEIVERS_PER_DAY_SQL = """
WITH d AS (
  SELECT DISTINCT receiving_address, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM silver_txn WHERE receiving_address IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT min(day) AS day FROM d GROUP BY receiving_address)
SELECT f.day, count(*)::BIGINT AS new_receivers,
       (SELECT count(*) FROM d WHERE d.day = f.day)::BIGINT AS active_receivers
FROM f GROUP BY f.day
"""
