"""Gold reports over the Silver table: risk by region and top receivers,
plus their per-region, per-type, per-day and per-label variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import (
    is_false,
    is_fraud,
    round_half_up,
    unix_day,
)
from ledgerlake.operators.dedup import latest_per_key
from ledgerlake.schema import FLAG_AMOUNT, FLAG_REGION, FLAG_RISK, SALE


def _risk_rows(silver: DataFrame) -> DataFrame:
    """Rows with a valid risk score and region; NULL flags do not qualify."""
    return silver.where(is_false(FLAG_RISK) & is_false(FLAG_REGION))


def risk_by_region(silver: DataFrame) -> DataFrame:
    """Mean risk score per region (exact text), 4 places, highest first, NULL last.

    Partial and final hash aggregation: only one row per region and map task
    crosses the shuffle, however skewed the regions are.
    """
    return (
        _risk_rows(silver)
        .groupBy("location_region")
        .agg(round_half_up(F.avg("risk_score"), 4).alias("avg_risk_score"))
        .orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("location_region").asc_nulls_last())
    )


RISK_BY_REGION_SQL = """
SELECT location_region,
       round(CAST(avg(risk_score) AS DECIMAL(38, 12)), 4)::DOUBLE AS avg_risk_score
FROM silver_txn
WHERE dq_flag_risk_score = false AND dq_flag_region = false
GROUP BY location_region
"""


def valid_sales(silver: DataFrame) -> DataFrame:
    """Sales (exact text) whose amount flag is false; NULL flags do not qualify."""
    return silver.where(is_false(FLAG_AMOUNT) & (F.col("transaction_type") == F.lit(SALE)))


def latest_sale_per_receiver(silver: DataFrame) -> DataFrame:
    """For every receiving address, its most recent valid sale.

    A newer purchase or flagged sale does not hide an older valid sale, but a
    valid sale with an unreadable (NULL or NaN) amount does.
    """
    sales = valid_sales(silver).select("receiving_address", "amount", "timestamp")
    return latest_per_key(sales, ["receiving_address"])


LATEST_SALE_PER_RECEIVER_SQL = """
WITH ranked AS (
  SELECT receiving_address, amount, timestamp,
         row_number() OVER (PARTITION BY receiving_address
                            ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM silver_txn
  WHERE dq_flag_amount = false AND transaction_type = 'sale')
SELECT receiving_address, amount, timezone('UTC', timestamp) AS timestamp
FROM ranked WHERE rn = 1
"""


def _amount_rank_order() -> list:
    # Larger first; NaN sorts above every number in Spark; NULL last; then address.
    return [F.col("amount").desc_nulls_last(), F.col("receiving_address").asc_nulls_last()]


def top_receivers(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` receiving addresses whose latest valid sale is largest, in rank order.

    Filter, then latest per address, then rank: neither the largest sale ever
    nor a sum. The final ``orderBy().limit()`` plans as a top-k merge
    (``TakeOrderedAndProject``), not a global sort.
    """
    return latest_sale_per_receiver(silver).orderBy(*_amount_rank_order()).limit(k)


TOP_RECEIVERS_SQL = LATEST_SALE_PER_RECEIVER_SQL.replace(
    "FROM ranked WHERE rn = 1",
    "FROM ranked WHERE rn = 1\nORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST\nLIMIT 3",
)


def top_receivers_by_region(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per region, the ``k`` receivers whose latest valid sale in that region is largest."""
    sales = (
        valid_sales(silver)
        .where(is_false(FLAG_REGION))
        .select("location_region", "receiving_address", "amount", "timestamp")
    )
    latest = latest_per_key(sales, ["location_region", "receiving_address"])
    w = Window.partitionBy("location_region").orderBy(*_amount_rank_order())
    return (
        latest.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("location_region", "rank", "receiving_address", "amount", "timestamp")
    )


TOP_RECEIVERS_BY_REGION_SQL = """
WITH latest AS (
  SELECT location_region, receiving_address, amount, timestamp,
         row_number() OVER (PARTITION BY location_region, receiving_address
                            ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM silver_txn
  WHERE dq_flag_amount = false AND transaction_type = 'sale' AND dq_flag_region = false),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_region
                                    ORDER BY amount DESC NULLS LAST,
                                             receiving_address ASC NULLS LAST) AS INTEGER) AS rank
  FROM latest WHERE rn = 1)
SELECT location_region, rank, receiving_address, amount, timezone('UTC', timestamp) AS timestamp
FROM ranked WHERE rank <= 3
"""


def risk_by_region_and_type(silver: DataFrame) -> DataFrame:
    """Mean risk score and row counts per region and transaction type."""
    return (
        _risk_rows(silver)
        .groupBy("location_region", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("risk_score").alias("scored_rows"),
            round_half_up(F.avg("risk_score"), 4).alias("avg_risk_score"),
        )
    )


RISK_BY_REGION_AND_TYPE_SQL = """
SELECT location_region, transaction_type,
       count(*)::BIGINT AS rows,
       count(risk_score)::BIGINT AS scored_rows,
       round(CAST(avg(risk_score) AS DECIMAL(38, 12)), 4)::DOUBLE AS avg_risk_score
FROM silver_txn
WHERE dq_flag_risk_score = false AND dq_flag_region = false
GROUP BY location_region, transaction_type
"""


def fraud_share_by_region(silver: DataFrame) -> DataFrame:
    """Share of scam and phishing rows in each region (valid regions only)."""
    return (
        silver.where(is_false(FLAG_REGION))
        .groupBy("location_region")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_fraud()).alias("fraud_rows"))
        .withColumn("fraud_share", round_half_up(F.col("fraud_rows") / F.col("rows"), 4))
    )


FRAUD_SHARE_BY_REGION_SQL = """
SELECT location_region, count(*)::BIGINT AS rows,
       coalesce(count_if(transaction_type IN ('scam', 'phishing')), 0)::BIGINT AS fraud_rows,
       round(CAST(coalesce(count_if(transaction_type IN ('scam', 'phishing')), 0) / count(*) AS DECIMAL(38, 12)), 4)::DOUBLE
         AS fraud_share
FROM silver_txn
WHERE dq_flag_region = false
GROUP BY location_region
"""


def risk_by_anomaly_label(silver: DataFrame) -> DataFrame:
    """Rows, mean, minimum and maximum valid risk score per anomaly label."""
    scored = is_false(FLAG_RISK) & F.col("risk_score").isNotNull()
    score = F.when(scored, F.col("risk_score"))
    return silver.groupBy("anomaly").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(scored).alias("scored_rows"),
        round_half_up(F.avg(score), 4).alias("avg_risk_score"),
        F.min(score).alias("min_risk_score"),
        F.max(score).alias("max_risk_score"),
    )


RISK_BY_ANOMALY_LABEL_SQL = """
SELECT anomaly, count(*)::BIGINT AS rows,
       coalesce(count_if(dq_flag_risk_score = false AND risk_score IS NOT NULL), 0)::BIGINT AS scored_rows,
       round(CAST(avg(CASE WHEN dq_flag_risk_score = false THEN risk_score END) AS DECIMAL(38, 12)), 4)::DOUBLE
         AS avg_risk_score,
       min(CASE WHEN dq_flag_risk_score = false THEN risk_score END) AS min_risk_score,
       max(CASE WHEN dq_flag_risk_score = false THEN risk_score END) AS max_risk_score
FROM silver_txn
GROUP BY anomaly
"""


def daily_risk_by_region(silver: DataFrame) -> DataFrame:
    """Mean risk score per UTC event day and region; NULL timestamps left out."""
    return (
        _risk_rows(silver)
        .where(F.col("timestamp").isNotNull())
        .groupBy(unix_day("timestamp").alias("day"), "location_region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            round_half_up(F.avg("risk_score"), 4).alias("avg_risk_score"),
        )
    )


DAILY_RISK_BY_REGION_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, location_region,
       count(*)::BIGINT AS rows,
       round(CAST(avg(risk_score) AS DECIMAL(38, 12)), 4)::DOUBLE AS avg_risk_score
FROM silver_txn
WHERE dq_flag_risk_score = false AND dq_flag_region = false AND timestamp IS NOT NULL
GROUP BY 1, 2
"""


def risk_score_histogram(silver: DataFrame, width: int = 10) -> DataFrame:
    """Valid risk scores per region in ``width``-point bins (bin = floor(score / width) * width).

    Scores beyond the integers, infinite ones included, fall into the outermost bins.
    """
    last = (2**31 - 1) // width * width
    score = F.greatest(F.least(F.col("risk_score"), F.lit(float(last))), F.lit(float(-last)))
    return (
        _risk_rows(silver)
        .where(F.col("risk_score").isNotNull() & ~F.isnan("risk_score"))
        .groupBy(
            "location_region",
            (F.floor(score / F.lit(width)) * F.lit(width)).cast("int").alias("bin"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


RISK_SCORE_HISTOGRAM_SQL = """
SELECT location_region, CAST(floor(risk_score / 10) * 10 AS INTEGER) AS bin, count(*)::BIGINT AS rows
FROM silver_txn
WHERE dq_flag_risk_score = false AND dq_flag_region = false
  AND risk_score IS NOT NULL AND NOT isnan(risk_score)
GROUP BY 1, 2
"""
