"""Merging newly landed records into an existing Silver table.

Existing rows and new records are unioned and one row per key (sender,
receiver, typed timestamp; NULLs equal) is kept by one rank:

    0  an existing scam or phishing row
    1  a new scam or phishing record (latest arrival first)
    2  any other new record (latest arrival first)
    3  any other existing row

so fraud labels always survive, otherwise the newest delivery wins. Keeping
an existing fraud row over an equally ranked new one means re-applying the
same records changes nothing. The rank-1 pick is a window that Spark limits
per map task before the single shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_fraud
from ledgerlake.operators.dedup import TIE_BREAK_COLUMNS, first_per_key
from ledgerlake.schema import KEY_ADDRESSES, SILVER_COLUMNS

_KEY = [*KEY_ADDRESSES, "timestamp"]


def merge_candidates(silver: DataFrame, new_flagged: DataFrame) -> DataFrame:
    """Existing Silver rows and new flagged records (with ``received_at``), ranked."""
    existing = silver.select(
        *SILVER_COLUMNS,
        F.lit(False).alias("is_new"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )
    incoming = new_flagged.select(
        *SILVER_COLUMNS,
        F.lit(True).alias("is_new"),
        F.col("received_at"),
    )
    fraud = is_fraud()
    rank = (
        F.when(fraud & ~F.col("is_new"), 0)
        .when(fraud, 1)
        .when(F.col("is_new"), 2)
        .otherwise(3)
    )
    return existing.unionByName(incoming).withColumn("merge_rank", rank)


def _merge_order() -> list[Column]:
    return [
        F.col("merge_rank").asc(),
        F.col("received_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS],
    ]


def silver_upsert(silver: DataFrame, new_flagged: DataFrame) -> DataFrame:
    """The whole merged Silver table: one row per key of the union, 16 Silver columns."""
    candidates = merge_candidates(silver, new_flagged)
    return first_per_key(candidates, _KEY, _merge_order()).select(*SILVER_COLUMNS)


def upsert_change_summary(silver: DataFrame, new_flagged: DataFrame) -> DataFrame:
    """What the merge does: new records, keys inserted, replaced and kept (one row).

    Per key only the best rank and whether an existing row is present are
    needed, so this is two hash aggregations and no window.
    """
    per_key = (
        merge_candidates(silver, new_flagged)
        .groupBy(*_KEY)
        .agg(
            F.min("merge_rank").alias("best"),
            F.max(~F.col("is_new")).alias("has_existing"),
            F.count_if(F.col("is_new")).alias("new_records"),
        )
    )
    new_wins = F.col("best").isin(1, 2)
    return per_key.agg(
        F.sum("new_records").cast("bigint").alias("new_records"),
        F.count_if(~F.col("has_existing")).alias("inserted"),
        F.count_if(F.col("has_existing") & new_wins).alias("replaced"),
        F.count_if(F.col("has_existing") & ~new_wins).alias("kept_existing"),
    ).select(
        F.coalesce("new_records", F.lit(0).cast("bigint")).alias("new_records"),
        "inserted",
        "replaced",
        "kept_existing",
    )


def _upsert_sql() -> tuple[str, str]:
    from ledgerlake.operators.flagging import FLAGGED_SELECT_SQL

    flagged = FLAGGED_SELECT_SQL.replace("anomaly,\n", "anomaly, received_at,\n", 1)
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK_COLUMNS)
    cols = ", ".join(SILVER_COLUMNS)
    silver_cols = ", ".join("timezone('UTC', timestamp) AS timestamp" if c == "timestamp" else c for c in SILVER_COLUMNS)
    candidates = f"""
WITH new AS ({flagged}),
cand AS (
  SELECT {silver_cols}, false AS is_new, NULL::TIMESTAMPTZ AS received_at
  FROM silver_txn
  UNION ALL
  SELECT {cols}, true AS is_new, received_at FROM new),
ranked AS (
  SELECT *, CASE WHEN coalesce(transaction_type IN ('scam', 'phishing'), false) AND NOT is_new THEN 0
                 WHEN coalesce(transaction_type IN ('scam', 'phishing'), false) THEN 1
                 WHEN is_new THEN 2 ELSE 3 END AS merge_rank
  FROM cand)"""
    merged = candidates + f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY sending_address, receiving_address, timestamp
                               ORDER BY merge_rank, received_at DESC NULLS LAST, {ties}) AS rn
  FROM ranked) AS t
WHERE rn = 1
"""
    summary = candidates + """,
per_key AS (
  SELECT min(merge_rank) AS best, bool_or(NOT is_new) AS has_existing, count(*) FILTER (WHERE is_new) AS n_new
  FROM ranked GROUP BY sending_address, receiving_address, timestamp)
SELECT coalesce(sum(n_new), 0)::BIGINT AS new_records,
       count(*) FILTER (WHERE NOT has_existing)::BIGINT AS inserted,
       count(*) FILTER (WHERE has_existing AND best IN (1, 2))::BIGINT AS replaced,
       count(*) FILTER (WHERE has_existing AND best IN (0, 3))::BIGINT AS kept_existing
FROM per_key
"""
    return merged, summary


SILVER_UPSERT_SQL, UPSERT_CHANGE_SUMMARY_SQL = _upsert_sql()
