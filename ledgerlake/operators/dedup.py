"""First-row-per-key selection: fraud-priority de-duplication and latest-per-key.

Both use ``row_number() == 1`` over a window, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: each map task
keeps one row per key, so a key holding a third of all rows still sends only
one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_fraud
from ledgerlake.schema import KEY_ADDRESSES, SILVER_COLUMNS

# Non-key Silver columns, used to break ties so the kept row never depends on partitioning.
TIE_BREAK_COLUMNS: tuple[str, ...] = (
    "transaction_type",
    "amount",
    "risk_score",
    "location_region",
    "ip_prefix",
    "login_frequency",
    "session_duration",
    "purchase_pattern",
    "age_group",
    "anomaly",
    "dq_flag_amount",
    "dq_flag_risk_score",
    "dq_flag_region",
    "timestamp",
)


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``. NULL key parts group together."""
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def priority_order(extra: Sequence[Column] = ()) -> list[Column]:
    """Fraud first, then ``extra``, then every remaining column ascending."""
    return [
        is_fraud("transaction_type").desc(),
        *extra,
        *[F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS],
    ]


def priority_dedup(flagged: DataFrame) -> DataFrame:
    """One row per sender, receiver and epoch second; scam or phishing wins.

    The key is the typed ``timestamp_unix`` with exact address text. Among
    equally ranked records the choice is fixed by the other columns, so reruns
    and repartitioning give the same table. Output: the 16 Silver columns.
    """
    keys = [*KEY_ADDRESSES, "timestamp_unix"]
    return first_per_key(flagged, keys, priority_order()).select(*SILVER_COLUMNS)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key (greatest timestamp, NULL timestamps last).

    Same-second rows are ordered by amount, larger first, for a stable choice.
    """
    order = [F.col("timestamp").desc_nulls_last(), F.col("amount").desc_nulls_last()]
    return first_per_key(df, list(keys), order)


def _priority_dedup_sql() -> str:
    from ledgerlake.operators.flagging import FLAGGED_SELECT_SQL

    ties = ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK_COLUMNS)
    cols = ", ".join(SILVER_COLUMNS)
    return f"""
WITH flagged AS ({FLAGGED_SELECT_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY sending_address, receiving_address, timestamp_unix
           ORDER BY coalesce(transaction_type IN ('scam', 'phishing'), false) DESC, {ties}) AS rn
  FROM flagged)
SELECT {cols} FROM ranked WHERE rn = 1
"""


PRIORITY_DEDUP_SQL = _priority_dedup_sql()
