"""Payments behind the records: one that is sent again a few seconds later counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_fraud
from ledgerlake.operators.flagging import FLAG_TRANSACTIONS_SQL
from ledgerlake.operators.running import add_running, in_parts
from ledgerlake.schema import KEY_ADDRESSES


def distinct_payments(flagged: DataFrame, seconds: int = 10) -> DataFrame:
    """One row per payment: sender, receiver, amount, its span, records, and whether any is fraud.

    Records with equal addresses and amount belong together while each follows the
    one before within ``seconds``, so a chain of resends is one payment however
    long it gets. NULL equals NULL and NaN equals NaN. Records without a second
    belong together by those columns alone. Records of one second are counted
    first, and a pair with very many payments spreads over many tasks.
    """
    same = [*KEY_ADDRESSES, "amount"]
    moments = flagged.groupBy(*same, F.col("timestamp_unix").alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.max(is_fraud()).alias("fraud")
    )
    parts = in_parts(moments.where(F.col("second").isNotNull()), same, "second")
    before = add_running(parts, same, "second", {"last": ("max", F.col("second"))})
    begins = F.col("last").isNull() | (F.col("second") - F.col("last") > seconds)
    marked = before.withColumn("begin", F.when(begins, F.col("second")))
    chained = add_running(marked, same, "second", {"begun": ("max", F.col("begin"))})
    measures = F.sum("n").alias("records"), F.max("fraud").alias("fraud")
    timed = (
        chained.groupBy(*same, F.coalesce("begin", "begun").alias("first_second"))
        .agg(F.max("second").alias("last_second"), *measures)
    )
    untimed = moments.where(F.col("second").isNull()).groupBy(*same).agg(*measures)
    return timed.unionByName(untimed, allowMissingColumns=True)


DISTINCT_PAYMENTS_SQL = f"""
WITH flagged AS ({FLAG_TRANSACTIONS_SQL}),
marked AS (
  SELECT *, CASE WHEN timestamp_unix - lag(timestamp_unix) OVER w <= 10 THEN 0 ELSE 1 END AS begins
  FROM flagged
  WINDOW w AS (PARTITION BY sending_address, receiving_address, amount, timestamp_unix IS NULL ORDER BY timestamp_unix)),
numbered AS (
  SELECT *, CASE WHEN timestamp_unix IS NOT NULL THEN sum(begins) OVER (
           PARTITION BY sending_address, receiving_address, amount, timestamp_unix IS NULL
           ORDER BY timestamp_unix ROWS UNBOUNDED PRECEDING) END AS payment
  FROM marked)
SELECT sending_address, receiving_address, amount, min(timestamp_unix) AS first_second, max(timestamp_unix) AS last_second,
       count(*)::BIGINT AS records, coalesce(bool_or(transaction_type IN ('scam', 'phishing')), false) AS fraud
FROM numbered
GROUP BY sending_address, receiving_address, amount, payment
"""
