"""What Silver would hold had some deliveries never landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import lenient_long
from ledgerlake.functions.predicates import is_fraud
from ledgerlake.operators.flagging import FLAGGED_SELECT_SQL, flag_transactions
from ledgerlake.operators.quality import QUALITY_BY_SOURCE_FILE_SQL
from ledgerlake.schema import FLAGGED_SCHEMA, KEY_ADDRESSES, RAW_FIELDS

_KEY = [*KEY_ADDRESSES, "timestamp_unix"]
_VALUES = FLAGGED_SCHEMA.fieldNames()
_OTHERS = [c for c in _VALUES if c not in _KEY]


def _record() -> Column:
    """A key's greatest record is the valid one: fraud first, then the latest arrival, then the greatest text."""
    return F.struct(is_fraud().alias("fraud"), "received_at", *RAW_FIELDS)


def valid_records(raw: DataFrame) -> DataFrame:
    """Each transaction's valid record, typed and flagged: the latest scam or phishing
    record received, or the latest of all where there is none."""
    latest = raw.groupBy(*KEY_ADDRESSES, lenient_long("timestamp").alias("second")).agg(F.max(_record()).alias("r"))
    return flag_transactions(latest.select(*(F.col(f"r.{c}") for c in RAW_FIELDS)))


def withdrawal_changes(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Transactions whose valid record changes when ``deliveries`` (source_file) are taken back.

    ``action`` is 'removed' if no other delivery holds a record of the key, else
    'restored', and the other columns are the record valid from then on. Both
    states of a key come from one aggregation, so nothing is joined but the names
    of the deliveries. A record without a source_file belongs to no delivery.
    """
    marked = raw.join(deliveries.select("source_file", F.lit(True).alias("withdrawn")).distinct(), "source_file", "left")
    states = marked.groupBy(*KEY_ADDRESSES, lenient_long("timestamp").alias("second")).agg(
        F.max(_record()).alias("before"), F.max(F.when(F.col("withdrawn").isNull(), _record())).alias("after")
    )
    changed = states.where(~F.col("before").eqNullSafe(F.col("after")))
    old = flag_transactions(changed.select("after", *(F.col(f"before.{c}") for c in RAW_FIELDS)), keep=("after",))
    old = old.select("after", F.struct(*_VALUES).alias("old"))
    new = flag_transactions(old.select("old", "after", *(F.col(f"after.{c}") for c in RAW_FIELDS)), keep=("old", "after"))
    gone = F.col("after").isNull()
    return new.where(gone | ~F.struct(*_VALUES).eqNullSafe(F.col("old"))).select(
        *(F.col(f"old.{c}") for c in _KEY), F.when(gone, "removed").otherwise("restored").alias("action"), *_OTHERS
    )


def _withdrawal_sql() -> str:
    arrival = ", ".join(f'"{c}" NULLS FIRST' for c in RAW_FIELDS)
    flagged = FLAGGED_SELECT_SQL.replace("FROM txn_raw", "FROM arrived").replace(
        "anomaly,\n", "anomaly, source_file, seq,\n", 1
    )
    latest = "coalesce(max(seq) FILTER (transaction_type IN ('scam', 'phishing'){0}), max(seq) FILTER (true{0}))"
    values = ", ".join(_VALUES)
    return f"""
WITH bad AS (SELECT source_file FROM ({QUALITY_BY_SOURCE_FILE_SQL}) WHERE conformity_overall < 95),
arrived AS (SELECT *, row_number() OVER (ORDER BY received_at, {arrival}) AS seq FROM txn_raw),
flagged AS ({flagged}),
marked AS (SELECT *, source_file IN (SELECT source_file FROM bad) AS withdrawn FROM flagged),
states AS (
  SELECT {latest.format("")} AS before, {latest.format(" AND NOT withdrawn")} AS after
  FROM marked GROUP BY {", ".join(_KEY)}),
records AS (SELECT seq, row({values}) AS record, {values} FROM flagged)
SELECT {", ".join(f"b.{c}" for c in _KEY)}, CASE WHEN a.seq IS NULL THEN 'removed' ELSE 'restored' END AS action,
       {", ".join(f"a.{c}" for c in _OTHERS)}
FROM states JOIN records b ON b.seq = before LEFT JOIN records a ON a.seq = after
WHERE a.seq IS NULL OR a.record IS DISTINCT FROM b.record
"""


WITHDRAWAL_CHANGES_SQL = _withdrawal_sql()
