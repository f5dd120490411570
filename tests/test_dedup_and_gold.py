"""De-duplication with fraud priority and the Gold reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators.dedup import priority_dedup
from ledgerlake.operators.flagging import flag_transactions
from ledgerlake.operators.gold import latest_sale_per_receiver, risk_by_region, top_receivers
from ledgerlake.operators.quality import quality_report, with_gate
from oracle import normalized
from rows import EDGE_ROWS, raw_frame


def _silver(spark, rows):
    return priority_dedup(flag_transactions(raw_frame(spark, rows)))


def test_edge_silver_keeps_fraud_and_collapses_null_keys(spark):
    silver = _silver(spark, EDGE_ROWS)
    assert silver.count() == 8
    kept = {(r.sending_address, r.transaction_type) for r in silver.collect()}
    assert ("s4", "phishing") in kept and ("s4", "sale") not in kept
    assert ("s5", "scam") in kept and ("s5", "transfer") not in kept


def test_edge_quality_report(spark):
    r = with_gate(quality_report(_silver(spark, EDGE_ROWS), raw_rows=10)).first()
    assert (r.raw_rows, r.clean_rows, r.duplicates_removed) == (10, 8, 2)
    assert (r.errors_amount, r.errors_risk_score, r.errors_region, r.problem_rows) == (2, 1, 2, 3)
    assert (r.conformity_amount, r.conformity_risk_score, r.conformity_region) == (75.0, 87.5, 75.0)
    assert r.conformity_overall == 62.5 and r.band == "critical" and r.passed is False


def test_edge_risk_by_region_order_and_null_mean(spark):
    out = [(r.location_region, r.avg_risk_score) for r in risk_by_region(_silver(spark, EDGE_ROWS)).collect()]
    assert out == [("Europe", 35.0), ("Asia", 15.0), ("Africa", None)]


def test_edge_top_receivers(spark):
    out = [(r.receiving_address, r.amount, r.timestamp) for r in top_receivers(_silver(spark, EDGE_ROWS)).collect()]
    assert out == [
        ("r6", 700.0, dt.datetime(1970, 1, 1, 0, 5, 0)),
        ("r2", 500.0, dt.datetime(1970, 1, 1, 0, 1, 40)),
        ("r1", None, dt.datetime(1970, 1, 1, 0, 3, 20)),
    ]


def test_scam_beats_transfer_and_distinct_keys_survive(spark):
    rows = [
        dict(timestamp="1", sending_address="a", receiving_address="b", transaction_type="transfer"),
        dict(timestamp="1", sending_address="a", receiving_address="b", transaction_type="scam"),
        dict(timestamp="2", sending_address="a", receiving_address="b", transaction_type="sale"),
        dict(timestamp="1", sending_address="a", receiving_address="c", transaction_type="sale"),
    ]
    out = sorted((r.receiving_address, r.transaction_type) for r in _silver(spark, rows).collect())
    assert out == [("b", "sale"), ("b", "scam"), ("c", "sale")]


def test_flagged_fraud_beats_clean_sale(spark):
    rows = [
        dict(timestamp="5", sending_address="a", receiving_address="b", amount="10", transaction_type="sale"),
        dict(timestamp="5", sending_address="a", receiving_address="b", amount="none", transaction_type="phishing"),
    ]
    r = _silver(spark, rows).first()
    assert r.transaction_type == "phishing" and r.dq_flag_amount is True


def test_dedup_is_idempotent_and_partition_independent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    flagged = flag_transactions(raw)
    once = priority_dedup(flagged)
    again = priority_dedup(once.withColumn("timestamp_unix", F.unix_seconds("timestamp")))
    shuffled = priority_dedup(flagged.repartition(17, "amount"))
    assert normalized(once.collect()) == normalized(shuffled.collect())
    # Rows whose seconds are unreadable or out of range keep a NULL timestamp,
    # so the rerun keys them by NULL; all other rows must be unchanged.
    timed = once.where(F.col("timestamp").isNotNull())
    assert normalized(timed.collect()) == normalized(again.where(F.col("timestamp").isNotNull()).collect())


def test_ranking_uses_each_receivers_newest_sale(spark):
    # Sales shrink tenfold every hour; a later purchase must not count.
    rows = [
        dict(timestamp=str(3600 * hour), sending_address=f"s{hour}", receiving_address=f"r{n}",
             amount=str(n * 10 ** (4 - hour)), transaction_type="sale" if hour < 4 else "purchase")
        for n in range(1, 6) for hour in range(5)
    ]
    silver = _silver(spark, rows)
    assert [(r.receiving_address, r.amount) for r in top_receivers(silver).collect()] == [("r5", 50.0), ("r4", 40.0), ("r3", 30.0)]
    assert latest_sale_per_receiver(silver).count() == 5


def test_flagged_sale_is_excluded_and_ties_break_by_address(spark):
    rows = [
        dict(timestamp="1", sending_address="x", receiving_address="A", amount="none", transaction_type="sale"),
        dict(timestamp="1", sending_address="x", receiving_address="C", amount="3000", transaction_type="sale"),
        dict(timestamp="1", sending_address="x", receiving_address="B", amount="3000", transaction_type="sale"),
        dict(timestamp="1", sending_address="x", receiving_address="D", amount="2000", transaction_type="sale"),
        dict(timestamp="1", sending_address="x", receiving_address="E", amount="NaN", transaction_type="sale"),
    ]
    out = [r.receiving_address for r in top_receivers(_silver(spark, rows)).collect()]
    assert out == ["E", "B", "C"]
