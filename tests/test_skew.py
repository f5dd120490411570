"""Results stay exact when one key holds a third of all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlake.operators.activity import receiver_activity
from ledgerlake.operators.dedup import priority_dedup
from ledgerlake.operators.flagging import flag_transactions
from ledgerlake.operators.gold import latest_sale_per_receiver
from rows import raw_frame


def _skewed_rows(n: int = 6000, seed: int = 3) -> list[dict]:
    # Made-up records: a third share one key, two thirds one receiving wallet.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(dict(
            timestamp="1700000000" if hot else str(1700000000 + rng.randrange(100000)),
            sending_address="0xHOTSENDER" if hot else f"0xS{rng.randrange(500)}",
            receiving_address="0xHOTWALLET" if hot or i % 3 == 1 else f"0xR{rng.randrange(800)}",
            amount=f"{rng.randrange(1, 100000) / 100:.2f}",
            transaction_type=rng.choice(["sale", "purchase", "transfer", "sale", "sale"]),
            location_region=rng.choice(["Asia", "Europe", "Africa"]),
            risk_score=str(rng.randrange(0, 400) / 4),
        ))
    rows[3000]["transaction_type"] = "phishing"  # one fraud record inside the hot key
    return rows


def test_hot_key_dedup_keeps_the_fraud_record(spark):
    rows = _skewed_rows()
    raw = raw_frame(spark, rows).repartition(16)
    silver = priority_dedup(flag_transactions(raw))
    keys = {(r["sending_address"], r["receiving_address"], r["timestamp"]) for r in rows}
    assert silver.count() == len(keys)
    hot = silver.where(F.col("sending_address") == "0xHOTSENDER").collect()
    assert len(hot) == 1 and hot[0].transaction_type == "phishing"


def test_hot_receiver_latest_sale_and_activity(spark):
    rows = _skewed_rows()
    silver = priority_dedup(flag_transactions(raw_frame(spark, rows).repartition(16))).cache()
    kept = silver.collect()
    latest = {}
    totals = {}
    for r in kept:
        t = totals.setdefault(r.receiving_address, [0, 0.0])
        t[0] += 1
        t[1] += r.amount
        if r.transaction_type == "sale":
            best = latest.get(r.receiving_address)
            if best is None or (r.timestamp, r.amount) > best:
                latest[r.receiving_address] = (r.timestamp, r.amount)
    got = {r.receiving_address: (r.timestamp, r.amount) for r in latest_sale_per_receiver(silver).collect()}
    assert got == latest
    activity = {r.receiving_address: (r.rows, r.valid_amount) for r in receiver_activity(silver).collect()}
    assert activity.keys() == totals.keys()
    for address, (n, total) in totals.items():
        assert activity[address][0] == n and abs(activity[address][1] - total) < 1e-6 * max(1.0, total)
    silver.unpersist()
