"""Merging new records into Silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators.flagging import flag_transactions, select_raw_fields
from ledgerlake.operators.upsert import silver_upsert, upsert_change_summary
from ledgerlake.plans import runs
from oracle import normalized
from rows import raw_frame


def _new(spark, rows, arrivals):
    tagged = [{**r, "amount": r["amount"] + "|" + str(i)} for i, r in enumerate(rows)]
    times = spark.createDataFrame([(str(i), t) for i, t in enumerate(arrivals)], "i string, received_at timestamp")
    raw = raw_frame(spark, tagged).withColumn("i", F.split("amount", r"\|")[1])
    raw = raw.withColumn("amount", F.split("amount", r"\|")[0]).join(times, "i").drop("i")
    return flag_transactions(select_raw_fields(raw, keep=("received_at",)), keep=("received_at",))


def test_merge_laws_and_rerun(spark, sf001):
    silver = runs.silver_table(spark, sf001)
    new = runs._new_records(spark, sf001)
    merged = silver_upsert(silver, new)
    s = upsert_change_summary(silver, new).first()
    n_merged = merged.count()
    assert s.inserted + s.replaced + s.kept_existing == n_merged
    assert s.replaced + s.kept_existing == silver.count()
    assert s.new_records == runs.raw_table(spark, sf001).count()
    merged.cache()
    assert normalized(silver_upsert(merged, new).collect()) == normalized(merged.collect())
    merged.unpersist()


def test_fraud_label_survives_and_newest_wins(spark):
    base = _new(spark, [
        dict(timestamp="10", sending_address="a", receiving_address="b", transaction_type="scam", amount="1"),
        dict(timestamp="20", sending_address="a", receiving_address="b", transaction_type="sale", amount="2"),
    ], [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)])
    silver = silver_upsert(base.limit(0).drop("received_at").drop("timestamp_unix").select(
        *[c for c in base.columns if c not in ("received_at", "timestamp_unix")]), base)
    new = _new(spark, [
        dict(timestamp="10", sending_address="a", receiving_address="b", transaction_type="sale", amount="9"),
        dict(timestamp="20", sending_address="a", receiving_address="b", transaction_type="sale", amount="3"),
        dict(timestamp="20", sending_address="a", receiving_address="b", transaction_type="sale", amount="4"),
        dict(timestamp="30", sending_address="a", receiving_address="b", transaction_type="sale", amount="5"),
    ], [dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 1)])
    out = {r.timestamp.second: (r.transaction_type, r.amount) for r in silver_upsert(silver, new).collect()}
    assert out == {10: ("scam", 1.0), 20: ("sale", 4.0), 30: ("sale", 5.0)}
    s = upsert_change_summary(silver, new).first()
    assert (s.new_records, s.inserted, s.replaced, s.kept_existing) == (4, 1, 1, 1)
