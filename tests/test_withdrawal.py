"""Deliveries taken back out of a stored Silver table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators.withdrawal import valid_records
from ledgerlake.plans import jobs
from ledgerlake.sources.versions import current_version, read_table
from oracle import normalized
from rows import raw_frame

_WEEK = 7 * 86400


def _delivery(spark, name, day, rows):
    """Made-up sales: (second, sender, amount)."""
    records = [
        dict(timestamp=str(t), sending_address=s, receiving_address="r", amount=a, transaction_type="sale", location_region="Asia", risk_score="5")
        for t, s, a in rows
    ]
    return raw_frame(spark, records).withColumns({"source_file": F.lit(name), "received_at": F.lit(dt.datetime(2024, 1, day))})


def test_withdrawing_restores_removes_and_can_be_repeated(spark, tmp_path, caplog):
    good = _delivery(spark, "good.csv", 1, [(5, "a", "1"), (6, "b", "2"), (2 * _WEEK, "c", "3"), ("never", "d", "4")])
    bad = _delivery(spark, "bad.csv", 2, [(5, "a", "none"), (6, "b", "2"), (_WEEK, "e", "none"), ("10000000000000000", "d", "7")])
    raw = good.unionByName(bad)
    paths = jobs.RunPaths(*(f"{tmp_path}/{name}" for name in ("silver", "report", "risk", "top")))
    jobs.store_silver_by_week(valid_records(raw), paths.silver)
    untouched = current_version(spark, paths.silver).parts["2"]
    for _ in range(2):
        changes = jobs.withdraw_bad_deliveries(raw, paths).select("sending_address", "timestamp_unix", "action", "amount").collect()
        assert sorted(map(tuple, changes)) == [("a", 5, "restored", 1.0), ("d", 10**16, "removed", None), ("e", _WEEK, "removed", None)]
        silver = read_table(spark, paths.silver)
        assert normalized(silver.collect()) == normalized(valid_records(good).select(*silver.columns).collect())
        assert current_version(spark, paths.silver).parts["2"] == untouched
    assert "withdrew bad.csv" in caplog.text and "good.csv" not in caplog.text
    assert [r.amount for r in read_table(spark, paths.top_receivers).collect()] == [3.0]


def test_without_bad_deliveries_nothing_changes(spark, tmp_path):
    raw = _delivery(spark, "good.csv", 1, [(5, "a", "1")])
    paths = jobs.RunPaths(*(f"{tmp_path}/{name}" for name in ("silver", "report", "risk", "top")))
    jobs.store_silver_by_week(valid_records(raw), paths.silver)
    before = current_version(spark, paths.silver)
    assert jobs.withdraw_bad_deliveries(raw, paths).count() == 0
    assert current_version(spark, paths.silver) == before
