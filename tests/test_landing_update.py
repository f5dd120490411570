"""Merging into Silver in place, and the recurring run over landed objects."""

from __future__ import annotations

import datetime as dt
import glob
import logging

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.flagging import flag_transactions, select_raw_fields
from ledgerlake.plans import jobs, runs
from ledgerlake.schema import RAW_FIELDS
from ledgerlake.sources.versions import read_table
from oracle import normalized
from rows import raw_frame

WEEK = 7 * 86400


def _flagged(spark, rows):
    raw = raw_frame(spark, rows).withColumn("received_at", F.lit(dt.datetime(2024, 1, 1)))
    return flag_transactions(select_raw_fields(raw, keep=("received_at",)), keep=("received_at",))


def _sale(second, amount):
    return dict(timestamp=str(second), sending_address="a", receiving_address="b", transaction_type="sale",
                amount=str(amount), location_region="Asia", risk_score="5")


def _files(path):
    return set(glob.glob(f"{path}/*/event_week=*/*.parquet"))


def test_merge_replaces_only_touched_weeks(spark, tmp_path):
    path = f"{tmp_path}/silver"
    jobs.store_silver_by_week(_flagged(spark, [_sale(5, 1), _sale(WEEK + 5, 2), _sale("unreadable", 3)]), path)
    before = read_table(spark, path, [0]).inputFiles()
    new = _flagged(spark, [_sale(WEEK + 5, 20), _sale(WEEK + 6, 21), _sale("unreadable", 30)])
    merged = jobs.merge_into_silver(path, new).collect()
    assert sorted(r.amount for r in merged) == [1.0, 20.0, 21.0, 30.0]
    assert before and before == read_table(spark, path, [0]).inputFiles()
    assert normalized(jobs.merge_into_silver(path, new).collect()) == normalized(merged)


def _objects(spark, items):
    rows = [(p, dt.datetime(2024, 2, 1), len(c), bytearray(c.encode())) for p, c in items.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")


def _csv(rows):
    return "\n".join([",".join(RAW_FIELDS), *(",".join(r.get(c, "") for c in RAW_FIELDS) for r in rows)])


def test_landing_run_rejects_by_name_and_publishes_after_a_pass(spark, tmp_path, caplog):
    paths = jobs.RunPaths(*(f"{tmp_path}/{name}" for name in ("silver", "report", "risk", "top")))
    jobs.store_silver_by_week(_flagged(spark, [_sale(5, 1)]), paths.silver)
    bad = {"z/short.csv": "timestamp,amount\n1,2\n", "b/empty.csv": _csv([])}
    with pytest.raises(jobs.EmptyInputError):
        jobs.landing_update_run(_objects(spark, bad), paths, f"{tmp_path}/landed")
    good = _objects(spark, {**bad, "a/good.csv": _csv([_sale(5, 10), _sale(6, 11), _sale(6, 11)])})
    with caplog.at_level(logging.WARNING):
        first = jobs.landing_update_run(good, paths, f"{tmp_path}/landed").first()
    assert tuple(first) == (3, ["b/empty.csv", "z/short.csv"], 3, 1, 2, 0, 100.0, True)
    assert "b/empty.csv: it has no records" in caplog.text and "z/short.csv: it lacks sending_address" in caplog.text
    assert jobs.landing_update_run(good, paths, f"{tmp_path}/landed").first().inserted == 0

    published = _files(paths.silver), sorted(glob.glob(f"{paths.top_receivers}/*"))
    junk = _objects(spark, {"a/junk.csv": _csv([_sale(7, "none")])})
    with pytest.raises(jobs.QualityGateError):
        jobs.landing_update_run(junk, paths, f"{tmp_path}/landed")
    assert published[0] != _files(paths.silver) and published[1] == sorted(glob.glob(f"{paths.top_receivers}/*"))


def test_landing_run_over_the_tables(spark, sf001):
    row = runs.landing_update_run(spark, sf001).first()
    valid = runs.bronze_object_validation(spark, sf001).groupBy("valid").agg(F.count("path"), F.sum("records")).collect()
    counts = {v: (n, records) for v, n, records in valid}
    assert len(row.rejected) == counts.get(False, (0, 0))[0] and row.raw_rows == counts[True][1]
    assert row.clean_rows == runs.silver_table(spark, sf001).count() + row.inserted
