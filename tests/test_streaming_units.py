"""Per-batch building blocks of the streaming jobs, driven batch by batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import priority_dedup
from ledgerlake.operators.flagging import flag_transactions
from ledgerlake.operators.gold import risk_by_region, top_receivers
from ledgerlake.streaming import jobs
from ledgerlake.streaming.batches import read_batches, write_batch_once
from ledgerlake.streaming.sources import RAW_RECORD_SCHEMA, raw_record_stream
from oracle import normalized
from rows import raw_frame

# Two made-up micro-batches of raw records.
BATCHES = [
    [
        dict(timestamp="100", sending_address="s1", receiving_address="A", amount="10", transaction_type="sale",
             location_region="Asia", risk_score="10"),
        dict(timestamp="200", sending_address="s2", receiving_address="A", amount="20", transaction_type="sale",
             location_region="Asia", risk_score="30"),
        dict(timestamp="150", sending_address="s3", receiving_address="B", amount="5", transaction_type="sale",
             location_region="Europe", risk_score="50"),
    ],
    [
        # The latest sale to A is relabelled as a scam and moves to Africa.
        dict(timestamp="200", sending_address="s2", receiving_address="A", amount="20", transaction_type="scam",
             location_region="Africa", risk_score="90"),
        dict(timestamp="300", sending_address="s4", receiving_address="C", amount="50", transaction_type="sale",
             location_region="Europe", risk_score="none"),
        dict(timestamp="150", sending_address="s3", receiving_address="B", amount="7", transaction_type="transfer",
             location_region="Europe", risk_score="70"),
    ],
]


def _apply_batches(spark, root, compact: bool = False):
    log, totals, latest = (os.path.join(root, n) for n in ("log", "totals", "latest"))
    state = None
    for batch_id, rows in enumerate(BATCHES):
        candidates = jobs.silver_candidates(raw_frame(spark, rows)).cache()
        added, replaced = jobs.winner_changes(candidates, batch_id, log)
        added, replaced = added.cache(), replaced.cache()
        jobs.update_region_totals(added, replaced, batch_id, totals)
        jobs.write_candidates(candidates, batch_id, log)
        state = jobs.update_latest_sales(added, replaced, batch_id, latest, log)
        if compact:
            assert jobs.compact_silver_log(spark, log, batch_id)
    return log, totals, state


@pytest.mark.parametrize("compact", [False, True])
def test_incremental_gold_equals_a_one_shot_rebuild(spark, compact):
    root = tempfile.mkdtemp()
    log, totals, latest = _apply_batches(spark, root, compact)
    everything = priority_dedup(flag_transactions(raw_frame(spark, BATCHES[0] + BATCHES[1])))
    assert normalized(jobs.read_silver_log(spark, log).collect()) == normalized(everything.collect())
    want_risk = [(r.location_region, r.avg_risk_score) for r in risk_by_region(everything).collect()]
    got_risk = [(r.location_region, r.avg_risk_score) for r in jobs.read_region_risk(spark, totals).collect()]
    assert got_risk == want_risk == [("Africa", 90.0), ("Europe", 50.0), ("Asia", 10.0)]
    top = latest.orderBy("amount", ascending=False).select("receiving_address", "amount").collect()
    assert [(r.receiving_address, r.amount) for r in top] == [("C", 50.0), ("A", 10.0), ("B", 5.0)]
    want_top = [(r.receiving_address, r.amount) for r in top_receivers(everything).collect()]
    assert want_top == [("C", 50.0), ("A", 10.0), ("B", 5.0)]


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp()
    log, totals, _ = _apply_batches(spark, root)
    before = normalized(jobs.read_silver_log(spark, log).collect())
    again = jobs.silver_candidates(raw_frame(spark, BATCHES[1]))
    assert jobs.write_candidates(again, 1, log) is False
    assert normalized(jobs.read_silver_log(spark, log).collect()) == before


def test_readers_see_complete_batches_only_and_real_errors(spark, tmp_path):
    root = f"{tmp_path}/table"
    assert read_batches(spark, root) is None
    rows = spark.range(3).withColumn("part", F.lit(1))
    assert write_batch_once(rows.limit(0), root, 0, partition_by=("part",)) and read_batches(spark, root) is None
    assert write_batch_once(rows, root, 1, partition_by=("part",))
    rows.write.partitionBy("part").parquet(f"{root}/batch_id=2")
    os.remove(f"{root}/batch_id=2/_SUCCESS")  # as if the writer had stopped before the end
    assert [tuple(r) for r in read_batches(spark, root).select("batch_id").distinct().collect()] == [(1,)]
    for name in os.listdir(f"{root}/batch_id=1/part=1"):
        with open(f"{root}/batch_id=1/part=1/{name}", "wb") as damaged:
            damaged.write(b"no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer|CANNOT_READ"):
        read_batches(spark, root).collect()


def test_old_landing_files_are_read_too(spark, tmp_path):
    for name, age_days in (("new", 0), ("old", 60)):
        folder = tmp_path / "landing" / name
        record = ("x",) * (len(RAW_RECORD_SCHEMA) - 1) + (None,)
        spark.createDataFrame([record], RAW_RECORD_SCHEMA).coalesce(1).write.parquet(str(folder))
        for path in folder.glob("*.parquet"):
            os.utime(path, (path.stat().st_mtime - 86_400 * age_days,) * 2)
        stream = raw_record_stream(spark, f"{tmp_path}/landing/*").select("amount")
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state")
        writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_no_event_time_closes_hours_early(spark, tmp_path):
    """A far-future time is counted where it arrived, and later hours stay open."""
    landing, arrivals = f"{tmp_path}/landing", [(1, 0, 1), (1, 5, 200 * 365 * 24), (2, 1, 0), (2, 2, -30), (9, 0, 0), (20, 0, 0)]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for n, (day, hour, ahead) in enumerate(arrivals):
        at = start + dt.timedelta(days=day, hours=hour)
        event = int(at.timestamp()) + 3600 * (ahead if n else -1)
        rows = raw_frame(spark, [dict(timestamp=str(event), amount="2", transaction_type="sale")])
        rows = rows.withColumn("source_file", F.lit("x")).withColumn("received_at", F.lit(at))
        rows.coalesce(1).write.mode("append").parquet(landing)
        newest = max(glob.glob(f"{landing}/*.parquet"), key=os.path.getmtime)
        os.utime(newest, (at.timestamp(), at.timestamp()))
    paths = jobs.StreamPaths(f"{tmp_path}/checkpoint", f"{tmp_path}/tables")
    jobs.streaming_hourly_volume(raw_record_stream(spark, landing, 1), paths).awaitTermination()
    hours = spark.read.parquet(paths.table("hourly_volume")).orderBy("hour")
    since = (F.unix_seconds("hour") - int(start.timestamp())) / 3600
    found = hours.select(since.cast("int"), "rows", "valid_amount", "late_rows", "misdated_rows").collect()
    assert [tuple(r) for r in found] == [
        (23, 1, 2.0, 0, 0), (29, 0, 0.0, 0, 1), (49, 1, 2.0, 0, 0), (50, 0, 0.0, 1, 0), (216, 1, 2.0, 0, 0),
    ]


def test_earlier_rows_are_not_gathered_by_week(spark, tmp_path):
    """Whatever Spark estimates: a week may hold most rows of the log."""
    log, name = f"{tmp_path}/log", "spark.sql.autoBroadcastJoinThreshold"
    first, second = (jobs.silver_candidates(raw_frame(spark, rows)) for rows in BATCHES)
    jobs.write_candidates(first, 0, log)
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        added, replaced = jobs.winner_changes(second, 1, log)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (added, replaced)]
        assert not any(re.search(r"(SortMerge|ShuffledHash)Join \[[^]]*event_week", plan) for plan in plans)
        assert (added.count(), replaced.count()) == (2, 1)
    finally:
        spark.conf.set(name, before)


def test_all_tasks_look_for_late_rows(spark, tmp_path, monkeypatch):
    """Late rows go to one file, but the batch they are in is not read by one task."""
    plans, write = {}, jobs.write_batch_once

    def spy(df, root, *args, **options):
        plans[os.path.basename(root)] = df._jdf.queryExecution().optimizedPlan().toString(), options
        return write(df, root, *args, **options)

    monkeypatch.setattr(jobs, "write_batch_once", spy)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = raw_frame(spark, [dict(timestamp=str(int(start.timestamp()) - 200_000 * (n % 2))) for n in range(6)])
    arrival = F.timestamp_seconds(F.lit(int(start.timestamp())) + F.monotonically_increasing_id() % 1000)
    rows.coalesce(1).withColumn("source_file", F.lit("x")).withColumn("received_at", arrival).write.parquet(f"{tmp_path}/landing")
    paths = jobs.StreamPaths(f"{tmp_path}/checkpoint", f"{tmp_path}/tables")
    jobs.streaming_late_row_quarantine(raw_record_stream(spark, f"{tmp_path}/landing"), paths).awaitTermination()
    assert read_batches(spark, paths.table("quarantine")).count() == 3
    plan, options = plans["quarantine"]
    assert plan.startswith("Repartition 1, true") and not options.get("size_by_count")


def test_no_task_writes_a_whole_large_batch(spark, tmp_path):
    """The files of a stored batch grow in number, not in size."""
    rows = spark.range(500_000, numPartitions=8).cache()
    try:
        assert write_batch_once(rows, f"{tmp_path}/table", 0, size_by_count=True)
    finally:
        rows.unpersist()
    assert len(glob.glob(f"{tmp_path}/table/batch_id=0/part-*.parquet")) == 3
