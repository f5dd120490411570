"""Tables replaced in one step: stopping a run anywhere leaves the old or the new one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.sources import versions
from ledgerlake.sources.versions import ConcurrentChangeError, Version, current_version, read_table, replace_parts, replace_table


class Killed(BaseException):
    """Ends a run the way a lost process does: nothing after it is done."""


def _numbers(table):
    return sorted(r.id for r in table.collect())


@pytest.mark.parametrize("step", ["before the data", "after the data", "after the version file"])
def test_a_stopped_run_leaves_the_old_table_whole(spark, tmp_path, monkeypatch, step):
    path = f"{tmp_path}/table"
    replace_parts(spark.range(10).withColumn("part", F.col("id") % 3), path, "part")

    def stop(*_):
        raise Killed

    if step == "before the data":
        monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", stop)
    elif step == "after the data":
        monkeypatch.setattr(versions, "_publish", stop)
    else:
        real = versions._file_context

        class NoRename:
            def __init__(self, context):
                self.context = context

            def __getattr__(self, name):
                return stop if name == "rename" else getattr(self.context, name)

        monkeypatch.setattr(versions, "_file_context", lambda s, p: (real(s, p)[0], NoRename(real(s, p)[1])))
    with pytest.raises(Killed):
        replace_parts(spark.range(100, 130).withColumn("part", F.col("id") % 2), path, "part")
    monkeypatch.undo()
    assert _numbers(read_table(spark, path)) == list(range(10))
    replace_parts(spark.range(100, 104).withColumn("part", F.lit(0)), path, "part")  # a later run isn't disturbed
    assert _numbers(read_table(spark, path)) == [1, 2, 4, 5, 7, 8, 100, 101, 102, 103]


def test_a_reader_keeps_its_version_and_a_late_writer_is_refused(spark, tmp_path):
    path = f"{tmp_path}/table"
    reader = replace_table(spark.range(3), path)
    assert _numbers(replace_table(read_table(spark, path).where("id > 0"), path)) == [1, 2]
    assert _numbers(reader) == [0, 1, 2]
    seen = current_version(spark, path)
    with pytest.raises(ConcurrentChangeError):
        versions._publish(spark, path, Version(seen.number, seen.parts, seen.schema))
    assert _numbers(read_table(spark, path)) == [1, 2]


def test_empty_tables_and_plain_folders(spark, tmp_path):
    assert replace_parts(spark.range(0).withColumn("part", F.lit(1)), f"{tmp_path}/empty", "part").columns == ["id"]
    spark.range(2).write.parquet(f"{tmp_path}/plain")
    assert _numbers(read_table(spark, f"{tmp_path}/plain")) == [0, 1]


def test_a_stopped_merge_loses_no_week(spark, tmp_path, monkeypatch, sf0001):
    silver = spark.read.parquet(f"{sf0001}/silver_txn.parquet")
    path = f"{tmp_path}/silver"
    stored = jobs.store_silver_by_week(silver, path)
    new = silver.limit(50).withColumn("amount", F.lit(1.0)).withColumn("received_at", F.current_timestamp())
    monkeypatch.setattr(versions, "_publish", lambda *_: (_ for _ in ()).throw(Killed()))
    with pytest.raises(Killed):
        jobs.merge_into_silver(path, new)
    monkeypatch.undo()
    assert read_table(spark, path).exceptAll(stored).isEmpty() and read_table(spark, path).count() == silver.count()
