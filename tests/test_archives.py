"""Archives and large files read straight from storage."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.gold import risk_score_histogram
from ledgerlake.schema import RAW_FIELDS
from ledgerlake.sources import objects as bronze
from ledgerlake.sources.archives import LandedArchives, archive_records, file_line_count


def _csv(rows: int) -> str:
    return ",".join(RAW_FIELDS) + "\n" + "".join(f"{i},a,b,{i}.5" + "," * 9 + "\n" for i in range(rows))


def _zip(text: str, name: str = "transactions.csv") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, text)
    return out.getvalue()


@pytest.fixture
def landing(tmp_path) -> str:
    whole = _zip(_csv(25_000))
    damaged = bytearray(whole)
    damaged[len(whole) // 2] ^= 0xFF
    files = {"good.zip": whole, "sub/small.zip": _zip(_csv(3)), "cut.zip": whole[:-40], "damaged.zip": bytes(damaged), "other.zip": _zip("x", "y.csv")}
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{tmp_path}/{name}"), exist_ok=True)
        with open(f"{tmp_path}/{name}", "wb") as file:
            file.write(data)
    return f"file://{tmp_path}"


def test_archives_are_read_and_faulty_ones_named(spark, landing):
    records, faulty = archive_records(spark, landing)
    assert {r.path.rsplit("/", 1)[1]: r["count"] for r in records.groupBy("path").count().collect()} == {"good.zip": 25_000, "small.zip": 3}
    assert {r.path.rsplit("/", 1)[1] for r in faulty.collect()} == {"cut.zip", "damaged.zip", "other.zip"}
    objects = bronze.read_landed_objects(spark, landing)
    same = bronze.bronze_records(objects).records.select(*RAW_FIELDS)
    assert records.select(*RAW_FIELDS).exceptAll(same).isEmpty() and same.count() == 25_003
    checks = {r.path.rsplit("/", 1)[1]: r.valid for r in bronze.bronze_object_validation(objects).collect()}
    assert checks == {"good.zip": True, "small.zip": True, "cut.zip": False, "damaged.zip": False, "other.zip": False}


def test_a_member_leaves_in_bounded_batches(landing):
    reader = LandedArchives({"path": landing}).reader(None)
    sizes = [b.num_rows for p in reader.partitions() if p.path.endswith("good.zip") for b in reader.read(p)]
    assert sizes == [10_000, 10_000, 5_000]


def test_lines_of_split_files_equal_those_of_whole_objects(spark, tmp_path):
    texts = {"a": _csv(4000), "b c+d": "only header", "empty": "", "crlf": "h\r\n1\r\n\r\n2", "é": "h\n\n\n"}
    for name, text in texts.items():
        with open(f"{tmp_path}/{name}.csv", "w", newline="") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = {r.path: r.lines for r in file_line_count(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {r.path: r.lines for r in bronze.raw_line_count(bronze.read_landed_objects(spark, str(tmp_path))).collect()}
    assert sorted(found.values()) == [0, 2, 3, 4000]  # Spark lists no empty files


def test_huge_scores_fall_into_the_outermost_bins(spark):
    scores = spark.createDataFrame([(float(s),) for s in ("1e12", "inf", "-inf", "101", "-3")], "risk_score double")
    rows = scores.select("*", F.lit("Asia").alias("location_region"), *(F.lit(False).alias(c) for c in ("dq_flag_risk_score", "dq_flag_region")))
    found = {r.bin: r.rows for r in risk_score_histogram(rows).collect()}
    assert found == {2147483640: 2, -2147483640: 1, 100: 1, -10: 1}
