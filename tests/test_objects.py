"""Parsing landed CSV and ZIP objects."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import duckdb
import pytest
from pyspark.sql import types as T

from ledgerlake.plans import jobs, runs
from ledgerlake.schema import RAW_FIELDS
from ledgerlake.sources import objects as bronze
from oracle import normalized

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

HEADER = ",".join(RAW_FIELDS)
REVERSED = ",".join(reversed(RAW_FIELDS))


def _line(values: dict) -> str:
    return ",".join(values.get(c, "") for c in RAW_FIELDS)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _objects(spark, items: dict[str, bytes]):
    rows = [(p, None, len(c), bytearray(c)) for p, c in items.items()]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


# Made-up landing objects for the test: plain, reordered with an extra column,
# CR LF with a blank line and a quoted comma and line break, header only, and
# archives with and without the expected member.
PLAIN = HEADER + "\n" + _line({"timestamp": "1", "sending_address": "a", "amount": "5"}) + "\n"
REORDERED = (
    REVERSED + ",channel\n"
    + ",".join(reversed([{"timestamp": "2", "sending_address": "b", "amount": " 7 "}.get(c, "") for c in RAW_FIELDS]))
    + ",web\n"
)
CRLF = (
    HEADER + "\r\n" + _line({"timestamp": "3", "sending_address": "c"}) + "\r\n\r\n"
    + '4,d,,,,,,,,"long, text\r\nsecond line",,,\r\n'
)
HEADER_ONLY = HEADER + "\n"


def test_csv_objects_bind_by_name_and_keep_quoted_breaks(spark):
    objs = _objects(spark, {"s3://b/p.csv": PLAIN.encode(), "s3://b/r.csv": REORDERED.encode(),
                            "s3://b/c.csv": CRLF.encode(), "s3://b/h.csv": HEADER_ONLY.encode()})
    rows = {r.timestamp: r for r in bronze.csv_object_scan(objs).collect()}
    assert sorted(rows) == ["1", "2", "3", "4"]
    assert rows["2"].sending_address == "b" and rows["2"].amount == " 7 " and rows["2"].path == "s3://b/r.csv"
    assert rows["1"].risk_score is None
    assert rows["3"].sending_address == "c" and rows["3"].anomaly is None
    assert rows["4"].purchase_pattern == "long, text\r\nsecond line"
    lines = {r.path: r.lines for r in bronze.raw_line_count(objs).collect()}
    assert lines == {"s3://b/p.csv": 1, "s3://b/r.csv": 1, "s3://b/c.csv": 4, "s3://b/h.csv": 0}


def test_zip_member_missing_is_an_error_naming_it(spark):
    objs = _objects(spark, {"s3://b/ok.zip": _zip({"transactions.csv": PLAIN, "manifest.txt": "x"}),
                            "s3://b/bad.zip": _zip({"other.csv": PLAIN})})
    with pytest.raises(bronze.MissingMemberError, match="transactions.csv.*s3://b/bad.zip"):
        bronze.zip_member_scan(objs)
    scan = bronze.zip_member_scan(objs, skip_missing=True)
    assert [r.path for r in scan.records.collect()] == ["s3://b/ok.zip"]
    assert [r.path for r in scan.skipped.collect()] == ["s3://b/bad.zip"]
    lines = {r.path: r.lines for r in bronze.raw_line_count(objs).collect()}
    assert lines == {"s3://b/ok.zip": 1, "s3://b/bad.zip": None}


def test_validation_names_missing_and_extra_columns(spark):
    short = ",".join(RAW_FIELDS[:-1]) + ",extra\n1,2,3,4,5,6,7,8,9,10,11,12,13\n"
    objs = _objects(spark, {"s3://b/r.csv": REORDERED.encode(), "s3://b/s.csv": short.encode(),
                            "s3://b/h.csv": HEADER_ONLY.encode(), "s3://b/bad.zip": _zip({"x.csv": PLAIN})})
    got = {r.path: r for r in bronze.bronze_object_validation(objs).collect()}
    assert got["s3://b/r.csv"].extra_columns == ["channel"] and got["s3://b/r.csv"].valid
    assert got["s3://b/s.csv"].missing_columns == ["anomaly"] and not got["s3://b/s.csv"].valid
    assert got["s3://b/h.csv"].records == 0 and not got["s3://b/h.csv"].valid
    bad = got["s3://b/bad.zip"]
    assert bad.member_found is False and bad.missing_columns is None and bad.valid is False


def _duckdb_parse(path: str, data: bytes) -> list[tuple]:
    with tempfile.NamedTemporaryFile("wb", suffix=".csv", delete=False) as f:
        f.write(data)
    con = duckdb.connect()
    cols = [r[0] for r in con.execute(
        f"DESCRIBE SELECT * FROM read_csv('{f.name}', header=true, all_varchar=true, quote='\"', escape='\"')"
    ).fetchall()]
    select = ", ".join((f'"{c}"' if c in cols else "NULL") for c in RAW_FIELDS)
    rows = con.execute(
        f"SELECT {select}, '{path}' FROM read_csv('{f.name}', header=true, all_varchar=true, "
        f"quote='\"', escape='\"')"
    ).fetchall()
    os.unlink(f.name)
    # Blank lines are no records.
    return [r for r in rows if any(v is not None for v in r[:-1])]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_scans_match_an_independent_csv_reader(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    con = duckdb.connect()
    objs = con.execute(f"SELECT path, content FROM '{tables}/bronze_files.parquet'").fetchall()
    want_csv, want_zip = [], []
    for path, content in objs:
        if path.endswith(".csv"):
            want_csv += _duckdb_parse(path, content)
        else:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                if "transactions.csv" in z.namelist():
                    want_zip += _duckdb_parse(path, z.read("transactions.csv"))
    assert normalized(runs.csv_object_scan(spark, tables).collect()) == normalized(want_csv)
    assert normalized(runs.zip_member_scan(spark, tables).collect()) == normalized(want_zip)


def test_objects_to_silver_reports_the_skipped_archive(spark, sf001):
    base = tempfile.mkdtemp()
    result = jobs.bronze_objects_to_silver(runs.bronze_objects(spark, sf001), f"{base}/raw", f"{base}/silver")
    assert result.ingest.raw_rows == 1600 and result.ingest.clean_rows <= 1600
    assert [r.path.endswith("misnamed.zip") for r in result.skipped_archives.collect()] == [True]


def test_objects_to_silver_fails_before_writing_on_no_records(spark):
    base = tempfile.mkdtemp()
    objs = _objects(spark, {"s3://b/h.csv": HEADER_ONLY.encode()})
    with pytest.raises(jobs.EmptyInputError):
        jobs.bronze_objects_to_silver(objs, f"{base}/raw", f"{base}/silver")
    assert not os.path.exists(f"{base}/silver")


def test_objects_read_from_storage_scan_like_a_table_of_objects(spark, sf001):
    con = duckdb.connect()
    landed = tempfile.mkdtemp()
    for path, content in con.execute(f"SELECT path, content FROM '{sf001}/bronze_files.parquet'").fetchall():
        name = path.rsplit("/", 2)
        folder = os.path.join(landed, name[-2])
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name[-1]), "wb") as f:
            f.write(content)
    with open(os.path.join(landed, "notes.txt"), "w") as f:
        f.write("not an object to ingest")
    objs = bronze.read_landed_objects(spark, landed)
    assert objs.count() == 4
    from_files = bronze.bronze_records(objs).records.drop("path")
    from_table = bronze.bronze_records(runs.bronze_objects(spark, sf001)).records.drop("path")
    assert normalized(from_files.collect()) == normalized(from_table.collect())


def test_report_from_objects_counts_physical_lines(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.1")
    report = runs.report_from_objects(spark, tables).first()
    lines = sum(r.lines or 0 for r in runs.raw_line_count(spark, tables).collect())
    silver_rows = runs.bronze_objects_to_silver(spark, tables).count()
    assert (report.raw_rows, report.clean_rows) == (lines, silver_rows)
    assert report.duplicates_removed == lines - silver_rows
    assert report.passed is True and report.band == "ok"


def test_long_field_is_read_and_object_without_a_field_is_named(spark, tmp_path):
    long_text = "x" * 200_000
    data = (HEADER + "\n" + _line({"timestamp": "1", "purchase_pattern": long_text}) + "\n").encode()
    good = ("a.csv", None, len(data), data)
    row = bronze.csv_object_scan(spark.createDataFrame([good], OBJECT_SCHEMA)).first()
    assert row.purchase_pattern == long_text
    bad = ("short.csv", None, 20, b"timestamp,amount\n1,2\n")
    both = spark.createDataFrame([good, bad], OBJECT_SCHEMA)
    empty = spark.createDataFrame([("none.csv", None, 1, HEADER.encode())], OBJECT_SCHEMA)
    for objects, error, text in ((both, ValueError, "short.csv"), (empty, jobs.EmptyInputError, "no records")):
        with pytest.raises(error, match=text):
            jobs.bronze_objects_to_silver(objects, f"{tmp_path}/staging", f"{tmp_path}/silver")
    assert not os.listdir(tmp_path)
