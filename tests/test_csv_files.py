"""Raw records read from CSV files on storage, by header name."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.schema import RAW_FIELDS
from ledgerlake.sources import objects as bronze
from ledgerlake.sources.tables import read_csv_text
from oracle import normalized


def _write_csv(folder: str, name: str, header: list[str], rows: list[list[str]], blank_line: bool = False) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(",".join(header) + "\n")
        for i, row in enumerate(rows):
            f.write(",".join(row) + "\n")
            if blank_line and i == 0:
                f.write("\n")
    return path


def _sample(spark, sf001, n=200):
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet").select(*RAW_FIELDS)
    # Text without commas, quotes or line breaks, so the rows can be written as plain CSV.
    clean = raw.where(F.concat_ws("", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_FIELDS]).rlike('^[^,"\\r\\n]*$'))
    return [[("" if v is None else v) for v in r] for r in clean.orderBy(*RAW_FIELDS).limit(n).collect()]


def test_reordered_and_extra_columns_give_the_same_silver(spark, sf001):
    rows = _sample(spark, sf001)
    folder = tempfile.mkdtemp()
    plain = _write_csv(folder, "plain.csv", list(RAW_FIELDS), rows)
    order = list(reversed(RAW_FIELDS)) + ["channel"]
    shuffled = _write_csv(folder, "shuffled.csv", order, [list(reversed(r)) + ["web"] for r in rows])
    a = jobs.bronze_to_silver(read_csv_text(spark, plain), os.path.join(folder, "silver_a"))
    b = jobs.bronze_to_silver(read_csv_text(spark, shuffled), os.path.join(folder, "silver_b"))
    assert a.raw_rows == b.raw_rows == len(rows)
    assert normalized(a.silver.collect()) == normalized(b.silver.collect())


def test_header_only_csv_fails_before_writing(spark):
    folder = tempfile.mkdtemp()
    path = _write_csv(folder, "empty.csv", list(RAW_FIELDS), [])
    with pytest.raises(jobs.EmptyInputError):
        jobs.bronze_to_silver(read_csv_text(spark, path), os.path.join(folder, "silver"))
    assert not os.path.exists(os.path.join(folder, "silver"))


def test_one_blank_line_adds_one_physical_line(spark, sf001):
    rows = _sample(spark, sf001, 20)
    folder = tempfile.mkdtemp()
    _write_csv(folder, "landed.csv", list(RAW_FIELDS), rows, blank_line=True)
    objs = bronze.read_landed_objects(spark, folder)
    lines = bronze.raw_line_count(objs).first().lines
    records = read_csv_text(spark, folder).count()
    assert records == len(rows) and lines == records + 1


def test_missing_field_fails_analysis(spark, sf001):
    rows = _sample(spark, sf001, 5)
    folder = tempfile.mkdtemp()
    path = _write_csv(folder, "short.csv", list(RAW_FIELDS[:-1]), [r[:-1] for r in rows])
    with pytest.raises(Exception, match="anomaly"):
        jobs.bronze_to_silver(read_csv_text(spark, path), os.path.join(folder, "silver"))
