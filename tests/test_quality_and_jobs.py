"""Quality report boundaries, the gate, and the writing jobs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.quality import quality_report, with_gate
from ledgerlake.plans import jobs
from ledgerlake.schema import SILVER_SCHEMA
from ledgerlake.sources.versions import read_table
from oracle import normalized
from rows import EDGE_ROWS, raw_frame


def _flag_rows(spark, n_rows: int, n_flagged: int):
    df = spark.range(n_rows).select(
        (F.col("id") < n_flagged).alias("dq_flag_amount"),
        F.lit(False).alias("dq_flag_risk_score"),
        F.lit(False).alias("dq_flag_region"),
    )
    return df


@pytest.mark.parametrize(
    "n,flagged,conformity,band,passed",
    [
        (100, 5, 95.0, "ok", True),
        (100_000, 5_004, 95.0, "ok", True),
        (20_000, 1_001, 94.99, "warning", False),
        (100, 10, 90.0, "warning", False),
        (4, 0, 100.0, "ok", True),
        (4, 2, 50.0, "critical", False),
    ],
)
def test_gate_compares_the_rounded_figure(spark, n, flagged, conformity, band, passed):
    r = with_gate(quality_report(_flag_rows(spark, n, flagged))).first()
    assert (r.conformity_overall, r.band, r.passed) == (conformity, band, passed)


@pytest.mark.parametrize("threshold,passed", [(80.0, True), (99.0, False)])
def test_band_does_not_follow_the_gate(spark, threshold, passed):
    for flagged, band in ((150, "critical"), (80, "warning"), (30, "ok")):
        r = with_gate(quality_report(_flag_rows(spark, 1000, flagged)), threshold).first()
        assert (r.band, r.passed) == (band, passed)


def test_duplicates_and_problem_rows_count_once(spark):
    rows = spark.createDataFrame(
        [(True, True, False), (False, False, False), (False, False, False)],
        "dq_flag_amount boolean, dq_flag_risk_score boolean, dq_flag_region boolean",
    )
    r = quality_report(rows, raw_rows=5).first()
    assert (r.raw_rows, r.clean_rows, r.duplicates_removed, r.problem_rows) == (5, 3, 2, 1)


def test_empty_silver_gives_zero_counts_and_fails(spark):
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    r = with_gate(quality_report(empty)).first()
    assert (r.clean_rows, r.errors_amount, r.problem_rows) == (0, 0, 0)
    assert r.conformity_overall is None and r.band == "critical" and r.passed is False


def test_bronze_to_silver_fails_on_no_records_before_writing(spark):
    out = os.path.join(tempfile.mkdtemp(), "silver")
    with pytest.raises(jobs.EmptyInputError):
        jobs.bronze_to_silver(raw_frame(spark, []), out)
    assert not os.path.exists(out)


def test_bronze_to_silver_writes_and_counts(spark):
    out = os.path.join(tempfile.mkdtemp(), "silver")
    result = jobs.bronze_to_silver(raw_frame(spark, EDGE_ROWS), out)
    assert (result.raw_rows, result.clean_rows, result.duplicates_removed) == (10, 8, 2)
    assert (result.flagged_amount, result.flagged_risk_score, result.flagged_region) == (2, 1, 2)
    assert result.silver.schema == SILVER_SCHEMA
    first = normalized(result.silver.collect())
    again = jobs.bronze_to_silver(raw_frame(spark, EDGE_ROWS), out)
    assert normalized(again.silver.collect()) == first


def test_failed_gate_saves_report_and_leaves_gold(spark):
    base = tempfile.mkdtemp()
    paths = jobs.RunPaths(*(os.path.join(base, p) for p in ("silver", "report", "risk", "top")))
    os.makedirs(paths.risk_by_region)
    marker = os.path.join(paths.risk_by_region, "earlier.txt")
    open(marker, "w").close()
    with pytest.raises(jobs.QualityGateError):
        jobs.gated_run(raw_frame(spark, EDGE_ROWS), paths)
    assert os.path.exists(marker) and not os.path.exists(paths.top_receivers)
    files = [f for f in os.listdir(paths.report) if f.endswith(".json")]
    saved = json.loads(open(os.path.join(paths.report, files[0])).read())
    assert saved["conformity_overall"] == 62.5 and saved["passed"] is False
    assert "generated_at" in saved and len(saved) == 14


def test_passing_run_writes_four_outputs(spark, sf001):
    base = tempfile.mkdtemp()
    paths = jobs.RunPaths(*(os.path.join(base, p) for p in ("silver", "report", "risk", "top")))
    report = jobs.gated_run(spark.read.parquet(f"{sf001}/txn_raw.parquet"), paths).first()
    assert report.passed is True and report.raw_rows == 13000
    assert report.problem_rows >= max(report.errors_amount, report.errors_risk_score, report.errors_region)
    assert report.problem_rows <= report.errors_amount + report.errors_risk_score + report.errors_region
    assert read_table(spark, paths.risk_by_region).count() > 0
    assert read_table(spark, paths.top_receivers).count() == 3


def test_report_keeps_a_given_generation_time(spark):
    out = os.path.join(tempfile.mkdtemp(), "report")
    silver = spark.createDataFrame([(False, False, False)], "dq_flag_amount boolean, dq_flag_risk_score boolean, dq_flag_region boolean")
    jobs.report_and_gate(silver, 1, out, generated_at="2024-01-01T00:00:00+00:00")
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    saved = json.loads(open(os.path.join(out, files[0])).read())
    assert saved["generated_at"] == "2024-01-01T00:00:00+00:00" and saved["passed"] is True


def test_flag_combinations_add_up_to_the_report(spark, sf001):
    from ledgerlake.operators.quality import flag_combinations

    silver = spark.read.parquet(f"{sf001}/silver_txn.parquet")
    cells = flag_combinations(silver).collect()
    report = quality_report(silver).first()
    assert sum(c.rows for c in cells) == report.clean_rows
    assert sum(c.rows for c in cells if c.problem) == report.problem_rows
    assert sum(c.rows for c in cells if c.dq_flag_amount) == report.errors_amount


def test_gate_at_99_percent_fails_on_real_data_and_publishes_nothing(spark, sf001):
    base = tempfile.mkdtemp()
    paths = jobs.RunPaths(*(os.path.join(base, p) for p in ("silver", "report", "risk", "top")))
    with pytest.raises(jobs.QualityGateError) as failure:
        jobs.gated_run(spark.read.parquet(f"{sf001}/txn_raw.parquet"), paths, threshold=99.0)
    assert 95.0 <= failure.value.conformity < 99.0
    assert os.path.exists(paths.silver) and os.path.exists(paths.report)
    assert not os.path.exists(paths.risk_by_region) and not os.path.exists(paths.top_receivers)
