"""The physical plans keep the properties that matter on large data."""

from __future__ import annotations

import os

import pytest

from ledgerlake.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_gold_filters_reach_the_scan_and_only_needed_columns_are_read(spark, tables):
    plan = _plan(runs.risk_by_region(spark, tables))
    assert "PushedFilters: [IsNotNull(dq_flag_risk_score), IsNotNull(dq_flag_region)" in plan
    assert "ReadSchema: struct<location_region:string,risk_score:double,dq_flag_risk_score:boolean,dq_flag_region:boolean>" in plan
    report = _plan(runs.quality_report(spark, tables))
    assert "ReadSchema: struct<dq_flag_amount:boolean,dq_flag_risk_score:boolean,dq_flag_region:boolean>" in report


@pytest.mark.parametrize("name", ["priority_dedup", "latest_sale_per_receiver"])
def test_rank_one_windows_limit_rows_before_their_single_shuffle(spark, tables, name):
    plan = _plan(getattr(runs, name)(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_top_k_is_a_bounded_merge_not_a_global_sort(spark, tables):
    plan = _plan(runs.top_receivers(spark, tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_aggregations_combine_before_the_shuffle(spark, tables):
    plan = _plan(runs.receiver_activity(spark, tables))
    assert "partial_count" in plan and "partial_sum" in plan


@pytest.mark.parametrize("name", ["flag_transactions", "bronze_to_silver", "risk_by_region", "top_receivers",
                                  "quality_report", "sender_activity", "silver_upsert"])
def test_no_python_stage_outside_the_object_scans(spark, tables, name):
    plan = _plan(getattr(runs, name)(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_object_scans_run_python_per_object(spark, tables):
    assert "MapInPandas" in _plan(runs.csv_object_scan(spark, tables))
