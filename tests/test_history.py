"""Running aggregates over split groups, transaction versions, wallets' past and drift."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlake.operators.distributions import load_drift_report, risk_threshold_curve
from ledgerlake.plans import runs


@pytest.fixture
def separate_parts(spark):
    """Small tables stay in several parts, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_drift_and_thresholds_of_empty_and_equal_tables(spark, sf0001):
    silver = runs.silver_table(spark, sf0001)
    same = load_drift_report(silver, silver).collect()
    assert len(same) == 10 and {r.distance for r in same} == {0.0}
    none = load_drift_report(silver, silver.limit(0)).collect()
    assert len(none) == 10 and {(r.new_missing, r.distance) for r in none} == {(None, None)}
    assert risk_threshold_curve(silver.limit(0)).count() == 0
