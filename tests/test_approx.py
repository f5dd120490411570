"""Approximate answers stay inside their stated error bounds (checked against exact DuckDB counts)."""

from __future__ import annotations

import math
import os

import pytest

from ledgerlake.plans import runs
from oracle import duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_senders_within_five_percent(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    _, exact = duckdb_result(
        "SELECT location_region, count(*), count(DISTINCT sending_address) FROM silver_txn "
        "WHERE dq_flag_region = false GROUP BY 1", tables)
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r.location_region: (r.rows, r.senders_estimate)
           for r in runs.approx_distinct_senders_by_region(spark, tables).collect()}
    assert set(got) == set(want)
    for region, (rows, est) in got.items():
        assert rows == want[region][0]
        assert abs(est - want[region][1]) <= 0.05 * want[region][1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_in_rank(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    _, rows = duckdb_result(
        "SELECT transaction_type, list(amount ORDER BY amount) FROM silver_txn "
        "WHERE dq_flag_amount = false AND isfinite(amount) GROUP BY 1", tables)
    sorted_amounts = {r[0]: r[1] for r in rows}
    for r in runs.approx_amount_quantiles_by_type(spark, tables).collect():
        values = sorted_amounts[r.transaction_type]
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks), (r.transaction_type, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sampled_conformity_within_bound(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    _, exact = duckdb_result(
        "SELECT avg(CASE WHEN coalesce(amount = 'none', false) OR coalesce(risk_score = 'none', false) "
        "OR coalesce(location_region = '0', false) THEN 1.0 ELSE 0.0 END) FROM txn_raw", tables)
    p0 = exact[0][0]
    r = runs.sampled_conformity_estimate(spark, tables).first()
    assert r.sample_rows >= 1
    bound = 3 * 100 * math.sqrt(p0 * (1 - p0) / r.sample_rows) + 0.01
    assert abs(r.conformity_estimate - 100 * (1 - p0)) <= bound
