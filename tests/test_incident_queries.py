"""Payments, alarms, misspelt values and past reports against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.alarms import bad_delivery_alarm
from ledgerlake.operators.payments import distinct_payments
from ledgerlake.plans import runs


def _same(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payments_chain_resent_records(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    groups = defaultdict(list)
    for r in runs.flag_transactions(spark, tables).collect():
        groups[r.sending_address, r.receiving_address, _same(r.amount), r.timestamp_unix is None].append(r)
    expected = Counter()
    for (sender, receiver, amount, _), rows in groups.items():
        rows.sort(key=lambda r: r.timestamp_unix or 0)
        chain = []
        for r in [*rows, None]:
            if chain and (r is None or (r.timestamp_unix or 0) - (chain[-1].timestamp_unix or 0) > 10):
                fraud = any(x.transaction_type in ("scam", "phishing") for x in chain)
                expected[sender, receiver, amount, chain[0].timestamp_unix, chain[-1].timestamp_unix, len(chain), fraud] += 1
                chain = []
            chain.append(r)
    columns = ["sending_address", "receiving_address", "amount", "first_second", "last_second", "records", "fraud"]
    found = runs.distinct_payments(spark, tables).select(*columns).collect()
    assert Counter(tuple(map(_same, r)) for r in found) == expected


def test_a_long_chain_of_one_pair_is_one_payment(spark):
    seconds = spark.range(0, 50_000, 10).selectExpr("'a' sending_address", "'b' receiving_address", "1d amount", "id timestamp_unix", "'sale' transaction_type")
    assert [tuple(r)[3:] for r in distinct_payments(seconds).select("sending_address", "receiving_address", "amount", "first_second", "last_second", "records").collect()] == [(0, 49_990, 5000)]
    assert distinct_payments(seconds, seconds=9).count() == 5000


def test_alarm_names_the_day_that_deliveries_turned_bad(spark):
    pick, rows = random.Random(3), []
    for day in range(60):
        share = 0.09 if day >= 40 else 0.0162
        rows += [(dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day), pick.random() < share) for _ in range(120)]
    flagged = spark.createDataFrame(rows, "received_at timestamp, dq_flag_amount boolean").selectExpr("*", "null dq_flag_risk_score", "false dq_flag_region")
    found = bad_delivery_alarm(flagged).orderBy("arrival_day").collect()
    evidence, run = 0.0, []
    for r in found:
        evidence = max(0, evidence + r.problem_rows * math.log(0.05 / 0.0162) + (r.records - r.problem_rows) * math.log(0.95 / 0.9838))
        run = [*run, r.arrival_day] if evidence > 0 else []
        alarm = evidence >= math.log(1000)
        assert r.evidence == pytest.approx(evidence) and (r.alarm, r.bad_since) == (alarm, run[0] if alarm else None)
        if alarm:
            evidence, run = 0.0, []
    first = next(r for r in found if r.alarm)
    assert len(found) == 60 and abs((first.bad_since - dt.date(2024, 2, 10)).days) <= 2


def test_false_alarms_are_as_rare_as_stated(spark):
    days = spark.range(3000 * 100).selectExpr("timestamp_seconds(86400 * (id div 100)) received_at", "rand(5) < 0.0162 dq_flag_amount", "false dq_flag_risk_score", "false dq_flag_region")
    assert bad_delivery_alarm(days).where("alarm").count() <= 6


def test_past_reports_equal_those_rebuilt_for_each_moment(spark, sf0001):
    versions = runs.transaction_history(spark, sf0001).where("dq_flag_risk_score = false and dq_flag_region = false").collect()
    found = runs.risk_by_region_history(spark, sf0001).collect()
    moments = {(r.location_region, m) for r in versions for m in (r.valid_from, r.valid_to) if m}
    assert {(r.location_region, r.valid_from) for r in found} == moments and len(found) == len(moments)
    following = defaultdict(list)
    for region, moment in sorted(moments):
        following[region].append(moment)
    for r in random.Random(2).sample(found, 150):
        now = [v.risk_score for v in versions if v.location_region == r.location_region and v.valid_from <= r.valid_from and (v.valid_to is None or v.valid_to > r.valid_from)]
        scores = [s for s in now if s is not None]
        later = [m for m in following[r.location_region] if m > r.valid_from]
        assert (r.rows, r.valid_to) == (len(now), later[0] if later else None)
        assert r.avg_risk_score == (pytest.approx(sum(scores) / len(scores), abs=6e-5, nan_ok=True) if scores else None)
