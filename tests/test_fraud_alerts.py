"""Alerts on new records from a saved model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import models
from ledgerlake.plans import runs
from oracle import normalized


def test_alerts_catch_fraud_at_the_stated_false_alarm_rate(spark, sf001, tmp_path):
    path = f"{tmp_path}/model"
    models.learn_fraud_alerts(runs.silver_table(spark, sf001), path)
    records = runs.priority_dedup(spark, sf001).cache()
    scored = models.alert_incoming_fraud(records, path).cache()
    assert scored.count() == records.count()
    assert scored.where("fraud_score is null or fraud_score not between 0 and 1 or alert is null").isEmpty()
    known = scored.where(F.col("transaction_type").isin(*models.KNOWN_TYPES)).withColumn("fraud", F.col("transaction_type").isin("scam", "phishing"))
    assert models.roc_auc(known, "fraud_score", "fraud") >= 0.8
    raised = {r.fraud: r.share for r in known.groupBy("fraud").agg(F.avg(F.col("alert").cast("int")).alias("share")).collect()}
    assert raised[False] <= 0.1 and raised[True] >= 0.25

    # Neither other records nor the type change a score.
    some = records.where("amount > 100")
    alone = models.alert_incoming_fraud(some.withColumn("transaction_type", F.lit("scam")), path).drop("transaction_type")
    columns = ["timestamp", "sending_address", "receiving_address", "fraud_score", "alert"]
    keys = some.select("timestamp", "sending_address", "receiving_address").where("timestamp is not null").distinct()
    expected = scored.join(keys, ["timestamp", "sending_address", "receiving_address"]).select(columns)
    assert set(normalized(expected.collect())) >= set(normalized(alone.where("timestamp is not null").join(keys, columns[:3]).select(columns).collect()))
    with pytest.raises(Exception, match="exists"):
        models.learn_fraud_alerts(runs.silver_table(spark, sf001), path)
    scored.unpersist()
    records.unpersist()  # plans of the same query would read it elsewhere


def test_odd_rows_are_scored_too(spark, odd):
    assert runs.alert_incoming_fraud(spark, odd).count() == runs.priority_dedup(spark, odd).count()
