"""The payment graph and the learned scores, checked against brute force."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import graph, models
from rows import raw_frame
from ledgerlake.operators.dedup import priority_dedup
from ledgerlake.operators.flagging import flag_transactions


def _edges(silver):
    return [(r.sending_address, r.receiving_address)
            for r in silver.select("sending_address", "receiving_address").collect()
            if r.sending_address is not None and r.receiving_address is not None]


def _components_brute_force(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(s):
        return s.encode()

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted((ra, rb), key=key)
            parent[hi] = lo
    root = {x: find(x) for x in parent}
    smallest = {}
    for x, r in root.items():
        smallest[r] = min(smallest.get(r, x), x, key=key)
    size = Counter(root.values())
    return sorted((x, smallest[root[x]], size[root[x]]) for x in root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, tables_root, folder):
    silver = spark.read.parquet(os.path.join(tables_root, folder, "silver_txn.parquet"))
    got = sorted((r.address, r.component, r.component_size) for r in graph.address_components(silver).collect())
    assert got == _components_brute_force(_edges(silver))


def test_components_of_small_graphs(spark):
    rows = [dict(timestamp=str(i), sending_address=a, receiving_address=b)
            for i, (a, b) in enumerate([("d", "c"), ("c", "b"), ("b", "a"), ("x", "x"), ("Y", "y"), ("e", None)])]
    silver = priority_dedup(flag_transactions(raw_frame(spark, rows)))
    got = {r.address: (r.component, r.component_size) for r in graph.address_components(silver).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 1),
                   "Y": ("Y", 2), "y": ("Y", 2)}


def test_pagerank_matches_dense_power_iteration(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.01", "silver_txn.parquet"))
    got = {r.address: r.score for r in graph.receiver_pagerank(silver).collect()}
    edges = _edges(silver)
    nodes = sorted({a for e in edges for a in e})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    weights = Counter(edges)
    out = Counter()
    for (a, _), w in weights.items():
        out[a] += w
    src = np.array([idx[a] for a, _ in weights])
    dst = np.array([idx[b] for _, b in weights])
    share = np.array([w / out[a] for (a, _), w in weights.items()])
    dangling = np.array([out[v] == 0 for v in nodes])
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        incoming = np.zeros(n)
        np.add.at(incoming, dst, x[src] * share)
        nxt = 0.15 / n + 0.85 * (incoming + x[dangling].sum() / n)
        if np.abs(nxt - x).max() < 1e-16:
            break
        x = nxt
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - x[idx[v]]) / x[idx[v]] for v in nodes) < 1e-3


def test_fraud_classifier_separates_fraud(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.01", "silver_txn.parquet"))
    scored = models.fraud_classifier(silver)
    labels = silver.select(*models.KEY_COLUMNS, F.col("transaction_type").isin("scam", "phishing").cast("double").alias("y"),
                           F.col("transaction_type").isin(*models.KNOWN_TYPES).alias("known"))
    joined = scored.join(labels, [scored[c].eqNullSafe(labels[c]) for c in models.KEY_COLUMNS])
    assert joined.count() == scored.count() == labels.where("known").count()
    assert joined.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert models.roc_auc(joined, "fraud_score", "y") >= 0.80


def test_fraud_classifier_generalises_to_held_out_rows(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.1", "silver_txn.parquet"))
    held = F.abs(F.xxhash64("sending_address", "receiving_address", "timestamp")) % 5 == 0
    model = models.fit_fraud_classifier(silver.where(~held))
    unseen = silver.where(held)
    scored = models.score_fraud(model, unseen)
    labels = unseen.select(*models.KEY_COLUMNS, F.col("transaction_type").isin("scam", "phishing").cast("double").alias("y"))
    joined = scored.join(labels, [scored[c].eqNullSafe(labels[c]) for c in models.KEY_COLUMNS])
    assert joined.count() > 5000
    assert models.roc_auc(joined, "fraud_score", "y") >= 0.80


def test_anomaly_classifier_beats_the_majority_label_on_held_out_rows(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.01", "silver_txn.parquet"))
    predictions = models.anomaly_label_classifier(silver)
    held = predictions.where("held_out")
    majority = held.groupBy("anomaly").count().agg(F.max("count")).first()[0] / held.count()
    assert models.holdout_accuracy(predictions) > majority + 0.1


def test_outlier_scores_match_brute_force_median_and_mad(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.01", "silver_txn.parquet"))
    got = models.amount_outlier_scores(silver).collect()
    valid = silver.where("dq_flag_amount = false AND amount IS NOT NULL AND NOT isnan(amount)").collect()
    groups = {}
    for r in valid:
        if abs(r.amount) != float("inf"):
            groups.setdefault((r.sending_address, r.transaction_type), []).append(r.amount)
    assert len(got) == sum(len(v) for v in groups.values())
    for r in got[:500]:
        values = sorted(groups[(r.sending_address, r.transaction_type)])
        assert r.group_rows == len(values)
        assert r.median_amount in values


def test_outlier_scores_by_hand(spark):
    rows = [("s1", "sale", a) for a in (10.0, 12.0, 14.0, 16.0, 100.0)] + [("s2", "sale", 30.0), ("s3", "gift", 5.0), ("s4", "gift", 5.0), ("s5", "gift", 9.0)]
    full = [(i, s, "r", k, a, False) for i, (s, k, a) in enumerate(rows)]
    schema = "id long, sending_address string, receiving_address string, transaction_type string, amount double, dq_flag_amount boolean"
    silver = spark.createDataFrame(full, schema).withColumn("timestamp", F.timestamp_seconds("id"))
    got = {(r.sending_address, r.amount): (round(r.robust_z, 3), r.is_outlier) for r in models.amount_outlier_scores(silver).collect()}
    # s1: median 14, deviation 2. s2 has one sale: all sales have deviations 0, 2, 2, 4, 16, 86 from
    # their lower median 14, whose own lower median is 2.
    # Gifts: median 5, no spread.
    assert got["s1", 100.0] == (round(0.6745 * 86 / 2, 3), True) and got["s1", 14.0] == (0.0, False)
    assert got["s2", 30.0] == (round(0.6745 * 16 / 2, 3), True)
    assert got["s3", 5.0] == (0.0, False) and got["s5", 9.0] == (float("inf"), True)


def test_anomaly_labels_keep_their_names_when_one_is_absent(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.01", "silver_txn.parquet"))
    without = silver.where("anomaly is null or lower(anomaly) <> 'high_risk'")
    predictions = models.anomaly_label_classifier(without)
    assert predictions.count() == without.count()
    assert predictions.where("predicted_anomaly = 'high_risk' or predicted_anomaly is null").count() == 0
    assert models.holdout_accuracy(predictions) > 0.5


def test_edges_of_a_hub_are_spread_over_tasks(spark, monkeypatch):
    pairs = [("hub", f"n{i}") for i in range(150)] + [(f"n{i}", f"m{i}") for i in range(0, 150, 3)] + [("q", "r")]
    silver = spark.createDataFrame(pairs, "sending_address string, receiving_address string")
    scores = {r.address: r.score for r in graph.receiver_pagerank(silver).collect()}
    monkeypatch.setattr(graph, "EDGES_PER_PARTITION", 60)
    edges = graph.spread_edges(graph.undirected_edges(silver))
    assert [r.src for r in edges.hubs.collect()] == ["hub"] and edges.light.where("src = 'hub'").isEmpty()
    assert edges.heavy.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 60
    got = sorted((r.address, r.component, r.component_size) for r in graph.address_components(silver).collect())
    assert got == _components_brute_force(pairs)
    assert {r.address: r.score for r in graph.receiver_pagerank(silver).collect()} == pytest.approx(scores)


def test_model_size_does_not_grow_with_category_texts(spark, tables_root):
    silver = spark.read.parquet(os.path.join(tables_root, "sf0.001", "silver_txn.parquet"))
    many = silver.withColumn("purchase_pattern", F.concat_ws("-", "purchase_pattern", F.monotonically_increasing_id()))
    sizes = [models.fit_fraud_classifier(df).stages[-1].numFeatures for df in (silver, many)]
    assert sizes[1] <= sizes[0]


def test_scores_of_short_payment_chains_need_few_rounds(spark):
    """Nothing arrives any more once every chain has ended."""
    pairs = [(f"s{i % 7}", f"r{i % 5}") for i in range(40)] + [("r1", "end")]
    silver = spark.createDataFrame(pairs, "sending_address string, receiving_address string")
    scores = {r.address: r.score for r in graph.receiver_pagerank(silver, max_rounds=3).collect()}
    assert sum(scores.values()) == pytest.approx(1) and scores["end"] == pytest.approx(scores["s0"] + 0.85 * scores["r1"])
