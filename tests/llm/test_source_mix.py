"""Mixing sources: targets, balance and repeatability."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import source_mix
from ledgerlake.llm.source_mix import fly, mix_sources, repeat_documents


@pytest.mark.parametrize("same_size", [False, True])
def test_flight_keeps_count_and_words(same_size):
    random = np.random.default_rng(2)
    sizes = np.full(3000, 7) if same_size else random.integers(0, 900, 3000)
    out = fly(np.full(3000, 0.37), sizes, random, land=False)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert abs(out.sum() - 0.37 * 3000) < 1e-6
    assert abs((out * sizes).sum() - 0.37 * sizes.sum()) < 1e-3
    landed = fly(out, sizes, random, land=True)
    assert set(landed.tolist()) <= {0.0, 1.0}
    assert abs((landed * sizes).sum() - 0.37 * sizes.sum()) <= 2 * sizes.max()


def test_sources_meet_their_targets(spark, make_docs, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 20)
    rows = [(i, "w " * (i * 7 % 50), "en", "abcd"[min(i % 9, 3)]) for i in range(1200)]
    rows += [(5000 + i, "x y z", "en", None) for i in range(30)] + [(None, None, "en", "a"), (7, "", "en", "empty"), (7, "", "en", "empty")]
    docs = make_docs(rows)
    mix = mix_sources(docs).withColumn("taken", F.col("copies") * F.col("size"))
    first = sorted(map(tuple, mix.collect()), key=str)
    assert len(first) == len(rows)
    per_source = mix.groupBy("source").agg(*(F.max(c).alias(c) for c in ("source_size", "target", "copies")), F.sum("taken").alias("taken")).collect()
    total = sum(r.source_size for r in per_source)
    assert abs(sum(r.target for r in per_source) - 1.5 * total) < 1e-6 * total
    for r in per_source:
        assert r.target <= 2 * r.source_size and r.copies <= 2 and abs(r.taken - r.target) <= 150
    open_share = {r.source: r.target for r in per_source if r.target < 2 * r.source_size}
    weight = dict(zip(["a", "b", "c", "d", "empty", None], [3, 1, 2, 3, 1, 2]))
    assert len({round(t / weight[s], 6) for s, t in open_share.items()}) == 1
    assert sorted(map(tuple, mix_sources(docs.repartition(7)).withColumn("taken", F.col("copies") * F.col("size")).collect()), key=str) == first
    assert repeat_documents(docs.filter("doc_id > 7"), mix).count() == mix.filter("doc_id > 7").agg(F.sum("copies")).first()[0]
    assert mix_sources(make_docs([])).count() == 0
