"""Uniform shards: exact sizes, gapless slots, the right law."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import uniform_shards
from ledgerlake.llm.uniform_shards import communication_matrix, shuffle_into_shards


def test_matrix_follows_the_hypergeometric_law():
    blocks = np.array([5, 0, 40, 15])
    draws = np.stack([communication_matrix(blocks, 4, seed) for seed in range(4000)])
    assert (draws.sum(2) == blocks).all() and (draws.sum(1) == 15).all()
    assert np.abs(draws.mean(0) - blocks[:, None] / 4).max() < 0.15
    variance = 40 * (1 / 4) * (3 / 4) * (60 - 40) / 59
    assert abs(draws[:, 2].var(0).mean() - variance) < 0.15 * variance


def test_every_row_gets_one_slot(spark, make_docs, monkeypatch):
    monkeypatch.setattr(uniform_shards, "BLOCK_ROWS", 30)
    rows = [(i, f"text {i % 50}") for i in range(500)] + [(None, None)] * 3 + [(9, "same")] * 4
    docs = make_docs(rows).withColumn("slot", F.lit("clashes"))
    found = shuffle_into_shards(docs, 8).collect()
    assert sorted(str((r.doc_id, r.text)) for r in found) == sorted(map(str, rows))
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(8)]
    assert slots == [list(range(len(s))) for s in slots] and {len(s) for s in slots} <= {63, 64}
    again = shuffle_into_shards(docs.repartition(5), 8).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert shuffle_into_shards(make_docs([]), 8).count() == 0
