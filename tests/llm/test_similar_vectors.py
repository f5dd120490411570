"""Vector groups against a comparison of all pairs."""

import math

import numpy as np
from graph_groups import roots

from ledgerlake.llm import similar_vectors
from ledgerlake.llm.similar_vectors import cover_tree, link_vectors, linked

VECTOR = "vec_id long, embedding array<float>, label int"


def sample(random, n, size=12):
    middles = random.normal(size=(max(n // 8, 1), size))
    return (middles[random.integers(0, len(middles), n)] + random.normal(size=(n, size)) * random.choice([0.05, 0.25, 2], n)[:, None]).astype("f4")


def test_dual_traversal_finds_every_link():
    random = np.random.default_rng(4)
    a, b = (v / np.linalg.norm(v, axis=1)[:, None] for v in (sample(random, 300).astype(float), sample(random, 200).astype(float)))
    b[:100] = a[:100]
    for cosine in (0.5, 0.93, 0.999):
        assert (linked(a, b, (cover_tree(a), cover_tree(b)), cosine) == (a @ b.T >= cosine)).all()


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "NODE_VECTORS", 40)
    random = np.random.default_rng(9)
    rows = [(i, v.tolist(), int(random.integers(0, 3)) or None) for i, v in enumerate(sample(random, 700), 5)]
    rows += [(2000 + i, rows[3][1], rows[3][2]) for i in range(50)]
    odd = [None, [], [0.0] * 12, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11, [None] + [1.0] * 11]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)]
    known = {i: (np.array(v, float), label) for i, v, label in rows if i < 3000 and label is not None}
    unit = {i: v / math.sqrt((v * v).sum()) for i, (v, _) in known.items()}
    links = [(i, j) for i in known for j in known if i < j and known[i][1] == known[j][1] and unit[i] @ unit[j] >= 0.93]
    counts = {i: 0 for i, _, _ in rows}
    for link in links:
        for i in link:
            counts[i] += 1
    groups = roots(counts, links)
    found = link_vectors(spark.createDataFrame(rows, VECTOR)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (counts[i], groups[i], groups[i] == i) for i in counts}
    assert len(found) == len(rows)
    assert link_vectors(spark.createDataFrame([], VECTOR)).count() == 0
