"""Groups of similar documents against a comparison of all pairs."""

import random
import re

from graph_groups import roots

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.similar_documents import link_similar


def shingles(text, size=5):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_paths_stars_and_loops(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (200, 201), (201, 200)]
    links += [(pick.randrange(300, 900), pick.randrange(300, 900)) for _ in range(350)]
    pick.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a != b] + [(5, 5)]
    expected = roots({n for link in links for n in link}, links)
    del expected[5]  # a node linked with nothing but itself
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_all_pairs(spark, make_docs):
    pick = random.Random(11)
    fresh = lambda n: [f"W{pick.randrange(2000)}" for _ in range(n)]
    texts = [None, "", "one two", "One TWO", "one two three", "É same é", "é same é"]
    base = fresh(60)
    for _ in range(90):  # a group of near copies, many of them not similar to each other
        copy = base[:]
        for _ in range(pick.randrange(1, 4)):
            copy[pick.randrange(60)] = f"new{pick.randrange(10**6)}"
        texts.append(" ".join(copy))
    for _ in range(60):
        words = fresh(pick.randrange(6, 90)) + ["a", "common", "line", "of", "six", "words"]
        texts += [" ".join(words), " ".join(words[pick.randrange(4) :]).lower(), " ".join(words) + " tail"]
    for size in (500, 1010, 4100):  # long ones near the sizes at which their marks double
        base = fresh(size)
        for edits in (0, 1, size // 60, size // 45, size // 40, size // 10):
            copy = base[edits:]
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 10))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(sets, links)
    found = link_similar(make_docs(rows + [(None, "one two")])).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == expected
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id} == {i: len(s) for i, s in sets.items()}
    assert [(r.n_shingles, r.component_id) for r in found if r.doc_id is None] == [(1, None)]
    assert link_similar(make_docs([])).count() == 0
