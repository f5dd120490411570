"""Recurring passages against a direct count of all windows."""

import random
import re
from collections import Counter

from ledgerlake.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if count[tuple(w[i : i + length])] > 1 for k in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_every_recurring_window_goes(spark, make_docs):
    pick = random.Random(5)
    fresh = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    shared = fresh(80)
    texts = [None, "", " \n", "same " * 40, "a b " * 30, " ".join(fresh(34)), " ".join(shared), " ".join(shared)]
    for i in range(60):
        low = pick.randrange(40)
        texts.append(" ".join(fresh(pick.randrange(30)) + shared[low : low + pick.randrange(30, 45)] + fresh(pick.randrange(30))))
    texts.append("\n".join(fresh(4000) + shared[3:50] + fresh(10) + shared[20:60]))
    for length in (35, 7):
        rows = remove_repeated_passages(make_docs(list(enumerate(texts))), length).collect()
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows}
        assert got == dict(enumerate(expected(texts, length)))
    assert remove_repeated_passages(make_docs([])).count() == 0
    twice = remove_repeated_passages(make_docs([(None, " ".join(shared))] * 2 + [(None, "x")])).collect()
    assert sorted(r.n_removed for r in twice) == [0, 80, 80]


def test_no_task_needs_two_python_processes(spark, make_docs):
    plan = remove_repeated_passages(make_docs([(1, "a b c")]))._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"- (\w+InArrow|Exchange)\b", "- " + plan)
    python = [i for i, step in enumerate(steps) if step != "Exchange"]
    assert len(python) >= 4
    assert all(b - a > 1 for a, b in zip(python, python[1:]))  # rows are shuffled in between
