"""Credential scan against plain rules. All keys and passwords are made up."""

import random
import re

from ledgerlake.llm.credential_scan import find_credentials, infer_format, learn_formats

ODD = [
    "", None, "nothing here", "é Password: 'hunter22' and token=abc", "token=token:abcdefgh", "API_KEY = abcdef TOKEN=\"A.b-c/d\"",
    "AKIA" + "A" * 15, "AKIAAKIA" + "B" * 16 + "中", "中 secret : x" + "0a" * 20 + ".", "0123456789abcdef" * 2 + "g", "tOKEN=Kabcdefg",
]


def plain_spans(text):
    found = []
    name = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    for rank, (kind, rule, least) in enumerate([
        ("assign", name + r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6), ("access", "()(AKIA[A-Z0-9]+)", 20), ("hex", "()([0-9a-f]+)", 24),
    ]):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(rule, text or "") if len(m[2]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_rules_match_plain_search(spark, make_docs):
    pick = random.Random(2)
    parts = ["token", "=", " ", ":", "'", "secret", "apikey", "abc", "0f" * 12, "AKIA", "Z9" * 9, "é", "passwd", ".", "\n"]
    texts = ODD + ["".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(400)]
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "learned"] for r in find_credentials(make_docs(list(enumerate(texts)))).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert find_credentials(make_docs([])).count() == 0


def test_a_learned_format_finds_keys_without_a_name(spark, make_docs):
    pick = random.Random(4)
    key = lambda: "qk_" + "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(21))
    rows = [(i, f"word{i} token = {key()} more words") for i in range(400)]
    bare = [key() for _ in range(50)]
    clean = ["internationalisation", "2024-01-15T10:20:30", "www.example.com/a/long/path", "QUARTERLYREPORTINGPERIOD", "9915807762804490", "qk_tooshortforthis"]
    rows += [(1000 + i, f"é {k} tail") for i, k in enumerate(bare)] + [(2000 + i, f"see {w} there") for i, w in enumerate(clean)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_credentials(make_docs(rows)).collect()}
    hits = [i for i in range(50) if found[1000 + i] == [("learned", 2, 26)]]
    assert len(hits) >= 45
    assert not any(found[2000 + i] for i in range(len(clean)))


def test_merged_states_keep_the_examples_format():
    pick = random.Random(6)
    values = ["".join(pick.choice("0123456789abcdef") for _ in range(32)) for _ in range(500)]
    found = infer_format(values)
    assert len(found.steps) < 200  # the prefix tree has thousands of states
    assert found.score(values[0]) > found.score("0" * 8)
    assert learn_formats([("hex", v) for v in values[:20]]) == []
