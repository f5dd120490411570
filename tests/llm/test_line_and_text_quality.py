"""Site lines, token measures and the quality classifier on small tables."""

import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm.quality_classifier import _list_features, classify
from ledgerlake.llm.site_lines import drop_site_lines
from ledgerlake.llm.token_quality import judge_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lines_that_a_site_repeats_go(spark, make_docs):
    rows = [(i, f"Menu \nline {i}\n\nHome", "en", "a" if i % 2 else None) for i in range(40)]
    rows += [(100 + i, "Menu\nonly here" if i < 4 else f"own {i}", "en", "b") for i in range(40)] + [(1, None, "en", "a"), (2, "", "en", "a"), (3, "Menu", "en", "a")]
    found = {(r.doc_id, r.source): (r.text, r.dropped_lines) for r in drop_site_lines(make_docs(rows), ratio=0.2).collect()}
    assert found[5, "a"] == ("line 5\n", 2) and found[6, None] == ("line 6\n", 2)
    assert found[101, "b"] == ("Menu\nonly here", 0)  # too few pages of that site
    assert len(found) == len(rows) - 2  # ids 1 and 3 stand twice at their site
    assert drop_site_lines(make_docs([])).count() == 0


def test_copies_of_a_page_count_once(spark, make_docs):
    text = "\n".join(f"sentence {i} of the copied page" for i in range(35))
    rows = [(i, f"Menu\npage {i}") for i in range(20)] + [(100 + i, text) for i in range(30)]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in drop_site_lines(make_docs(rows)).collect()}
    assert all(found[100 + i] == (text, 0) for i in range(30))
    assert found[3] == ("page 3", 1)


def test_near_copies_keep_their_prose(spark, make_docs):
    lines = [f"sentence {i} of the copied page" for i in range(35)]
    rows = [(i, f"page {i}" + "\nMenu" * (i % 10 == 0)) for i in range(470)]
    near = [(1000 + i, "\n".join([*lines[:i], f"edit {i}", *lines[i + 1 :]])) for i in range(30)]
    found = {r.doc_id: r.text for r in drop_site_lines(make_docs(rows + near)).collect()}
    assert all(found[i] == text for i, text in near)
    assert found[20] == "page 20"


def test_small_sites_lose_their_menu_and_single_pages_nothing(spark, make_docs):
    rows = [(i, f"Menu\nstory {i} of four", "en", "small") for i in range(4)] + [(9, "Menu\nonly page", "en", "single")]
    docs = make_docs(rows).selectExpr("*", "1 as drop", "2 as host", "3 as of", "4 as dropped_lines")
    found = {r.doc_id: r for r in drop_site_lines(docs).collect()}
    assert [found[i].text for i in (0, 3, 9)] == ["story 0 of four", "story 3 of four", "Menu\nonly page"]
    assert (found[0].drop, found[0].host, found[0].of, found[0].dropped_lines) == (1, 2, 3, 1)


def plain_site_lines(rows, ratio):
    """Lines to drop per site, by the rule in plain Python."""
    pages, dropped = {}, {}
    for _, text, _, site in rows:
        lines = frozenset(line.strip(" ") for line in (text or "").split("\n") if line.strip(" "))
        pages.setdefault(site, set()).add(lines if text is not None else None)
    for site, found in pages.items():
        count = Counter(line for page in found for line in page or ())
        often = {line for line, n in count.items() if n > 1 and n - n**0.5 > ratio * len(found)}
        own = {page: min(1, len(page - often) / max(1, len(page & often))) for page in found if page} if often else {}
        dropped[site] = {line for line in often if sum(w for page, w in own.items() if line in page) > ratio * sum(own.values())}
    return dropped


def test_site_lines_match_the_plain_rule(spark, make_docs):
    pick = random.Random(9)
    rows = []
    for i in range(600):
        lines = [pick.choice(["Menu", " Home ", "rare line", "", "  ", f"own {i}", f"shared {pick.randrange(40)}"]) for _ in range(pick.randrange(7))]
        rows.append((i, None if i % 50 == 0 else "\n".join(lines), "en", pick.choice(["a", "b", None, f"tiny {i % 60}"])))
    drop = plain_site_lines(rows, 0.1)
    found = {r.doc_id: r.text for r in drop_site_lines(make_docs(rows), ratio=0.1).collect()}
    for i, text, _, site in rows:
        assert found[i] == (None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in drop[site])), i
    assert drop["a"] and drop[None]


def test_base_counts_match_plain_counting(spark, make_docs):
    pick = random.Random(1)
    texts = [None, "", "a b c a b c", "x\nx \nx\n\n\n", "#*$%&|<> é中", "the cat sat " * 30]
    texts += [" ".join(pick.choice(["the", "of\n", "Tür,", "%%", "and"]) for _ in range(pick.randrange(200))) for _ in range(40)]
    found = {r.doc_id: r for r in judge_tokens(make_docs(list(enumerate(texts))), MODEL).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert judge_tokens(make_docs([]), MODEL).count() == 0


def test_token_limits_reject_junk_and_few_good_texts(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_tokens(docs, MODEL, labels).filter("not base_failed").join(labels, "doc_id")
    kept = {(r.lang, r.quality): r.rate for r in judged.groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert all(kept[lang, 1] >= 0.97 for lang in ("de", "en", "es", "fr"))
    assert kept["en", 0] < 0.1 and kept["de", 0] < 0.1
    assert kept["es", 0] < 0.25 and kept["fr", 0] < 0.25


def test_classifier_on_held_out_documents(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fit = labels.filter(F.xxhash64("doc_id") % 4 != 0)
    rest = labels.join(fit, "doc_id", "left_anti")
    verdicts = classify(docs, fit, with_text=False)
    assert verdicts.count() == docs.count()
    kept = {(r.quality, r.toxic): r.rate for r in verdicts.join(rest, "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert kept[1, 0] > 0.97 and kept[0, 0] < 0.1 and kept[1, 1] < 0.2


def test_classifier_without_labels_or_documents(spark, make_docs):
    docs, labels = make_docs([(1, None, None, None), (2, "", "en", "a"), (2, "fine words", "en", "a")]), "doc_id long, quality int, toxic int"
    docs = docs.selectExpr("*", "1 as _source", "2 as row", "3 as bad_odds", "4 as site_rate")
    found = classify(docs, spark.createDataFrame([(1, None, 0)], labels))
    assert found.filter("kept and _source = 1 and row = 2").count() == 3 and found.columns.count("bad_odds") == 1
    assert classify(make_docs([]), spark.createDataFrame([], labels)).count() == 0


def test_features_of_many_texts_need_little_memory():
    texts = [" ".join(f"word{i * j % 9973}" for j in range(300)) for i in range(1, 2001)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _list_features([batch])) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 << 20
