"""Token alignment against plain counting over the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm.token_alignment import EDGE, Aligner, align_tokens, text_ranges
from ledgerlake.llm.vocabularies import _byte_letters

PARTS = ["a", " ", "\n", "'s", "word", ",", ".", "12", "\t", "é", "\r", "中", "  ", "<|endoftext|>", "</s>", "Don't"]


@pytest.fixture(scope="module")
def paths(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(paths):
    """Ids, groups and links of a text, the slow way."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in _byte_letters().items()}

    def spell(piece):
        return bytes([int(piece[3:5], 16)]) if piece[:3] == "<0x" else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return (), (), "", []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spelled = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a], [spell(second.id_to_piece(i)) for i in b]
        if any(b"".join(s) != (" " + text).encode() for s in spelled):
            return (), (), "", []
        a_ends, b_ends = (np.append(0, np.cumsum(list(map(len, s)))) for s in spelled)
        common = sorted({*a_ends.tolist()} & {*b_ends.tolist()})
        side = lambda ids, ends, low, high: ",".join(str(ids[i]) for i in range(np.searchsorted(ends, low), np.searchsorted(ends, high)))
        groups = ";".join(f"{side(a, a_ends, *g)}|{side(b, b_ends, *g)}" for g in zip(common, common[1:]))
        links, j = [], 0
        for i in range(len(a)):
            while j and b_ends[j] > a_ends[i]:
                j -= 1
            while j < len(b) and b_ends[j] < a_ends[i + 1]:
                if b_ends[j + 1] > a_ends[i]:
                    links.append((a[i], b[j]))
                j += 1
        return a, b, groups, links

    return align


def test_any_cut_gives_the_same_groups(paths, plain):
    pick, aligner = random.Random(1), Aligner(*paths)
    for _ in range(400):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randrange(1, 40)))
        a, b, groups, links = plain(text)
        parts = [aligner.fragment(*r) for r in text_ranges(" " + text, pick.choice([1, 2, 5, 17, 1000]))]
        where = pick.randrange(len(parts) + 1)  # any order of joining will do
        halves = [reduce(aligner.join, p) for p in ([EDGE, *parts[:where]], [*parts[where:], EDGE])]
        found = aligner.join(*halves).groups
        assert (found.n_a, found.n_b, found.text.decode()) == (len(a), len(b), groups + ";")
        assert sorted(np.frombuffer(found.links, np.int32).tolist()) == sorted(x << 15 | y for x, y in links)


def test_documents_match_plain_counting(spark, make_docs, paths, plain):
    pick = random.Random(8)
    texts = [None, "", " ", "a ▁ b", "same words", "same words", "x" * 70_000, " " * 150_000 + "end", "中" * 66_000 + " tail, more"]
    texts += [" ".join(pick.choice(["word,", "some", "text.\n", "Größe", "don't", "42"]) for _ in range(n)) for n in (30_000, 400_000, 5, 50)]
    texts += ["".join(pick.choice(PARTS) for _ in range(30)) for _ in range(60)]
    expected = [plain(t) for t in texts]
    seen = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), n in seen.items():
        most[b] = max(most[b], n)
    docs = make_docs(list(enumerate(texts))).withColumn("links", F.lit("a clashing column"))
    rows = {r.doc_id: r for r in align_tokens(docs, *paths, digest=True).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        r = rows[i]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), groups.count("|"), len(links), digest), i
        assert (r.n_best, r.count_sum) == (sum(seen[x] == most[x[1]] for x in links), sum(seen[x] for x in links)), i
    short = align_tokens(make_docs([(None, "two words"), (4, "two words")]), *paths).collect()
    assert {r.groups for r in short} == {plain("two words")[2]}
    assert align_tokens(make_docs([]), *paths).count() == 0
