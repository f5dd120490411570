"""Words and hashes of whole Arrow columns against Python's own splitting."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import words

TEXTS = st.lists(st.none() | st.text(alphabet="aB \n\t é.", max_size=30), min_size=1, max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_match_the_pattern(texts):
    found = words.split_words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    got = [
        [bytes(found.data[a:b]).decode() for a, b in zip(found.starts[i:j], found.ends[i:j])]
        for i, j in zip(found.first[:-1], found.first[1:])
    ]
    assert got == expected
    hashes = words.word_hashes(found)
    by_word = {}
    for word, value in zip((w for e in expected for w in e), hashes.tolist()):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_sequences_hash_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(words, "_BLOCK", 16)
    found = words.split_words(pa.array(["x a b c d", "longer words before a b c", "a b c", None, "c b a"]))
    hashes = words.word_hashes(found)
    three = words.sequence_hashes(hashes, 3)
    first = found.first
    assert three[1] == three[first[1] + 3] == three[first[2]] != three[first[4]]
    whole = words.whole_hashes(hashes, first)
    assert whole[3] == 0 and len(set(whole.tolist())) == 5


def test_slices_keep_every_row(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 25, None, "", "b" * 9, "c", "d" * 10]})
    parts = list(words.slices([batch]))
    assert [t for p in parts for t in p.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert len(parts) == 3
    assert np.all([p.num_rows > 0 for p in parts])
