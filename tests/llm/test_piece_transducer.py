"""The transducer against the SentencePiece library, and exact round trips."""

import os
import random
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.piece_transducer import PieceTransducer, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TRANSDUCER, LIBRARY = PieceTransducer(MODEL), SentencePieceProcessor(model_file=MODEL)


def ids(text):
    return memoryview(TRANSDUCER.encode(text)).cast("i").tolist() if text else []


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="aehinorst THE\n.,'%é中🤖1", max_size=60) | st.text(max_size=30))
def test_same_ids_as_the_library(text):
    assert ids(text) == LIBRARY.encode(text)
    if "▁" not in text:
        assert TRANSDUCER.decode(ids(text)) == text


def test_rows_pass_through_with_their_ids(spark, make_docs):
    rows = [(1, "Unbelievable internationalization, isn't it?\n  2024"), (2, None), (3, ""), (None, "x" * 3000), (3, "a▁b"), (3, "a▁b")]
    docs = make_docs(rows).withColumn("restored", F.lit("clashes"))
    found = encode_pieces(docs, MODEL).collect()
    assert sorted((str(r.doc_id), r.text or "", r.source) for r in found) == sorted((str(i), t or "", "a") for i, t in rows)
    for row in found:
        assert row.piece_ids == LIBRARY.encode(row.text or "")
        assert row.restored == ("▁" not in (row.text or ""))
    assert encode_pieces(make_docs([]), MODEL).count() == 0


def test_remembered_neighbours_take_little_memory():
    """A task remembers hundreds of thousands, beside those of other tasks on the machine."""
    transducer, text = PieceTransducer(MODEL), "".join(random.Random(1).choices("aehinorstdlu", k=40_000))
    tracemalloc.start()
    try:
        transducer.encode(text)
        transducer.clear()
        transducer.borders.clear()
        assert len(transducer.apart) > 5_000
        assert tracemalloc.get_traced_memory()[0] < 100 * len(transducer.apart)
    finally:
        tracemalloc.stop()
