"""Token files against the tokenizer run on whole texts."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.token_files import read_token_files, write_token_files
from ledgerlake.llm.vocabularies import WordIds
from ledgerlake.plans.workspace import new_run_dir

ODD = [
    (7, "Don't STOP... x!!?y <|endoftext|>. it's"), (3, None), (5, ""), (None, "no id"), (9, "é. é. 中文. Ⅷ ²½ ΣΑΣ İx"),
    (1, "word " * 5000), (8, " \n\t "), (12, "naïve café's a\x1cb\x85c end.,"), (12, "again the same id"),
]


def test_files_hold_the_tokenizers_ids_in_order(spark, make_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    folder = new_run_dir(spark, "test-token-files")
    write_token_files(make_docs(ODD).withColumn("part", F.lit("clashes with the manifest")), path, folder, 1)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.position)
    encode = Tokenizer.from_file(path).encode
    ordered = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in rows] == [r[0] for r in ordered]
    position = 0
    for row, (_, text) in zip(rows, ordered, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encode(text or "", add_special_tokens=False).ids + [1]
        assert row.start == position
        position += len(row.token_ids) // 4


def test_special_tokens_count_only_as_written(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    words, encode = WordIds(path, "I"), Tokenizer.from_file(path).encode
    for text in ("<|ENDOFTEXT|>", "End <|EndOfText|>. A<|endoftext|>B <|endoftext|>", "x <| Y <|STARTOFTEXT|>Z!"):
        assert np.frombuffer(words.encode(text), np.uint32).tolist() == encode(text, add_special_tokens=False).ids


def test_wide_ids_and_empty_table(spark, make_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    for rows in ([], ODD):
        folder = new_run_dir(spark, "test-token-files")
        write_token_files(make_docs(rows), path, folder, 70_000, wide=True)
        found = read_token_files(spark, folder).collect()
        assert len(found) == len(rows)
        assert all(np.frombuffer(r.token_ids, "<u4")[-1] == 70_000 for r in found)
