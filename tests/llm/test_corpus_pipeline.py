"""The whole way from documents to token ids on a small table."""

import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerlake.plans.workspace import new_run_dir


def test_a_group_of_copies_leaves_as_one_document_with_its_text(spark, make_docs, tokenizers):
    text = "\n".join(f"sentence {i} of the copied page tells of item {i * i}" for i in range(12))
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(30))) for i in range(40)] + [(100 + i, text) for i in range(8)]
    tables = new_run_dir(spark, "test-corpus")
    make_docs(rows).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    found = {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(found) == [*range(40), 100]
    model = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert model.decode(found[100]).split() == text.split()


def test_near_copies_leave_as_one_document_with_its_prose(spark, make_docs, tokenizers):
    lines = [" ".join(f"sentence{i}word{j}" for j in range(12)) for i in range(35)]
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(30)) + "\nHome | About" * (i % 4 == 0)) for i in range(470)]
    rows += [(1000 + i, "\n".join([*lines[:i], f"edit {i}", *lines[i + 1 :]])) for i in range(30)]
    rows += [(2000, None), (2001, ""), (2002, "Home | About")]
    tables = new_run_dir(spark, "test-corpus")
    make_docs(rows).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    found = {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(i for i in found if i < 2000) == [*range(470), 1000]
    model = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert model.decode(found[1000]).split() == rows[470][1].split()
    assert model.decode(found[4]).split() == rows[4][1].split("\n")[0].split()
