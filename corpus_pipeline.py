"""From raw documents to token ids of a training mix.

Each stage is a function of (spark, docs, tables): the documents its
predecessor kept and the folder of tables. All but the last return rows with
the columns of ``documents``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.piece_transducer import encode_pieces
from ledgerlake.llm.quality_classifier import classify
from ledgerlake.llm.similar_documents import link_similar
from ledgerlake.llm.site_lines import drop_site_lines
from ledgerlake.llm.source_mix import mix_sources, repeat_documents
from ledgerlake.plans.workspace import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop low-quality and toxic documents."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return classify(docs, labels).filter("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the lines that a source repeats on many pages."""
    return drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    folder = new_run_dir(spark, "similar-others")
    link_similar(docs).filter("component_id <> doc_id").select("doc_id").write.parquet(folder)
    others = spark.read.parquet(folder)  # written first, so that texts are shuffled only if the ids are too many to broadcast
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return repeat_documents(docs, mix_sources(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select("doc_id", "source", "lang", "piece_ids", "restored")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_by_source),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
