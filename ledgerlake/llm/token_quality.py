"""Quality rules from how a public vocabulary splits a text.

Text like that a vocabulary was made for needs few tokens. Junk needs many, or
falls back to single bytes, or repeats few tokens. Four measures show this:
characters per token, tokens per word, the share of byte tokens, and the entropy
of the text's tokens. Their usual ranges differ between languages and scripts, so
each language's limits follow from the mean and spread of its own good texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import reduce
from operator import and_
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import WHITE_SPACE, mix, sequence_hashes, slices, split_words, word_hashes
from ledgerlake.plans.workspace import new_run_dir

#: Distinct words a task remembers; it starts afresh beyond.
REMEMBERED_WORDS = 500_000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LETTERS = ~WHITE_SPACE & ((np.arange(256) & 0xC0) != 0x80)  # first bytes of characters in words

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens")
_MEASURES = ("chars_per_token", "byte_share", "token_entropy", "tokens_per_word")

#: A language's limits start from this many texts' worth of all languages' figures, which count
#: for less the more good texts of its own it has.
SHARED_TEXTS = 20
#: UTF-8 spells a character with up to four bytes: one rare character is no sign of junk.
ONE_CHARACTER = 4


class WordPieces(dict):
    """Piece ids of single words, as bytes."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        self[word] = found = array("i", self.model.encode(word.decode())).tobytes()
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode().split())) if text else b"", np.int32)


def repeated_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _entropy(ids: np.ndarray) -> float:
    counts = np.unique(ids, return_counts=True)[1]
    return float(np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)) if len(ids) else 0.0


def _repeated_words(first: np.ndarray, text_of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words in three-word windows that it holds more than once."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        inside = np.flatnonzero(text_of[2:] == text_of[:-2])
        windows = mix(sequence_hashes(hashes, 3)[inside] + text_of[inside].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        for i in (inside[order[1:][same]], inside[order[:-1][same]]):
            for step in range(3):
                covered[i + step] = True
    return np.diff(np.append(0, np.cumsum(covered))[first])


def measure_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and lang of every row with its word, line and token counts and the four measures.

    A null text counts as empty; without tokens the measures are 0.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(model_path)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            words = split_words(batch.column("text"))
            per_text = lambda table: np.diff(np.append(0, np.cumsum(table[words.data]))[words.offsets])
            tokens = [pieces.encode(t) for t in texts]
            n_tokens = np.array([len(t) for t in tokens])
            n_bytes = np.array([int(pieces.is_byte[t].sum()) for t in tokens])
            chars, most = per_text(_LETTERS), np.maximum(n_tokens, 1)
            columns = [
                np.diff(words.first), chars, per_text(SYMBOLS), np.array([repeated_lines(t) for t in texts]),
                _repeated_words(words.first, words.text_of(), word_hashes(words)), n_tokens, n_bytes,
                chars / most, n_bytes / most, np.array([_entropy(t) for t in tokens]), n_tokens / np.maximum(np.diff(words.first), 1),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *map(pa.array, columns)],
                ["doc_id", "lang", *_COUNTS, *_MEASURES],
            )

    schema = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in _MEASURES)])
    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(measure, schema)


def judge_tokens(docs: DataFrame, model_path: str, labels: DataFrame | None = None, share: float = 0.01) -> DataFrame:
    """Every row's measures with ``base_failed`` and the verdict ``kept``.

    A text fails the base rules with fewer than 50 words or when more than half
    of its words stand in repeated three-word windows. The others are kept unless
    they have too few characters per token, too many tokens per word, too many
    byte tokens or too low an entropy for their language. Each limit lies where a
    normal distribution of its good texts has a quarter of ``share`` beyond it.
    Good are the texts with ``quality`` 1 in ``labels`` (doc_id, quality), or all
    texts without ``labels``. A null language is one of its own. Where no text is
    known to be good, the base rules alone decide.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "token-quality")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measure_tokens(docs, model_path).withColumn("base_failed", base).write.parquet(path)
    found = spark.read.parquet(path)
    good = found.filter(~F.col("base_failed"))
    if labels is not None:
        good = good.join(labels.filter("quality = 1").select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_semi")

    rare = F.greatest(F.col("n_byte_tokens") - ONE_CHARACTER, F.lit(0)) / F.greatest("n_tokens", F.lit(1))
    low = {"chars_per_token": F.col("chars_per_token"), "byte_share": -rare, "token_entropy": F.col("token_entropy"), "tokens_per_word": -F.col("tokens_per_word")}
    figures = [f(value).alias(f"{f.__name__}_{m}") for m, value in low.items() for f in (F.avg, F.var_pop)]
    overall = good.agg(*figures).first()
    own = good.groupBy("lang").agg(F.count("*").alias("texts"), *figures)
    reach = -NormalDist().inv_cdf(share / len(low))

    def limit(measure: str) -> Column:
        mean, spread = (F.lit(overall[f"{f}_{measure}"]).cast("double") for f in ("avg", "var_pop"))
        texts, own_mean, own_spread = (F.coalesce(c, F.lit(0.0)) for c in ("texts", f"avg_{measure}", f"var_pop_{measure}"))
        weight = texts / (texts + SHARED_TEXTS)
        both = weight * own_mean + (1 - weight) * mean
        apart = weight * (1 - weight) * (own_mean - mean) ** 2
        return both - reach * F.sqrt(weight * own_spread + (1 - weight) * spread + apart)

    usual = reduce(and_, (value >= limit(measure) for measure, value in low.items()))
    return (
        found.join(own.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
        .select(*found.columns, "kept")
    )


def token_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, token measures and verdict of every document, with the 32,000-piece vocabulary."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return judge_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), labels)
