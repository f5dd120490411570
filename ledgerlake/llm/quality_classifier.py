"""Reject low-quality and toxic documents, weighing each text with the record of its site.

Two linear classifiers on words, their beginnings and endings give the evidence
of the text itself. Documents of a bad site are more often bad than the text alone tells,
so the evidence is combined with the rate of bad documents at two levels: the
site, and the part of the site the document is in. Both rates are estimated
from the evidence of all their documents and drawn towards the level above, a
small site's more than a large one's. How strongly follows from how much the
rates differ beyond chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.llm.words import binary_rows, slices, split_words, word_hashes
from ledgerlake.plans.workspace import new_run_dir

#: Labelled documents the classifier is fitted on; any more are not used.
TRAINING_DOCUMENTS = 8_000
#: Features that each of the two questions (is it bad, is it toxic) may use.
CHOSEN_FEATURES = 600
#: A feature needs this many training documents to be used.
LEAST_DOCUMENTS = 10

_HASHED = 1 << 18
_ENDINGS = 1 << 16  # two last bytes of a word, with its punctuation
_KINDS = 2 * _HASHED + _ENDINGS
#: All features: words, word beginnings and endings, the same again if found
#: three times or more, and whether words often repeat the one before.
_FEATURES = 2 * _KINDS + 1

#: Text worked on at a time: its features take many times its size.
_SLICE_BYTES = 1 << 20

_NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every distinct feature in each text, in order of texts.

    ``wanted`` marks the features to look for, else all are given.
    """
    plain, marked = split_words(texts, lower=True, separators=_NOT_LETTERS), split_words(texts)
    hashes = word_hashes(plain)
    beginnings = word_hashes(plain._replace(ends=np.minimum(plain.ends, plain.starts + 6)))
    last = marked.data[marked.ends - 1].astype(np.int64)
    before = np.where(marked.ends - marked.starts > 1, marked.data[marked.ends - 2].astype(np.int64), 0)
    hashed = lambda h, at: (h % np.uint64(_HASHED)).astype(np.int64) + at
    found = np.concatenate([hashed(hashes, 0), hashed(beginnings, _HASHED), 2 * _HASHED + 256 * before + last])
    text_of = np.concatenate([plain.text_of(), plain.text_of(), marked.text_of()])
    if wanted is not None:
        some = (wanted[:_KINDS] | wanted[_KINDS : 2 * _KINDS])[found]
        found, text_of = found[some], text_of[some]
    pairs, counts = np.unique(text_of * _FEATURES + found, return_counts=True)
    same = np.append(0, np.cumsum(np.append(False, (hashes[1:] == hashes[:-1])))) if len(hashes) else np.zeros(1)
    stutter = np.flatnonzero(np.diff(same[plain.first]) * 20 > np.diff(plain.first))
    pairs = np.sort(np.concatenate([pairs, pairs[counts > 2] + _KINDS, stutter * _FEATURES + _FEATURES - 1]))
    return pairs // _FEATURES, pairs % _FEATURES


class Weights(NamedTuple):
    """Log-odds that an answer is yes: a constant, and what each of a few features adds."""

    features: np.ndarray
    values: np.ndarray
    constant: float


def fit_weights(has: np.ndarray, features: np.ndarray, answers: np.ndarray) -> Weights:
    """Logistic regression; ``has[i, k]`` tells whether text i has ``features[k]``."""
    share = answers.mean() if len(answers) else 0.0
    if not 0 < share < 1:
        return Weights(features[:0], np.zeros(0), -5.0 if share == 0 else 5.0)
    fitted, penalty = np.zeros(len(features) + 1), np.append(np.ones(len(features)), 1e-6)
    for _ in range(15):  # Newton's method
        bend, slope = np.diag(penalty), penalty * fitted
        for rows in range(0, len(has), 500):
            table = np.pad(has[rows : rows + 500].astype(float), ((0, 0), (0, 1)), constant_values=1)
            chance = 1 / (1 + np.exp(-np.clip(table @ fitted, -30, 30)))
            bend += (table * (chance * (1 - chance))[:, None]).T @ table
            slope += table.T @ (chance - answers[rows : rows + 500])
        fitted -= np.linalg.solve(bend, slope)
    return Weights(features, fitted[:-1], float(fitted[-1]))


def bad_evidence(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Log-odds that each text is of low quality or toxic, or both; one row of weights for either,
    with a column per feature and the constant last."""
    text_of, features = text_features(texts, weights[:, :-1].any(0))
    odds = [np.bincount(text_of, w[features], len(texts)) + w[-1] for w in weights]
    good = -sum(np.logaddexp(0, np.clip(o, -30, 30)) for o in odds)  # log of the chance of neither
    return np.log(-np.expm1(good)) - good


_ANSWERS = ("bad", "toxic")


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=_SLICE_BYTES):
        text_of, features = text_features(batch.column("text"))
        packed = binary_rows(features.astype(np.int32), np.searchsorted(text_of, np.arange(batch.num_rows + 1)))
        yield batch.drop_columns("text").append_column("features", packed)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((3, _FEATURES), np.int32)
    for batch in batches:
        for bad, toxic, features in zip(*(batch.column(c) for c in (*_ANSWERS, "features"))):
            counts[np.flatnonzero([True, bad.as_py(), toxic.as_py()])[:, None], np.frombuffer(features.as_buffer(), np.int32)] += 1
    found = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *counts[:, found])], ["feature", "n", *_ANSWERS])


def train(docs: DataFrame, labels: DataFrame, folder: str, limit: int = TRAINING_DOCUMENTS) -> list[Weights]:
    """What tells bad and what tells toxic texts, from up to ``limit`` labelled documents, picked by a hash of doc_id.

    Features are listed, counted and chosen by tasks. The driver gets the chosen
    ones only, as a bit per document and feature: about a megabyte, however long the
    texts are. Rows with a null label are not used. Without labelled documents, or
    with one answer only, the constant alone decides.
    """
    spark = docs.sparkSession
    known = labels.filter("quality is not null and toxic is not null").select(
        "doc_id", (F.col("quality") == 0).alias("bad"), (F.col("toxic") == 1).alias("toxic")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(limit)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    texts.mapInArrow(_list_features, "doc_id long, bad boolean, toxic boolean, features binary").write.parquet(f"{folder}/features")
    listed = spark.read.parquet(f"{folder}/features")
    counted = listed.drop("doc_id").mapInArrow(_count_features, "feature long, n int, bad int, toxic int")
    counted.groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *_ANSWERS))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").filter(F.col("n") >= LEAST_DOCUMENTS)
    texts, *yes = listed.agg(F.count("*"), *(F.count_if(c) for c in _ANSWERS)).first()

    chosen = []
    for answer, positive in zip(_ANSWERS, yes):
        share = positive / texts if texts else 0.0
        spread = F.col("n") * share * (1 - share) * (1 - F.col("n") / max(texts, 1))
        contrast = F.abs(F.col(answer) - F.col("n") * share) / F.sqrt(F.greatest(spread, F.lit(1e-9)))
        best = counts.filter(F.col("n") < texts).orderBy(contrast.desc(), "feature").limit(CHOSEN_FEATURES)
        chosen.append(np.sort(np.array([r.feature for r in best.select("feature").collect()], np.int64)))
    features = np.unique(np.concatenate(chosen))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(np.isin(features, np.frombuffer(x.as_buffer(), np.int32))).tobytes() for x in batch.column("features")]
            yield batch.drop_columns("features").append_column("bits", pa.array(bits, pa.binary()))

    rows = (
        listed.mapInArrow(mark, "doc_id long, bad boolean, toxic boolean, bits binary")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "bits", *_ANSWERS).limit(limit).toArrow()
    )
    has = np.zeros((rows.num_rows, len(features)), bool)
    for row, bits in zip(has, rows.column("bits")):
        row[:] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=len(features))
    answers = [np.array(rows.column(c).to_pylist(), float) for c in _ANSWERS]
    return [fit_weights(has[:, np.isin(features, c)], c, a) for c, a in zip(chosen, answers)]


def score_texts(docs: DataFrame, weights: Sequence[Weights]) -> DataFrame:
    """Every row with ``evidence``: the log-odds, from its text alone, that it is bad."""
    kept = docs.drop("evidence")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.zeros((len(weights), _FEATURES + 1))
        for row, w in zip(spread, weights):
            row[w.features], row[-1] = w.values, w.constant
        for batch in slices(batches, size=_SLICE_BYTES):
            evidence = pa.array(bad_evidence(batch.column("text"), spread), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, evidence], [*batch.schema.names, "evidence"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("evidence", DoubleType())]))


def _logit(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(rate / (1 - rate))


def site_rates(scored: DataFrame, levels: Sequence[str]) -> tuple[DataFrame, float]:
    """Rate of bad documents for each combination of ``levels``, and over all documents."""
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    rates = scored.groupBy(*levels).agg(F.sum(chance).alias("bad"), F.count("*").alias("n"))
    overall = rates.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    above = F.lit(overall)
    for depth in range(1, len(levels) + 1):
        names = [f"_{c}" for c in levels[:depth]]
        sites = rates.groupBy(*(F.col(c).alias(n) for c, n in zip(levels, names))).agg(
            F.sum("bad").alias("_bad"), F.sum("n").alias("_n"), F.max(above).alias("_above")
        )
        apart = F.sum((F.col("_bad") / F.col("_n") - F.col("_above")) ** 2 * F.col("_n"))
        total, groups, spread = sites.agg(F.sum("_n"), F.count("*"), apart).first()
        noise = overall * (1 - overall)
        between = max((spread - groups * noise) / total, 1e-6) if total else 1e-6
        strength = max(noise / between - 1, 1.0)
        sites = sites.withColumn(f"rate_{depth}", (F.col("_bad") + strength * F.col("_above")) / (F.col("_n") + strength))
        same = F.lit(True)
        for c, n in zip(levels, names):
            same &= F.col(c).eqNullSafe(F.col(n))
        rates = rates.join(sites, same).drop(*names, "_bad", "_n", "_above")
        above = F.col(f"rate_{depth}")
    return rates.select(*(F.col(c).alias(f"_{c}") for c in levels), above.alias("site_rate")), overall


_JUDGED = ("site_rate", "bad_odds", "kept")


def judge(scored: DataFrame, folder: str, levels: Sequence[str] = ("source", "lang")) -> DataFrame:
    """Scored rows with ``site_rate``, ``bad_odds`` (log-odds of text and site together) and ``kept``.

    A null site or part is one of its own. An empty or null text has only the
    classifier's constant as evidence. Tables are written below ``folder``.
    """
    spark = scored.sparkSession
    rates, overall = site_rates(scored, levels)
    rates.write.parquet(f"{folder}/rates")
    rates, packed = spark.read.parquet(f"{folder}/rates"), scored.select(F.struct(*scored.drop(*_JUDGED).columns).alias("row"))
    same = reduce(and_, (F.col("row")[c].eqNullSafe(F.col(f"_{c}")) for c in levels))
    odds = F.col("row.evidence") + _logit(F.col("site_rate")) - _logit(F.lit(overall))
    return packed.join(rates, same).select("row.*", "site_rate", odds.alias("bad_odds"), (odds < 0).alias("kept"))


def classify(docs: DataFrame, labels: DataFrame, with_text: bool = True) -> DataFrame:
    """Fit on the labelled documents, then judge every document; all columns pass through,
    the text only if asked for."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "quality-classifier")
    scored = score_texts(docs, train(docs, labels, folder))
    (scored if with_text else scored.drop("text")).write.parquet(f"{folder}/scored")
    return judge(spark.read.parquet(f"{folder}/scored"), folder)


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Evidence, site rate and verdict for every document, each source taken as a site."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source", "lang")
    return classify(docs, spark.read.parquet(f"{tables}/labels.parquet"), with_text=False)
