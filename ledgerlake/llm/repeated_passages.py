"""Remove passages that stand more than once in the corpus.

A window is a run of ``length`` consecutive words. Three steps find every word
covered by a window that recurs anywhere:

1. Each window is represented by the least hash among the short phrases in it.
   Equal windows share that phrase, and consecutive windows mostly do too, so
   few phrases are enough to tell where recurring windows can be.
2. Windows whose phrase recurs are compared in full, by a hash of all words.
3. The recurring passages of each chunk of documents are compiled into an
   Aho-Corasick automaton over its words, through which all its documents are
   streamed to locate every occurrence.

The work of each chunk follows its own text, so the automata need not know the
passages of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.recurring import PARTS, at_most_twice, contained, in_buckets, in_chunks, recurring, unpack
from ledgerlake.llm.words import sequence_hashes, split_words, word_hashes

#: Words in the phrases that stand for windows; shorter windows use all their words.
PHRASE = 10


class _Windows(NamedTuple):
    hashes: np.ndarray  # of words
    inside: np.ndarray  # starts of windows that lie in one text
    full: np.ndarray  # their hashes
    phrase: np.ndarray  # their representing phrase's hash
    chosen: np.ndarray  # hash of every phrase, at its own place, that represents a window
    first: np.ndarray


def _extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over every run of ``width`` values, from runs of doubling width."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _windows(texts: pa.ChunkedArray, length: int) -> _Windows:
    words = split_words(texts.combine_chunks())
    hashes, text_of = word_hashes(words), words.text_of()
    none = np.empty(0, np.uint64)
    if len(hashes) < length:
        return _Windows(hashes, np.empty(0, np.int64), none, none, none, words.first)
    size = min(PHRASE, length)
    width = length - size + 1
    phrases = sequence_hashes(hashes, size)
    least = _extremes(phrases, width, np.minimum)
    within = text_of[length - 1 :] == text_of[: len(hashes) - length + 1]
    # A phrase represents a window if it equals the greatest minimum among the windows around it.
    padded = np.zeros(len(phrases) + width - 1, np.uint64)
    padded[width - 1 : width - 1 + len(least)] = np.where(within, least, 0)
    chosen = phrases[_extremes(padded, width, np.maximum) == phrases]
    inside = np.flatnonzero(within)
    return _Windows(hashes, inside, sequence_hashes(hashes, length)[inside], least[inside], chosen, words.first)


def _phrases(length: int, chunks: int) -> Callable[[pa.Table], pa.Table]:
    def phrases(docs: pa.Table) -> pa.Table:
        return in_buckets(docs.column("chunk")[0].as_py(), at_most_twice(_windows(docs.column("text"), length).chosen), chunks)

    return phrases


def _candidates(length: int, chunks: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def candidates(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        if not docs.num_rows or not phrases.num_rows:
            return in_buckets(0, np.empty(0, np.uint64), chunks)
        windows = _windows(docs.column("text"), length)
        found = windows.full[contained(windows.phrase, unpack(phrases))]
        return in_buckets(docs.column("chunk")[0].as_py(), at_most_twice(found), chunks)

    return candidates


def locate(words: np.ndarray, first: np.ndarray, starts: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in passages that start at ``starts`` or read like those.

    Runs of neighbouring starts are passages. Each is compiled as windows that
    cover it end to end, every different one once.
    """
    gaps = np.flatnonzero(np.diff(starts) != 1) + 1
    patterns: dict[int, int] = {}
    for begin, end in zip(np.append(0, gaps), np.append(gaps, len(starts))):
        for i in (*range(begin, end, length), end - 1):
            patterns.setdefault(int(keys[i]), int(starts[i]))
    letters = np.unique(words, return_inverse=True)[1] + 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start in patterns.values():
        automaton.add_word(tuple(letters[start : start + length].tolist()))
    automaton.make_automaton()
    change = np.zeros(len(words) + 1, np.int64)
    for begin, end in zip(first, first[1:]):
        if end - begin >= length:
            ends = np.array([i for i, _ in automaton.iter(tuple(letters[begin:end].tolist()))], np.int64) + begin + 1
            np.add.at(change, ends - length, 1)
            np.add.at(change, ends, -1)
    return np.cumsum(change)[:-1] > 0


def _remove(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(docs: pa.Table, recurring_windows: pa.Table) -> pa.Table:
        texts = [(t or "").encode().split() for t in docs.column("text").to_pylist()]
        removed = np.zeros(len(texts), np.int64)
        if docs.num_rows and recurring_windows.num_rows:
            windows = _windows(docs.column("text"), length)
            again = contained(windows.full, unpack(recurring_windows))
            covered = locate(windows.hashes, windows.first, windows.inside[again], windows.full[again], length)
            removed = np.diff(np.append(0, np.cumsum(covered))[windows.first])
            for i in np.flatnonzero(removed):
                keep = ~covered[windows.first[i] : windows.first[i + 1]]
                texts[i] = [word for word, stays in zip(texts[i], keep.tolist()) if stays]
        kept = np.array([len(t) for t in texts], np.int64)
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "text": pa.array([b" ".join(t).decode() for t in texts], pa.string()),
                "n_words": pa.array(kept + removed, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            }
        )

    return remove


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Every document without the words of passages that recur: doc_id, text, n_words, n_removed.

    A passage recurs if a window of ``length`` words starts at two places of
    the corpus, in one document or two; all its occurrences go. ``text`` holds
    the words left, joined by single spaces. A null text has no words. Repeated
    rows are each other's copies. Other columns are ignored.
    """
    rows, chunks = in_chunks(docs.select(F.col("doc_id").cast("long"), "text"))
    by_chunk = lambda frame: frame.groupBy("chunk")
    phrases = recurring(by_chunk(rows).applyInArrow(_phrases(length, chunks), PARTS))
    candidates = by_chunk(rows).cogroup(by_chunk(phrases)).applyInArrow(_candidates(length, chunks), PARTS)
    again = recurring(candidates)
    return by_chunk(rows).cogroup(by_chunk(again)).applyInArrow(
        _remove(length), "doc_id long, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and a digest of every document after removing recurring 35-word passages."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
