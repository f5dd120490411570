"""Find documents that share most of their word sequences, and group them.

A document is the set of its shingles, runs of ``words`` consecutive words. Two
documents are linked if the Jaccard similarity of their sets reaches
``percent``. In one order of all shingles, rare ones first, linked documents
share a shingle among the first few of each set: only these prefixes are
joined. Set sizes, the places of the shared shingle and a lower bound on how many
shingles only one of the two has then exclude most pairs, and what is left is compared
in full, once per pair.

Equal documents count as one. In a large group of near copies most pairs need
no look either: every document is first compared with a few leaders of its
shingles, and after that only documents that are not yet in one component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.recurring import PARTS, contained, in_buckets, in_chunks, recurring, unpack
from ledgerlake.llm.words import binary_rows, mix, sequence_hashes, slices, split_words, whole_hashes, word_hashes
from ledgerlake.plans.workspace import new_run_dir

#: Size of the table of shingle frequencies; a fixed size, whatever the corpus.
COUNTERS = 1 << 20
_COUNTER_ROWS = 256
#: Tasks whose counts are added up together, before those of all are.
_TASKS_TOGETHER = 256
#: Sections that a set's shingles fall into, a multiple of 64. For each it is
#: noted whether their number is odd. A larger set has this number doubled until
#: there are as many sections as shingles.
SECTIONS = 512
#: Text worked on at a time: sets and hashes take many times its size.
_SLICE_BYTES = 1 << 20
_CLASS_BITS = np.uint64(58)


def shingle_sets(texts: pa.Array, words: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in lower case, and two hashes of its whole word sequence."""
    found = split_words(texts, lower=True)
    hashes, first = word_hashes(found), found.first
    runs, whole = sequence_hashes(hashes, words), whole_hashes(hashes, first)
    sets = [
        np.unique(runs[a : b - words + 1]) if b - a >= words else whole[i : i + (b > a)]
        for i, (a, b) in enumerate(zip(first, first[1:]))
    ]
    return sets, whole, whole_hashes(mix(hashes + np.uint64(1)), first)


def _count_shingles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in slices(batches, size=_SLICE_BYTES):
            for keys in shingle_sets(batch.column("text"), words)[0]:
                counts[(keys % np.uint64(COUNTERS)).astype(np.int64)] += np.uint32(1)
        rows, near = counts.reshape(_COUNTER_ROWS, -1), TaskContext.get().partitionId() // _TASKS_TOGETHER
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_COUNTER_ROWS), pa.int32()), pa.array([near] * _COUNTER_ROWS, pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
            ["row", "near", "counts"],
        )

    return count


def _add_counts(table: pa.Table) -> pa.Table:
    """Sum of the counts, which stay below the largest number they can hold."""
    total = np.zeros(COUNTERS // _COUNTER_ROWS, np.uint64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table({"row": table.column("row").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_rarity(docs: DataFrame, words: int) -> np.ndarray:
    """Order of magnitude of every shingle's frequency, by its hash modulo COUNTERS."""
    counts = docs.select("text").mapInArrow(_count_shingles(words), "row int, near int, counts binary")
    for keys in (["row", "near"], ["row"]):
        counts = counts.groupBy(*keys).applyInArrow(_add_counts, "row int, counts binary")
    rows = counts.collect()  # 4 * COUNTERS bytes in all
    total = np.frombuffer(b"".join(bytes(r.counts) for r in sorted(rows)), np.uint32) if rows else np.zeros(COUNTERS)
    return np.ceil(np.log2(total + 1.0)).astype(np.uint8)


_PREFIX = "doc_id long, n int, whole long, other long, odd array<long>, all_odd binary, prefix binary"


def _odd_sections(keys: np.ndarray) -> np.ndarray:
    """A bit for each section, in 64-bit words."""
    sections = SECTIONS
    while sections < len(keys):
        sections *= 2
    return np.packbits(np.bincount((keys % np.uint64(sections)).astype(np.int64), minlength=sections).astype(np.uint8) & 1).view(np.int64)


def _fold(odd: np.ndarray, size: int) -> np.ndarray:
    """The same bits for fewer sections: a section of the shorter list holds all that lie a list apart."""
    return np.bitwise_xor.reduce(odd.reshape(-1, size))


def _prefixes(rarity: np.ndarray, words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE_BYTES):
            sets, whole, other = shingle_sets(batch.column("text"), words)
            sizes, odd, parts = [], [], []
            for keys in sets:
                classes = rarity[(keys % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                ordered = np.sort((classes << _CLASS_BITS) | (keys >> np.uint64(6)))
                odd.append(_odd_sections(ordered))
                sizes.append(len(keys))
                parts.append(ordered[: len(keys) + (percent * len(keys) // -100) + 1] if len(keys) else ordered)
            ends = np.cumsum([0] + [len(p) for p in parts])
            odd_ends = np.cumsum([0] + [len(o) for o in odd])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(whole.view(np.int64)), pa.array(other.view(np.int64)),
                    pa.array([_fold(o, SECTIONS // 64) for o in odd], pa.list_(pa.int64())),
                    binary_rows(np.concatenate(odd), odd_ends), binary_rows(np.concatenate(parts), ends),
                ],
                ["doc_id", "n", "whole", "other", "odd", "all_odd", "prefix"],
            )

    return prefixes


def _deal_prefixes(chunks: int) -> Callable[[pa.Table], pa.Table]:
    def deal(table: pa.Table) -> pa.Table:
        return in_buckets(table.column("chunk")[0].as_py(), np.frombuffer(b"".join(table.column("prefix").to_pylist()), np.uint64), chunks)

    return deal


_SHARED = "shingle long, before long, doc_id long, n int, place int"


def _shared(documents: pa.Table, keys: pa.Table) -> pa.Table:
    """Shingles of each prefix that others have too, each with the one before it, if any."""
    found, rows, places, ordered = [], [], [], unpack(keys) if keys.num_rows else np.empty(0, np.uint64)
    for i, prefix in enumerate(documents.column("prefix").to_pylist()):
        prefix = np.frombuffer(prefix, np.uint64)
        place = np.flatnonzero(contained(prefix, ordered))
        found.append(prefix[place])
        places.append(place)
        rows.append(np.full(len(place), i))
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    rows = join(rows).astype(np.int64)
    shingles = join(found).astype(np.uint64).view(np.int64)
    return pa.table(
        {
            "shingle": pa.array(shingles),
            "before": pa.array(np.roll(shingles, 1), mask=np.diff(rows, prepend=-1) != 0),
            "doc_id": documents.column("doc_id").take(pa.array(rows)),
            "n": documents.column("n").take(pa.array(rows)),
            "place": pa.array(join(places).astype(np.int32)),
        }
    )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter: the overlap still possible at a shared shingle suffices."""
    n, m, i, j = (F.col(f"{side}.{c}") for c in ("n", "place") for side in (a, b))
    overlap = F.least(i, j) + 1 + F.least(n - i - 1, m - j - 1)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * overlap >= percent * (n + m))


def _near(a: str, b: str, n: str, m: str, percent: int) -> Column:
    """Suffix filter: a section that is odd in one set only holds a shingle that the other
    lacks, and there are too many of these for the similarity."""
    apart = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SECTIONS // 64))
    total = F.col(n) + F.col(m)
    return (100 + percent) * (total - apart) >= 2 * percent * total


def _nearer(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The suffix filter with all sections that both sets have, which tells long texts apart too."""

    def nearer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("total").to_numpy()
            apart = np.zeros(len(total), np.int64)
            for i, sides in enumerate(zip(batch.column("all_odd_a"), batch.column("all_odd_b"))):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in sides)
                size = min(len(x), len(y))
                apart[i] = np.bitwise_count(_fold(x, size) ^ _fold(y, size)).sum()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (total - apart) >= 2 * percent * total))

    return nearer


def _verify(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", _SLICE_BYTES), "text_b", _SLICE_BYTES):
            linked = []
            for x, y in zip(*(shingle_sets(batch.column(c), words)[0] for c in ("text_a", "text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Shingle count and group of every document: doc_id, n_shingles, component_id.

    Words are compared with A-Z in lower case. A text of fewer than ``words``
    words is one shingle; one without words has none and links with nothing.
    ``component_id`` is the least doc_id reachable over links. Rows with the
    same doc_id are one document that has all their links; a row without
    doc_id is counted but takes no part, and has a null component. Other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "similar-documents")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rarity = shingle_rarity(docs, words)
    sets = written(docs.mapInArrow(_prefixes(rarity, words, percent), _PREFIX), "sets")
    known = sets.filter("doc_id is not null and n > 0")
    classes = written(known.groupBy("whole", "other").agg(F.min("doc_id").alias("first")), "classes")
    copies = known.join(classes, ["whole", "other"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    chunked, chunks = in_chunks(known.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "prefix")
    chunked = chunked.select("chunk", "doc_id", "n", "prefix")
    keys = recurring(chunked.groupBy("chunk").applyInArrow(_deal_prefixes(chunks), PARTS))
    rows = written(chunked.groupBy("chunk").cogroup(keys.groupBy("chunk")).applyInArrow(_shared, _SHARED), "shared")
    spread = written(sets.select("doc_id", "n", "odd", "all_odd").join(rows.select("doc_id").distinct(), "doc_id", "left_semi").distinct(), "spread")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """Suffix filter, then the comparison in full, for which only texts of pairs that are left are moved."""
        side = lambda frame, s: frame.select(*(F.col(c).alias(s if c == "doc_id" else f"{c}_{s}") for c in frame.columns))
        marks = spread.select("doc_id", "n", "all_odd")
        marked = pairs.join(side(marks, "a"), "a").join(side(marks, "b"), "b")
        marked = marked.select("a", "b", (F.col("n_a") + F.col("n_b")).cast("long").alias("total"), "all_odd_a", "all_odd_b")
        left = written(marked.mapInArrow(_nearer(percent), "a long, b long").distinct(), f"{name}-pairs")
        members = written(left.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{name}-members")
        texts = written(docs.join(members, "doc_id", "left_semi"), f"{name}-texts")
        both = left.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
        return written(both.mapInArrow(_verify(words, percent), "a long, b long"), name)

    ordered = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    member = F.struct("doc_id", "n", "place")
    leaders = rows.groupBy("shingle").agg(
        F.min_by(member, F.struct(F.xxhash64("doc_id", F.col("shingle") % 4), "doc_id")).alias("y"), F.count("*").alias("members")
    )
    first = rows.select("shingle", member.alias("x")).join(leaders, "shingle").filter(F.col("x.doc_id") != F.col("y.doc_id"))
    first = written(first.filter(_may_link("x", "y", percent)).select(*ordered).distinct(), "leader-pairs")
    found = links(first, "leader-links")

    groups = connected_components(found)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    named = rows.join(groups.join(sizes, "component"), rows.doc_id == groups.node, "left").select(
        "shingle", "before", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("group"), F.coalesce("size", F.lit(1)).alias("size")
    )
    main = named.groupBy("shingle").agg(
        F.max(F.struct("size", "group")).alias("main"), F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members")
    ).filter("members > 2 and low <> high").select("shingle", F.col("main.group").alias("main"))
    open_rows = written(named.join(main, "shingle").join(spread.select("doc_id", "odd").distinct(), "doc_id"), "open")
    # Two documents whose shared shingle before this one is the same have already met there.
    member = F.struct("doc_id", "n", "place", "group", "main", "odd", "before")
    x = open_rows.filter(F.col("group") != F.col("main")).select("shingle", member.alias("x"))
    y = open_rows.select("shingle", member.alias("y"))
    across = (F.col("x.group") != F.col("y.group")) & ((F.col("y.group") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    new = F.coalesce(F.col("x.before") != F.col("y.before"), F.lit(True))
    second = x.join(y, (x.shingle == y.shingle) & across & new & _may_link("x", "y", percent) & _near("x.odd", "y.odd", "x.n", "y.n", percent)).select(*ordered)
    rest = links(second.distinct().join(first, ["a", "b"], "left_anti"), "other-links")

    groups = connected_components(copies.unionByName(found).unionByName(rest))
    return sets.join(groups, sets.doc_id == groups.node, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return link_similar(spark.read.parquet(f"{tables}/documents.parquet"))
