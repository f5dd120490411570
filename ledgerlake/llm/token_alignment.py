"""Line up how two vocabularies split the same texts.

A byte-level vocabulary and a SentencePiece model put their borders in different
places. Where a token of both ends, a group closes: the tokens since the last
such place stand for the same bytes. Two tokens are linked if they share a byte,
and how often two ids are linked in the whole corpus tells what one vocabulary
calls a piece of the other.

Alignments can be put together from fragments of a text. A fragment has an open
prefix (tokens before its first common border), closed groups, and an open
suffix; the suffix of one and the prefix of the next close in between. That is
associative, so the ranges of a very long text are aligned by many tasks and
joined in a tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.vocabularies import _byte_letters
from ledgerlake.llm.words import slices
from ledgerlake.plans.workspace import new_run_dir

#: Texts longer than this many characters are cut into ranges of about this length.
RANGE_CHARS = 1 << 16
#: Fragments that one step of the tree joins.
FAN_IN = 16
#: Links whose ids are counted together before they are sent on.
CHUNK_LINKS = 4 << 20
#: A link is one number: the first vocabulary's id above these bits, the second's in them.
B_BITS = 15
_SLICE_BYTES = 1 << 20

# How byte-level vocabularies split a text before they look for tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Borders that no token of the first vocabulary spans: after a letter, before an
# ASCII character that is none.
_AFTER_LETTERS = re.compile(r"[A-Za-z](?=[\x00-\x40\x5b-\x60\x7b-\x7f])")
# Borders that no token of either spans: before a space or line end that follows
# something else.
_BEFORE_SPACE = re.compile(r"\S(?=[ \n])")
# The fast encoder gives up on longer white space.
_VAST_SPACE = re.compile(r"\s{100000}")


class Unequal(Exception):
    """The tokens of a text don't spell it."""


class Groups(NamedTuple):
    """Closed groups in a row: their number, their text ``a1,a2|b1;a3|b2,b3;``, and their links as packed numbers."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    text: bytes = b""
    links: bytes = b""


class Fragment(NamedTuple):
    """Part of a text. Without ``groups`` no common border is known in it, and all is in ``before``."""

    a_before: list[int]
    b_before: list[int]
    groups: Groups | None
    a_after: list[int]
    b_after: list[int]


#: The start and the end of a text are borders of both vocabularies.
EDGE = Fragment([], [], Groups(), [], [])


class Aligner:
    """Two vocabularies and the alignment of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of = {letter: byte for byte, letter in _byte_letters().items()}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{a_path}: ids don't follow the order of merges")
        known = {*merged, *(i for entry, i in model["vocab"].items() if len(entry) == 1)}
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in model["vocab"].items() if i in known}
        self.a = Encoding("first", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_path, self.b = a_path, SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if len(pieces) > 1 << B_BITS or any(re.search("[^▁]▁|.\n", p, re.S) for p in pieces):
            raise ValueError(f"{b_path}: more than {1 << B_BITS} pieces, or pieces that go on after a space")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        names = [str(i).encode() for i in range(max(len(self.a_sizes), len(pieces)))]
        self.name_sizes = np.array(list(map(len, names)))
        self.names = np.array(names).view(np.uint8).reshape(len(names), -1)
        self.names = np.pad(self.names, ((0, 0), (0, 1)))

    def a_ids(self, text: str) -> list[int]:
        if _VAST_SPACE.search(text):
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(self.a_path)
            slow.encode_special_tokens = True  # in a text they are plain text
            ids = slow.encode(text, add_special_tokens=False).ids
        else:
            ids = self.a.encode_ordinary(text)
        if self.a.decode_bytes(ids) != text.encode():
            raise Unequal
        return ids

    def b_ids(self, text: str) -> list[int]:
        """Ids in the midst of a text: the model puts a space before whatever it is given."""
        if text[:1] == " ":
            ids = self.b.encode(text[1:]) or [self.b.piece_to_id("▁")]
        else:
            ids = self.b.encode("\n" + text)[2:] if text else []  # no piece holds a line end and more
        if b"".join(map(self.b_bytes.__getitem__, ids)) != text.encode():
            raise Unequal
        return ids

    def align(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> list[Groups]:
        """Groups of each text; the texts' tokens stand in a row, and ``ends`` are the texts' ends in bytes."""
        total = int(ends[-1]) if len(ends) else 0
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        of_a, of_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        of_a[a_end], of_b[b_end] = True, True
        # Every stretch between two borders lies in one token of either side: a link.
        borders = np.flatnonzero(of_a | of_b)
        links = (a[np.searchsorted(a_end, borders)] << B_BITS | b[np.searchsorted(b_end, borders)]).astype(np.int32)
        closed = np.flatnonzero(of_a & of_b)
        a_upto, b_upto = np.searchsorted(a_end, closed, "right"), np.searchsorted(b_end, closed, "right")

        # The text names each group's tokens of the first vocabulary, then those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, b_upto)[:-1], np.diff(a_upto, prepend=0))] = a
        order[np.arange(len(b)) + np.repeat(a_upto, np.diff(b_upto, prepend=0))] = b
        mark = np.full(len(order), ord(","), np.uint8)
        mark[a_upto + np.append(0, b_upto)[:-1] - 1], mark[a_upto + b_upto - 1] = ord("|"), ord(";")
        sizes, letters = self.name_sizes[order], self.names[order]
        letters[np.arange(len(order)), sizes] = mark
        text = letters[np.arange(letters.shape[1]) <= sizes[:, None]]
        text_upto = np.append(0, np.cumsum(sizes + 1))

        cuts = np.append(0, ends)
        n_groups, n_links = np.searchsorted(closed, cuts, "right"), np.searchsorted(borders, cuts, "right")
        n_a, n_b = np.searchsorted(a_end, cuts, "right"), np.searchsorted(b_end, cuts, "right")
        places = text_upto[n_a + n_b]
        return [
            Groups(
                int(n_a[i + 1] - n_a[i]), int(n_b[i + 1] - n_b[i]), int(n_groups[i + 1] - n_groups[i]),
                text[places[i] : places[i + 1]].tobytes(), links[n_links[i] : n_links[i + 1]].tobytes(),
            )
            for i in range(len(ends))
        ]

    def close(self, a: list[int], b: list[int]) -> Groups:
        """Groups of tokens that start and end at common borders."""
        return self.align(np.array(a, np.int64), np.array(b, np.int64), self.a_sizes[a].sum(keepdims=True))[0] if a else Groups()

    def fragment(self, a_text: str, b_text: str, a_start: int, b_start: int) -> Fragment:
        """A range of a text; the two vocabularies' ranges begin and end apart."""
        start, end = max(a_start, b_start), min(a_start + len(a_text), b_start + len(b_text))
        common = a_text[start - a_start : end - a_start] if start < end else ""
        first = 0 if a_start == b_start else next((m.end() for m in _BEFORE_SPACE.finditer(common)), None)
        if first is None:
            return Fragment(self.a_ids(a_text), self.b_ids(b_text), None, [], [])
        low = start + first
        high = start + max((m.end() for m in _BEFORE_SPACE.finditer(common, first)), default=first)
        within = common[first : high - start]
        return Fragment(
            self.a_ids(a_text[: low - a_start]), self.b_ids(b_text[: low - b_start]),
            self.close(self.a_ids(within), self.b_ids(within)),
            self.a_ids(a_text[high - a_start :]), self.b_ids(b_text[high - b_start :]),
        )

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two ranges in a row."""
        if x.groups is None:
            return y._replace(a_before=x.a_before + y.a_before, b_before=x.b_before + y.b_before)
        seam = x.a_after + y.a_before, x.b_after + y.b_before
        if y.groups is None:
            return x._replace(a_after=seam[0], b_after=seam[1])
        groups = Groups(*(p + q + r for p, q, r in zip(x.groups, self.close(*seam), y.groups)))
        return Fragment(x.a_before, x.b_before, groups, y.a_after, y.b_after)


def text_ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[str, str, int, int]]:
    """A text in ranges: each vocabulary's part of a range, and where the parts begin."""
    a = b = 0
    for place in range(size, len(text) + size, size):
        a_end = b_end = len(text)
        if place < len(text):
            found = _AFTER_LETTERS.search(text, max(place - 1, a)), _BEFORE_SPACE.search(text, max(place - 1, b))
            a_end, b_end = (m.end() if m else len(text) for m in found)
        if (a_end, b_end) != (a, b):
            yield text[a:a_end], text[b:b_end], a, b
        a, b = a_end, b_end


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = pa.schema(
    [("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups", pa.string()), ("chunk", pa.int64()), ("links", pa.binary())]
)
_RANGES = "row long, doc_id long, part long, a_text string, b_text string, a_start long, b_start long"
_FRAGMENT = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("equal", pa.bool_())]
    + [(c, pa.list_(pa.int32())) for c in ("a_before", "b_before", "a_after", "b_after")]
    + [("closed", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("text", pa.binary()), ("links", pa.binary())]
)
_FRAGMENT_SQL = (
    "row long, doc_id long, part long, equal boolean, a_before array<int>, b_before array<int>, a_after array<int>, b_after array<int>, "
    "closed boolean, n_a long, n_b long, n_groups long, text binary, links binary"
)


class _Chunks:
    """Rows of aligned texts, with a number that changes every CHUNK_LINKS links."""

    def __init__(self, kind: int, digest: bool):
        self.chunk, self.links, self.digest = (kind << 30 | TaskContext.get().partitionId()) << 32, 0, digest

    def rows(self, doc_ids: pa.Array, found: list[Groups]) -> pa.RecordBatch:
        numbers = []
        for groups in found:
            numbers.append(self.chunk)
            self.links += len(groups.links) // 4
            if self.links > CHUNK_LINKS:
                self.chunk, self.links = self.chunk + 1, 0
        texts = [memoryview(g.text)[:-1] for g in found]
        if self.digest:
            texts = [hashlib.sha256(t).hexdigest() if t else "" for t in texts]
        else:
            texts = [str(t, "ascii") for t in texts]
        counts = zip(*((g.n_a, g.n_b, g.n_groups, len(g.links) // 4) for g in found))
        columns = [doc_ids, *map(pa.array, counts), pa.array(texts), pa.array(numbers), pa.array([g.links for g in found], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, schema=_ALIGNED)


def _align_short(a_path: str, b_path: str, digest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunks = Aligner(a_path, b_path), _Chunks(0, digest)
        for batch in slices(batches, size=_SLICE_BYTES):
            texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
            spelled = [t.encode() for t in texts]
            a = [aligner.a.encode_ordinary(t) for t in texts]
            b = [ids if t else [] for t, ids in zip(texts, aligner.b.encode([t[1:] for t in texts], num_threads=1))]
            for i, text in enumerate(spelled):
                if aligner.a.decode_bytes(a[i]) != text or b"".join(map(aligner.b_bytes.__getitem__, b[i])) != text:
                    a[i] = b[i] = spelled[i] = ()
            join = lambda ids: np.array([i for part in ids for i in part], np.int64)
            yield chunks.rows(batch.column("doc_id"), aligner.align(join(a), join(b), np.cumsum(list(map(len, spelled)))))

    return align


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
            for part, found in enumerate(text_ranges(" " + text)):
                columns = [pa.array([v], t) for v, t in zip((row, doc_id, part), (pa.int64(),) * 3)] + [pa.array([v]) for v in found]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "part", "a_text", "b_text", "a_start", "b_start"])


def _fragment_row(row: int, doc_id: int | None, part: int, found: Fragment | None) -> pa.RecordBatch:
    a_before, b_before, groups, a_after, b_after = found or EDGE
    values = [row, doc_id, part, found is not None, a_before, b_before, a_after, b_after, groups is not None, *(groups or Groups())]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _FRAGMENT)], schema=_FRAGMENT)


def _fragments(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for row, doc_id, part, *texts in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            try:
                found = aligner.fragment(*texts)
            except Unequal:
                found = None
            yield _fragment_row(row, doc_id, part, found)

    return find


def _read_fragment(r: dict) -> Fragment:
    groups = Groups(r["n_a"], r["n_b"], r["n_groups"], r["text"], r["links"]) if r["closed"] else None
    return Fragment(r["a_before"], r["b_before"], groups, r["a_after"], r["b_after"])


def _join_fragments(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join neighbours: rows come sorted by text and part."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, key, doc_id, found = Aligner(a_path, b_path), None, None, None
        for r in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            fragment, this = _read_fragment(r) if r["equal"] else None, (r["row"], r["part"] // FAN_IN)
            if this == key:
                found = aligner.join(found, fragment) if found and fragment else None
                continue
            if key:
                yield _fragment_row(key[0], doc_id, key[1], found)
            key, doc_id, found = this, r["doc_id"], fragment
        if key:
            yield _fragment_row(key[0], doc_id, key[1], found)

    return join


def _finish_long(a_path: str, b_path: str, digest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunks = Aligner(a_path, b_path), _Chunks(1, digest)
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                whole = reduce(aligner.join, [EDGE, _read_fragment(r), EDGE]).groups if r["equal"] else Groups()
                yield chunks.rows(pa.array([r["doc_id"]], pa.int64()), [whole])

    return finish


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of ids is linked in a chunk."""

    def counted(chunk: int, parts: list[bytes]) -> pa.RecordBatch:
        pairs, n = np.unique(np.frombuffer(b"".join(parts), np.int32), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(n)], ["chunk", "pair", "n"])

    chunk, parts = None, []
    for batch in batches:
        for number, links in zip(batch.column("chunk").to_pylist(), batch.column("links")):
            if number != chunk and parts:
                yield counted(chunk, parts)
                parts = []
            chunk = number
            parts.append(links.as_py())
    if parts:
        yield counted(chunk, parts)


def _rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up, per text, what the corpus says of its links."""
    pairs = pairs.sort_by("pair")
    known, total, best = (pairs.column(c).to_numpy() for c in ("pair", "total", "best"))
    links = [np.searchsorted(known, np.frombuffer(x.as_py(), np.int32)) for x in docs.column("links")]
    return docs.select(["doc_id", *_COUNTS, "groups"]).append_column(
        "n_best", pa.array([int(best[x].sum()) for x in links], pa.int64())
    ).append_column("count_sum", pa.array([int(total[x].sum()) for x in links], pa.int64()))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """Every document with the alignment of its tokens in two vocabularies.

    ``a_path`` is a byte-level ``tokenizers`` file, ``b_path`` a SentencePiece
    model; both get the text with a space before it, which the model adds itself.
    Returns doc_id, the numbers of tokens, groups and links (n_a, n_b, n_groups,
    n_links), ``groups`` as text ``a1,a2|b1;a3|b2,b3`` or its SHA-256 if ``digest``,
    n_best (links seen as often in the corpus as any of their second id), and
    count_sum (how often the corpus has each link, summed up).

    A null or empty text has no tokens, nor has one that either vocabulary can't
    spell; its numbers are 0 and ``groups`` is empty. Rows with the same doc_id, or
    none, stay apart. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token-alignment")
    aligned_sql = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, chunk long, links binary"

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > RANGE_CHARS, F.lit(False))
    docs.filter(~is_long).mapInArrow(_align_short(a_path, b_path, digest), aligned_sql).write.parquet(f"{folder}/aligned/kind=short")
    ranges = docs.withColumn("row", F.monotonically_increasing_id()).filter(is_long).mapInArrow(_cut, _RANGES).repartition("row", "part")
    fragments, level = written(ranges.mapInArrow(_fragments(a_path, b_path), _FRAGMENT_SQL), "fragments-0"), 0
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        level += 1
        near = fragments.repartition("row", F.floor(F.col("part") / FAN_IN)).sortWithinPartitions("row", "part")
        fragments = written(near.mapInArrow(_join_fragments(a_path, b_path), _FRAGMENT_SQL), f"fragments-{level}")
    fragments.mapInArrow(_finish_long(a_path, b_path, digest), aligned_sql).write.parquet(f"{folder}/aligned/kind=long")

    aligned = spark.read.parquet(f"{folder}/aligned").drop("kind")
    pairs = written(aligned.select("chunk", "links").mapInArrow(_count_pairs, "chunk long, pair int, n long"), "pairs")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << B_BITS) - 1))  # at most one row per id of the first vocabulary
    rated = totals.withColumn("best", F.col("total") == F.max("total").over(of_b))
    answers = pairs.select("chunk", "pair").distinct().join(rated, "pair")
    return aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the byte-level and the SentencePiece vocabulary split every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
