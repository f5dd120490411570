"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads characters and writes piece ids. It is compiled from
three parts of a SentencePiece model: the normaliser (a leading space, and
U+2581 for every space), one arc per piece, and for a character that no piece
covers an arc that writes its UTF-8 bytes. Composing it with a text gives a
lattice of arcs between character positions, and the path of least total
weight (weights add along a path, the least of all paths counts) is the
encoding.

The models read here are byte-pair models. Their encoding is the one path on
which no two neighbours would have been merged across their border. So a state
also remembers the last piece: an arc that leaves a neighbour it cannot stand
beside weighs infinitely much, the others nothing.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import inf
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from ledgerlake.llm.words import slices

SPACE = "▁"
#: Segments and neighbour checks a task remembers; it starts afresh beyond.
REMEMBERED = 340_000
#: Bytes of text encoded at once: a slice's texts and ids stand in memory several times.
SLICE_BYTES = 1 << 20


# No piece reaches over a border between these, so each is encoded by itself.
_SEGMENTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")


class PieceTransducer(dict):
    """The compiled transducer; as a dict it holds the encodings of segments met so far."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=model_path)
        if model.normalize("Ａ ﬁ") != f"{SPACE}Ａ{SPACE}ﬁ":
            raise ValueError(f"{model_path} rewrites characters, which is not supported")
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        self.pieces = {names[i]: i for i in ids if not special[i]}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.pieces):
            raise ValueError(f"{model_path} has pieces that reach over spaces, which is not supported")
        self.rank = {name: -model.get_score(i) for name, i in self.pieces.items()}
        self.bytes = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        after_letters = {b for name in self.pieces for a, b in zip(name, name[1:]) if a.isalpha()}
        self.marks = "".join(set(punctuation) - after_letters)
        self.tails = {name[i:] for name in self.pieces for i in range(len(name))}
        self.names = names
        self.apart: dict[int, bool] = {}
        self.borders: dict[tuple[str, bool], list[tuple[float, str]]] = {}
        written = {i: bytes([b]) for b, i in self.bytes.items()}
        written |= {i: name.replace(SPACE, " ").encode() for name, i in self.pieces.items()}
        self.written = [written.get(i, b"") for i in ids]

    def _border(self, piece: str, last: bool) -> list[tuple[float, str]]:
        """What stands at one end of a piece while its characters are merged: (when, part)."""
        if (found := self.borders.get((piece, last))) is None:
            parts, now, found = list(piece), -inf, []
            found.append((now, parts[-last]))
            while len(parts) > 1:
                rank, i = min((self.rank.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == inf:
                    return []  # merging never makes this piece
                now = max(now, rank)
                at_end = i == (len(parts) - 2 if last else 0)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if at_end:
                    found.append((now, parts[-last]))
            self.borders[piece, last] = found
        return found

    def stand_apart(self, pair: int) -> bool:
        """Whether merging two pieces from characters ends with these two.

        ``pair`` is the id of the left one times 2**32 plus that of the right one:
        one number takes a fraction of the memory of two strings.
        """
        if (found := self.apart.get(pair)) is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            left, right = self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]
            self.apart[pair] = found = self._stand_apart(self._border(left, True), self._border(right, False))
        return found

    def _stand_apart(self, a: list[tuple[float, str]], b: list[tuple[float, str]]) -> bool:
        if not a or not b:
            return False
        i = j = 0
        while True:
            next_a = a[i + 1][0] if i + 1 < len(a) else inf
            next_b = b[j + 1][0] if j + 1 < len(b) else inf
            across = max(self.rank.get(a[i][1] + b[j][1], inf), a[i][0], b[j][0])
            # Of equal merges the leftmost goes first.
            if self.rank.get(a[i][1] + b[j][1], inf) < inf and across < next_a and across <= next_b:
                return False
            if next_a == next_b == inf:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> list[int]:
        """Piece ids on the lightest path through a normalised text.

        Of the arcs that end at a character, only one goes on from a path of
        finite weight, so each position keeps one arc and the search stops there.
        """
        pieces, tails, apart = self.pieces, self.tails, self.apart
        begins, lasts = [0], [-1]  # -1: no piece ends here
        for end in range(1, len(text) + 1):
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if (found := pieces.get(piece)) is not None:
                    if (last := lasts[start]) < 0:
                        break
                    pair = last << 32 | found
                    if apart[pair] if pair in apart else self.stand_apart(pair):
                        break
                if piece not in tails:
                    start, found = end - 1, -1
                    break
            else:
                start, found = end - 1, -1
            begins.append(start)
            lasts.append(found)
        ids, end = [], len(text)
        while end:
            start, found = begins[end], lasts[end]
            ids += [found] if found >= 0 else [self.bytes[b] for b in reversed(text[start:end].encode())]
            end = start
        return ids[::-1]

    def __missing__(self, segment: str) -> bytes:
        stem = segment.rstrip(self.marks)
        if stem != segment and stem[-1:].isalpha():  # no piece has these marks after a letter
            found = self[stem] + self[segment[len(stem) :]]
        else:
            found = array("i", self.shortest_path(segment)).tobytes()
        self[segment] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Piece ids of a text as 32-bit integers; none for an empty or null text."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, _SEGMENTS.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for."""
        return b"".join(map(self.written.__getitem__, ids))[1:].decode(errors="replace")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Every row with ``piece_ids`` and ``restored``, whether decoding gives the text back.

    A null or empty text has no pieces. U+2581 in a text comes back as a space,
    so ``restored`` is false there. Columns of these two names are replaced;
    all others pass through.
    """
    kept = docs.drop("piece_ids", "restored")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model_path)
        for batch in slices(batches, size=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            rows = [transducer.encode(t) for t in texts]
            ids = np.frombuffer(b"".join(rows), np.int32)
            ends = np.cumsum([0] + [len(r) // 4 for r in rows], dtype=np.int32)
            restored = [transducer.decode(ids[a:b].tolist()) == (t or "") for t, a, b in zip(texts, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(restored)],
                [*batch.schema.names, "piece_ids", "restored"],
            )

    added = StructType().add("piece_ids", ArrayType(IntegerType())).add("restored", BooleanType())
    return kept.mapInArrow(encode, StructType(kept.schema.fields + added.fields))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, piece_ids and restored of every document, with the 32,000-piece vocabulary."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
