"""Which 64-bit keys occur more than once in a corpus, told to the chunk of documents that holds them.

Keys travel as blocks of packed integers instead of one row each, which keeps
both the shuffle and the work per key small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean size of the texts of a chunk.
CHUNK_BYTES = 4 << 20

KEYS = "chunk long, keys binary"
PARTS = f"bucket long, {KEYS}"


def in_chunks(docs: DataFrame, size: str = "text") -> tuple[DataFrame, int]:
    """The rows with a ``chunk`` number from their doc_id, and the number of chunks."""
    total = docs.agg(F.sum(F.octet_length(size))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    return docs.withColumn("chunk", F.pmod(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.lit(chunks))), chunks


def unpack(table: pa.Table) -> np.ndarray:
    """All keys of a table of blocks, sorted."""
    return np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64))


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """The keys in order, none more than two times: whether it recurs is all that counts."""
    keys = np.sort(keys)
    return keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]


def contained(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are among the ordered ones."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def in_buckets(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """A chunk's keys as rows of ``PARTS``, one for each bucket in which equal keys of all chunks meet.

    To be called by the function that finds the keys: a step of its own would
    need a second Python process beside every task that finds them.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, begins = np.unique(bucket[order], return_index=True)
    parts = np.split(keys[order], begins[1:]) if len(found) else []
    return pa.table(
        {
            "bucket": pa.array(found, pa.int64()),
            "chunk": pa.array([chunk] * len(found), pa.int64()),
            "keys": pa.array([p.tobytes() for p in parts], pa.binary()),
        }
    )


def _find(table: pa.Table) -> pa.Table:
    parts = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    keys, row = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = order[np.append(same, False) | np.append(False, same)]
    twice = np.sort(twice)
    found, begins = np.unique(row[twice], return_index=True)
    chunks = table.column("chunk").to_numpy()[found]
    blocks = np.split(keys[twice], begins[1:]) if len(found) else []
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "keys": pa.array([b.tobytes() for b in blocks], pa.binary())})


def recurring(parts: DataFrame) -> DataFrame:
    """Of each chunk's keys those that occur at least twice in all parts together.

    ``parts`` has rows as ``in_buckets`` makes them, the result has rows of (chunk, keys);
    a chunk may have several. With as many buckets as chunks, a bucket gets about as
    many keys as a chunk sends, at any size of the corpus.
    """
    return parts.groupBy("bucket").applyInArrow(_find, KEYS)
