"""Token ids of a corpus as flat binary files that training jobs map into memory.

A data set is a folder of parts. Part p holds documents of one range of ids,
in ascending order, as three flat little-endian files: ``.ids`` (unsigned 16-
or 32-bit token ids of all its documents in a row), ``.ends`` (64-bit position
after each document's last id) and ``.docs`` (64-bit document ids). The
``manifest`` table names the parts that count, with the number of documents
and ids before each: prefix sums over the parts, so any part can be read alone
and still knows its global positions. A task that is run twice writes two
sets of files, and only one gets into the manifest.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.vocabularies import WordIds
from ledgerlake.llm.words import slices
from ledgerlake.plans.workspace import new_run_dir

_PART = "part int, name string, documents long, nulls long, tokens long"


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, wide: bool = False
) -> DataFrame:
    """Encode ``text`` of every document, add ``end_id``, write the files; returns the manifest.

    Documents are ordered by ``doc_id``, those without one first, equal ids by
    text. A null or empty text is the end id alone; an empty table gives no
    parts. Other columns are ignored. ``wide`` stores 32-bit ids, for
    vocabularies beyond 65,536.
    """
    code = "I" if wide else "H"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordIds(tokenizer_path, code), np.array([end_id], code).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        documents = nulls = position = 0
        store.create_dir(root)
        with (
            store.open_output_stream(f"{root}/{name}.ids") as ids,
            store.open_output_stream(f"{root}/{name}.ends") as ends,
            store.open_output_stream(f"{root}/{name}.docs") as names,
        ):
            for batch in slices(batches):
                rows = [encoder.encode(t.as_py()) + end for t in batch.column("text")]
                ids.write(b"".join(rows))
                reach = position + np.cumsum([len(r) for r in rows]) // np.dtype(code).itemsize
                ends.write(reach.astype("<u8").tobytes())
                doc_ids = batch.column("doc_id")
                names.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
                documents, nulls, position = documents + len(rows), nulls + doc_ids.null_count, int(reach[-1])
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "name": name, "documents": documents, "nulls": nulls, "tokens": position}],
                pa.schema([("part", pa.int32()), ("name", pa.string())] + [(c, pa.int64()) for c in ("documents", "nulls", "tokens")]),
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    )
    ordered.mapInArrow(write, _PART).write.parquet(f"{folder}/parts")
    spark = docs.sparkSession
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    spark.read.parquet(f"{folder}/parts").select(
        "*",
        F.lit(np.dtype(code).itemsize).alias("width"),
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("documents", "tokens")),
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped where the storage is mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data set: doc_id, position (documents before it), start (ids before
    it), and token_ids as the bytes of little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{part['name']}"
            ids = _mapped(store, f"{path}.ids", f"<u{part['width']}")
            ends = _mapped(store, f"{path}.ends", "<u8").astype(np.int64)
            names = _mapped(store, f"{path}.docs", "<i8")
            starts = np.append(0, ends[:-1])
            for i in range(0, len(ends), 1000):
                rows = slice(i, i + 1000)
                index = np.arange(len(ends))[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names[rows], mask=index < part["nulls"]),
                        pa.array(index + part["documents_before"]),
                        pa.array(starts[rows] + part["tokens_before"]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[rows], ends[rows])], pa.binary()),
                    ],
                    ["doc_id", "position", "start", "token_ids"],
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    parts = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return manifest.repartitionById(parts, "part").mapInArrow(
        read, "doc_id long, position long, start long, token_ids binary"
    )


def token_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Write ``documents`` as token files, read them back, and describe each document.

    Returns doc_id, start, n_tokens (with the end id) and the crc32 of its ids.
    """


    folder = new_run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder, end_id=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
