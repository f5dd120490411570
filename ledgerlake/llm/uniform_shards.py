"""Deal all documents into shards of exact size, in uniformly random order.

Rows first fall into blocks by a hash. For each block the driver draws how many
of its rows go to each shard, without replacement from the places left: the
rows of this matrix follow the multivariate hypergeometric law, so the result
is the same as one shuffle of everything. Each block is then put in random
order and cut at its counts, the pieces are exchanged, and every shard is put
in random order again. Only the matrix, a few numbers per block, passes the
driver, and no task holds a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Mean number of rows that one task orders at a time.
BLOCK_ROWS = 10_000


def communication_matrix(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """matrix[i, s]: how many rows of block i go to shard s; shard sizes differ by one at most."""
    left = np.full(shards, blocks.sum() // shards)
    left[: blocks.sum() % shards] += 1
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(blocks), shards), np.int64)
    for row, size in zip(matrix, blocks):
        places = np.sort(random.choice(left.sum(), size, replace=False, shuffle=False))
        row[:] = np.diff(np.searchsorted(places, np.cumsum(left)), prepend=0)
        left -= row
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row with its ``shard`` (0 to shards - 1) and ``slot`` in it (0, 1, ... without gaps).

    Depends only on doc_id, text and the seed, so a rerun or a retried task
    gives the same places. Null ids and texts are values like any other; rows
    that are equal in both may swap places. Columns named shard, slot or with a
    leading ``_`` as used here are replaced.
    """
    spark = docs.sparkSession
    key = [F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.xxhash64("text")]
    rows = docs.drop("shard", "slot").withColumns(
        {"_first": F.xxhash64(F.lit(2 * seed), *key), "_second": F.xxhash64(F.lit(2 * seed + 1), *key)}
    )
    count = math.ceil(docs.count() / BLOCK_ROWS) or 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_first"), F.lit(count)))
    sizes = rows.groupBy("_block").count().orderBy("_block").toPandas()
    matrix = communication_matrix(sizes["count"].to_numpy(), shards, seed)
    cuts = spark.createDataFrame(
        pd.DataFrame({"_block": sizes["_block"], "_cuts": np.cumsum(matrix, axis=1).tolist()}), "_block long, _cuts array<long>"
    )
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_first"))
    dealt = (
        rows.withColumn("_place", place)
        .join(cuts, "_block")
        .withColumn("shard", F.size(F.filter("_cuts", lambda cut: cut < F.col("_place"))))
        .withColumn("_part", F.pmod("_second", F.lit(math.ceil(count / shards))))
        .drop("_cuts", "_place", "_block", "_first")
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base")
    )
    order = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_second"))
    return (
        dealt.withColumn("_order", order)
        .join(bases, ["shard", "_part"])
        .withColumn("slot", F.col("_base") + F.col("_order") - 1)
        .drop("_part", "_second", "_order", "_base")
    )


def shard_places(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document lands when all are shuffled into eight shards, with its size and checksum."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs, 8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
