"""Mix sources to target sizes by balanced sampling with the cube method.

Each source has a target number of words. A document is taken as often as the
target fits into its source's size, and the fraction left over becomes the
probability of one more copy. These probabilities are then moved, a few
documents at a time, along directions that change neither the expected number
of documents nor the expected number of words, until each is 0 or 1. Blocks of
documents fly on their own; the two or so that each leaves undecided meet in
the next round, until one block per source is left, whose last documents are
decided by chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.workspace import new_run_dir

#: Mean number of documents that one task balances at a time.
BLOCK_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the total size. No target exceeds ``most`` times its
    source's size; what that cuts off goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row per source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sources = per_source.withColumn("weight", weight).persist()
    room = F.col("source_size") * most / F.col("weight")
    total, capacity = sources.agg(F.sum("source_size") * share, F.sum("source_size") * most).first()
    level = math.inf if total is None or total >= capacity else 0.0
    while level < math.inf:
        full = room <= level
        taken, open_weight = sources.agg(
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (total - taken) / open_weight <= level:
            break
        level = (total - taken) / open_weight
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.lit(level))
    return sources.select("source", "source_size", target.alias("target"))


def fly(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    Two documents at most stay undecided, unless ``land`` asks to decide them
    too: then first the words and at last the count may give way.
    """
    out, draws = chances.astype(float), random.random(2 * len(chances) + 4).tolist()
    sizes = sizes.astype(float).tolist()
    active: list[list] = []  # [position, chance]
    waiting = iter(np.flatnonzero((out > 0) & (out < 1)).tolist())
    while True:
        while len(active) < 3 and (i := next(waiting, None)) is not None:
            active.append([i, out[i]])
        n = len(active)
        if n == 3:
            a, b, c = (sizes[i] for i, _ in active)
            step = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        elif n == 2 and (land or sizes[active[0][0]] == sizes[active[1][0]]):
            step = (1.0, -1.0)
        elif n == 1 and land:
            step = (1.0,)
        else:
            break
        forth = min(((1 - p) / u if u > 0 else -p / u) for (_, p), u in zip(active, step) if u)
        back = min((p / u if u > 0 else (p - 1) / u) for (_, p), u in zip(active, step) if u)
        move = forth if draws.pop() * (forth + back) < back else -back
        for unit, u in zip(active, step):
            unit[1] += move * u
        nearest = min(active, key=lambda unit: min(unit[1], 1 - unit[1]))
        nearest[1] = round(nearest[1])
        for unit in active:
            out[unit[0]] = unit[1] if 1e-9 < unit[1] < 1 - 1e-9 else round(unit[1])
        active = [unit for unit in active if 0 < out[unit[0]] < 1]
    return out


def _balancer(seed: int, land: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def balance(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["lot", "doc_id", "size"], kind="stable")
        random = np.random.default_rng([seed, int(group["lot"].iloc[0]) & 0xFFFFFFFF, len(group)])
        return group.assign(chance=fly(group["chance"].to_numpy(), group["size"].to_numpy(), random, land))

    return balance


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Size is the number of words. A null text has size 0 and a null source is a
    source of its own. Rows that are equal in id, source and size are the same
    to the method. ``copies`` is at most ``most``, rounded up. Reruns agree.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "source-mix")
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).write.parquet(
        f"{folder}/sizes"
    )
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes, weights, share, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    blocks = math.ceil(sizes.count() / BLOCK_ROWS) or 1
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    units = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumns({"whole": F.floor(rate), "chance": rate - F.floor(rate), "lot": F.xxhash64(F.lit(seed), "doc_id")})
        .withColumn("block", F.pmod("lot", F.lit(blocks)))
    )
    schema, results = units.schema, []

    while True:
        last = blocks == 1
        path = f"{folder}/round-{len(results)}"
        units.groupBy("source", "block").applyInPandas(_balancer(seed, last), schema).write.parquet(path)
        done = spark.read.parquet(path)
        decided = F.col("chance").isin(0.0, 1.0)
        results.append(done.filter(decided))
        if last:
            break
        blocks = math.ceil(blocks / (BLOCK_ROWS // 2))
        units = done.filter(~decided).withColumn("block", F.pmod("block", F.lit(blocks)))

    mixed = results[0]
    for more in results[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as ``copies`` says, none for 0.

    Rows that share a doc_id, null included, are taken equally often.
    """
    copies = mix.groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    packed = docs.select(F.struct(*docs.columns).alias("row"))
    joined = packed.join(copies, F.col("row.doc_id").eqNullSafe(copies.doc_id))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all documents, half as large again as the corpus, takes from each."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
