"""Exact groups of vectors with a cosine similarity above a threshold, by cover trees.

On the unit sphere a least cosine is a greatest distance. The vectors of a
label are divided into nodes of neighbours, and each node's vectors into a
cover tree: nets of centres whose radii halve from level to level, every point
lying within the radius of its centre. Two trees are searched together from
the top. Two centres further apart than their covering radii and the greatest
distance allow have no linked points below them, so everything below is left
out, already for whole nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.plans.workspace import new_run_dir

#: Most vectors of a node, on average; a node's distances fit in memory.
NODE_VECTORS = 1_500
#: Parts that a crowded region is divided into at each step.
BRANCHES = 16
RADII = (1.0, 0.5, 0.25)


class Level(NamedTuple):
    points: np.ndarray  # positions of the centres
    parent: np.ndarray  # of each centre, in the level above
    radius: np.ndarray  # that covers all points below each centre


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def cover_tree(vectors: np.ndarray) -> list[Level]:
    """Nested nets over unit vectors, widest first; the last level is the points themselves."""
    apart = _distance(vectors @ vectors.T)
    everything = np.arange(len(vectors))
    levels, above, owner = [], np.zeros(0, np.int64), np.zeros(len(vectors), np.int64)
    for radius in RADII:
        free, centres = np.ones(len(vectors), bool), []
        for i in np.append(above, np.setdiff1d(everything, above)).tolist():
            if free[i]:
                centres.append(i)
                free &= apart[i] > radius
        centres = np.array(centres, np.int64)
        # Below a centre is what lies below the centres it owns, so nets stay nested.
        nearest = np.argmin(apart[:, centres], axis=1)
        nearest[centres] = np.arange(len(centres))
        levels.append((centres, nearest))
        above = centres
    out: list[Level] = []
    below = everything
    for centres, nearest in reversed(levels):
        parent = nearest[below]
        owner = parent if not out else parent[owner]
        reach = np.zeros(len(centres))
        np.maximum.at(reach, owner, apart[everything, centres[owner]])
        out.append(Level(below, parent, np.zeros(len(below)) if not out else out_reach))
        below, out_reach = centres, reach
    out.append(Level(below, np.zeros(len(below), np.int64), out_reach))
    return out[::-1]


def linked(a: np.ndarray, b: np.ndarray, trees: tuple[list[Level], list[Level]], cosine: float) -> np.ndarray:
    """matrix[i, j]: whether vectors a[i] and b[j] reach the cosine, by dual traversal."""
    limit = math.sqrt(2 - 2 * cosine) + 1e-9
    alive = np.ones((1, 1), bool)
    for x, y in zip(*trees):
        alive = alive[np.ix_(x.parent, y.parent)]
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        near = a[x.points[rows]] @ b[y.points[columns]].T
        if x.radius.any() or y.radius.any():
            near = _distance(near) <= x.radius[rows, None] + y.radius[columns] + limit
        else:
            near = near >= cosine
        alive[np.ix_(rows, columns)] &= near
    return alive


def _groups(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each row and column reaches over links; ids without links keep their own."""
    while True:
        low_a = np.minimum(a, np.where(links, b, np.iinfo(np.int64).max).min(1))
        low_b = np.minimum(b, np.where(links, low_a[:, None], np.iinfo(np.int64).max).min(0))
        if (low_a == a).all() and (low_b == b).all():
            return a, b
        a, b = low_a, low_b


_NODE = "label int, node long, centre array<double>, radius double, ids binary, copies binary, vectors binary"


def _node(table: pa.Table) -> pa.Table:
    vectors = np.array(table.column("unit").to_pylist(), float)
    middle = vectors.mean(0)
    reach = float(np.linalg.norm(vectors - middle, axis=1).max())
    packed = lambda c: table.column(c).to_numpy().astype(np.int64).tobytes()
    return pa.table(
        {
            "label": table.column("label").slice(0, 1), "node": table.column("node").slice(0, 1),
            "centre": pa.array([middle.tolist()], pa.list_(pa.float64())), "radius": [reach],
            "ids": pa.array([packed("id")], pa.binary()), "copies": pa.array([packed("copies")], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
        }
    )


def _compare(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            ids, copies, vectors = ([np.frombuffer(row[f"{c}_{s}"], t) for s in "ab"] for c, t in (("ids", np.int64), ("copies", np.int64), ("vectors", float)))
            a, b = (v.reshape(len(i), -1) for v, i in zip(vectors, ids))
            same = row["a"] == row["b"]
            tree = cover_tree(a)
            links = linked(a, b, (tree, tree if same else cover_tree(b)), cosine)
            if same:
                links = links | links.T
                np.fill_diagonal(links, False)
            groups = _groups(links, *ids)
            for side in range(1 if same else 2):
                counts = (links @ copies[1]) if side == 0 else (copies[0] @ links)
                some = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[side][some]), pa.array(counts[some]), pa.array(groups[side][some])], ["id", "links", "root"]
                )

    return compare


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = batch.column("unit").to_pylist()
        best = [int(np.argmax(np.array(c) @ np.array(u))) if c else 0 for u, c in zip(units, batch.column("centres").to_pylist())]
        at = batch.schema.get_field_index("centres")
        yield batch.remove_column(at).append_column("branch", pa.array(best, pa.int64()))


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id, kept.

    Vectors are linked if their labels are equal and not null and their cosine
    reaches the threshold. A vector that is null, zero, or holds a null, NaN or
    infinite component links with nothing. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the least vec_id reachable over links,
    and ``kept`` marks the vector that stands for its group. Equal vectors are
    compared once. A row without vec_id takes no part: it has no links, a null
    group and is kept.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "similar-vectors")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (length > 0)).select(
        "vec_id", "label", F.transform(values, lambda x: x / length).alias("unit")
    )
    key = ["label", "unit"]
    classes = written(usable.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    members = usable.join(classes, key).select("vec_id", "id", "copies")

    crowd = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cells = classes.withColumn("node", F.xxhash64("label", F.size("unit")))
    for step in range(math.ceil(math.log(max(crowd / NODE_VECTORS, 1), BRANCHES))):
        sizes = cells.groupBy("node").count()
        chosen = F.pmod(F.xxhash64("id", F.lit(step)), F.ceil(F.col("count") / BRANCHES)) == 0
        centres = cells.join(sizes, "node").filter(chosen & (F.col("count") > NODE_VECTORS)).groupBy("node").agg(
            F.sort_array(F.collect_list("unit")).alias("centres")  # about BRANCHES of them
        )
        joined = cells.join(centres, "node", "left").select("label", "unit", "id", "copies", "node", "centres")
        near = joined.mapInArrow(_nearest, "label int, unit array<double>, id long, copies long, node long, branch long")
        cells = written(near.withColumn("node", F.xxhash64("node", "branch")).drop("branch"), f"cells-{step}")
    sizes = cells.groupBy("node").agg(F.ceil(F.count("*") / NODE_VECTORS).alias("parts"))
    part = F.xxhash64("node", F.pmod(F.xxhash64("id"), F.col("parts")))
    nodes = written(
        cells.join(sizes, "node").withColumn("node", part).select("label", "node", "unit", "id", "copies").groupBy("label", "node").applyInArrow(_node, _NODE),
        "nodes",
    )

    outline = nodes.select("label", "node", "centre", "radius", F.size("centre").alias("width"))
    x, y = outline.alias("x"), outline.alias("y")
    gap = F.sqrt(F.aggregate(F.zip_with("x.centre", "y.centre", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, d: s + d))
    close = gap <= F.col("x.radius") + F.col("y.radius") + math.sqrt(2 - 2 * cosine) + 1e-9
    same = (F.col("x.label") == F.col("y.label")) & (F.col("x.width") == F.col("y.width"))
    pairs = x.join(y, same & (F.col("x.node") <= F.col("y.node")) & close).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    side = lambda s: nodes.select(F.col("node").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "vectors")))
    found = written(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_compare(cosine), "id long, links long, root long"), "links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(
        members.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    )
    groups = connected_components(edges)
    linked_rows = members.join(counts, "id", "left").select(
        F.col("vec_id").alias("_vec"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).groupBy("_vec").agg(F.max("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id").join(linked_rows, F.col("vec_id") == F.col("_vec"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.93."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
