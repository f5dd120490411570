"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: (node, component).

    ``links`` has columns a and b of type long; direction and repetition don't
    matter, null ends are ignored. In turns every node hands its larger and its
    smaller neighbours to the least neighbour it knows, which halves distances
    and ends with one star around the least node of each component. A busy node
    costs one pre-aggregated minimum and a join that Spark can split.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("a <> b").distinct()
    before, turn = None, 0
    while True:
        down.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        # Larger neighbours, and the node itself, move to the least neighbour.
        spread = both.join(least, "u").select(
            F.when(F.col("v") > F.col("u"), F.col("v")).otherwise(F.col("u")).alias("u"), F.least("u", "m").alias("v")
        ).filter("u <> v").distinct()
        least = spread.groupBy("u").agg(F.min("v").alias("m"))
        joined = spread.join(least, "u")
        down = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
