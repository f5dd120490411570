"""The payment graph: clusters, fraud exposure and influence.

Nodes are wallet addresses (exact text), edges come from Silver rows with
both addresses present. All three algorithms are iterations of DataFrame
joins and aggregations: a frontier or a per-node value is joined to the edge
list on the node, then re-aggregated per node. Every round's per-node result
is cut from its lineage with ``checkpoint()`` in the session's shared
checkpoint folder, so plans stay short and a lost executor recomputes one
round, not all of them. Values sent to a hub are pre-combined in every map
task; the edges that leave a hub are spread over all tasks and meet its value
by broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_fraud
from ledgerlake.llm.components import connected_components
from ledgerlake.plans.workspace import cut_lineage


def _both_addresses(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("sending_address").isNotNull() & F.col("receiving_address").isNotNull())


# Edges per partition of the graph tables; the partition count follows the data.
EDGES_PER_PARTITION = 2_000_000


class SpreadEdges(NamedTuple):
    """Edges laid out for joins with per-node values on ``src``.

    ``light`` edges are hash-partitioned by ``src`` into ``parts``. A node with
    more than EDGES_PER_PARTITION edges is a hub: its edges are in ``heavy``,
    spread by ``dst``. There are at most ``parts`` hubs, so their values can be
    broadcast. ``heavy`` is None without hubs.
    """

    parts: int
    light: DataFrame
    heavy: DataFrame | None
    hubs: DataFrame

    def join(self, values: DataFrame) -> DataFrame:
        """Every edge with the columns that ``values`` holds for its ``src``."""
        joined = self.light.join(values, "src")
        if self.heavy is None:
            return joined
        of_hubs = values.join(F.broadcast(self.hubs), "src", "left_semi")
        return joined.unionByName(self.heavy.join(F.broadcast(of_hubs), "src"))


def spread_edges(edges: DataFrame) -> SpreadEdges:
    """Lay out stored ``edges`` (src, dst, ...) so that no task holds all edges of a hub."""
    parts = max(1, -(-edges.count() // EDGES_PER_PARTITION))
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    hubs = cut_lineage(degrees.where(F.col("degree") > EDGES_PER_PARTITION).select("src"))
    if hubs.isEmpty():
        return SpreadEdges(parts, cut_lineage(edges.repartition(parts, "src")), None, hubs)
    light = edges.join(F.broadcast(hubs), "src", "left_anti").repartition(parts, "src")
    heavy = edges.join(F.broadcast(hubs), "src", "left_semi").repartition(parts, "dst")
    return SpreadEdges(parts, cut_lineage(light), cut_lineage(heavy), hubs)


def undirected_edges(silver: DataFrame) -> DataFrame:
    """Distinct undirected edges (src, dst) in both directions; self-loops kept once."""
    pairs = _both_addresses(silver).select(
        F.col("sending_address").alias("src"), F.col("receiving_address").alias("dst")
    )
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def number_addresses(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A number for every address at an end of ``edges`` (address, number), and the edges between numbers.

    A number takes a fifth of the space of an address, in every round that follows.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("address")).distinct()
    nodes = cut_lineage(ends.withColumn("number", F.monotonically_increasing_id()))
    for end in ("src", "dst"):
        edges = edges.withColumnRenamed(end, "address").join(nodes, "address").drop("address").withColumnRenamed("number", end)
    return nodes, edges


def address_components(silver: DataFrame) -> DataFrame:
    """Connected clusters of the undirected sender-receiver graph.

    Each address is labelled with the smallest address (byte order) it is
    connected to. Clusters are found between numbers; the smallest address of
    each is looked up once at the end.
    """
    nodes, edges = number_addresses(undirected_edges(silver).where("src <= dst"))
    found = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    # An address that only pays itself is linked with nothing.
    clusters = cut_lineage(
        nodes.join(found.withColumnRenamed("node", "number"), "number", "left")
        .select("address", F.coalesce("component", "number").alias("cluster"))
    )
    names = clusters.groupBy("cluster").agg(F.min("address").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return clusters.join(names, "cluster").select("address", "component", "component_size")


def fraud_exposure_hops(silver: DataFrame, max_hops: int = 3) -> DataFrame:
    """Addresses within ``max_hops`` directed payment steps downstream of a fraud receiver.

    Seeds (hops 0) are receivers of scam or phishing rows. Breadth-first:
    each round joins the newest frontier to the edges and keeps addresses not
    reached before, so every address gets its fewest hops.
    """
    edges = cut_lineage(
        _both_addresses(silver)
        .select(F.col("sending_address").alias("src"), F.col("receiving_address").alias("dst"))
        .distinct()
    )
    seeds = silver.where(is_fraud() & F.col("receiving_address").isNotNull()).select(
        F.col("receiving_address").alias("address")
    ).distinct()
    reached = cut_lineage(seeds.withColumn("hops", F.lit(0)))
    frontier = reached.select("address")
    for hop in range(1, max_hops + 1):
        nxt = (
            frontier.join(edges, frontier["address"] == edges["src"])
            .select(F.col("dst").alias("address"))
            .distinct()
            .join(reached, "address", "left_anti")
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt
    return reached.select("address", F.col("hops").cast("int"))


FRAUD_EXPOSURE_HOPS_SQL = """
WITH RECURSIVE
edges AS (
  SELECT DISTINCT sending_address AS src, receiving_address AS dst FROM silver_txn
  WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL),
walk(address, hops) AS (
  SELECT DISTINCT receiving_address, 0 FROM silver_txn
  WHERE transaction_type IN ('scam', 'phishing') AND receiving_address IS NOT NULL
  UNION
  SELECT e.dst, w.hops + 1 FROM walk AS w JOIN edges AS e ON e.src = w.address WHERE w.hops < 3)
SELECT address, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY address
"""


def receiver_pagerank(
    silver: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 300
) -> DataFrame:
    """PageRank of addresses over the payment graph weighted by row counts.

    score(v) = (1 - d)/n + d * (sum over senders u of score(u) w(u,v) / out(u)
    + dangling / n), where dangling is the total score of addresses that send
    nothing. What doesn't come from senders is the same for every address, so the
    scores are those of a graph where each address starts with 1 and passes on
    d times what it gets, divided by their sum. Every round passes on only what
    arrived in the one before, until no score changes by more than ``tolerance``
    of the mean score. Scores sum to 1.
    """
    pairs = _both_addresses(silver).select(F.col("sending_address").alias("src"), F.col("receiving_address").alias("dst"))
    nodes, numbered = number_addresses(pairs)
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("score"))
    weighted = cut_lineage(numbered.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = weighted.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    edges = spread_edges(cut_lineage(shares))
    ranks = cut_lineage(
        nodes.select(F.col("number").alias("node"), F.lit(1.0).alias("score"), F.lit(1.0).alias("arrived"))
        .repartition(edges.parts, "node")
    )
    for _ in range(max_rounds):
        incoming = (
            edges.join(ranks.where("arrived > 0").select(F.col("node").alias("src"), "arrived"))
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(damping) * F.sum(F.col("arrived") * F.col("share"))).alias("incoming"))
        )
        arrived = F.coalesce("incoming", F.lit(0.0))
        ranks = cut_lineage(
            ranks.join(incoming, "node", "left")
            .select("node", (F.col("score") + arrived).alias("score"), arrived.alias("arrived"))
            .repartition(edges.parts, "node")
        )
        most, total = ranks.agg(F.max("arrived"), F.sum("score")).first()
        if most * n < tolerance * total:
            break
    else:
        raise RuntimeError(f"scores still change by more than {tolerance} after {max_rounds} rounds")
    scores = ranks.select(F.col("node").alias("number"), (F.col("score") / F.lit(total)).alias("score"))
    return nodes.join(scores, "number").select("address", "score")
