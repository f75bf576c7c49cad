"""Iterative graph algorithms expressed as DataFrame joins and aggregations.

The algorithms loop on the driver over iterations (never over rows): each iteration
is a join and an aggregation, and the working frame is checkpointed to the cluster's
checkpoint folder (``spark.checkpoint.dir``) so lineage stays short and a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.sources.sinks import checkpointed as _cut


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of the nodes that the links (``a``, ``b``) join.

    Alternates two steps until nothing changes: every node hands its larger neighbours the
    smallest node it knows, then every node hands its smaller neighbours that node. Links end
    up pointing straight at the smallest node of their component, and the number of rounds
    grows with the logarithm of the longest path. A node with many links costs one partial
    aggregate and a join. Returns (node, component) for every node; a link from a node to
    itself makes a component of one.
    """
    links = _cut(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges = links.filter("u != v")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(least, "u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _cut(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (nodes.join(edges.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes that share a group value (a bipartite graph).

    ``memberships`` has one row per (node, group) pair. Each node is linked to the smallest
    node of its group, so a group with many members costs one aggregate, not a pair per two
    members. Returns (node, component); the smallest node labels a component.
    """
    rows = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    smallest = rows.groupBy("g").agg(F.min("n").alias("m"))
    found = components_of_links(rows.join(smallest, "g").select("n", "m"), "n", "m")
    return found.select(F.col("node").alias(node), "component")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 9e-7,
             block: int = 10) -> DataFrame:
    """PageRank with teleport and dangling mass spread uniformly over all nodes.

    ``nodes`` has one row per distinct ``node``; ``edges`` has ``src``, ``dst`` and
    ``weight``. Uses the equivalent un-normalised system x = (1-d)/n + d * P'x, where
    dangling nodes simply lose their mass, and normalises x to sum 1 at the end: with
    uniform teleport and uniform dangling redistribution this gives exactly the PageRank
    vector, and no iteration needs a global sum.

    Nodes are keyed by a 64-bit hash of the node value (the value itself if two nodes
    ever share a hash), and the transition table, the node list and the rank vector are
    all hash-partitioned on that key with the same partition count. Joining the ranks to
    the transitions and the new contributions to the node list is then partition-local,
    so one step shuffles only the partially aggregated contributions by target node
    (small sides may still be broadcast by Spark's own size check).

    Stopping rule: for any vector y with residual r = y - (b + dP'y), the error is
    y - x* = sum_j (dP')^j r, so |r| <= tol * b in every node gives |y - x*| <= tol * x*
    in every node (P' is non-negative and x* = sum_j (dP')^j b). The loop iterates in
    blocks of ``block`` steps between checkpoints and returns the first checked y whose
    largest one-step change is below ``tol`` times the teleport term (1-d)/n.
    Returns (node, rank, out_weight).
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stats = nodes.agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("node")).alias("keys")).first()
    n = stats["n"]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("out_weight"))

    def key(c: str):
        return F.xxhash64(c) if stats["keys"] == n else F.col(c)

    keys = _cut(nodes.select("node", key("node").alias("k")).repartition(parts, "k"))
    moves = edges.select(key("src").alias("s"), key("dst").alias("t"), "weight")
    out_w = _cut(moves.groupBy("s").agg(F.sum("weight").alias("out_weight")))
    trans = _cut(moves.join(out_w, "s").select("s", "t", (F.col("weight") / F.col("out_weight")).alias("p"))
                      .repartition(parts, "s"))
    base = (1.0 - damping) / n
    target = tol * base

    def step(cur: DataFrame) -> DataFrame:
        contrib = (trans.join(cur.withColumnRenamed("k", "s"), "s")
                        .groupBy("t").agg(F.sum(F.col("p") * F.col("x")).alias("c")))
        return (keys.join(contrib.withColumnRenamed("t", "k"), "k", "left")
                    .select("k", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("x")))

    x = keys.select("k", F.lit(1.0 / n).alias("x"))
    while True:
        for _ in range(max(block - 1, 0)):
            x = step(x)
        x_prev = _cut(x)
        x = _cut(step(x_prev))
        residual = (x.join(x_prev.withColumnRenamed("x", "x0"), "k")
                     .agg(F.max(F.abs(F.col("x") - F.col("x0")))).first()[0] or 0.0)
        if residual <= target:
            x = x_prev
            break
    total = x.agg(F.sum("x")).first()[0]
    return (keys.join(x, "k").join(out_w.withColumnRenamed("s", "k"), "k", "left")
                .select("node", (F.col("x") / F.lit(total)).alias("rank"),
                        F.coalesce(F.col("out_weight"), F.lit(0)).cast("bigint").alias("out_weight")))
