"""Graph algorithms as iterated DataFrame joins.

Each round is a join plus an aggregation; the working set of every round is
written as Parquet under the shared checkpoint folder and read back, which
cuts the lineage in one job (``DataFrame.checkpoint`` would compute the plan
twice), keeps plans small, and means a lost executor only costs the current
round. Node ids are strings compared in binary
order, which is also the order the results are defined in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.session import materialize

MAX_ROUNDS = 10_000


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-independent checksum of the edge set."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node id of the node's component.

    ``edges`` has ``src`` and ``dst`` and is taken as undirected. Uses the
    alternating large-star / small-star rounds of Kiveris et al. (2014), which
    converge in O(log^2 n) rounds even on long chains, unlike plain label
    propagation whose rounds grow with the diameter. Each round groups by node
    with partial aggregation, so a node of very high degree is folded inside
    each task.
    """
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()
    e = _checkpoint(e)
    last = _fingerprint(e)
    for _ in range(MAX_ROUNDS):
        e = _checkpoint(_small_star(_large_star(e)))
        now = _fingerprint(e)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
    # After convergence every edge joins a node (dst) to its component's root (src).
    roots = e.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("component"))
    root_nodes = e.select(F.col("src").alias("node")).distinct().join(roots, "node", "left_anti")
    return roots.unionByName(root_nodes.select("node", F.col("node").alias("component")))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest id in the node's neighbourhood."""
    both = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.join(mins, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("m").alias("src"), F.col("dst"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    oriented = e.select(F.least("src", "dst").alias("small"), F.greatest("src", "dst").alias("big"))
    mins = oriented.groupBy("big").agg(F.min("small").alias("m"))
    moved = oriented.join(mins, "big").select(F.col("m").alias("src"), F.col("small").alias("dst"))
    star = mins.select(F.col("m").alias("src"), F.col("big").alias("dst"))
    return moved.where(F.col("src") != F.col("dst")).unionByName(star).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, check_every: int = 5,
             max_rounds: int = 100_000, partitions: int | None = None) -> DataFrame:
    """``(node, score)``: the PageRank fixed point of a directed graph, scores summing to 1.

    Dangling nodes spread their score evenly over all nodes, as does the
    teleport step. Because both spread uniformly, the fixed point equals the
    normalised solution of the iteration ``y = (1 - d) / N + d * P^T y`` that
    simply drops dangling mass, so rounds need no global sum and several run
    between materialisations. Iteration stops when the largest relative change
    of a score in one round falls below ``tol``; the error shrinks by the
    damping factor each round, so scores end well within a relative 1e-6 of
    the fixed point.

    The weighted edges are hash-partitioned by source once and kept; ranks are
    partitioned the same way, so each round shuffles only the contributions.
    """
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    nodes = _checkpoint(
        e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    weighted = _checkpoint(e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")))
    weighted = weighted.repartition(parts, "src").persist()
    teleport = F.lit((1.0 - damping) / n)
    ranks = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("score")))
    rounds = 0
    try:
        while rounds < max_rounds:
            ranks = ranks.repartition(parts, "node")
            for step in range(check_every):
                contrib = (
                    weighted.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("score") * F.col("w")).alias("inflow"))
                )
                cols = ["node", (teleport + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")]
                if step == check_every - 1:
                    cols.append(F.col("score").alias("previous"))
                ranks = ranks.select("node", "score").join(contrib, "node", "left").select(*cols)
            rounds += check_every
            ranks = _checkpoint(ranks)
            change = ranks.agg(F.max(F.abs(F.col("score") - F.col("previous")) / F.col("score"))).first()[0]
            ranks = ranks.select("node", "score")
            if change is not None and change < tol:
                break
        else:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    finally:
        weighted.unpersist()
    total = ranks.agg(F.sum("score")).first()[0]
    return ranks.select("node", (F.col("score") / F.lit(total)).alias("score"))


def reachability(edges: DataFrame) -> DataFrame:
    """``(node, ancestor, distance)``: every node reachable backwards over one or more edges.

    ``edges`` runs from parent (``src``) to child (``dst``). Each round joins
    the known pairs with themselves (path doubling), so after ``k`` rounds all
    shortest paths up to ``2**k`` edges are known: the number of rounds grows
    with the logarithm of the depth, the result is complete however deep the
    graph is, and cycles simply stop producing shorter distances.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    known = _checkpoint(
        e.select(F.col("dst").alias("node"), F.col("src").alias("ancestor"), F.lit(1).cast("bigint").alias("distance"))
    )
    last = None
    for _ in range(MAX_ROUNDS):
        lower = known.select(F.col("node"), F.col("ancestor").alias("mid"), F.col("distance").alias("d1"))
        upper = known.select(F.col("node").alias("mid"), "ancestor", F.col("distance").alias("d2"))
        longer = lower.join(upper, "mid").where(F.col("node") != F.col("ancestor")).select(
            "node", "ancestor", (F.col("d1") + F.col("d2")).alias("distance")
        )
        known = _checkpoint(
            known.unionByName(longer).groupBy("node", "ancestor").agg(F.min("distance").alias("distance"))
        )
        now = known.agg(F.count(F.lit(1)), F.sum("distance")).first()
        if now == last:
            break
        last = tuple(now)
    else:
        raise RuntimeError(f"reachability did not converge in {MAX_ROUNDS} rounds")
    return known
