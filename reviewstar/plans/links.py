"""Product-link and category graphs built from the parsed metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.operators import graph
from reviewstar.plans.catalog import category_hierarchy_edges
from reviewstar.plans.warehouse import fact_related_product, related_viewed


def category_ancestors(records: DataFrame) -> DataFrame:
    """Every ancestor of every category over the merged parent-child graph, with the shortest distance."""
    edges = category_hierarchy_edges(records).select(F.col("parent_name").alias("src"), F.col("child_name").alias("dst"))
    closure = graph.reachability(edges)
    return closure.select(F.col("node").alias("category_name"), F.col("ancestor").alias("ancestor_name"), "distance")


def product_link_components(records: DataFrame) -> DataFrame:
    """Connected components of all product links taken as undirected, labelled by their smallest id."""
    edges = fact_related_product(records).select(F.col("product_asin").alias("src"), F.col("related_asin").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    comps = graph.connected_components(edges)
    # A node whose only link is to itself forms its own component.
    labelled = nodes.join(comps, "node", "left").select(
        F.col("node").alias("asin"), F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("asin", "component", "component_size")


def product_link_rank(records: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) over the distinct bought-after-viewing edges, self links dropped."""
    edges = related_viewed(records).select(F.col("product_asin").alias("src"), F.col("related_asin").alias("dst"))
    return graph.pagerank(edges).select(F.col("node").alias("asin"), "score")


def two_hop_after_viewing(records: DataFrame) -> DataFrame:
    """Products two bought-after-viewing steps away and not linked directly, with the number of paths' middles.

    The join is on the middle product; a hot middle product is split across
    tasks by adaptive skew-join handling.
    """
    e = (
        related_viewed(records)
        .where(F.col("product_asin") != F.col("related_asin"))
        .select(F.col("product_asin").alias("a"), F.col("related_asin").alias("b"))
    )
    second = e.select(F.col("a").alias("b"), F.col("b").alias("target"))
    paths = e.join(second, "b").where(F.col("target") != F.col("a"))
    # Edges are distinct, so each path has a middle of its own.
    counted = paths.groupBy(F.col("a").alias("asin"), "target").agg(F.count(F.lit(1)).alias("via_count"))
    direct = e.select(F.col("a").alias("asin"), F.col("b").alias("target"))
    return counted.join(direct, ["asin", "target"], "left_anti")


def reciprocal_links(records: DataFrame) -> DataFrame:
    """Unordered product pairs that list each other under the same label."""
    e = fact_related_product(records).where(F.col("product_asin") != F.col("related_asin"))
    fwd = e.select("label", F.col("product_asin").alias("product_a"), F.col("related_asin").alias("product_b"))
    back = e.select("label", F.col("related_asin").alias("product_a"), F.col("product_asin").alias("product_b"))
    return fwd.where(F.col("product_a") < F.col("product_b")).join(back, ["label", "product_a", "product_b"])
