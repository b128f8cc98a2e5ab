"""Warehouse layer: review fact, category and product dimensions, bridge and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.keys import name_key, surrogate_key
from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import review_instant
from reviewstar.plans.staging import REVIEW_KEY, category_occurrences, latest_product_lines


def fact_reviews(staged_reviews: DataFrame) -> DataFrame:
    """Staged reviews with a surrogate key, renamed columns and the review instant.

    ``review_id`` is a digest of the four staged columns, which are distinct,
    so it is unique, identical on every rebuild, and free of any shuffle.
    """
    return staged_reviews.select(
        surrogate_key(*REVIEW_KEY).alias("review_id"),
        "reviewerID",
        F.col("asin").alias("item"),
        F.col("overall").alias("rating"),
        review_instant("unixReviewTime").alias("event_timestamp"),
    )


def dim_category(records: DataFrame) -> DataFrame:
    """One row per distinct category name (compared exactly) with its surrogate key."""
    names = category_occurrences(records).select("category_name").distinct()
    return names.select(name_key("category_name").alias("category_id"), "category_name")


def fact_product_category(records: DataFrame) -> DataFrame:
    """Distinct (product, category) pairs; ``category_id`` equals the dimension's key for the name.

    The key is a digest of the name, so the bridge needs no join with the
    dimension to agree with it.
    """
    pairs = category_occurrences(records).distinct()
    return pairs.select(F.col("asin").alias("product_asin"), name_key("category_name").alias("category_id"))


def dim_product(records: DataFrame) -> DataFrame:
    """One row per asin from its latest line, including products without a category."""
    latest = latest_product_lines(records.select("asin", "created_at", "json_string", "description", "title", "price", "im_url"))
    return latest.select("asin", "description", "title", "price", "im_url")


def related_edges(records: DataFrame, list_name: str, label: str) -> DataFrame:
    """Distinct (product_asin, related_asin) edges of one related list, trimmed, empties skipped."""
    links = records.select(F.col("asin").alias("product_asin"), F.explode(list_name).alias("_link"))
    return (
        links.select("product_asin", strip_whitespace("_link").alias("related_asin"))
        .where(F.col("related_asin").isNotNull() & (F.col("related_asin") != ""))
        .distinct()
        .withColumn("label", F.lit(label))
    )


def related_bought(records: DataFrame) -> DataFrame:
    """Edges to the products listed as also bought."""
    return related_edges(records, "also_bought", "bought")


def related_viewed(records: DataFrame) -> DataFrame:
    """Edges to the products listed as bought after viewing."""
    return related_edges(records, "buy_after_viewing", "viewed")


def fact_related_product(records: DataFrame) -> DataFrame:
    """All labelled edges: also-bought and bought-after-viewing together."""
    return related_bought(records).unionByName(related_viewed(records))
