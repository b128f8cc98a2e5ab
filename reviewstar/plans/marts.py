"""Marts: monthly category rankings and bought-after-viewing top lists.

The category rating is a mean of per-product means: each product counts once
in a month however many reviews it has. Ties are broken by review total and
then by name, and means are rounded to six places before ranking, so results
do not depend on the order in which floating-point sums are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import year_month
from reviewstar.operators.ranking import collect_ranked, top_k_per_group, with_position
from reviewstar.plans.staging import category_occurrences

ROUND_DIGITS = 6


def product_month_ratings(reviews: DataFrame) -> DataFrame:
    """Per (asin, year_month): mean of non-NULL ratings and number of distinct reviews.

    ``reviews`` are staged (distinct) reviews; reviews without a time are left out.
    Partial aggregation folds a hot product to one row per month per task
    before the shuffle.
    """
    return (
        reviews.where(F.col("unixReviewTime").isNotNull())
        .groupBy("asin", year_month("unixReviewTime").alias("year_month"))
        .agg(F.avg("overall").alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings"))
    )


def category_month_ratings(reviews: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Every (category, month) with its mean of product means, review total, product count and rank.

    ``product_categories`` holds distinct (asin, category_name) pairs. The
    product-month aggregate is taken before the fan-out to categories, which
    both defines the result and keeps the join input small.
    """
    pm = product_month_ratings(reviews)
    joined = pm.join(product_categories, "asin")
    agg = joined.groupBy("category_name", "year_month").agg(
        F.round(F.avg("avg_rating"), ROUND_DIGITS).alias("avg_category_rating"),
        F.sum("num_ratings").cast("bigint").alias("review_count"),
        F.count(F.lit(1)).alias("product_count"),
    )
    order = [F.col("avg_category_rating").desc_nulls_last(), F.col("review_count").desc(), F.col("category_name").asc()]
    return with_position(agg, ["year_month"], order, "category_rank").select(
        "category_name", "year_month", "avg_category_rating", "review_count", "product_count", "category_rank"
    )


def top_categories_by_month(reviews: DataFrame, product_categories: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best categories of every month, labelled 'Top 1' to 'Top k'.

    Sorted by year_month as text (2014.1, 2014.10, 2014.11, 2014.12, 2014.2)
    and then by rank.
    """
    ranked = category_month_ratings(reviews, product_categories).where(F.col("category_rank") <= k)
    return ranked.orderBy("year_month", "category_rank").select(
        "category_name",
        "avg_category_rating",
        "year_month",
        F.concat(F.lit("Top "), F.col("category_rank").cast("string")).alias("label"),
    )


def top_rating_increase(reviews: DataFrame, product_categories: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` categories whose mean rose most since the previous calendar month.

    The previous month is found by an equi-join on a month index
    (year * 12 + month - 1), so only calendar-adjacent months pair up and no
    window has to hold a category's whole history.
    """
    cm = category_month_ratings(reviews, product_categories).where(F.col("avg_category_rating").isNotNull())
    parts = F.split(F.col("year_month"), r"\.")
    indexed = cm.select(
        "category_name", "year_month", "avg_category_rating",
        (parts[0].cast("bigint") * 12 + parts[1].cast("bigint") - 1).alias("month_index"),
    )
    prev = indexed.select(
        "category_name",
        (F.col("month_index") + 1).alias("month_index"),
        F.col("avg_category_rating").alias("prev_rating"),
    )
    rises = indexed.join(prev, ["category_name", "month_index"]).withColumn(
        "rating_increase", F.round(F.col("avg_category_rating") - F.col("prev_rating"), ROUND_DIGITS)
    ).where(F.col("rating_increase") > 0)
    order = [F.col("rating_increase").desc(), F.col("category_name").asc()]
    top = top_k_per_group(rises, ["year_month"], order, k, "rank")
    return top.orderBy("year_month", "rank").select(
        "category_name",
        "avg_category_rating",
        "year_month",
        F.concat(F.lit("Top "), F.col("rank").cast("string")).alias("label"),
        "rating_increase",
    )


def top_products_by_category_month(reviews: DataFrame, product_categories: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-rated products in each category and month (mean rounded to six places)."""
    pm = product_month_ratings(reviews).withColumn("avg_rating", F.round("avg_rating", ROUND_DIGITS))
    joined = pm.join(product_categories, "asin")
    order = [F.col("avg_rating").desc_nulls_last(), F.col("num_ratings").desc(), F.col("asin").asc()]
    top = top_k_per_group(joined, ["category_name", "year_month"], order, k)
    return top.select("category_name", "year_month", "position", "asin", "avg_rating", "num_ratings")


# ---------------------------------------------------------------- bought after viewing

LINK_STRUCT = "array<struct<viewed_after_product:string,view_count:bigint>>"


def bought_after_viewing_counts(records: DataFrame) -> DataFrame:
    """``(asin, viewed_after_product, view_count)`` counted once per category occurrence.

    Each line's links are weighted by the line's number of category
    occurrences instead of being exploded against them.
    """
    with_links = records.where(F.col("buy_after_viewing").isNotNull())
    weighted = with_links.select(
        "asin",
        F.aggregate("category_paths", F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p)).alias("occurrences"),
        F.explode("buy_after_viewing").alias("_link"),
    ).where(F.col("occurrences") > 0)
    return weighted.groupBy("asin", strip_whitespace("_link").alias("viewed_after_product")).agg(
        F.sum("occurrences").cast("bigint").alias("view_count")
    )


def _top_links(counts: DataFrame, k: int) -> DataFrame:
    """Per asin, the ``k`` links with the highest count (ties by link, NULL last), as an ordered array."""
    order = [F.col("view_count").desc(), F.col("viewed_after_product").asc_nulls_last()]
    ranked = top_k_per_group(counts, ["asin"], order, k, "link_rank")
    return collect_ranked(ranked, ["asin"], "link_rank", ["viewed_after_product", "view_count"], "top_links")


def _occurrence_rows(records: DataFrame) -> DataFrame:
    return category_occurrences(records, "title", "price", "buy_after_viewing")


def top_bought_after_viewing(records: DataFrame, k: int = 5) -> DataFrame:
    """Per (asin, title, category, price) row group, the top ``k`` bought-after-viewing links.

    Counting follows the staged view: a link is counted once per category
    occurrence of the line listing it, so ``view_count`` grows with the
    number of categories. Each kept link appears once per staged row of the
    group before the list is cut to ``k`` entries, so entries can repeat.

    Instead of exploding every category occurrence against every link, each
    line's links are weighted by the line's number of occurrences, and each
    group's repeated entries are generated from its row count, which keeps the
    intermediate data proportional to the input.
    """
    top = _top_links(bought_after_viewing_counts(records), k)
    groups = _occurrence_rows(records).groupBy("asin", "title", F.col("category_name").alias("categories"), "price").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    repeated = F.flatten(F.transform("top_links", lambda e: F.array_repeat(e, F.least(F.col("_rows"), F.lit(k)).cast("int"))))
    return groups.join(top, "asin").select(
        "asin", "title", "categories", "price", F.slice(repeated, 1, k).cast(LINK_STRUCT).alias("top_5_buy_after_viewing")
    )


def top_bought_after_viewing_dedupe(records: DataFrame, k: int = 5) -> DataFrame:
    """Like ``top_bought_after_viewing`` but each distinct link list of a product counts once.

    Lists come from the product's lines that have a category occurrence; every
    row group of a product carries the same list of at most ``k`` distinct links.
    """
    with_cats = records.where(F.aggregate("category_paths", F.lit(0), lambda acc, p: acc + F.size(p)) > 0)
    lists = with_cats.where(F.col("buy_after_viewing").isNotNull()).select("asin", "buy_after_viewing").distinct()
    counts = (
        lists.select("asin", F.explode("buy_after_viewing").alias("_link"))
        .groupBy("asin", strip_whitespace("_link").alias("viewed_after_product"))
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    top = _top_links(counts, k)
    groups = _occurrence_rows(records).select(
        "asin", "title", F.col("category_name").alias("categories"), "price"
    ).distinct()
    return groups.join(top, "asin").select(
        "asin", "title", "categories", "price", F.col("top_links").cast(LINK_STRUCT).alias("top_5_buy_after_viewing")
    )
