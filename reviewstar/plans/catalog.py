"""Reports over the product catalog and its categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import epoch_date, year_month
from reviewstar.operators.ranking import top_k_per_group
from reviewstar.plans.reports import STAR_VALUES
from reviewstar.plans.staging import category_occurrences, latest_product_lines


def category_name_variants(records: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) that cover two or more distinct category names."""
    pairs = category_occurrences(records).distinct()
    normal = pairs.withColumn("normal_form", F.lower(strip_whitespace("category_name")))
    agg = normal.groupBy("normal_form").agg(
        F.array_sort(F.collect_set("category_name")).alias("variants"),
        F.count_distinct("asin").alias("product_count"),
    )
    return agg.where(F.size("variants") >= 2)


def category_hierarchy_edges(records: DataFrame) -> DataFrame:
    """Parent-to-child edges between consecutive names of every path, with distinct product counts."""
    paths = records.select("asin", F.explode("category_paths").alias("path"))
    edges = paths.select(
        "asin",
        F.explode(F.arrays_zip(F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))),
                               F.slice("path", 2, F.greatest(F.size("path") - 1, F.lit(0))))).alias("e"),
    ).select(F.col("e")["0"].alias("parent_name"), F.col("e")["1"].alias("child_name"), "asin")
    return edges.groupBy("parent_name", "child_name").agg(F.count_distinct("asin").alias("product_count"))


def category_price_stats(records: DataFrame) -> DataFrame:
    """Per category: products, priced products, and min, max, mean and exact median price.

    The median is ``percentile(price, 0.5)``, which interpolates between the
    two middle values and aggregates per category without collecting its
    prices into one array.
    """
    prices = latest_product_lines(records.select("asin", "created_at", "json_string", "price")).select("asin", "price")
    cats = category_occurrences(records).distinct()
    joined = cats.join(prices, "asin")
    return joined.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.percentile("price", 0.5).alias("median_price"),
    )


def sales_rank_leaders(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked products per sales-rank category, from each product's latest line."""
    latest = latest_product_lines(records.select("asin", "created_at", "json_string", "sales_rank_entries"))
    entries = latest.select("asin", F.inline("sales_rank_entries"))
    top = top_k_per_group(entries, ["rank_category"], [F.col("sales_rank").asc(), F.col("asin").asc()], k)
    return top.select("rank_category", "position", "asin", "sales_rank")


def rating_histogram_by_category(reviews: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Reviews of each star value per category over all time (per-product counts joined to categories)."""
    per_product = (
        reviews.where(F.col("overall").isin(*STAR_VALUES))
        .groupBy("asin", F.col("overall").alias("rating"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_product.join(product_categories, "asin")
        .groupBy("category_name", "rating")
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )


def monthly_volume_by_top_category(reviews: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Reviews and distinct reviewers per top-level category and month.

    Reviews are first counted per (product, month, reviewer), which folds a
    hot product before it meets the category join.
    """
    per_reviewer = (
        reviews.where(F.col("unixReviewTime").isNotNull())
        .groupBy("asin", year_month("unixReviewTime").alias("year_month"), "reviewerID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_reviewer.join(top_categories, "asin")
        .groupBy("top_category", "year_month")
        .agg(F.sum("n").cast("bigint").alias("review_count"), F.count_distinct("reviewerID").alias("reviewer_count"))
    )


def yearly_top_category_ratings(reviews: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Pooled mean rating and review count per top-level category and UTC year.

    Reviews are first summed per (product, year), so the join carries one row
    per product-year instead of one per review.
    """
    per_product = (
        reviews.where(F.col("unixReviewTime").isNotNull())
        .groupBy("asin", F.year(epoch_date("unixReviewTime")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("total"))
    )
    agg = per_product.join(top_categories, "asin").groupBy("top_category", "year").agg(
        F.sum("n").cast("bigint").alias("review_count"),
        F.sum("rated").alias("_rated"),
        F.sum("total").alias("_total"),
    )
    return agg.select(
        "top_category", F.col("year").cast("int").alias("year"), "review_count",
        F.when(F.col("_rated") > 0, F.col("_total") / F.col("_rated")).alias("avg_rating"),
    )


def top_reviewers_by_top_category(reviews: DataFrame, top_categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active reviewers of each top-level category."""
    per_product = (
        reviews.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID", "asin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_product.join(top_categories, "asin")
        .groupBy("top_category", "reviewerID")
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )
    top = top_k_per_group(counts, ["top_category"], [F.col("review_count").desc(), F.col("reviewerID").asc()], k)
    return top.select("top_category", "position", "reviewerID", "review_count")


def category_rating_trend(category_months: DataFrame) -> DataFrame:
    """Per category and month: the mean of product means, its 3-month moving mean and monthly change.

    ``category_months`` is the output of ``marts.category_month_ratings``. The
    moving mean covers the calendar months m-2..m that have a rating; the
    change compares with the previous calendar month only. The window runs per
    category over its months, a few hundred rows at most.
    """
    parts = F.split(F.col("year_month"), r"\.")
    rated = category_months.where(F.col("avg_category_rating").isNotNull()).select(
        "category_name", "year_month", "avg_category_rating",
        (parts[0].cast("bigint") * 12 + parts[1].cast("bigint") - 1).alias("_m"),
    )
    by_month = Window.partitionBy("category_name").orderBy("_m")
    moving = F.avg("avg_category_rating").over(by_month.rangeBetween(-2, 0))
    prev_m = F.lag("_m").over(by_month)
    prev_v = F.lag("avg_category_rating").over(by_month)
    return rated.select(
        "category_name", "year_month", "avg_category_rating",
        F.round(moving, 6).alias("moving_avg_3m"),
        F.when(prev_m == F.col("_m") - 1, F.round(F.col("avg_category_rating") - prev_v, 6)).alias("change_from_previous"),
    )


def reviewer_category_affinity(reviews: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Per reviewer and top-level category: reviews there and their share of the reviewer's reviews.

    A review of a product under several top-level categories counts in each,
    so shares can add up to more than one.
    """
    per_product = reviews.where(F.col("reviewerID").isNotNull()).groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_product.groupBy("reviewerID").agg(F.sum("n").alias("_total"))
    per_cat = per_product.join(top_categories, "asin").groupBy("reviewerID", "top_category").agg(
        F.sum("n").cast("bigint").alias("review_count")
    )
    return per_cat.join(totals, "reviewerID").select(
        "reviewerID", "top_category", "review_count", (F.col("review_count") / F.col("_total")).alias("share")
    )


PRICE_BANDS = [(0.0, 10.0, "under 10"), (10.0, 25.0, "10-25"), (25.0, 50.0, "25-50"), (50.0, 100.0, "50-100")]


def price_band(price) -> Column:
    """Price band label: under 10, 10-25, 25-50, 50-100, 100 and over, or unpriced."""
    expr = F.when(price.isNull(), F.lit("unpriced"))
    for lo, hi, label in PRICE_BANDS:
        expr = expr.when((price >= lo) & (price < hi), F.lit(label))
    return expr.otherwise(F.lit("100 and over"))


def price_band_ratings(reviews: DataFrame, products: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Reviews and pooled mean rating per price band (from the product dimension) and top-level category."""
    per_product = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("total")
    )
    banded = per_product.join(products.select("asin", price_band(F.col("price")).alias("price_band")), "asin")
    agg = banded.join(top_categories, "asin").groupBy("price_band", "top_category").agg(
        F.sum("n").cast("bigint").alias("review_count"), F.sum("rated").alias("_rated"), F.sum("total").alias("_total")
    )
    return agg.select(
        "price_band", "top_category", "review_count",
        F.when(F.col("_rated") > 0, F.col("_total") / F.col("_rated")).alias("avg_rating"),
    )
