"""Reports on how reviewers, products and categories change over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.functions.time import SECONDS_PER_DAY, epoch_date
from reviewstar.plans import marts, warehouse
from reviewstar.plans.reports import STAR_VALUES
from reviewstar.plans.staging import REVIEW_KEY, stg_reviews, top_level_categories

WEEKS_PER_YEAR = 52


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per month of first review and months since: how many reviewers of that cohort wrote a review.

    Reviews fold to one row per reviewer and month first, so even the busiest
    reviewer brings only a few hundred rows to the task that finds their cohort.
    """
    day = epoch_date("unixReviewTime")
    active = reviews.where("reviewerID is not null and unixReviewTime is not null").select(
        "reviewerID", (F.year(day) * 12 + F.month(day) - 1).cast("bigint").alias("_month")
    ).distinct()
    cohorts = active.withColumn("_first", F.min("_month").over(Window.partitionBy("reviewerID")))
    counts = cohorts.groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_reviewers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_reviewers"))).over(Window.partitionBy("_first"))
    return counts.withColumn("cohort_size", size).select(
        F.expr("concat(_first div 12, '.', _first % 12 + 1)").alias("cohort_month"),
        "months_since", "active_reviewers", "cohort_size",
        (F.col("active_reviewers") / F.col("cohort_size")).alias("retention"),
    )


def review_length_by_rating(review_lines: DataFrame) -> DataFrame:
    """Per star rating: how many distinct texts there are, and the exact quartiles of their lengths.

    Texts are told apart by digest, so they are not shuffled; quartiles are
    taken from one count per length.
    """
    texts = review_lines.where(F.col("reviewText").isNotNull() & F.col("overall").isin(*STAR_VALUES)).select(
        *REVIEW_KEY, F.sha2("reviewText", 256).alias("_digest"), F.length("reviewText").alias("_length")
    ).distinct()
    lengths = texts.groupBy("overall", "_length").agg(F.count(F.lit(1)).alias("_n"))
    return lengths.groupBy("overall").agg(
        F.sum("_n").alias("review_count"),
        F.min("_length").cast("bigint").alias("min_length"),
        F.percentile("_length", [0.25, 0.5, 0.75], F.col("_n")).alias("_quartiles"),
        F.max("_length").cast("bigint").alias("max_length"),
    ).select(
        "overall", "review_count", "min_length",
        *[F.col("_quartiles")[i].alias(name) for i, name in enumerate(("q1_length", "median_length", "q3_length"))],
        "max_length",
    )


def review_spikes(review_lines: DataFrame, min_reviews: int = 3, times_usual: int = 5) -> DataFrame:
    """Weeks in which a product got at least ``times_usual`` times its weekly average of the year before.

    Weeks start on Monday (UTC). A product's first year is not judged. Reviews
    dated after their arrival are left out. Reviews are counted per week before
    a product's weeks meet in one task.
    """
    arrived = F.floor(F.unix_micros("created_at") / F.lit(1_000_000))
    reviews = stg_reviews(review_lines.where(F.col("asin").isNotNull() & (F.col("unixReviewTime") <= arrived)))
    # 1970-01-01 was a Thursday: week 0 starts three days before it.
    week = F.floor((F.floor(F.col("unixReviewTime") / F.lit(SECONDS_PER_DAY)) + 3) / 7)
    weekly = reviews.groupBy("asin", week.alias("_week")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("overall").alias("avg_rating")
    )
    product = Window.partitionBy("asin").orderBy("_week")
    before = F.coalesce(F.sum("review_count").over(product.rangeBetween(-WEEKS_PER_YEAR, -1)), F.lit(0))
    return (
        weekly.withColumns({"_before": before, "_first": F.min("_week").over(product)})
        .where(F.col("_week") - F.col("_first") >= WEEKS_PER_YEAR)
        .where(F.col("review_count") >= min_reviews)
        .where(F.col("review_count") * WEEKS_PER_YEAR >= F.col("_before") * times_usual)
        .select(
            "asin", F.date_from_unix_date((F.col("_week") * 7 - 3).cast("int")).alias("week_start"), "review_count",
            (F.col("_before") / WEEKS_PER_YEAR).alias("usual_weekly"), "avg_rating",
        )
    )


def cross_category_links(records: DataFrame) -> DataFrame:
    """Pairs of top-level categories whose products are bought together, and how far above chance (``lift``).

    Links are counted per category and linked product before the second join,
    so a product that everything links to brings one row per category.
    """
    tops = top_level_categories(records)
    links = warehouse.related_bought(records).select("product_asin", "related_asin").distinct()
    outgoing = (
        links.where("product_asin != related_asin")
        .join(tops.select(F.col("asin").alias("product_asin"), F.col("top_category").alias("from_category")), "product_asin")
        .groupBy("from_category", "related_asin").agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = (
        outgoing.join(tops.select(F.col("asin").alias("related_asin"), F.col("top_category").alias("to_category")), "related_asin")
        .groupBy("from_category", "to_category").agg(F.sum("_n").alias("link_count"))
    )

    def total(*by: str):
        return F.sum("link_count").over(Window.partitionBy(*(by or [F.lit(0)]))).cast("double")

    # One row per pair of top-level categories is left, so the grand total fits one task.
    lift = F.col("link_count") * total() / (total("from_category") * total("to_category"))
    return pairs.select("from_category", "to_category", "link_count", lift.alias("lift"))


def top_categories_revisions(
    review_lines: DataFrame, product_categories: DataFrame, published: datetime, k: int = 5
) -> DataFrame:
    """Places among a month's ``k`` best categories that changed through reviews arriving after ``published``.

    ``published`` is a time with its zone. Only months that had ended by then are compared.
    """
    month_start = published.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    ended = review_lines.where(F.col("unixReviewTime") < int(month_start.timestamp()))

    def edition(lines: DataFrame, name: str) -> DataFrame:
        ranked = marts.category_month_ratings(stg_reviews(lines), product_categories)
        return ranked.where(F.col("category_rank") <= k).select(
            "year_month", "category_name", F.col("category_rank").cast("bigint").alias(f"{name}_position"),
            F.col("avg_category_rating").alias(f"{name}_rating"),
        )

    old = edition(ended.where(F.col("created_at") < F.lit(published)), "old")
    return (
        old.join(edition(ended, "new"), ["year_month", "category_name"], "full")
        .where(~F.col("old_position").eqNullSafe(F.col("new_position")))
        .select("year_month", "category_name", "old_position", "new_position", "old_rating", "new_rating")
    )
