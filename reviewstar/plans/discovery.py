"""Approximate dashboards, sampling, and pattern discovery over reviews and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import year_month
from reviewstar.operators import sketches, similarity
from reviewstar.plans.quality import all_links
from reviewstar.plans.staging import REVIEW_KEY, latest_product_lines
from reviewstar.session import materialize

SAMPLE_SEED = 20140701
NEAR_DUP_MIN_WORDS = 30
NEAR_DUP_MIN_SIMILARITY = 0.7
# 20 bands of 5 rows: a pair at similarity 0.9 becomes a candidate with
# probability above 0.9999, one at 0.5 with about 0.47; candidates are then
# verified exactly.
NEAR_DUP_BANDS, NEAR_DUP_ROWS = 20, 5


def approx_distinct_reviewers_by_category_month(review_lines: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per (category, month) from mergeable HLL sketches.

    One sketch per (product, month) is built map-side, so the fan-out join to
    categories carries one small sketch per product-month instead of every
    review, and the sketches are unioned per category-month.
    """
    rows = review_lines.where(F.col("unixReviewTime").isNotNull() & F.col("reviewerID").isNotNull())
    per_product = sketches.distinct_sketch(
        rows.select("asin", year_month("unixReviewTime").alias("year_month"), "reviewerID"),
        ["asin", "year_month"], "reviewerID",
    )
    merged = sketches.merge_sketches(per_product.join(product_categories, "asin"), ["category_name", "year_month"])
    return merged.select("category_name", "year_month", F.round("estimate").cast("bigint").alias("approx_reviewers"))


def approx_rating_quantiles_by_category(reviews: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Quartiles and median of ratings per category, read off the category's rating histogram."""
    per_product = (
        reviews.where(F.col("overall").isNotNull())
        .groupBy("asin", "overall")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hist = per_product.join(product_categories, "asin").groupBy("category_name", "overall").agg(
        F.sum("n").alias("n")
    )
    q = sketches.histogram_quantiles(hist, ["category_name"], "overall", "n", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return q.select("category_name", F.col("n").cast("bigint").alias("n"), "p25", "p50", "p75")


def approx_top_linked_products(records: DataFrame, share: float = 0.005) -> DataFrame:
    """Products receiving at least ``share`` of all related-product links, with their link counts."""
    hitters = sketches.heavy_hitters(all_links(records), "asin", share)
    return hitters.select("asin", F.col("n").alias("est_links"))


def sample_reviews_by_month(reviews: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of distinct reviews: of every month, the ``fraction`` with the smallest seeded hash.

    The number kept is the exact share, rounded up or down by a hash of the
    month. Reviews are first counted by range of the hash, so only the range in
    which a month's share ends has to be put in order.
    """
    place = F.xxhash64(F.lit(seed), *REVIEW_KEY)
    timed = reviews.where(F.col("unixReviewTime").isNotNull()).select(
        *REVIEW_KEY, year_month("unixReviewTime").alias("year_month"), place.alias("_place"), F.shiftright(place, 52).alias("_range")
    )
    month = Window.partitionBy("year_month")
    rounding = F.pmod(F.xxhash64(F.lit(seed), "year_month"), F.lit(1_000_000)) / F.lit(1_000_000)
    ranges = (
        timed.groupBy("year_month", "_range").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_share", F.floor(F.sum("_n").over(month) * F.lit(fraction) + rounding))
        .withColumn("_left", F.col("_share") - F.sum("_n").over(month.orderBy("_range")) + F.col("_n"))
        .where("_left > 0")
    )
    near = timed.join(ranges, ["year_month", "_range"])
    whole = near.where("_left >= _n")
    order = Window.partitionBy("year_month").orderBy("_place", *REVIEW_KEY)
    last = near.where("_left < _n").withColumn("_rank", F.row_number().over(order)).where("_rank <= _left")
    columns = [*REVIEW_KEY, "year_month"]
    return whole.select(*columns).unionByName(last.select(*columns))


def co_reviewed_products(review_lines: DataFrame, min_common: int = 3) -> DataFrame:
    """Product pairs with at least ``min_common`` common reviewers and their Jaccard similarity."""
    memberships = (
        review_lines.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
        .select("asin", "reviewerID")
        .distinct()
    )
    pairs = similarity.co_occurring_pairs(memberships, "asin", "reviewerID", min_common)
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("common").alias("common_reviewers"),
        (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("jaccard"),
    )


def near_duplicate_reviews(review_lines: DataFrame, min_similarity: float = NEAR_DUP_MIN_SIMILARITY) -> DataFrame:
    """Pairs of distinct review texts whose 3-word-shingle sets have Jaccard >= ``min_similarity``.

    MinHash banding proposes candidate pairs (texts sharing a band key); every
    candidate is then verified with the exact Jaccard of its shingle sets, so
    no reported pair is below the threshold.
    """
    words = F.size(F.regexp_extract_all("reviewText", F.lit(r"[\p{L}\p{Nd}]+"), 0))
    texts = review_lines.where(F.col("reviewText").isNotNull()).select("reviewText").distinct().where(
        words >= NEAR_DUP_MIN_WORDS
    )
    shingled = materialize(texts.select(
        F.sha2("reviewText", 256).alias("id"), "reviewText", similarity.shingle_hashes(F.col("reviewText")).alias("sh")
    ))
    bands = shingled.select("id", F.explode(similarity.minhash_bands(F.col("sh"), NEAR_DUP_BANDS, NEAR_DUP_ROWS)).alias("band"))
    candidates = (
        bands.select(F.col("id").alias("id_a"), "band")
        .join(bands.select(F.col("id").alias("id_b"), "band"), "band")
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    a = shingled.select(F.col("id").alias("id_a"), F.col("reviewText").alias("t_a"), F.col("sh").alias("sh_a"))
    b = shingled.select(F.col("id").alias("id_b"), F.col("reviewText").alias("t_b"), F.col("sh").alias("sh_b"))
    scored = candidates.join(a, "id_a").join(b, "id_b").withColumn("similarity", similarity.jaccard(F.col("sh_a"), F.col("sh_b")))
    kept = scored.where(F.col("similarity") >= min_similarity)
    return kept.select(
        F.least("t_a", "t_b").alias("text_a"), F.greatest("t_a", "t_b").alias("text_b"), "similarity"
    )


def link_baskets(records: DataFrame) -> DataFrame:
    """Each product's latest also-bought list as a basket of distinct trimmed ids; empty baskets dropped."""
    latest = latest_product_lines(records.select("asin", "created_at", "json_string", "also_bought"))
    items = F.array_distinct(F.filter(F.transform("also_bought", lambda x: strip_whitespace(x)),
                                      lambda x: x.isNotNull() & (x != "")))
    return latest.select("asin", items.alias("items")).where(F.size("items") > 0)


def frequent_link_itemsets(records: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets of also-bought baskets with Spark's parallel FP-growth.

    An itemset is frequent when at least ``ceil(min_support * baskets)``
    baskets contain it.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = link_baskets(records)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))
