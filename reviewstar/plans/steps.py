"""Named intermediate steps of the staging models and the two marts.

Each function returns one step of the model chain as a relation of its own,
so a data team can inspect, test or reuse it: the exploded link rows, the
per-pair counts, the ranked links, the joins of the monthly ranking, and the
column rules (JSON extraction, safe casts, trimming, month keys, labels,
keys). The marts in ``marts.py`` compose the same rules without
materialising these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.keys import surrogate_key
from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import epoch_date, review_instant, year_month
from reviewstar.operators.ranking import with_position
from reviewstar.plans import marts, warehouse
from reviewstar.plans.staging import REVIEW_KEY, category_occurrences
from reviewstar.tables import TableStore

# ---------------------------------------------------------------- reviews side


def renamed_reviews(staged: DataFrame) -> DataFrame:
    """Staged reviews projected and renamed to the fact's vocabulary (item, rating)."""
    return staged.select("reviewerID", F.col("asin").alias("item"), F.col("overall").alias("rating"), "unixReviewTime")


def reviews_with_month(staged: DataFrame) -> DataFrame:
    """Staged reviews whose month key is not NULL, with the key."""
    return staged.withColumn("year_month", year_month("unixReviewTime")).where(F.col("year_month").isNotNull())


def review_instants(staged: DataFrame) -> DataFrame:
    """Epoch seconds next to the UTC instant they denote."""
    return staged.select(*REVIEW_KEY, review_instant("unixReviewTime").alias("event_timestamp"))


def review_calendar(staged: DataFrame) -> DataFrame:
    """UTC year, month and the unpadded month key of every staged review time."""
    d = epoch_date("unixReviewTime")
    return staged.select(
        "unixReviewTime", F.year(d).alias("year"), F.month(d).alias("month"), year_month("unixReviewTime").alias("year_month")
    ).distinct()


def review_keys(staged: DataFrame) -> DataFrame:
    """The surrogate key of each staged review beside its natural key."""
    return staged.select(surrogate_key(*REVIEW_KEY).alias("review_id"), *REVIEW_KEY)


def bridged_product_months(staged: DataFrame, records: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Product-month ratings fanned out to the product's categories through the bridge (by key).

    With a ``store`` both sides are kept as tables bucketed by product, which this
    and every later join of theirs merges bucket by bucket, without a shuffle.
    """
    bridge = warehouse.fact_product_category(records)
    pm = marts.product_month_ratings(staged)
    if store:
        pm = store.write_bucketed(pm, "product_months_by_product", "asin")
        bridge = store.write_bucketed(bridge, "categories_by_product", "product_asin").hint("merge")
    return pm.join(bridge, pm["asin"] == bridge["product_asin"]).drop("product_asin")


def top_category_ids(staged: DataFrame, records: DataFrame, k: int = 5) -> DataFrame:
    """Category keys ranked per month by mean of product means, review total and name, cut at ``k``."""
    dim = warehouse.dim_category(records)
    agg = bridged_product_months(staged, records).groupBy("category_id", "year_month").agg(
        F.round(F.avg("avg_rating"), marts.ROUND_DIGITS).alias("avg_category_rating"),
        F.sum("num_ratings").cast("bigint").alias("review_count"),
    )
    order = [F.col("avg_category_rating").desc_nulls_last(), F.col("review_count").desc(), F.col("category_name").asc()]
    ranked = with_position(agg.join(dim, "category_id"), ["year_month"], order, "category_rank")
    return ranked.where((F.col("category_rank") <= k) & F.col("year_month").isNotNull()).drop("category_name")


def decoded_top_categories(staged: DataFrame, records: DataFrame) -> DataFrame:
    """The ranked category keys decoded back to names through the dimension."""
    dim = warehouse.dim_category(records)
    return top_category_ids(staged, records).join(dim, "category_id")


def month_labels(top: DataFrame) -> DataFrame:
    """The label text of each ranked row: 'Top ' and the rank, beside the month key."""
    return top.select(
        "year_month", "category_rank", F.concat(F.lit("Top "), F.col("category_rank").cast("string")).alias("label")
    )


# ---------------------------------------------------------------- metadata side


def bridge_by_lookup(records: DataFrame) -> DataFrame:
    """The product-category bridge built by looking each name up in the dimension."""
    pairs = category_occurrences(records).distinct()
    dim = warehouse.dim_category(records)
    return pairs.join(dim, "category_name").select(F.col("asin").alias("product_asin"), "category_id")


def scalar_fields(records: DataFrame) -> DataFrame:
    """Scalar text fields of each parsed line: asin, title, description, image URL."""
    return records.select("asin", "title", "description", F.col("im_url").alias("imUrl"))


def array_fields(records: DataFrame) -> DataFrame:
    """The related-product lists of each parsed line, elements decoded and untrimmed."""
    return records.select("asin", F.col("also_bought").alias("also_bought_array"),
                          F.col("buy_after_viewing").alias("buy_after_viewing_array"))


def category_path_lists(records: DataFrame) -> DataFrame:
    """Each parsed line's category paths, every path parsed as its own list."""
    return records.select("asin", "category_paths")


def decoded_links(records: DataFrame) -> DataFrame:
    """Every bought-after-viewing element, decoded from its JSON text (NULL stays NULL)."""
    return records.select("asin", F.posexplode("buy_after_viewing").alias("position", "viewed_product"))


def cast_fields(records: DataFrame) -> DataFrame:
    """Price as double and sales rank as bigint under the safe-cast rules."""
    return records.select("asin", "price", F.col("sales_rank").alias("salesRank"))


def trimmed_links(records: DataFrame) -> DataFrame:
    """Each distinct link element beside its whitespace-trimmed form."""
    links = records.select(F.explode("buy_after_viewing").alias("raw")).union(
        records.select(F.explode("also_bought").alias("raw"))
    )
    return links.distinct().select("raw", strip_whitespace("raw").alias("trimmed"))


def exploded_links(records: DataFrame) -> DataFrame:
    """One row per staged row and bought-after-viewing element: (asin, viewed_after_product).

    This is the staged view's fan-out, kept for inspection; the mart itself
    weights each line's links by its category occurrences instead.
    """
    occ = category_occurrences(records.where(F.col("buy_after_viewing").isNotNull()), "buy_after_viewing")
    links = occ.select("asin", F.explode("buy_after_viewing").alias("_link"))
    return links.select("asin", strip_whitespace("_link").alias("viewed_after_product"))


def link_counts(records: DataFrame) -> DataFrame:
    """(asin, viewed_after_product, view_count) as the mart counts them."""
    return marts.bought_after_viewing_counts(records)


def ranked_links(records: DataFrame) -> DataFrame:
    """Every counted link with its rank within the product (count descending, then link)."""
    order = [F.col("view_count").desc(), F.col("viewed_after_product").asc_nulls_last()]
    return with_position(link_counts(records), ["asin"], order, "rank")


def top_links(records: DataFrame, k: int = 5) -> DataFrame:
    """The ranked links cut to the first ``k`` per product."""
    return ranked_links(records).where(F.col("rank") <= k)


def link_structs(records: DataFrame) -> DataFrame:
    """Each counted link packed as the mart's (viewed_after_product, view_count) struct."""
    return link_counts(records).select("asin", F.struct("viewed_after_product", "view_count").alias("link"))


def top_link_arrays(records: DataFrame, k: int = 5) -> DataFrame:
    """Per product, its top ``k`` link structs as an array ordered by rank."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "viewed_after_product", "view_count")))
    return top_links(records, k).groupBy("asin").agg(
        F.transform(ordered, lambda e: F.struct(e["viewed_after_product"], e["view_count"])).alias("top_links")
    )


def links_with_details(records: DataFrame, k: int = 5) -> DataFrame:
    """The top links joined back to the staged detail rows (title, category, price) of their product."""
    details = category_occurrences(records, "title", "price").select(
        "asin", "title", F.col("category_name").alias("categories"), "price"
    )
    return top_links(records, k).join(details, "asin")


def stamp_load_time(rows: DataFrame, loaded_at) -> DataFrame:
    """Rows stamped with one load time in ``created_at`` (the same instant for every row of a load)."""
    return rows.withColumn("created_at", F.lit(loaded_at).cast("timestamp"))
