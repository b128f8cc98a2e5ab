"""Named jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(``review_lines``, ``product_lines``, ``source_manifest``, ``landed_files``)
and returns a DataFrame. Jobs whose result is a stored model write it under
the session's output root (``TableStore.for_job``) and return the stored rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.functions.product_json import parse_product_lines, product_records
from reviewstar import pipeline
from reviewstar.plans import (
    behaviour, catalog, discovery, incremental, links, marts, quality, staging, steps, warehouse,
)
from reviewstar.sources import archives, exports
from reviewstar.session import materialize
from reviewstar.tables import DATASET, TableStore, read_table


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review lines as loaded."""
    return read_table(spark, data_dir, "review_lines")


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw product-metadata lines as loaded."""
    return read_table(spark, data_dir, "product_lines")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_reviews(review_lines(spark, data_dir))


def parsed_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metadata line parsed once and stored in the checkpoint folder.

    All product-side jobs start from these stored rows: the JSON parse, the
    costliest step per line, runs once per job however many fields and
    branches read it.
    """
    lines = product_lines(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        # A small dump arrives as fewer splits than cores; spread the per-line
        # parse over all of them. Large dumps already scan as many splits.
        lines = lines.repartition(cores)
    return materialize(parse_product_lines(lines))


def records_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed metadata lines that are records with a string asin, parsed once per call."""
    return product_records(None, parsed_product_lines(spark, data_dir))


def _mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.product_categories(records_of(spark, data_dir))


# ------------------------------------------------------------------ staging and warehouse


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (reviewerID, asin, overall, unixReviewTime) of the raw reviews."""
    return _reviews(spark, data_dir)


def stg_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed product lines, one row per category occurrence."""
    return staging.stg_metadata_from_records(records_of(spark, data_dir))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review fact, stored as a table."""
    store = TableStore.for_job(spark, "fact_reviews")
    return store.write(warehouse.fact_reviews(_reviews(spark, data_dir)), "fact_reviews")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension, stored as a table."""
    store = TableStore.for_job(spark, "dim_category")
    return store.write(warehouse.dim_category(records_of(spark, data_dir)), "dim_category")


def fact_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-category bridge, stored beside the dimension it refers to."""
    store = TableStore.for_job(spark, "fact_product_category")
    records = records_of(spark, data_dir)
    store.write(warehouse.dim_category(records), "dim_category")
    return store.write(warehouse.fact_product_category(records), "fact_product_category")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension (latest line per asin), stored as a table."""
    store = TableStore.for_job(spark, "dim_product")
    return store.write(warehouse.dim_product(records_of(spark, data_dir)), "dim_product")


def related_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also-bought edges."""
    return warehouse.related_bought(records_of(spark, data_dir))


def related_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought-after-viewing edges."""
    return warehouse.related_viewed(records_of(spark, data_dir))


def fact_related_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled product edges, stored as a table."""
    store = TableStore.for_job(spark, "fact_related_product")
    return store.write(warehouse.fact_related_product(records_of(spark, data_dir)), "fact_related_product")


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the staged views and stored models, then report each relation's row count.

    Staging stays lazy (session views); the fact, dimension and bridge are
    written as tables and replaced whole on every run.
    """
    store = TableStore.for_job(spark, "star_schema", root)
    stg_r = store.publish_view(_reviews(spark, data_dir), "stg_reviews")
    records = records_of(spark, data_dir)
    store.publish_view(staging.stg_metadata_from_records(records), "stg_metadata")
    fact = store.write(warehouse.fact_reviews(stg_r), "fact_reviews")
    dim = store.write(warehouse.dim_category(records), "dim_category")
    bridge = store.write(warehouse.fact_product_category(records), "fact_product_category")
    occurrences = records.select(
        F.lit("stg_metadata").alias("relation"),
        F.aggregate("category_paths", F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p)).alias("_n"),
    ).groupBy("relation").agg(F.sum("_n").cast("bigint").alias("row_count"))
    counts = [
        fact.select(F.lit("stg_reviews").alias("relation"), F.count(F.lit(1)).alias("row_count")),
        fact.select(F.lit("fact_reviews").alias("relation"), F.count(F.lit(1)).alias("row_count")),
        dim.select(F.lit("dim_category").alias("relation"), F.count(F.lit(1)).alias("row_count")),
        bridge.select(F.lit("fact_product_category").alias("relation"), F.count(F.lit(1)).alias("row_count")),
    ]
    result = occurrences
    for c in counts:
        result = result.unionByName(c)
    return result


# ------------------------------------------------------------------ marts


def product_month_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and distinct review count per product and month."""
    return marts.product_month_ratings(_reviews(spark, data_dir))


def category_month_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category-month mean of product means, total and rank."""
    return marts.category_month_ratings(_reviews(spark, data_dir), _mapping(spark, data_dir))


def top_categories_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best categories of each month, stored as a table sorted by month text and rank."""
    store = TableStore.for_job(spark, "top_categories_by_month")
    mart = marts.top_categories_by_month(_reviews(spark, data_dir), _mapping(spark, data_dir))
    return store.write(mart, "dm_rating_top_five_categories")


def top_rating_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categories of each month whose mean rose most since the month before."""
    return marts.top_rating_increase(_reviews(spark, data_dir), _mapping(spark, data_dir))


def top_products_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated products per category and month."""
    return marts.top_products_by_category_month(_reviews(spark, data_dir), _mapping(spark, data_dir))


def top_bought_after_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five bought-after-viewing links per product row group, counted per category occurrence."""
    return marts.top_bought_after_viewing(records_of(spark, data_dir))


def top_bought_after_viewing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five distinct bought-after-viewing links per product, each link list counted once."""
    return marts.top_bought_after_viewing_dedupe(records_of(spark, data_dir))


# ------------------------------------------------------------------ review reports


def validate_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw metadata lines into a clean table and a quarantine table with reasons; return the quarantine."""
    store = TableStore.for_job(spark, "validate_product_lines")
    checked = store.write(quality.product_reasons(parsed_product_lines(spark, data_dir)), "_checked_products")
    store.write(checked.where(F.size("reasons") == 0).drop("reasons"), "product_lines_clean")
    return store.write(checked.where(F.size("reasons") > 0), "product_lines_quarantine")


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids claimed by several metadata lines, and lines without an id."""
    return quality.primary_key_check(parsed_product_lines(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """References from reviews and link lists to products with no metadata line."""
    return quality.foreign_key_check(review_lines(spark, data_dir), records_of(spark, data_dir))


# ------------------------------------------------------------------ catalog reports


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names that differ only in case or surrounding whitespace."""
    return catalog.category_name_variants(records_of(spark, data_dir))


def category_hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child category edges recovered from the paths, with product counts."""
    return catalog.category_hierarchy_edges(records_of(spark, data_dir))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price spread of the products in each category."""
    return catalog.category_price_stats(records_of(spark, data_dir))


def sales_rank_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked products in each sales-rank category."""
    return catalog.sales_rank_leaders(records_of(spark, data_dir))


def rating_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of each star value per category."""
    return catalog.rating_histogram_by_category(_reviews(spark, data_dir), _mapping(spark, data_dir))


def monthly_volume_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and reviewers per top-level category and month."""
    return catalog.monthly_volume_by_top_category(
        _reviews(spark, data_dir), staging.top_level_categories(records_of(spark, data_dir))
    )


def yearly_top_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean rating and review count per top-level category and year."""
    return catalog.yearly_top_category_ratings(
        _reviews(spark, data_dir), staging.top_level_categories(records_of(spark, data_dir))
    )


def top_reviewers_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active reviewers of each top-level category."""
    return catalog.top_reviewers_by_top_category(
        _reviews(spark, data_dir), staging.top_level_categories(records_of(spark, data_dir))
    )


# ------------------------------------------------------------------ manifest and landing folder


def decompress_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed '.gz' files that are empty, not gzip, or damaged, stored as a failure list."""
    landed = read_table(spark, data_dir, "landed_files").select("path", "content")
    return TableStore.for_job(spark, "decompress_failures").write(archives.archive_failures(landed), "decompress_failures")


def bulk_decompress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid landed archive decompressed to a plain file; one row per line written."""
    store = TableStore.for_job(spark, "bulk_decompress")
    landed = read_table(spark, data_dir, "landed_files").select("path", "content")
    return pipeline.decompress(spark, landed, store, store.path("landing"))


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables, star schema, marts and staging views in one dataset, described as another session finds them."""
    store = TableStore.for_job(spark, "publish_warehouse")
    dataset = f"{DATASET}_warehouse"
    names = pipeline.publish_warehouse(review_lines(spark, data_dir), product_lines(spark, data_dir), store, dataset)
    return pipeline.describe_relations(spark.newSession(), names, dataset)


def export_top_categories_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly top-five mart as one CSV file and return the file's rows as read back."""
    store = TableStore.for_job(spark, "export_top_categories_csv")
    mart = marts.top_categories_by_month(_reviews(spark, data_dir), _mapping(spark, data_dir))
    target = store.path("dm_rating_top_five_categories.csv")
    exports.write_single_csv(spark, mart, target, store.path("_csv_parts"))
    return exports.read_csv_lines(spark, target)


# ------------------------------------------------------------------ graphs


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every category with the shortest distance."""
    return links.category_ancestors(records_of(spark, data_dir))


def product_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the related-product graph."""
    return links.product_link_components(records_of(spark, data_dir))


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the bought-after-viewing graph."""
    return links.product_link_rank(records_of(spark, data_dir))


def two_hop_after_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step bought-after-viewing candidates that the one-hop mart misses."""
    return links.two_hop_after_viewing(records_of(spark, data_dir))


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that list each other, per link kind."""
    return links.reciprocal_links(records_of(spark, data_dir))


# ------------------------------------------------------------------ approximate answers and discovery


def approx_distinct_reviewers_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per category and month."""
    return discovery.approx_distinct_reviewers_by_category_month(review_lines(spark, data_dir), _mapping(spark, data_dir))


def approx_rating_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and median of star ratings per category."""
    return discovery.approx_rating_quantiles_by_category(_reviews(spark, data_dir), _mapping(spark, data_dir))


def approx_top_linked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products receiving a large share of all related-product links."""
    return discovery.approx_top_linked_products(records_of(spark, data_dir))


def sample_reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of distinct reviews from every month."""
    return discovery.sample_reviews_by_month(_reviews(spark, data_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs reviewed by at least three common reviewers."""
    return discovery.co_reviewed_products(review_lines(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of nearly identical review texts."""
    return discovery.near_duplicate_reviews(review_lines(spark, data_dir))


def frequent_link_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of also-bought lists."""
    return discovery.frequent_link_itemsets(records_of(spark, data_dir))


# ------------------------------------------------------------------ incremental tables


def merge_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged review counters merged from daily arrival batches, resuming where the last run stopped."""
    store = TableStore.for_source(spark, "merge_review_batches", data_dir)
    return incremental.merge_review_batches(review_lines(spark, data_dir), store)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension upserted from daily batches of metadata lines."""
    store = TableStore.for_source(spark, "upsert_dim_product", data_dir)
    return incremental.upsert_dim_product(records_of(spark, data_dir), store)


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each product's title and price with its validity interval."""
    return incremental.dim_product_history(records_of(spark, data_dir))


# ------------------------------------------------------------------ learned models


# ------------------------------------------------------------------ model steps and table handling


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged reviews twice as one catalog table; the second write replaces the first whole."""
    store = TableStore.for_job(spark, "table_overwrite")
    store.write_named(_reviews(spark, data_dir), "staged_reviews")
    return store.write_named(_reviews(spark, data_dir), "staged_reviews")


def view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging relations as lasting catalog views over the raw tables and read one back by name."""
    store = TableStore.for_job(spark, "view_publish")
    store.write_named(review_lines(spark, data_dir), "raw_reviews")
    store.write_named(product_lines(spark, data_dir), "raw_metadata")
    store.write_view("stg_reviews", staging.REVIEWS_VIEW.format(table=f"{DATASET}.raw_reviews"))
    return store.write_view("stg_metadata", staging.metadata_view(f"{DATASET}.raw_metadata"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the category dimension as a catalog table and read it back by name."""
    store = TableStore.for_job(spark, "table_scan")
    store.write_named(warehouse.dim_category(records_of(spark, data_dir)), "dim_category")
    return spark.table(f"{DATASET}.dim_category")


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw metadata lines stamped with one load time."""
    lines = product_lines(spark, data_dir).select("json_string")
    return steps.stamp_load_time(lines, datetime.now(timezone.utc))


def renamed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews projected and renamed (item, rating)."""
    return steps.renamed_reviews(_reviews(spark, data_dir))


def reviews_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews with a non-NULL month key."""
    return steps.reviews_with_month(_reviews(spark, data_dir))


def top_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category keys ranked per month and cut at five (rank <= 5 and month not NULL)."""
    return steps.top_category_ids(_reviews(spark, data_dir), records_of(spark, data_dir))


def exploded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged row and bought-after-viewing element."""
    return steps.exploded_links(records_of(spark, data_dir))


def category_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (product, category name) occurrence, from nested category paths."""
    return staging.category_occurrences(records_of(spark, data_dir))


def bridge_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge built by looking category names up in the dimension."""
    return steps.bridge_by_lookup(records_of(spark, data_dir))


def bridged_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-month ratings joined to the product-category bridge."""
    store = TableStore.for_job(spark, "bridged_product_months")
    return steps.bridged_product_months(_reviews(spark, data_dir), records_of(spark, data_dir), store)


def decoded_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked category keys decoded to names through the dimension."""
    return steps.decoded_top_categories(_reviews(spark, data_dir), records_of(spark, data_dir))


def links_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top links joined back to their product's staged detail rows."""
    return steps.links_with_details(records_of(spark, data_dir))


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought-after-viewing pair counts as the mart counts them."""
    return steps.link_counts(records_of(spark, data_dir))


def ranked_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted link ranked within its product."""
    return steps.ranked_links(records_of(spark, data_dir))


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked links cut to five per product."""
    return steps.top_links(records_of(spark, data_dir))


def top_link_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the ordered array of its top five link structs."""
    return steps.top_link_arrays(records_of(spark, data_dir))


def link_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted link as a (viewed_after_product, view_count) struct."""
    return steps.link_structs(records_of(spark, data_dir))


def scalar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar text fields of each parsed metadata line."""
    return steps.scalar_fields(records_of(spark, data_dir))


def array_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-product lists of each parsed metadata line."""
    return steps.array_fields(records_of(spark, data_dir))


def category_path_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed line's category paths as lists of names."""
    return steps.category_path_lists(records_of(spark, data_dir))


def decoded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought-after-viewing elements decoded from JSON text, with their positions."""
    return steps.decoded_links(records_of(spark, data_dir))


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and sales rank under the safe-cast rules."""
    return steps.cast_fields(records_of(spark, data_dir))


def review_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review epoch seconds next to their UTC instants."""
    return steps.review_instants(_reviews(spark, data_dir))


def review_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month and month key of every review time."""
    return steps.review_calendar(_reviews(spark, data_dir))


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'Top n' labels of the monthly ranking."""
    return steps.month_labels(steps.top_category_ids(_reviews(spark, data_dir), records_of(spark, data_dir)))


def trimmed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct link element beside its trimmed form."""
    return steps.trimmed_links(records_of(spark, data_dir))


def review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of each staged review beside its natural key."""
    return steps.review_keys(_reviews(spark, data_dir))


# ------------------------------------------------------------------ further reports


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category means with a 3-month moving mean and the change from the month before."""
    return catalog.category_rating_trend(marts.category_month_ratings(_reviews(spark, data_dir), _mapping(spark, data_dir)))


def reviewer_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's reviews per top-level category and their share of the reviewer's reviews."""
    return catalog.reviewer_category_affinity(
        _reviews(spark, data_dir), staging.top_level_categories(records_of(spark, data_dir))
    )


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and pooled mean rating per price band and top-level category."""
    records = records_of(spark, data_dir)
    return catalog.price_band_ratings(
        _reviews(spark, data_dir), warehouse.dim_product(records), staging.top_level_categories(records)
    )


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers of each monthly cohort still write reviews in later months."""
    return behaviour.reviewer_retention(review_lines(spark, data_dir))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of review text length per star rating."""
    return behaviour.review_length_by_rating(review_lines(spark, data_dir))


def review_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product got far more reviews than usual."""
    return behaviour.review_spikes(review_lines(spark, data_dir))


def cross_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level categories bought together more often than chance."""
    return behaviour.cross_category_links(records_of(spark, data_dir))


def top_categories_revisions(
    spark: SparkSession, data_dir: str, published: datetime = datetime(2014, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Monthly top-five places that changed because reviews arrived after publication."""
    return behaviour.top_categories_revisions(review_lines(spark, data_dir), _mapping(spark, data_dir), published)
