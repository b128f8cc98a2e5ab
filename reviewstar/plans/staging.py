"""Staging layer: deduplicated reviews and parsed, flattened product metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.product_json import (
    INTEGER_TYPES, NUMBER_TYPES, PLAIN_DECIMAL, PLAIN_INTEGER, WHOLE_OBJECT, product_records, record_list_sql, sql_text,
)

REVIEW_KEY = ["reviewerID", "asin", "overall", "unixReviewTime"]

# The staged reviews as a query over a raw review table, for a lasting view.
REVIEWS_VIEW = "SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM {table}"


def metadata_view(table: str) -> str:
    """``stg_metadata`` as a query over a table of unparsed lines, for a lasting view.

    The parse runs inside a generator, which the optimizer cannot repeat for every
    field that reads its result.
    """
    name_lists = "transform(cast(try_variant_get(p.categories, '$', 'array<variant>') AS array<variant>), x -> try_variant_get(x, '$', 'array<string>'))"
    is_text = "schema_of_variant({0}) = 'STRING'"
    is_number = f"schema_of_variant({{0}}) RLIKE {sql_text(NUMBER_TYPES)}"
    as_text = f"CASE WHEN {is_text} OR {is_number} THEN variant_get({{0}}, '$', 'string') END"
    cast_text = "CASE WHEN {type} THEN try_variant_get({0}, '$', '{to}') WHEN " + is_text + (
        " AND variant_get({0}, '$', 'string') RLIKE {plain} THEN try_cast(variant_get({0}, '$', 'string') AS {to}) END")
    price = cast_text.format("p.price", type=is_number.format("p.price"), to="double", plain=sql_text(PLAIN_DECIMAL))
    is_integer = f"schema_of_variant(p.salesRank) RLIKE {sql_text(INTEGER_TYPES)}"
    rank = cast_text.format("p.salesRank", type=is_integer, to="bigint", plain=sql_text(PLAIN_INTEGER))
    return f"""
        SELECT variant_get(p.asin, '$', 'string') AS asin, categories, {as_text.format("p.description")} AS description,
               {as_text.format("p.title")} AS title, {price} AS price, {rank} AS salesRank, {as_text.format("p.imUrl")} AS imUrl,
               try_variant_get(p.related, '$.also_bought', 'array<string>') AS also_bought_array,
               try_variant_get(p.related, '$.buy_after_viewing', 'array<string>') AS buy_after_viewing_array
        FROM (
            SELECT found[0] AS p FROM {table}
            LATERAL VIEW explode(filter(array({record_list_sql("json_string")}), x -> size(x) = 1)) AS found
            WHERE json_string RLIKE {sql_text(WHOLE_OBJECT)}
        ) LATERAL VIEW explode(flatten(filter({name_lists}, x -> x IS NOT NULL))) AS categories
        WHERE schema_of_variant(p.asin) = 'STRING' AND categories IS NOT NULL"""


def stg_reviews(review_lines: DataFrame) -> DataFrame:
    """One row per distinct (reviewerID, asin, overall, unixReviewTime).

    NULLs compare equal, so re-deliveries that differ only in text, votes or
    arrival time collapse into one review. Values are kept exactly as given.
    The distinct shuffles on all four columns, which spreads a hot product
    over many tasks, and map-side deduplication shrinks it first.
    """
    return review_lines.select(*REVIEW_KEY).distinct()


def category_occurrences(records: DataFrame, *extra: str) -> DataFrame:
    """One row per (line, path, name): every name at every level of every path, repeats kept.

    ``records`` are parsed lines with a string asin; ``extra`` columns are carried along.
    """
    paths = records.select("asin", *extra, F.explode("category_paths").alias("_path"))
    return paths.select("asin", *extra, F.explode("_path").alias("category_name"))


def stg_metadata(product_lines: DataFrame) -> DataFrame:
    """Parsed product lines flattened to one row per category occurrence.

    Lines that are not records or lack a string asin give no row, nor do lines
    without categories; repeated lines give repeated rows.
    """
    return stg_metadata_from_records(product_records(product_lines))


def stg_metadata_from_records(recs: DataFrame) -> DataFrame:
    """``stg_metadata`` from already parsed records (lines with a string asin)."""
    occ = category_occurrences(
        recs, "description", "title", "price", "sales_rank", "im_url", "also_bought", "buy_after_viewing"
    )
    return occ.select(
        "asin",
        F.col("category_name").alias("categories"),
        "description",
        "title",
        "price",
        F.col("sales_rank").alias("salesRank"),
        F.col("im_url").alias("imUrl"),
        F.col("also_bought").alias("also_bought_array"),
        F.col("buy_after_viewing").alias("buy_after_viewing_array"),
    )


def product_categories(records: DataFrame) -> DataFrame:
    """Distinct (asin, category_name) pairs over all parsed lines: the category mapping."""
    return category_occurrences(records).distinct()


def top_level_categories(records: DataFrame) -> DataFrame:
    """Distinct (asin, top_category): the first name of each category path."""
    return (
        records.select("asin", F.explode("category_paths").alias("_path"))
        .where(F.size("_path") > 0)
        .select("asin", F.col("_path")[0].alias("top_category"))
        .distinct()
    )


def latest_product_lines(records: DataFrame) -> DataFrame:
    """Each asin's latest line: latest created_at, then the greatest json_string.

    A max over a (created_at, json_string, payload) struct keeps one row per
    asin with partial aggregation, so a product with many lines never gathers
    them in one task.
    """
    payload = [c for c in records.columns if c not in ("asin", "created_at", "json_string")]
    best = F.max(F.struct("created_at", "json_string", *payload)).alias("_best")
    return records.groupBy("asin").agg(best).select("asin", "_best.*")
