"""Data-quality checks: quarantine rules, key uniqueness and orphan references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.product_json import LINK_LISTS
from reviewstar.functions.text import strip_whitespace


def product_reasons(parsed: DataFrame) -> DataFrame:
    """Every metadata line with the sorted, distinct reasons it cannot feed the models.

    ``parsed`` is the output of ``parse_product_lines``. An unparseable line
    carries that reason only. ``no_category`` covers a missing or empty
    ``categories`` and one whose lists hold no name at all.
    """
    p = parsed
    names = F.aggregate("category_paths", F.lit(0), lambda acc, path: acc + F.size(path))
    checks = [
        ("missing_asin", F.col("asin").isNull()),
        ("bad_price", F.col("price_present") & F.col("price").isNull()),
        ("no_category", F.col("category_paths").isNull() | (names == 0)),
        ("bad_category_path", F.coalesce(F.col("has_bad_path"), F.lit(False))),
    ]
    parsed_reasons = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull()))
    reasons = F.when(F.col("is_record"), parsed_reasons).otherwise(F.array(F.lit("unparseable")))
    return p.select("json_string", "created_at", reasons.alias("reasons"))


def primary_key_check(parsed: DataFrame) -> DataFrame:
    """Product ids claimed by more than one parsed line, plus one row for lines without an id.

    ``parsed`` is the output of ``parse_product_lines``.
    """
    p = parsed.where(F.col("is_record"))
    # Versions are told apart by a 128-bit digest of the line, so the distinct
    # count shuffles 16 bytes per line instead of lines of up to tens of kilobytes.
    agg = p.groupBy(F.col("asin").alias("key_value")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.unhex(F.md5("json_string"))).alias("distinct_versions"),
    )
    return agg.where((F.col("line_count") > 1) | F.col("key_value").isNull())


def foreign_key_check(review_lines: DataFrame, records: DataFrame) -> DataFrame:
    """References to products with no metadata line, per relationship, with their counts.

    References are pre-aggregated per key before the anti-join, so a hot
    product contributes one row per task instead of one per review.
    """
    known = records.select(F.col("asin").alias("orphan_key")).distinct()
    review_refs = review_lines.select(F.lit("review.asin").alias("relationship"), F.col("asin").alias("orphan_key"))
    link_refs = [
        records.select(F.lit(name).alias("relationship"), F.explode(name).alias("_ref"))
        .select("relationship", strip_whitespace("_ref").alias("orphan_key"))
        for name in ("also_bought", "buy_after_viewing")
    ]
    refs = review_refs.unionByName(link_refs[0]).unionByName(link_refs[1])
    counted = (
        refs.where(F.col("orphan_key").isNotNull() & (F.col("orphan_key") != ""))
        .groupBy("relationship", "orphan_key")
        .agg(F.count(F.lit(1)).alias("ref_count"))
    )
    return counted.join(known, "orphan_key", "left_anti").select("relationship", "orphan_key", "ref_count")


def all_links(records: DataFrame) -> DataFrame:
    """Every trimmed, non-empty element of the four related lists, repeats kept."""
    exploded = None
    for name in LINK_LISTS:
        part = records.select(F.explode(name).alias("_link")).select(strip_whitespace("_link").alias("asin"))
        exploded = part if exploded is None else exploded.unionByName(part)
    return exploded.where(F.col("asin").isNotNull() & (F.col("asin") != ""))
