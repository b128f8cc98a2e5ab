"""Mergeable summaries: distinct-count sketches, histogram quantiles, heavy hitters and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL with 2**14 buckets: relative standard error about 0.8%, so a 5% bound
# sits six standard errors out; small sets are held in the sketch's exact
# coupon list and estimated almost exactly.
HLL_LG_K = 14


def distinct_sketch(df: DataFrame, keys: list[str], value: str, alias: str = "sketch") -> DataFrame:
    """One HLL sketch of the distinct ``value``s per ``keys`` group (NULLs are ignored)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, HLL_LG_K).alias(alias))


def merge_sketches(df: DataFrame, keys: list[str], sketch: str = "sketch", alias: str = "estimate") -> DataFrame:
    """Union the sketches of each ``keys`` group and return the distinct-count estimate."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(alias))


def histogram_quantiles(hist: DataFrame, keys: list[str], value: str, count: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of each group from its value histogram ``(keys, value, count)``.

    The reported q-quantile is the smallest value whose cumulative count
    reaches ``q * n`` (at least the first value), which is always one of the
    values and has rank error 0. The histogram holds one row per distinct
    value, so the window per group is as small as the value domain.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum(count).over(w)).withColumn("_n", F.sum(count).over(Window.partitionBy(*keys)))
    picks = [
        F.min(F.when(F.col("_cum") >= F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1)), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return cum.groupBy(*keys).agg(F.first("_n").alias("n"), *picks)


def heavy_hitters(items: DataFrame, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    Counts are exact: a two-phase aggregation whose map side folds every
    task's rows per item, so the shuffle carries at most one row per item and
    task. The total is a scalar subquery over the counts.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total)
