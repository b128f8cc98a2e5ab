"""Erasure requests: remove people's reviews from the stored tables for good.

The tables are partitioned by a hash of the reviewer, so a request rewrites only
the partitions that hold listed people. Spark replaces a partition's files, and no
older version is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.plans import marts, staging, warehouse
from reviewstar.session import materialize
from reviewstar.tables import TableStore

PARTS = 16
PART = "reviewer_part"
TABLES = {"raw_reviews": "raw_rows", "fact_reviews": "fact_rows"}
MART = "top_categories_by_month"


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("reviewerID"), F.lit(parts)).cast("int")


def store_reviews(raw_reviews: DataFrame, product_categories: DataFrame, store: TableStore, parts: int = PARTS) -> None:
    """Store the raw reviews, the review fact and the monthly mart in a form that rows can be erased from."""
    for name, rows in (("raw_reviews", raw_reviews), ("fact_reviews", warehouse.fact_reviews(staging.stg_reviews(raw_reviews)))):
        # Rebalancing splits the partition of a very busy reviewer over several files.
        rows.withColumn(PART, _part(parts)).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(store.path(name))
    _build_mart(product_categories, store)


def _build_mart(product_categories: DataFrame, store: TableStore) -> None:
    reviews = staging.stg_reviews(store.read("raw_reviews"))
    store.write(marts.top_categories_by_month(reviews, product_categories), MART)


def erase_reviewers(ids: DataFrame, product_categories: DataFrame, store: TableStore, parts: int = PARTS) -> DataFrame:
    """Remove all rows of the reviewers in ``ids`` (``reviewerID``), then rebuild the mart from the rest.

    Ids are compared exactly; rows without an id stay. Returns ``reviewerID,
    raw_rows, fact_rows``: how many rows each listed reviewer lost. If the job
    stops, running it again leaves the same tables; its counts then cover what
    was left to remove.
    """
    listed = materialize(ids.select("reviewerID").where(F.col("reviewerID").isNotNull()).distinct().withColumn(PART, _part(parts)))
    touched = [r[0] for r in listed.select(PART).distinct().collect()]  # at most ``parts`` numbers
    report = listed.select("reviewerID")
    for name, count in TABLES.items():
        own = store.read(name).where(F.col(PART).isin(touched))
        found = own.join(listed.select("reviewerID"), "reviewerID", "left_semi").groupBy("reviewerID").agg(F.count(F.lit(1)).alias(count))
        report = report.join(found, "reviewerID", "left")
    report = materialize(report.na.fill(0, list(TABLES.values())))
    for name in TABLES:
        table = store.read(name)
        columns = [c for c in table.columns if c != PART]
        rest = materialize(table.where(F.col(PART).isin(touched)).join(listed.select("reviewerID"), "reviewerID", "left_anti").select(*columns, PART))
        rest.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(store.path(name))
        left = {r[0] for r in rest.select(PART).distinct().collect()}
        for part in set(touched) - left:  # nothing is left to replace these partitions with
            rest.where(F.lit(False)).select(*columns).write.mode("overwrite").parquet(f"{store.path(name)}/{PART}={part}")
    _build_mart(product_categories, store)
    return report
