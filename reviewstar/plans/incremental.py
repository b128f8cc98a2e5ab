"""Incremental maintenance: daily batches merged into stored tables, resumable after a stop.

A merged table lies in two folders. ``<name>/changes`` says what each day's batch
brought for each key, and ``<name>/table`` has the table itself, partitioned by a part
of its key. A run writes the changes of its new days to a partition of their own, then
rebuilds from the changes only those partitions of the table whose keys the days
touch; all other files stay as they are. The last day is recorded at the end.
Nothing is added to stored totals, and a run that starts from the same recorded day
replaces the same partition of changes. So a batch that a stop left half merged, or
that comes again, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.functions.time import epoch_date
from reviewstar.plans.staging import REVIEW_KEY
from reviewstar.session import path_exists
from reviewstar.tables import TableStore

PRODUCT_FIELDS = ["description", "title", "price", "im_url"]
PRODUCT_PARTS = 64  # partitions of the product table; a stored table keeps the number it began with


def batch_day(col: str = "created_at") -> Column:
    """UTC calendar day of an arrival timestamp."""
    return epoch_date(F.floor(F.unix_micros(col) / F.lit(1_000_000)))


def _last_day(store: TableStore, name: str):
    path = store.path(f"{name}/progress")
    if not path_exists(store.spark, path):
        return None
    return store.spark.read.schema("last_day date").parquet(path).agg(F.max("last_day")).first()[0]


def apply_batches(
    store: TableStore,
    name: str,
    rows: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the pending daily batches of ``rows`` into table ``name`` and return the whole table.

    ``rows`` carries a ``batch_day`` column; days up to the last recorded one are
    skipped. ``summarize`` gives each day's changes by key, with ``batch_day`` and the
    ``part`` of the table that holds the key; ``combine`` turns the changes of all
    days into table rows. A run after a long pause takes no more Spark jobs than
    one for a single day. Rows without an arrival day are merged anew on every run.
    """
    last_day = _last_day(store, name)
    is_pending = F.lit(True) if last_day is None else F.col("batch_day").isNull() | (F.col("batch_day") > F.lit(last_day))
    pending = rows.where(is_pending)
    newest, waiting = pending.agg(F.max("batch_day"), F.count(F.lit(1))).first()
    if not waiting and last_day is not None:
        return store.read_partitions(f"{name}/table", combine(summarize(pending)).schema).drop("part")
    since = F.when(F.col("batch_day").isNull(), "undated").otherwise(F.lit(f"after {last_day or 'nothing'}"))
    changes = store.replace_partitions(summarize(pending).withColumn("since", since), f"{name}/changes", "since")
    touched = [r[0] for r in changes.where(is_pending).select("part").distinct().collect()]
    table = store.replace_partitions(combine(changes.where(F.col("part").isin(touched))), f"{name}/table", "part")
    if newest is not None:
        store.spark.createDataFrame([(newest,)], "last_day date").write.mode("append").parquet(store.path(f"{name}/progress"))
    return table.drop("part")


def _review_changes(batch: DataFrame) -> DataFrame:
    """Per day and review its first and last arrival and its deliveries; a review's part is its month."""
    day = epoch_date("unixReviewTime")
    return batch.groupBy("batch_day", *REVIEW_KEY).agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("deliveries"),
    ).withColumn("part", F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)))


def _review_counters(changes: DataFrame) -> DataFrame:
    """One row per review over all days; NULL key parts group together."""
    return changes.groupBy(*REVIEW_KEY, "part").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("deliveries").alias("deliveries"),
    ).select(*REVIEW_KEY, "first_seen", "last_seen", "deliveries", "part")


def merge_review_batches(review_lines: DataFrame, store: TableStore) -> DataFrame:
    """Staged review counters kept current by merging daily arrival batches.

    The table is partitioned by the month of the review, so a day's batch, mostly
    recent reviews, leaves the partitions of earlier months alone.
    """
    rows = review_lines.select(*REVIEW_KEY, "created_at").withColumn("batch_day", batch_day())
    return apply_batches(store, "staged_reviews", rows, _review_changes, _review_counters)


def _product_changes(batch: DataFrame) -> DataFrame:
    """Per day each distinct metadata line with its latest arrival; a product's part is its hash.

    One row per line (rather than a list per product) lets Spark aggregate before the
    shuffle however many lines a product has.
    """
    latest = F.max(F.struct("created_at", "json_string", *PRODUCT_FIELDS)).alias("line")
    return batch.groupBy("batch_day", "asin", F.md5("json_string").alias("digest")).agg(latest).withColumn(
        "part", F.pmod(F.xxhash64("asin"), F.lit(PRODUCT_PARTS)).cast("int"))


def _products(changes: DataFrame) -> DataFrame:
    """One row per product: its latest line, and how many distinct lines it had."""
    lines = changes.groupBy("part", "asin", "digest").agg(F.max("line").alias("line"))
    return lines.groupBy("part", "asin").agg(F.max("line").alias("best"), F.count(F.lit(1)).alias("versions")).select(
        "asin", *[F.col(f"best.{c}").alias(c) for c in PRODUCT_FIELDS],
        F.col("best.created_at").alias("updated_at"), "versions", "part",
    )


def upsert_dim_product(records: DataFrame, store: TableStore) -> DataFrame:
    """The product dimension kept current from daily batches of parsed metadata lines.

    The winning line per asin is the latest (created_at, json_string); versions
    counts the distinct lines seen for the asin. Only partitions with products of
    the pending days are written again.
    """
    rows = records.select("asin", "created_at", "json_string", *PRODUCT_FIELDS).withColumn("batch_day", batch_day())
    return apply_batches(store, "dim_product", rows, _product_changes, _products)


HISTORY_BUCKET_MICROS = 3_600_000_000  # one hour of arrival time


def _previous_values(rows: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """Add ``_prev_<v>`` (the previous row's values per asin under ``order``) and ``_has_prev``.

    Rows are ordered inside (asin, hour-of-arrival) buckets, and the first row
    of a bucket takes the last row of the product's previous non-empty bucket
    from a per-bucket summary. No task ever holds more than one bucket of a
    product's rows plus one summary row per bucket, however many lines the
    product has.
    """
    bucket = F.floor(F.unix_micros("created_at") / F.lit(HISTORY_BUCKET_MICROS))
    rows = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy("asin", "_bucket").orderBy(*order)
    for v in values:
        rows = rows.withColumn(f"_in_prev_{v}", F.lag(v).over(inside))
    rows = rows.withColumn("_first_in_bucket", F.row_number().over(inside) == 1)
    last = F.max_by(F.struct(*values), F.struct(*order))
    summary = rows.groupBy("asin", "_bucket").agg(last.alias("_last"))
    summary = summary.withColumn("_prev_bucket_last", F.lag("_last").over(Window.partitionBy("asin").orderBy("_bucket")))
    joined = rows.join(summary.select("asin", "_bucket", "_prev_bucket_last"), ["asin", "_bucket"])
    first = F.col("_first_in_bucket")
    out = joined.withColumn(
        "_has_prev", F.when(first, F.col("_prev_bucket_last").isNotNull()).otherwise(F.lit(True))
    )
    for v in values:
        out = out.withColumn(f"_prev_{v}", F.when(first, F.col("_prev_bucket_last")[v]).otherwise(F.col(f"_in_prev_{v}")))
    return out.drop("_first_in_bucket", "_prev_bucket_last", *[f"_in_prev_{v}" for v in values])


def _next_start(starts: DataFrame) -> DataFrame:
    """Add ``valid_to``: the next version's ``valid_from`` per asin, bucketed like ``_previous_values``."""
    bucket = F.floor(F.unix_micros("valid_from") / F.lit(HISTORY_BUCKET_MICROS))
    starts = starts.withColumn("_bucket", bucket)
    inside = Window.partitionBy("asin", "_bucket").orderBy("valid_from", "json_string")
    starts = starts.withColumn("_in_next", F.lead("valid_from").over(inside))
    firsts = starts.groupBy("asin", "_bucket").agg(F.min_by("valid_from", F.struct("valid_from", "json_string")).alias("_first"))
    firsts = firsts.withColumn("_next_bucket_first", F.lead("_first").over(Window.partitionBy("asin").orderBy("_bucket")))
    joined = starts.join(firsts.select("asin", "_bucket", "_next_bucket_first"), ["asin", "_bucket"])
    return joined.withColumn("valid_to", F.coalesce("_in_next", "_next_bucket_first")).drop(
        "_bucket", "_in_next", "_next_bucket_first"
    )


def dim_product_history(records: DataFrame) -> DataFrame:
    """Type-2 history of each product's (title, price): one row per version with its validity interval.

    Lines are ordered per asin by (created_at, json_string); a line opens a
    version when its (title, price) differs from the previous line's (NULLs
    equal), which closes the open version at that moment. Exact repeats of a
    line are removed first, since they can never open a version. Ordering
    runs in hourly buckets stitched at their edges, so a product with a very
    large share of the lines is still spread over many tasks.
    """
    lines = records.select("asin", "created_at", "json_string", "title", "price").distinct()
    with_prev = _previous_values(lines, ["created_at", "json_string"], ["title", "price"])
    same = F.col("title").eqNullSafe(F.col("_prev_title")) & F.col("price").eqNullSafe(F.col("_prev_price"))
    starts = with_prev.where(~F.col("_has_prev") | ~same).select(
        "asin", "title", "price", F.col("created_at").alias("valid_from"), "json_string"
    )
    versions = _next_start(starts)
    return versions.select(
        "asin", "title", "price", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
