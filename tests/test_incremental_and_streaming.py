"""Incremental merges resume exactly, and streaming jobs agree with their batch counterparts."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reviewstar import queries as q
from reviewstar.plans import incremental, staging
from reviewstar.tables import TableStore

UTC = dt.timezone.utc
KEY = ["reviewerID", "asin", "overall", "unixReviewTime"]


def _review_rows():
    # Made-up review lines over five arrival days, with exact repeats, re-deliveries,
    # NULL key parts and a line that arrives two years after its review.
    base = dt.datetime(2014, 3, 1, 8, tzinfo=UTC)
    rows = []
    for day in range(5):
        for i in range(12):
            t = base + dt.timedelta(days=day, hours=i)
            rows.append((f"R{i % 4}", f"P{(i + day) % 5}", float(i % 5 + 1), 1393632000 + 86400 * (i % 3), f"text {day}", t))
    rows.append(("R0", "P0", 1.0, 1393632000, "again", base + dt.timedelta(days=4, hours=20)))
    rows.append((None, "P1", None, None, "null key", base + dt.timedelta(days=1)))
    rows.append((None, "P1", None, None, "null key copy", base + dt.timedelta(days=3)))
    rows.append(("R9", "P9", 5.0, 1330000000, "late", base + dt.timedelta(days=2)))
    return rows


SCHEMA = "reviewerID string, asin string, overall double, unixReviewTime bigint, reviewText string, created_at timestamp"


@pytest.fixture()
def reviews(spark):
    return spark.createDataFrame(_review_rows(), SCHEMA)


def _expected_counters(reviews):
    return {
        tuple(r[:4]): tuple(r[4:])
        for r in reviews.groupBy(*KEY).agg(F.min("created_at"), F.max("created_at"), F.count(F.lit(1))).collect()
    }


def test_merge_review_batches_resumes_and_ignores_replays(spark, reviews):
    want = _expected_counters(reviews)
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"))
    days = reviews.select(incremental.batch_day().alias("d")).distinct().orderBy("d").collect()
    # A run that stops after the first two days ...
    first_two = reviews.where(incremental.batch_day() <= F.lit(days[1]["d"]))
    incremental.merge_review_batches(first_two, store)
    # ... then a restart over everything, then a rerun.
    resumed = incremental.merge_review_batches(reviews, store)
    got = {tuple(r[:4]): tuple(r[4:]) for r in resumed.collect()}
    assert got == want
    again = incremental.merge_review_batches(reviews, store)
    assert {tuple(r[:4]): tuple(r[4:]) for r in again.collect()} == want


def _partition_files(store, name):
    return {f.parent.name: f.name for f in Path(store.path(f"{name}/table")).glob("part=*/*.parquet")}


def test_merge_rewrites_only_touched_months_and_survives_a_stop(spark, reviews):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"))
    third = dt.date(2014, 3, 3)
    incremental.merge_review_batches(reviews.where(incremental.batch_day() <= F.lit(third)), store)
    before = _partition_files(store, "staged_reviews")
    assert set(before) == {"part=201202", "part=201403", "part=0"}

    def stopped(changes):
        raise RuntimeError("stopped between the day's changes and the table")

    rows = reviews.select(*KEY, "created_at").withColumn("batch_day", incremental.batch_day())
    with pytest.raises(RuntimeError):
        incremental.apply_batches(store, "staged_reviews", rows, incremental._review_changes, stopped)
    resumed = incremental.merge_review_batches(reviews, store)
    assert {tuple(r[:4]): tuple(r[4:]) for r in resumed.collect()} == _expected_counters(reviews)
    after = _partition_files(store, "staged_reviews")
    # The last two days bring no review of 2012.
    assert after["part=201202"] == before["part=201202"]
    assert after["part=201403"] != before["part=201403"]


def test_merge_of_an_empty_table_and_of_rows_without_arrival(spark, reviews):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"))
    assert incremental.merge_review_batches(reviews.limit(0), store).count() == 0
    undated = reviews.withColumn("created_at", F.when(F.col("asin") != "P1", F.col("created_at")))
    for _ in range(2):
        got = incremental.merge_review_batches(undated, store)
        assert {tuple(r[:4]): tuple(r[4:]) for r in got.collect()} == _expected_counters(undated)


def test_upsert_dim_product_matches_dimension(spark, data_root):
    d = f"{data_root}/odd"
    records = q.records_of(spark, d)
    store = TableStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    table = incremental.upsert_dim_product(records, store)
    dim = {r.asin: tuple(r) for r in q.dim_product(spark, d).collect()}
    got = {r.asin: tuple(r[:5]) for r in table.collect()}
    assert got == dim
    versions = {r.asin: r.n for r in records.groupBy("asin").agg(F.count_distinct("json_string").alias("n")).collect()}
    assert {r.asin: r.versions for r in table.collect()} == versions


def test_dim_product_history_intervals(spark):
    # Made-up lines of one product: a change, a repeat of the current values, a change back.
    t = [dt.datetime(2014, 1, d, tzinfo=UTC) for d in (1, 2, 3, 4)]
    rows = [
        ('{"asin": "A", "title": "One", "price": 1}', t[0]),
        ('{"asin": "A", "title": "Two", "price": 1}', t[1]),
        ('{"asin": "A", "title": "Two", "price": 1.0}', t[2]),
        ('{"asin": "A", "title": "One", "price": 1}', t[3]),
        ('{"asin": "B"}', t[0]),
    ]
    df = spark.createDataFrame(rows, "json_string string, created_at timestamp")
    got = sorted(tuple(r) for r in incremental.dim_product_history(q.product_records(df)).collect())
    naive = [x.replace(tzinfo=None) for x in t]
    assert got == [
        ("A", "One", 1.0, naive[0], naive[1], False),
        ("A", "One", 1.0, naive[3], None, True),
        ("A", "Two", 1.0, naive[1], naive[3], False),
        ("B", None, None, naive[0], None, True),
    ]


def _write_in_arrival_order(reviews, folder, slices=4):
    days = [r["d"] for r in reviews.select(incremental.batch_day().alias("d")).distinct().orderBy("d").collect()]
    chunk = max(len(days) // slices, 1)
    for i in range(0, len(days), chunk):
        part = reviews.where(incremental.batch_day().isin(days[i:i + chunk]))
        part.coalesce(1).write.mode("append").parquet(folder)


def _history_by_one_window(records):
    # Plain per-product window: the definition the bucketed job must reproduce.
    from pyspark.sql import Window

    lines = records.select("asin", "created_at", "json_string", "title", "price").distinct()
    order = Window.partitionBy("asin").orderBy("created_at", "json_string")
    changed = (F.row_number().over(order) == 1) | ~(
        F.col("title").eqNullSafe(F.lag("title").over(order)) & F.col("price").eqNullSafe(F.lag("price").over(order))
    )
    starts = lines.withColumn("_o", changed).where("_o")
    nxt = F.lead("created_at").over(Window.partitionBy("asin").orderBy("created_at", "json_string"))
    return starts.select("asin", "title", "price", F.col("created_at").alias("valid_from"), nxt.alias("valid_to"))


def test_bucketed_history_equals_one_window(spark, data_root):
    for scale in ("sf0.01", "odd"):
        records = q.records_of(spark, f"{data_root}/{scale}")
        got = {tuple(r)[:5] for r in incremental.dim_product_history(records).collect()}
        want = {tuple(r) for r in _history_by_one_window(records).collect()}
        assert got == want


def test_history_across_hour_buckets(spark):
    # Made-up lines of one product spread over several hours, with changes at bucket edges.
    base = dt.datetime(2014, 1, 1, tzinfo=UTC)
    seq = [("One", 1), ("One", 1), ("Two", 1), ("Two", 2), ("Two", 2), ("One", 1)]
    rows = [(f'{{"asin": "A", "title": "{t}", "price": {p}, "n": {i}}}', base + dt.timedelta(minutes=50 * i))
            for i, (t, p) in enumerate(seq)]
    df = spark.createDataFrame(rows, "json_string string, created_at timestamp")
    got = sorted((r.title, r.price, r.valid_from.minute + 60 * r.valid_from.hour, r.is_current)
                 for r in incremental.dim_product_history(q.product_records(df)).collect())
    assert got == sorted([("One", 1.0, 0, False), ("Two", 1.0, 100, False), ("Two", 2.0, 150, False), ("One", 1.0, 250, True)])
