"""The named model steps agree with each other and with the marts they make up."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from reviewstar import queries as q
from reviewstar.plans import steps


def test_steps_compose_into_the_marts(spark, data_root):
    d = f"{data_root}/sf0.01"
    exploded = collections.Counter((r.asin, r.viewed_after_product) for r in q.exploded_links(spark, d).collect())
    counts = {(r.asin, r.viewed_after_product): r.view_count for r in q.link_counts(spark, d).collect()}
    assert counts == dict(exploded)

    ranked = q.ranked_links(spark, d)
    assert ranked.groupBy("asin").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).where("m != n").count() == 0
    arrays = {r.asin: [tuple(x) for x in r.top_links] for r in q.top_link_arrays(spark, d).collect()}
    top = collections.defaultdict(list)
    for r in q.top_links(spark, d).orderBy("asin", "rank").collect():
        top[r.asin].append((r.viewed_after_product, r.view_count))
    assert arrays == dict(top)

    by_lookup = {tuple(r) for r in q.bridge_by_lookup(spark, d).collect()}
    assert by_lookup == {tuple(r) for r in q.fact_product_category(spark, d).collect()}

    decoded = {(r.category_name, r.avg_category_rating, r.year_month, f"Top {r.category_rank}")
               for r in q.decoded_top_categories(spark, d).collect()}
    mart = {tuple(r) for r in q.top_categories_by_month(spark, d).collect()}
    assert decoded == mart


def test_bridge_join_reads_bucketed_tables_without_a_shuffle(spark, data_root):
    d = f"{data_root}/odd"
    joined = q.bridged_product_months(spark, d)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    want = steps.bridged_product_months(q.stg_reviews(spark, d), q.records_of(spark, d))
    assert joined.columns == want.columns
    assert collections.Counter(map(tuple, joined.collect())) == collections.Counter(map(tuple, want.collect()))


def test_column_rules(spark, data_root):
    d = f"{data_root}/odd"
    cal = q.review_calendar(spark, d).collect()
    assert all(r.year_month == f"{r.year}.{r.month}" if r.unixReviewTime is not None else r.year_month is None for r in cal)
    keys = q.review_keys(spark, d)
    assert keys.select("review_id").distinct().count() == keys.count() == q.stg_reviews(spark, d).count()
    trimmed = q.trimmed_links(spark, d).collect()
    assert all((t.trimmed is None) if t.raw is None else t.trimmed == t.raw.strip() for t in trimmed
               if t.raw is None or t.raw.isascii())
    labels = q.month_labels(spark, d).collect()
    assert all(r.label == f"Top {r.category_rank}" for r in labels)


def test_single_steps(spark, data_root):
    d = f"{data_root}/odd"
    staged, records = q.stg_reviews(spark, d), q.records_of(spark, d)
    count = lambda rows: collections.Counter(map(repr, rows))
    reviews, lines = staged.collect(), records.collect()
    assert count(tuple(r) for r in q.renamed_reviews(spark, d).collect()) == count(tuple(r) for r in reviews)
    assert q.renamed_reviews(spark, d).columns == ["reviewerID", "item", "rating", "unixReviewTime"]
    assert q.reviews_with_month(spark, d).count() == sum(r.unixReviewTime is not None for r in reviews)
    instants = q.review_instants(spark, d).select("unixReviewTime", F.unix_micros("event_timestamp").alias("us")).collect()
    assert len(instants) == len(reviews) and all(r.us == (r.unixReviewTime and r.unixReviewTime * 1_000_000) for r in instants)
    fields = {"scalar_fields": ["asin", "title", "description", "im_url"], "array_fields": ["asin", "also_bought", "buy_after_viewing"],
              "category_path_lists": ["asin", "category_paths"], "cast_fields": ["asin", "price", "sales_rank"]}
    for name, columns in fields.items():
        assert count(tuple(r) for r in getattr(q, name)(spark, d).collect()) == count(tuple(r[c] for c in columns) for r in lines), name
    links = [(r.asin, i, x) for r in lines for i, x in enumerate(r.buy_after_viewing or [])]
    assert count(tuple(r) for r in q.decoded_links(spark, d).collect()) == count(links)
    counted = q.link_counts(spark, d).collect()
    assert count((r.asin, *r.link) for r in q.link_structs(spark, d).collect()) == count((r.asin, r.viewed_after_product, r.view_count) for r in counted)
    details = collections.Counter(r.asin for r in q.category_occurrences(spark, d).collect())
    assert q.links_with_details(spark, d).count() == sum(details[r.asin] for r in q.top_links(spark, d).collect())
    stamped = q.load_timestamp(spark, d)
    assert stamped.select("created_at").distinct().count() == 1 and stamped.count() == q.product_lines(spark, d).count()
