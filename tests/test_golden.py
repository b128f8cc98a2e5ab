"""Golden results on small hand-worked inputs covering each ranking and counting rule."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from reviewstar import queries as q

# Made-up product lines: a repeated category, a padded link, an object-valued rank,
# single quotes with a bad price, an empty link list, products without categories,
# NULL group keys with more than five tied links, and a line that is not JSON.
PRODUCT_LINES = [
    '{"asin":"A","title":"Alpha","price":9.99,"salesRank":{"Books":12},"categories":[["Books","Fiction"],["Books","Crime"]],'
    '"related":{"also_bought":["C"],"buy_after_viewing":["B"," B ","C"]}}',
    "{'asin': 'B', 'title': 'Beta', 'price': 'n/a', 'salesRank': 7, 'categories': [['Books']]}",
    '{"asin":"C","title":"Gamma","price":5,"categories":[["Toys","Games","Cards","Dice"]],"related":{"buy_after_viewing":[]}}',
    '{"asin":"D","title":"Delta","related":{"buy_after_viewing":["A"]}}',
    '{"asin":"E","categories":[[]]}',
    '{"asin":"F","categories":[["Tools"],["Tools"]],"related":{"buy_after_viewing":["P1","P2","P3","P4","P5","P6"]}}',
    "not json",
]

# Made-up reviews: an exact re-delivery, a month edge in UTC, a NULL rating and a NULL time.
REVIEWS = [
    ("u1", "A", 5.0, 1389744000), ("u1", "A", 5.0, 1389744000), ("u2", "A", 5.0, 1389744000),
    ("u3", "A", 2.0, 1391212799), ("u1", "B", 1.0, 1389744000), ("u1", "C", 4.0, 1389744000),
    ("u2", "C", 3.0, 1391212800), ("u4", "B", None, 1391212800), ("u1", "A", 2.0, 1412121600),
    ("u2", "A", 2.0, 1412121600), ("u2", "B", 5.0, 1412121600), ("u4", "A", 1.0, None),
    ("u5", "D", 5.0, 1389744000), ("u5", "Z", 5.0, 1389744000),
]


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    loaded = dt.datetime(2014, 11, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(line, loaded) for line in PRODUCT_LINES], "json_string string, created_at timestamp") \
        .coalesce(1).write.parquet(f"{folder}/product_lines.parquet")
    rows = [(r, a, None, None, None, o, None, t, None, loaded) for r, a, o, t in REVIEWS]
    schema = ("reviewerID string, asin string, reviewerName string, helpful array<bigint>, reviewText string, "
              "overall double, summary string, unixReviewTime bigint, reviewTime string, created_at timestamp")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/review_lines.parquet")
    return folder


def test_monthly_top_categories(spark, golden_dir):
    got = [tuple(r) for r in q.top_categories_by_month(spark, golden_dir).collect()]
    assert got == [
        ("Crime", 4.0, "2014.1", "Top 1"),
        ("Fiction", 4.0, "2014.1", "Top 2"),
        ("Cards", 4.0, "2014.1", "Top 3"),
        ("Dice", 4.0, "2014.1", "Top 4"),
        ("Games", 4.0, "2014.1", "Top 5"),
        ("Books", 3.5, "2014.10", "Top 1"),
        ("Crime", 2.0, "2014.10", "Top 2"),
        ("Fiction", 2.0, "2014.10", "Top 3"),
        ("Cards", 3.0, "2014.2", "Top 1"),
        ("Dice", 3.0, "2014.2", "Top 2"),
        ("Games", 3.0, "2014.2", "Top 3"),
        ("Toys", 3.0, "2014.2", "Top 4"),
        ("Books", None, "2014.2", "Top 5"),
    ]


def test_model_sizes(spark, golden_dir):
    sizes = {r.relation: r.row_count for r in q.build_star_schema(spark, golden_dir).collect()}
    assert sizes == {"stg_reviews": 13, "fact_reviews": 13, "stg_metadata": 11, "dim_category": 8,
                     "fact_product_category": 9}


def test_bought_after_viewing(spark, golden_dir):
    got = {(r.asin, r.title, r.categories, r.price): [tuple(x) for x in r.top_5_buy_after_viewing]
           for r in q.top_bought_after_viewing(spark, golden_dir).collect()}
    assert got == {
        ("A", "Alpha", "Books", 9.99): [("B", 8), ("B", 8), ("C", 4), ("C", 4)],
        ("A", "Alpha", "Crime", 9.99): [("B", 8), ("C", 4)],
        ("A", "Alpha", "Fiction", 9.99): [("B", 8), ("C", 4)],
        ("F", None, "Tools", None): [("P1", 2), ("P1", 2), ("P2", 2), ("P2", 2), ("P3", 2)],
    }
    got = {(r.asin, r.categories): [tuple(x) for x in r.top_5_buy_after_viewing]
           for r in q.top_bought_after_viewing_dedupe(spark, golden_dir).collect()}
    assert got == {
        ("A", "Books"): [("B", 2), ("C", 1)],
        ("A", "Crime"): [("B", 2), ("C", 1)],
        ("A", "Fiction"): [("B", 2), ("C", 1)],
        ("F", "Tools"): [("P1", 1), ("P2", 1), ("P3", 1), ("P4", 1), ("P5", 1)],
    }


def test_orphans_and_products(spark, golden_dir):
    orphans = {(r.relationship, r.orphan_key): r.ref_count for r in q.foreign_key_check(spark, golden_dir).collect()}
    assert ("review.asin", "Z") in orphans
    assert {k for rel, k in orphans if rel == "buy_after_viewing"} == {"P1", "P2", "P3", "P4", "P5", "P6"}
    assert q.dim_product(spark, golden_dir).count() == 6
