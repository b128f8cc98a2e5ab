"""The JVM-side product-line parser agrees with Python's own parsers on every line."""

from __future__ import annotations

import math

import pytest

import brute
from reviewstar.functions.product_json import parse_product_lines
from reviewstar.functions.text import strip_whitespace
from reviewstar.functions.time import year_month


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_parser_matches_python(spark, data_root, scale):
    df = spark.read.parquet(f"{data_root}/{scale}/product_lines.parquet")
    parsed = parse_product_lines(df).select(
        "json_string", "is_record", "asin", "title", "description", "im_url", "price", "sales_rank",
        "category_paths", "has_bad_path", "also_bought", "buy_after_viewing",
    ).collect()
    assert parsed
    mismatches = []
    for row in parsed:
        rec = brute.parse_line(row.json_string)
        expected_record = rec is not None
        if row.is_record != expected_record:
            mismatches.append(("is_record", row.json_string[:80]))
            continue
        if rec is None:
            continue
        asin = rec.get("asin") if isinstance(rec.get("asin"), str) else None
        checks = {
            "asin": (row.asin, asin),
            "title": (row.title, brute.text_value(rec.get("title"))),
            "description": (row.description, brute.text_value(rec.get("description"))),
            "im_url": (row.im_url, brute.text_value(rec.get("imUrl"))),
            "sales_rank": (row.sales_rank, brute.integer_value(rec.get("salesRank"))),
            "category_paths": (row.category_paths, brute.category_paths(rec)),
            "also_bought": (row.also_bought, brute.link_list(rec, "also_bought")),
            "buy_after_viewing": (row.buy_after_viewing, brute.link_list(rec, "buy_after_viewing")),
        }
        for name, (got, want) in checks.items():
            if got != want:
                mismatches.append((name, got, want))
        if not _close(row.price, brute.price_value(rec.get("price"))):
            mismatches.append(("price", row.price, rec.get("price")))
    assert not mismatches, mismatches[:10]


def test_literal_edge_cases(spark):
    # Made-up lines covering each literal-style rule.
    lines = [
        ("{'asin': 'A', 'title': 'It\\'s \"x\"', 'price': '12.50', 'salesRank': {'Books': 3}}",),
        ("{'asin': 'B', 'categories': [['Caf\\xe9', None], 'bare'], 'related': {'also_bought': ['x', None]}}",),
        ('{"asin": "C", "title": {"a": 1}, "price": "USD 9", "salesRank": "12", "asin": "C2"}',),
        ('{"asin": 7, "title": 3.5}',),
        ("{'asin': 'D', 'description': 'path \\\\x41 stays'}",),
        ("not json",),
        ("",),
        ('{"asin": "E", "title": "cut',),
        ("{}",),
    ]
    df = spark.createDataFrame(lines, "json_string string")
    rows = parse_product_lines(df).collect()
    got = [(r.is_record, r.asin, r.title, r.price, r.sales_rank, r.category_paths, r.also_bought, r.description, r.has_bad_path)
           for r in rows]
    assert got == [
        (True, "A", 'It\'s "x"', 12.5, None, None, None, None, None),
        (True, "B", None, None, None, [["Café"]], ["x", None], None, True),
        (True, "C2", None, None, 12, None, None, None, None),
        (True, None, "3.5", None, None, None, None, None, None),
        (True, "D", None, None, None, None, None, "path \\x41 stays", None),
        (False, None, None, None, None, None, None, None, None),
        (False, None, None, None, None, None, None, None, None),
        (False, None, None, None, None, None, None, None, None),
        (True, None, None, None, None, None, None, None, None),
    ]


def test_constants_in_text_and_text_after_the_record(spark):
    # Made-up lines: Python constants inside and outside quoted text, and lines that are not one record.
    long_text = "it\\'s None, " * 5000
    lines = {
        "{'asin': 'A', 'title': 'Red, None, Blue', 'price': None}": "Red, None, Blue",
        '{"asin": "B", "title": "[None, True]", "x": [None, True, False]}': "[None, True]",
        "\t{'asin': 'C', 'title': 'None', 'NoneSuch': True}": "None",
        f"{{'asin': 'D', 'x': None, 'title': '{long_text}', 'y': None}}": long_text.replace("\\", ""),
        "{'asin': 'E', 'title': 'a'} junk": None,
        "{'asin': 'F', 'title': 'a'}{'asin': 'G'}": None,
        "{'asin': 'H', 'title': 'a'}, {'asin': 'I'}": None,
        "[{'asin': 'J', 'title': 'a'}]": None,
    }
    df = spark.createDataFrame([(line,) for line in lines], "json_string string")
    got = {r.json_string: (r.is_record, r.title) for r in parse_product_lines(df).collect()}
    assert got == {line: (title is not None, title) for line, title in lines.items()}


def test_strip_whitespace_is_unicode_aware(spark):
    # Made-up padded ids: tab, no-break space, ideographic space.
    df = spark.createDataFrame([("\t B1 ",), ("　B2 ",), ("B 3",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["B1", "B2", "B 3", None]


def test_year_month_is_utc_and_unpadded(spark):
    df = spark.createDataFrame([(1389744000,), (1391212799,), (1391212800,), (1412121600,), (-1,), (None,)], "t bigint")
    assert [r[0] for r in df.select(year_month("t")).collect()] == ["2014.1", "2014.1", "2014.2", "2014.10", "1969.12", None]
