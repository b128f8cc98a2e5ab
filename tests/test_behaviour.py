"""Reports on change over time, on small made-up inputs with hand-worked results."""

from __future__ import annotations

from datetime import datetime, timezone

from reviewstar.plans import behaviour

DAY = 86400
RECORDS = "asin string, category_paths array<array<string>>, also_bought array<string>, buy_after_viewing array<string>"


def test_spike_after_a_quiet_year(spark):
    monday = 15_000 // 7 * 7 + 4  # days from 1970-01-01 to a Monday
    late = datetime(2030, 1, 1, tzinfo=timezone.utc)
    times = [monday] + [monday + 52 * 7 + i for i in (0, 6, 6)] + [monday + 53 * 7 + i for i in range(2)]
    rows = [(f"R{i}", "P", 4.0, day * DAY, late) for i, day in enumerate(times)]
    rows.append(("R9", "P", 1.0, (monday + 52 * 7) * DAY * 1000, late))  # milliseconds: after its arrival
    lines = spark.createDataFrame(rows, "reviewerID string, asin string, overall double, unixReviewTime long, created_at timestamp")
    got = behaviour.review_spikes(lines).collect()
    assert [(r.asin, r.week_start.weekday(), r.review_count, round(r.usual_weekly * 52), r.avg_rating) for r in got] == [("P", 0, 3, 1, 4.0)]


def test_cross_category_lift(spark):
    rows = [
        ("A", [["Books", "x"]], ["B", "C", "A", "none"], None),
        ("A", [["Books", "x"]], ["B"], None),
        ("B", [["Toys"], ["Books"]], ["C"], None),
        ("C", [["Toys"]], None, None),
        ("D", None, ["A"], None),
    ]
    got = {(r.from_category, r.to_category): (r.link_count, round(r.lift, 9))
           for r in behaviour.cross_category_links(spark.createDataFrame(rows, RECORDS)).collect()}
    # Links A-B, A-C and B-C; B is in both categories.
    assert got == {("Books", "Toys"): (3, 3 * 5 / (4 * 4)), ("Books", "Books"): (1, 1.25), ("Toys", "Toys"): (1, 1.25)}


def test_revised_places_of_ended_months(spark):
    published = datetime(2014, 1, 1, tzinfo=timezone.utc)
    before, after = datetime(2013, 12, 30, tzinfo=timezone.utc), datetime(2014, 1, 5, tzinfo=timezone.utc)
    december, january = 1386000000, 1388700000
    rows = [
        ("R1", "A", 4.0, december, before), ("R1", "B", 3.0, december, before),
        ("R1", "A", 4.0, december, after),  # a late copy
        ("R2", "B", 5.5, december, after), ("R2", "C", 1.0, december, after),
        ("R3", "C", 5.0, january, after),
    ]
    lines = spark.createDataFrame(rows, "reviewerID string, asin string, overall double, unixReviewTime long, created_at timestamp")
    mapping = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "asin string, category_name string")
    got = sorted(tuple(r) for r in behaviour.top_categories_revisions(lines, mapping, published).collect())
    assert got == [("2013.12", "a", 1, 2, 4.0, 4.0), ("2013.12", "b", 2, 1, 3.0, 4.25), ("2013.12", "c", None, 3, None, 1.0)]
