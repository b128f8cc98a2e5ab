"""Catalog tables and views: replaced whole, and found by name from another session."""

from __future__ import annotations

from reviewstar import queries as q


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_tables_and_views_are_read_by_name(spark, data_root):
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    for data_dir in (small, odd):
        q.table_overwrite(spark, data_dir)
        q.view_publish(spark, data_dir)
        q.table_scan(spark, data_dir)
    # The second folder's rows replaced the first's.
    other = spark.newSession()
    for name, query in {"staged_reviews": q.stg_reviews, "stg_reviews": q.stg_reviews, "stg_metadata": q.stg_metadata,
                        "dim_category": q.dim_category}.items():
        assert same_rows(other.table(f"reviewstar.{name}"), query(other, odd)), name
