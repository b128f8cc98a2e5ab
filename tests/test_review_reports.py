"""Review reports agree with their SQL definitions, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from reviewstar import queries as q

SQL_DIR = Path(q.__file__).resolve().parent / "plans" / "sql"
SCALES = ["sf0.01", "odd"]
REVIEW_QUERIES = [
    "stg_reviews",
    "product_month_ratings",
    "co_reviewed_products",
    "reviewer_retention",
    "review_length_by_rating",
    "review_spikes",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("review_lines", "product_lines", "source_manifest", "landed_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    exprs = [
        f'epoch_us("{c}")' if "TIMESTAMP" in str(rel.types[rel.columns.index(c)]) else f'"{c}"' for c in columns
    ]
    rows = rel.select(", ".join(exprs)).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    import pyarrow as pa

    table = df.toArrow()
    cols = table.column_names
    columns = []
    for c in cols:
        col = table.column(c)
        if pa.types.is_timestamp(col.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        columns.append(col.to_pylist())
    out = [tuple(_norm(col[i]) for col in columns) for i in range(table.num_rows)]
    return cols, sorted(out, key=_key)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", REVIEW_QUERIES)
def test_matches_sql_definition(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    cols, got = spark_rows(getattr(q, name)(spark, data_dir))
    want = duck_rows(data_dir, (SQL_DIR / f"{name}.sql").read_text(), cols)
    assert len(got) == len(want)
    assert got == want
