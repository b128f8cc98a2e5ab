"""Landing transfers, exports, published relations and erasure on small made-up files and the raw tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewstar import pipeline, queries as q
from reviewstar.plans import erasure, staging
from reviewstar.sources import archives, files
from reviewstar.tables import TableStore


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def write(root: str, contents: dict[str, bytes]) -> None:
    for path, content in contents.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as f:
            f.write(content)


def test_export_copies_every_file(spark):
    # Made-up lines; "twice.json" exists in two folders, and the later path wins.
    root = tempfile.mkdtemp(prefix="export-")
    write(root, {"landing/decompressed/h/x/a.json": b"1\n2\n", "landing/decompressed/h/_b.json": b"1\n2", "landing/decompressed/h/empty.json": b"",
                 "landing/decompressed/h/x/twice.json": b"old\n", "landing/decompressed/h/y/twice.json": b"new\n\n"})
    for _ in range(2):
        got = {r.base_name: (r.source_path, r.line_count, r.byte_count) for r in pipeline.export(spark, root, f"{root}/out").collect()}
        assert got == {"a.json": ("landing/h/x/a.json.gz", 2, 4), "_b.json": ("landing/h/_b.json.gz", 2, 3), "empty.json": ("landing/h/empty.json.gz", 0, 0),
                       "twice.json": ("landing/h/y/twice.json.gz", 2, 5)}
    assert sorted(os.listdir(f"{root}/out")) == ["_b.json", "a.json", "empty.json", "twice.json"]


def test_archives_with_one_base_name_have_their_own_targets(spark):
    paths = spark.createDataFrame([("landing/h/x/a.json.gz",), ("landing/h/y/a.json.gz",)], "path string")
    assert {r[0] for r in paths.select(archives.decompressed_target()).collect()} == {"decompressed/h/x/a.json", "decompressed/h/y/a.json"}


@pytest.mark.parametrize("line", ['{"asin": "P1"}{"asin": "P2"}', '{"asin": "P1"}, {"asin": "P2"}', '{"asin": "P1"} junk }'])
def test_a_line_with_more_than_one_object_fails(spark, line):
    # Made-up review lines that begin with a whole record.
    with pytest.raises(Exception):
        spark.createDataFrame([(line,)], "value string").select(files.review_record(F.col("value"))).collect()


def test_published_relations_follow_their_raw_tables(spark, data_root):
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    store = TableStore(spark, tempfile.mkdtemp(prefix="warehouse-"))
    names = pipeline.publish_warehouse(q.review_lines(spark, small), q.product_lines(spark, small), store, "published")
    other = spark.newSession()
    described = pipeline.describe_relations(other, names, "published").collect()
    assert len({r.relation for r in described}) == 9 and {r.relation for r in described if r.kind == "view"} == {"stg_reviews", "stg_metadata"}
    store.write_named(q.product_lines(spark, odd), "raw_metadata", "published")
    assert same_rows(spark.newSession().table("published.stg_metadata"), q.stg_metadata(spark, odd))


def test_erased_reviewers_are_in_no_stored_file(spark, data_root):
    data = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="erasure-")
    store, raw = TableStore(spark, root), q.review_lines(spark, data)
    mapping = staging.product_categories(q.records_of(spark, data))
    erasure.store_reviews(raw, mapping, store)
    own = lambda: {f"{d}/{f}" for d, _, names in os.walk(f"{root}/raw_reviews") for f in names if f.endswith(".parquet")}
    before = own()
    ids = [r[0] for r in raw.where("reviewerID is not null").select("reviewerID").distinct().orderBy("reviewerID").limit(3).collect()]
    listed = spark.createDataFrame([(i,) for i in [*ids, "nobody"]], "reviewerID string")
    rows = {r.reviewerID: r.raw_rows for r in erasure.erase_reviewers(listed, mapping, store).collect()}
    lost = {r.reviewerID: r["count"] for r in raw.groupBy("reviewerID").count().collect()}
    assert rows == {i: lost.get(i, 0) for i in [*ids, "nobody"]}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet") and "reviewerID" in pq.read_schema(f"{folder}/{name}").names:
                assert not set(ids) & set(pq.ParquetFile(f"{folder}/{name}").read(["reviewerID"])["reviewerID"].to_pylist())
    assert before & own()  # partitions without a listed reviewer keep their files
    rest = raw.where(~F.coalesce(F.col("reviewerID").isin(ids), F.lit(False)))
    erasure.erase_reviewers(listed, mapping, store)
    assert same_rows(store.read("raw_reviews").drop(erasure.PART), rest)
