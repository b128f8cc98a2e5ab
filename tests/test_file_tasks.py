"""Many small files share tasks, large ones are spread."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from reviewstar import pipeline
from reviewstar.sources import archives, files
from reviewstar.tables import TableStore

FILES = 60


@pytest.fixture(scope="module")
def most(spark) -> int:
    return archives.TASKS_PER_CORE * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def small(spark):
    # Made-up archives of two lines each.
    rows = [(f"landing/host/{i:02d}.json.gz", gzip.compress(f"{i}\nend\n".encode())) for i in range(FILES)]
    return spark.createDataFrame(rows, "path string, content binary")


def test_archives_share_tasks(spark, small, most):
    lines = archives.archive_lines(small)
    assert lines.rdd.getNumPartitions() <= most < FILES
    assert lines.count() == 2 * FILES
    large = small.select("path", F.lit(archives.TASK_BYTES).alias("length"))
    assert archives.spread_files(large).rdd.getNumPartitions() == FILES
    assert archives.spread_files(small.select("path")).rdd.getNumPartitions() == FILES


@pytest.fixture(scope="module")
def landed(small, scratch) -> str:
    root = f"{scratch}/file-tasks"
    archives.write_files(small, root).count()
    return root


def parts(table) -> int:
    """Number of files that a stored table with small tasks consists of."""
    return table.select(F.input_file_name()).distinct().count()


def test_ingest_shares_tasks(spark, small, landed, scratch, most):
    listed = small.select(F.concat(F.lit("http://"), F.substring("path", 9, 99)).alias("url"), F.length("content").cast("long").alias("size_bytes"))
    # Their lines are made up and no reviews, so they count as metadata.
    loaded = pipeline.ingest(spark, listed, landed, TableStore(spark, f"{scratch}/file-tasks-ingest"))
    assert loaded.count() == 2 * FILES and parts(loaded) <= most


def test_export_shares_tasks(spark, landed, scratch, most):
    copies = files.export_by_base_name(spark, landed, "landing", f"{scratch}/file-tasks-export")
    assert copies.count() == FILES and parts(copies) <= most
