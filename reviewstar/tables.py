"""Reading input tables and writing the job's own tables.

``TableStore`` is a folder of Parquet tables. Every write replaces the table
as a whole, so a rerun or a retried job leaves the same result; the written
table is read back so callers continue from the stored rows rather than
recomputing the plan.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewstar.session import output_root

RAW_TABLES = ("review_lines", "product_lines", "source_manifest", "landed_files")
DATASET = "reviewstar"  # the catalog database of named tables and lasting views


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class TableStore:
    """A folder of Parquet tables replaced whole on every write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, root: str | None = None) -> "TableStore":
        """A store for one job under ``root`` (default: the session's output root)."""
        return cls(spark, f"{(root or output_root(spark)).rstrip('/')}/{job}")

    @classmethod
    def for_source(cls, spark: SparkSession, job: str, source: str, root: str | None = None) -> "TableStore":
        """A store for one job fed from ``source``: stateful jobs keep separate progress per input."""
        digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
        return cls.for_job(spark, f"{job}/{digest}", root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, sort_by: list | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows.

        With ``sort_by`` the rows are range-partitioned and sorted so that the
        files, read in name order, hold the rows in that order.
        """
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, by: str) -> DataFrame:
        """Replace those partitions of table ``name`` that ``df`` has rows for, and return the whole table.

        Rows of one partition meet before they are written, so that it has few files;
        Spark splits large ones over several tasks.
        """
        df.hint("rebalance", F.col(by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(
            self.path(name))
        return self.read_partitions(name, df.schema)

    def read_partitions(self, name: str, schema: StructType) -> DataFrame:
        """Table ``name`` with the columns of ``schema``; a table without any partition has no rows."""
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def write_bucketed(self, df: DataFrame, name: str, by: str, dataset: str = DATASET) -> DataFrame:
        """Replace the catalog table ``dataset.name`` whole, bucketed and sorted by ``by``.

        Tables bucketed by their join keys in one session are joined without a shuffle.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
        df.repartition(buckets, by).write.mode("overwrite").option("path", self.path(name)).bucketBy(buckets, by).sortBy(by).saveAsTable(
            f"`{dataset}`.`{name}`")
        return self.spark.table(f"`{dataset}`.`{name}`")

    def write_checked(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` only if ``df`` computes without error.

        The rows are first written to a staging folder created for this call;
        if that job fails (say a FAILFAST reader meets a malformed line) the
        stored table is untouched. The staging folder is removed afterwards.
        """
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        try:
            self.spark.read.parquet(staging).write.mode("overwrite").parquet(self.path(name))
        finally:
            self._delete_own(staging)
        return self.read(name)

    def _delete_own(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_named(self, df: DataFrame, name: str, dataset: str = DATASET) -> DataFrame:
        """Replace the catalog table ``dataset.name`` whole with ``df``; its files lie in this store."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
        df.write.mode("overwrite").option("path", self.path(name)).saveAsTable(f"`{dataset}`.`{name}`")
        return self.spark.table(f"`{dataset}`.`{name}`")

    def write_view(self, name: str, query: str, dataset: str = DATASET) -> DataFrame:
        """Create or replace the catalog view ``dataset.name``, which outlives the session."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{dataset}`.`{name}` AS {query}")
        return self.spark.table(f"`{dataset}`.`{name}`")

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a lazy query as a named session view (staging layer)."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
