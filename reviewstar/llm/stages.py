"""Shared building blocks: stored intermediates, normalised text and running sums."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewstar.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def store(df: DataFrame, batch_rows: int = 500) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and continue from the files.

    Later branches read the stored rows, so a lost executor never repeats the
    work before this point. The folder is this call's own and is deleted when
    the application ends, because returned DataFrames may still read it.
    Python steps in the plan get ``batch_rows`` rows at a time: texts are long,
    and Spark's default of 10,000 would fill a worker's memory. Shuffle files go
    as soon as the rows are written, since nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    settings = {BATCH_ROWS: str(batch_rows), FREE_SHUFFLES: "true"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    _folder(spark, path, lambda files, folder: files.deleteOnExit(folder))
    stored = spark.read.schema(df.schema).parquet(path)
    _STORED[stored] = path
    return stored


#: Folders that ``store`` has made, by the DataFrame that reads them.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _folder(spark: SparkSession, path: str, use: Callable) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    use(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder)


def discard(stored: DataFrame) -> None:
    """Delete an intermediate of ``store`` that nothing reads any more; others are left alone.

    Spark deletes the shuffle files of finished plans once their objects are
    collected, which a driver with a large heap does too seldom for a loop.
    """
    path = _STORED.pop(stored, None)
    if path:
        _folder(stored.sparkSession, path, lambda files, folder: files.delete(folder, True))
    gc.collect()
    stored.sparkSession.sparkContext._jvm.System.gc()


def pack(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, with all their first bytes first, then the second ones, and so on."""
    planes = np.empty((numbers.itemsize, len(numbers)), np.uint8)
    for plane, values in zip(planes, np.ascontiguousarray(numbers).view(np.uint8).reshape(planes.T.shape).T):
        plane[:] = values  # one at a time, which is several times faster than all at once
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.ravel(), codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd"), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    numbers = np.empty(planes.shape[1], kind)
    for values, plane in zip(numbers.view(np.uint8).reshape(planes.T.shape).T, planes):
        values[:] = plane
    return numbers


def numbered(rows: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``out``: where each row lies in its file, which tells apart rows with repeated or missing ids.

    The place holds however often and in whatever splits the file is read. Rows
    that do not come straight from Parquet files are stored first.
    """
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    try:
        return rows.withColumn(out, place)
    except AnalysisException:
        return store(rows).withColumn(out, place)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z (and nothing else) in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def running_start(df: DataFrame, order: list[str], amount: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``amount`` over all rows before this one in ``order``.

    A single ordered window would put every row into one task. Instead the rows
    are range-partitioned and sorted, stored, summed within their partition,
    and shifted by the totals of earlier partitions (one row each).
    """
    row, part = f"__row_{out}", f"__part_{out}"
    placed = store(
        df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn(row, F.monotonically_increasing_id())
    ).withColumn(part, F.shiftright(row, 33))
    totals = placed.groupBy(part).agg(F.sum(amount).alias("__total"))
    before = totals.select(
        part,
        (F.sum("__total").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    )
    inside = F.sum(amount).over(Window.partitionBy(part).orderBy(row).rowsBetween(Window.unboundedPreceding, -1))
    return (
        placed.withColumn("__inside", inside)
        .join(before, part)
        .withColumn(out, F.coalesce("__inside", F.lit(0)) + F.coalesce("__before", F.lit(0)))
        .drop(row, part, "__inside", "__before")
    )


def drawn(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of every ``group`` (all of a smaller one): those with the smallest hashes of ``key``.

    Each group's share is found first, so its rows are filtered where they lie
    and nothing is shuffled but counts. For columns with few values, such as
    languages or labels; rows whose ``group`` is NULL are left out. Rows
    repeating a ``key`` are drawn together.
    """
    counts = rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    if not counts:
        return rows.where(F.lit(False))
    limits = [F.lit(x) for value, n in counts for x in (value, min(size / n, 1.0))]
    place = F.xxhash64(key) / F.lit(2.0**64) + F.lit(0.5)
    return rows.where(place <= F.create_map(*limits)[F.col(group)])
