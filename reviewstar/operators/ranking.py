"""Ranking operators: numbered positions and top-k per group.

Both are window functions partitioned by the group key. A filter on the
position right after the ranking is planned by Catalyst as a
``WindowGroupLimit`` below the shuffle, so each task ships at most ``k`` rows
per group, which keeps a hot group from flooding a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gapless position (``row_number``) within each group, as bigint."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``; ties are cut by ``order`` itself."""
    return with_position(df, by, order, name).where(F.col(name) <= k)


def collect_ranked(df: DataFrame, by: Sequence[str], rank_col: str, fields: Sequence[str], alias: str) -> DataFrame:
    """Gather already-cut ranked rows into one array per group, ordered by ``rank_col``.

    Only call on rows filtered to a bounded rank: the array holds at most ``k``
    entries, so the group never grows with the data.
    """
    entry = F.struct(F.col(rank_col).alias("_rank"), *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(entry))
    return df.groupBy(*by).agg(
        F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(alias)
    )


def dense_ids(values: DataFrame, col: str, id_col: str) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1, as ``(col, id_col int)``.

    Avoids both a global window (one task) and a vocabulary held by the
    driver: the distinct values are stored, each partition numbers its rows
    with ``monotonically_increasing_id``, and only one count per partition
    reaches the driver to turn those into dense offsets. The stored copies
    keep the numbering stable across recomputation.
    """
    from reviewstar.session import materialize

    stored = materialize(values.select(col).where(F.col(col).isNotNull()).distinct())
    tagged = materialize(stored.select(col, F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid")))
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = values.sparkSession
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(table, "_pid").select(col, (F.col("_offset") + local).cast("int").alias(id_col))
