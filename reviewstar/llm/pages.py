"""Self-joins over an ordered table cut into packed pages.

Rows are sorted so that similar ones stand close together, and every run of the
order becomes a page: a file with its rows packed into bytes, and a small
summary. Only summaries reach Spark's driver, and there are at most
``MAX_PAGES`` of them however many rows there are, because pages grow with the
table. The driver rules out page pairs by their summaries; tasks compare the rest.
They read the pages from shared storage, so that disk use grows with the rows
and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import discard, running_start, store
from reviewstar.session import scratch_folder
from reviewstar.sources.files import read_whole, write_whole

MAX_PAGES = 4096
TILE = 4


def to_pages(rows: DataFrame, order: list[str], page_rows: int, pack: Callable[[pd.DataFrame], tuple[bytes, bytes]]) -> DataFrame:
    """One row per run of the order: ``page, summary, file``; ``pack`` makes the summary and the file's bytes."""
    placed = store(running_start(rows.withColumn("one", F.lit(1)), order, "one", "position").drop("one"))
    size = max(page_rows, -(-placed.count() // MAX_PAGES))
    folder = scratch_folder(rows.sparkSession)

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        summary, body = pack(group.sort_values("position"))
        page = int(group["page"].iloc[0])
        return pd.DataFrame({"page": [page], "summary": [summary], "file": [write_whole(folder, str(page), body)]})

    page = F.expr(f"cast(position div {size} as int)")
    pages = store(placed.withColumn("page", page).groupBy("page").applyInPandas(packed, "page int, summary binary, file string"))
    discard(placed)
    return pages


def join_pages(pages: DataFrame, pairs: np.ndarray, compare: Callable[[bytes, bytes, bool], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare(bytes, other bytes, same page)`` to every page pair and return all its rows.

    ``pairs`` lists page numbers, two columns. A task holds a few pages at a time:
    its pairs come in tiles of ``TILE`` by ``TILE`` pages, each read once per tile.
    """
    spark = pages.sparkSession

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lru_cache(maxsize=TILE + 1)(read_whole)
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield compare(page(left), page(right), left == right)

    pairs = pairs.reshape(-1, 2)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0], pairs[:, 1] // TILE, pairs[:, 0] // TILE))]
    tasks = max(1, min(len(pairs), max(4 * spark.sparkContext.defaultParallelism, len(pairs) // 256)))
    place = np.arange(len(pairs))
    wanted = spark.createDataFrame(
        pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "place": place, "task": place * tasks // max(1, len(pairs))}),
        "a int, b int, place long, task int")
    both = (
        wanted.join(pages.select(F.col("page").alias("a"), F.col("file").alias("left")), "a")
        .join(pages.select(F.col("page").alias("b"), F.col("file").alias("right")), "b")
    )
    dealt = both.repartitionById(tasks, "task").sortWithinPartitions("place").select("left", "right")
    return store(dealt.mapInPandas(compared, schema))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each position once ``a[i]`` and ``b[i]`` are linked as well."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        apart = labels[a] != labels[b]
        if not apart.any():
            break
        a, b, low = a[apart], b[apart], low[apart]
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
    return labels
