"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are turned onto their principal directions and sorted by the grid
cells, as wide as the largest distance that still links, of their leading
coordinates. The join works on intervals of that order: two intervals whose
boxes are further apart than the limit hold no link and are skipped; others
are halved and joined again, until they are small enough to compare directly.
The same recursion runs over pages (which pairs are worth a task) and inside them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.pages import join_pages, merge_labels, to_pages
from reviewstar.llm.stages import store
from reviewstar.operators.graph import connected_components
from reviewstar.session import ship_package

LEADING = 8
BLOCK = 512
PAGE_VECTORS = 4096


def interval_pairs(low: np.ndarray, high: np.ndarray, low2: np.ndarray, high2: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of boxes that may be within ``limit``; rows are boxes in grid order."""
    waiting = [(0, len(low), 0, len(low2))] if len(low) and len(low2) else []
    while waiting:
        a, b, c, d = waiting.pop()
        gap = np.maximum(0, np.maximum(low[a:b].min(0) - high2[c:d].max(0), low2[c:d].min(0) - high[a:b].max(0)))
        if gap @ gap > limit * limit * (1 + 1e-9):
            continue
        if b - a == 1 and d - c == 1:
            yield a, c
        elif b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _boxes(leading: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(0, len(leading), BLOCK)
    return np.minimum.reduceat(leading, at), np.maximum.reduceat(leading, at)


def _directions(units: DataFrame, size: int, sample: int) -> np.ndarray:
    """Leading principal directions of at most ``sample`` vectors, those with the smallest hash.

    They only shape the sort order: any directions give the same links.
    """
    rows = units.orderBy(F.xxhash64("unit"), "unit").limit(sample).select("unit").toPandas()["unit"]
    points = np.frombuffer(b"".join(rows), dtype=np.float64).reshape(-1, size)
    return np.linalg.eigh(points.T @ points)[1][:, ::-1][:, :LEADING]


def similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
    sample: int = 16_384, page_vectors: int = PAGE_VECTORS,
) -> DataFrame:
    """One row per input row: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine, in double precision, is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly,
    copies included; ``component_id`` is the smallest id reachable over links
    and ``kept`` says whether it is the row's own. A vector that is NULL, empty,
    zero or has a NULL or non-finite component links with nothing. A shorter
    vector counts as filled up with zeros. Identical vectors are compared once.
    Other columns are not read. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    size = source.agg(F.max(F.size("vector"))).first()[0] or 0
    limit = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    id_type = source.schema["id"].dataType.simpleString()

    def normalised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for vector in batch["vector"]:
                point = np.zeros(size)
                if vector is not None:
                    point[:len(vector)] = np.array(vector, dtype=np.float64)  # a NULL component becomes NaN
                largest = np.abs(point).max(initial=0)
                if not 0 < largest < np.inf:
                    units.append(None)
                    continue
                point /= largest  # keeps the squares of very large or small components in range
                units.append((point / np.linalg.norm(point) + 0.0).tobytes())
            yield pd.DataFrame({"id": batch["id"], "unit": units})

    members = store(source.mapInPandas(normalised, f"id {id_type}, unit binary"))
    distinct = store(
        members.where("unit is not null").groupBy("unit").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    alone = members.where("unit is null").select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if distinct.isEmpty():
        return alone
    axes = _directions(distinct, size, sample)
    width = axes.shape[1]

    def gridded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.frombuffer(b"".join(batch["unit"]), dtype=np.float64).reshape(-1, size)
            yield batch.assign(cells=np.floor(points @ axes / max(limit, 1e-6)).astype(np.int32).tolist())

    def pack(group: pd.DataFrame) -> tuple[bytes, bytes]:
        points = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(-1, size)
        leading = points @ axes
        rows = np.column_stack([group[["node", "copies"]].to_numpy(dtype=np.int64).view(np.float64), points, leading])
        return np.concatenate([leading.min(0), leading.max(0)]).tobytes(), rows.tobytes()

    def unpack(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows = np.frombuffer(body, dtype=np.float64).reshape(-1, 2 + size + width)
        numbers = np.ascontiguousarray(rows[:, :2]).view(np.int64)
        return numbers[:, 0], numbers[:, 1], np.ascontiguousarray(rows[:, 2:2 + size]), rows[:, 2 + size:]

    def compare(left: bytes, right: bytes, same: bool) -> pd.DataFrame:
        node_a, copies_a, a, lead_a = unpack(left)
        node_b, copies_b, b, lead_b = unpack(right)
        shift = 0 if same else len(a)
        nodes = node_a if same else np.concatenate([node_a, node_b])
        links, labels = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        for i, j in interval_pairs(*_boxes(lead_a), *_boxes(lead_b), limit):
            if same and i > j:
                continue
            x, y = np.nonzero(a[i * BLOCK:(i + 1) * BLOCK] @ b[j * BLOCK:(j + 1) * BLOCK].T >= min_cosine)
            x, y = x + i * BLOCK, y + j * BLOCK
            if same:
                x, y = x[x < y], y[x < y]
            links += np.bincount(x, copies_b[y], len(nodes)).astype(np.int64)
            links += np.bincount(y + shift, copies_a[x], len(nodes)).astype(np.int64)
            labels = merge_labels(labels, x, y + shift)
        found = np.flatnonzero(links)
        return pd.DataFrame({"node": nodes[found], "root": nodes[labels[found]], "links": links[found]})

    cells = ", ".join(f"{c} {t}" for c, t in distinct.dtypes) + ", cells array<int>"
    pages = to_pages(distinct.mapInPandas(gridded, cells), ["cells", "node"], page_vectors, pack)
    boxes = pages.select("page", "summary").toPandas().sort_values("page")
    low, high = np.frombuffer(b"".join(boxes["summary"]), dtype=np.float64).reshape(-1, 2, width).transpose(1, 0, 2)
    number = boxes["page"].to_numpy()
    pairs = np.array([(number[i], number[j]) for i, j in interval_pairs(low, high, low, high, limit) if i <= j])
    links = join_pages(pages, pairs, compare, "node long, root long, links long")

    components = connected_components(links.select(F.col("root").alias("src"), F.col("node").alias("dst")))
    joined = (
        distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    known = joined.join(names, "component").select("unit", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return members.join(known, "unit").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    ).unionByName(alone)
