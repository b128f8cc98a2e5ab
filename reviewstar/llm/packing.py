"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Pieces are range-sorted by length, so each has a rank among the pieces of its
length. Rounds run from the longest length down. In a round all pieces of one
length sweep the sorted gaps for the smallest that holds them; where many
want the same gaps, the lower rank takes the earlier one; the gaps shrink, and
the next round starts. Gaps of one size and pieces of one length are
interchangeable, so a round handles them as runs: the plan has a size that
depends on the capacity only, and every task places its own pieces by it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import running_start, store
from reviewstar.llm.tokens import PieceEncoder
from reviewstar.session import ship_package


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of every length go: ``length, rank, n, sequence_id, offset``.

    A row places ``n`` pieces from ``rank`` on into as many sequences from
    ``sequence_id`` on, all at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, number)
    sizes: list[int] = []
    opened = 0
    rows = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                gaps.setdefault(capacity, []).append((opened, new))
                insort(sizes, capacity)
                opened += new
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            n = min(left, number)
            if n < number:
                gaps[size].append((first + n, number - n))
            if not gaps[size]:
                del gaps[size], sizes[at]
            rows.append((length, rank, n, first, capacity - size))
            if size > length:
                if size - length not in gaps:
                    gaps[size - length] = []
                    insort(sizes, size - length)
                gaps[size - length].append((first, n))
            rank, left = rank + n, left - n
    return pd.DataFrame(rows, columns=["length", "rank", "n", "sequence_id", "offset"], dtype="int64")


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, piece, start, length, ids``: every document's token ids, cut where they exceed ``capacity``.

    ``tokenizer`` is the content of a vocabulary file. A document is its text's
    ids and ``end_id``; NULL counts as empty. Only a document longer than
    ``capacity`` is cut: its first piece takes the remainder, all others are
    full. ``ids`` are little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(PieceEncoder(tokenizer))
    end = np.array([end_id], dtype="<u4")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], encoder.value.encode([t or "" for t in batch["text"]])):
                ids = np.concatenate([ids, end])
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    cut_rows = source.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids binary")
    return cut_rows.withColumnRenamed("id", id_col)


def best_fit(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    ``length`` (1 to ``capacity``) says how long a piece is. Sequences are
    gapless from offset 0. Pieces of equal length are placed by ``order``;
    rows that tie there take neighbouring places. Columns already named like
    the results are replaced; all others are carried along. An empty table
    gives no rows.
    """
    rows = store(pieces.drop("sequence_id", "offset").withColumn("__piece", F.monotonically_increasing_id()))
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    lengths = np.array(sorted(counts), dtype=np.int64)
    first = np.concatenate(([0], np.cumsum([counts[n] for n in lengths])[:-1])).astype(np.int64) if counts else lengths
    runs = plan(counts, capacity).sort_values(["length", "rank"])
    # The place of a run's first piece in the order of (length, rank) finds the run of any piece.
    starts = first[np.searchsorted(lengths, runs["length"])] + runs["rank"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((starts, runs["sequence_id"].to_numpy(), runs["offset"].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        starts, sequence, offset = shared.value
        run = np.searchsorted(starts, position.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + position.to_numpy() - starts[run], "offset": offset[run]})

    # Only the order travels through the sort; token ids join their places once, at the end.
    light = rows.select("__piece", *dict.fromkeys(["length", *order]), F.lit(1).alias("__one"))
    placed = running_start(light, ["length", *order], "__one", "__position").select("__piece", place("__position").alias("__place"))
    columns = [c for c in rows.columns if c != "__piece"]
    return rows.join(placed, "__piece").select(*columns, "__place.sequence_id", "__place.offset")
