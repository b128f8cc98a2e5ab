"""Collocations: phrases whose words come together more often than their parts suggest.

Phrases are mined as relations, set after set. The occurrences of all words are
stored in the order of their pieces (runs of text without punctuation) and
places. Joining an occurrence with its neighbour at the next place gives the
occurrences one word longer; these are counted, and only frequent groups stay
for the next length. Places of one piece never leave their block of texts, so the
join runs along sorted arrays, and the shuffles carry a phrase once per block,
however often it occurs there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.llm.stages import discard, pack, store, unpack
from reviewstar.session import ship_package

BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # no UTF-8 text holds this byte
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
BLOCK_WORDS = 1_000_000
WORDS = "block long, occurrences binary, place long, lang binary, word binary, n long"
TASK_WORDS = 1_000_000
RISING = ("place", "first")  # columns of pairs that are packed as distances


def words_and_breaks(text: str | None) -> list[bytes]:
    """The lower-cased (A-Z) words of a text, with ``BREAK`` where a piece ends."""
    return (text or "").encode().lower().translate(TO_BREAK).replace(BREAK, b" " + BREAK + b" ").split()


def _steps(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``second``, which rises while ``first`` stays the same, as distances within each such run."""
    steps = np.diff(second, prepend=0)
    begin = np.flatnonzero(np.diff(first, prepend=-1))
    steps[begin] = second[begin]
    return steps


def _values(first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The ``second`` numbers that ``_steps`` was given."""
    begin, sums = np.flatnonzero(np.diff(first, prepend=-1)), np.cumsum(steps)
    return sums - np.repeat(sums[begin] - steps[begin], np.diff(begin, append=len(first)))


def _occurrences(texts: DataFrame) -> DataFrame:
    """Per block of texts its words in order (0 between pieces), and a row for each of its distinct words."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        number = count(1)
        places: dict[str, dict[bytes, int]] = {}
        parts: list[np.ndarray] = []
        held = 0

        def rows() -> Iterator[pd.DataFrame]:
            occurrences = np.concatenate(parts)
            yield pd.DataFrame({"block": [block], "occurrences": [pack(occurrences.astype(np.uint32))]}).reindex(columns=columns)
            n = np.bincount(occurrences)
            for lang, known in places.items():
                del known[BREAK]
                at = np.fromiter(known.values(), np.int64, len(known))
                yield pd.DataFrame({"block": block, "place": at, "lang": lang.encode(), "word": list(known), "n": n[at]}).reindex(columns=columns)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in places:
                    places[lang] = defaultdict(number.__next__, {BREAK: 0})
                found = words_and_breaks(text)
                found.append(BREAK)
                parts.append(np.fromiter(map(places[lang].__getitem__, found), np.uint32, len(found)))
                held += len(found)
            if held > BLOCK_WORDS:
                yield from rows()
                block, number, places, parts, held = block + 1, count(1), {}, [], 0
        if parts:
            yield from rows()

    columns = [c.split()[0] for c in WORDS.split(", ")]
    numbered = texts.mapInPandas(listed, WORDS).withColumn("row", F.monotonically_increasing_id())
    return store(numbered.withColumns({c: F.col(c).cast("string") for c in ("lang", "word")}))


def _frequent_words(rows: DataFrame, min_count: int) -> DataFrame:
    """Words with ``min_count`` occurrences and the places they have in each block; a word's first row numbers it."""
    whole = Window.partitionBy("lang", "word")
    return store(
        rows.where("place is not null")
        .withColumns({"a": F.sum("n").over(whole), "number": F.min("row").over(whole)})
        .where(F.col("a") >= min_count)
        .select("block", "place", "lang", "word", "a", "number", (F.col("row") == F.col("number")).alias("named"))
    )


def _longer(blocks: DataFrame, known: DataFrame, tasks: int) -> DataFrame:
    """Occurrences one word longer: each joined with the one that begins a place later.

    ``known`` has the places and numbers of the frequent phrases of every block.
    Beside its occurrences, a block gives its distinct longer phrases, as pairs
    of the numbers they begin and end with, dealt out to ``tasks`` by their hash.
    """

    def joined(state: pa.Table, known: pa.Table) -> pa.Table:
        if not len(state) or not len(known):
            return schema.empty_table()
        occurrences = unpack(state["occurrences"][0].as_py(), np.uint32)
        places, numbers = (pa.compute.list_flatten(known[c]).to_numpy() for c in ("places", "numbers"))
        order = np.argsort(numbers)  # pairs then come sorted by number, and their distances pack small
        places, numbers = places[order], numbers[order]
        rank = np.zeros(int(occurrences.max()) + 1, np.uint32)
        rank[places] = np.arange(1, len(places) + 1)
        at = rank[occurrences]
        here = np.flatnonzero((at[:-1] > 0) & (at[1:] > 0))
        if not len(here):
            return schema.empty_table()
        pairs, pair, n = np.unique((at[here].astype(np.uint64) << np.uint64(32)) | at[here + 1], return_inverse=True, return_counts=True)
        at[:] = 0
        at[here] = pair + 1
        first, second = numbers[(pairs >> np.uint64(32)).astype(np.int64) - 1], numbers[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64) - 1]
        task = ((first * 1_000_003 + second) * 0x9E3779B97F4A7C1 >> 20) % tasks
        order = np.argsort(task, kind="stable")
        numbers_of, begin = np.unique(task[order], return_index=True)
        out = {"task": [None, *numbers_of.tolist()], "occurrences": [pack(at)] + [None] * len(begin)}
        for name, values in (("place", np.arange(1, len(pairs) + 1, dtype=np.uint32)), ("first", first), ("n", n.astype(np.uint32))):
            parts = np.split(values[order], begin[1:])
            out[name] = [None, *(pack(np.diff(x, prepend=x.dtype.type(0)) if name in RISING else x) for x in parts)]
        out["second"] = [None, *(pack(_steps(*run)) for run in zip(np.split(first[order], begin[1:]), np.split(second[order], begin[1:])))]
        return pa.table({"block": np.full(len(begin) + 1, state["block"][0].as_py())} | out, schema=schema)

    schema = pa.schema([(n, pa.int64() if n in ("block", "task") else pa.binary()) for n in ("block", "task", "occurrences", "place", "first", "second", "n")])
    kinds = "block long, task long, occurrences binary, place binary, first binary, second binary, n binary"
    return store(blocks.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(joined, kinds))


def _frequent_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    """Phrases with ``min_count`` occurrences (``number, first, second, a``), and their places in each block."""

    def counted(key: tuple, rows: pa.Table) -> pa.Table:
        place, first, second, n = (
            [np.cumsum(unpack(x, kind), dtype=kind) if c in RISING else unpack(x, kind) for x in rows[c].to_pylist()]
            for c, kind in (("place", np.uint32), ("first", np.int64), ("second", np.int64), ("n", np.uint32))
        )
        second = list(map(_values, first, second))
        blocks, sizes = rows["block"].to_numpy(), list(map(len, place))
        place, first, second, n = map(np.concatenate, (place, first, second, n))
        order = np.lexsort((second, first))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
        begin = np.flatnonzero(new)
        a = np.add.reduceat(n[order], begin, dtype=np.int64)
        kept = a >= min_count
        number = np.where(kept, (key[0].as_py() << 32) + np.cumsum(kept), 0)
        of = np.empty(len(order), np.int64)
        of[order] = np.repeat(number, np.diff(begin, append=len(order)))
        told = [(block, p[o > 0], o[o > 0]) for block, p, o in zip(blocks, np.split(place, np.cumsum(sizes)[:-1]), np.split(of, np.cumsum(sizes)[:-1]))]
        told = [t for t in told if len(t[1])]
        named = order[begin[kept]]
        empty = [None] * len(named)
        return pa.table({
            "block": [t[0] for t in told] + empty, "places": [t[1] for t in told] + empty, "numbers": [t[2] for t in told] + empty,
        } | {
            name: pa.concat_arrays([pa.nulls(len(told), pa.int64()), pa.array(values, pa.int64())])
            for name, values in (("number", number[kept]), ("first", first[named]), ("second", second[named]), ("a", a[kept]))
        }, schema=schema)

    many = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.int64()), ("places", many), ("numbers", many)] + [(n, pa.int64()) for n in ("number", "first", "second", "a")])
    kinds = "block long, places array<long>, numbers array<long>, number long, first long, second long, a long"
    return store(pairs.where("task is not null").groupBy("task").applyInArrow(counted, kinds))


def _lowest_cut(scale: int) -> Column:
    """``score, k, l, r`` of the cut that speaks least for a phrase; decimals hold products beyond 64 bits."""
    return F.expr(f"""
        array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
            'score', (cast({scale} as decimal(10, 0)) * cast(a as decimal(20, 0)))
                     div (cast(heads[k - 1] as decimal(20, 0)) + cast(tails[size(tails) - k - 1] as decimal(20, 0))),
            'k', k, 'l', heads[k - 1], 'r', tails[size(tails) - k - 1])))
    """)


def collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    scale: int = 2_000_000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of 2 to ``max_words`` words.

    A phrase occurs ``a`` times, its language has ``n`` words. Cut in two, its
    parts occur ``l`` and ``r`` times, and the cut scores ``scale * a / (l + r)``,
    rounded down; the lowest-scoring cut counts, the first of equals. Phrases
    with fewer than ``min_count`` occurrences, and those within a longer
    phrase that has ``covered_percent`` of their occurrences, are left out. Equal
    scores go by ``a``, then by the phrase's bytes.

    Phrases never cross punctuation, line ends or texts. NULL languages count as
    ``und``, NULL texts as empty; repeated rows count each time. Other columns
    are not read. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = _occurrences(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")))
    sizes = store(rows.where("place is not null").groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = _frequent_words(rows, min_count)
    # The words with their text take the most room, and are not needed any more.
    blocks = store(rows.where("occurrences is not null").select("block", "occurrences"))
    discard(rows)
    rows = blocks
    known = frequent.where("named").select(
        "number", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"),
    )
    at = F.collect_list(F.struct("place", "number"))
    places = frequent.groupBy("block").agg(at.alias("at")).select(
        F.col("block").alias("in_block"), F.col("at.place").alias("places"), F.col("at.number").alias("numbers"))
    scored = []
    for _ in range(max_words - 1):
        tasks = (known.agg(F.sum("a")).first()[0] or 0) // TASK_WORDS + 1
        longer = _longer(rows.where("occurrences is not null").select("block", "occurrences"), places, tasks)
        discard(rows)
        rows = longer
        frequent = _frequent_pairs(rows, min_count)
        places = frequent.where("block is not null").select(F.col("block").alias("in_block"), "places", "numbers")
        # heads[k] counts the phrase's first k + 1 words, tails[k] its last k + 1.
        begin = known.select(F.col("number").alias("first"), "lang", F.col("phrase").alias("begun"), F.col("heads").alias("before"))
        end = known.select(F.col("number").alias("second"), "last", F.col("tails").alias("behind"))
        longer = store(
            frequent.where("number is not null").select("number", "first", "second", "a")
            .join(begin, "first").join(end, "second")
            .select("number", "first", "second", "lang", F.concat_ws(" ", "begun", "last").alias("phrase"), "last", "a",
                    F.array_append("before", F.col("a")).alias("heads"), F.array_append("behind", F.col("a")).alias("tails"))
        )
        # A phrase that a longer one covers is covered by the one a word longer, too.
        around = longer.select(F.explode(F.array("first", "second")).alias("number"), "a").groupBy("number").agg(F.max("a").alias("around"))
        if scored:
            scored[-1] = scored[-1].join(around, "number", "left")
        scored.append(longer)
        known = longer
    scored[-1] = scored[-1].withColumn("around", F.lit(None).cast("long"))
    names = ["lang", "phrase", "a", "heads", "tails", "around"]
    candidates = scored[0].select(*names)
    for more in scored[1:]:
        candidates = candidates.unionByName(more.select(*names))
    covered = F.expr(f"cast(around as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {covered_percent}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        candidates.where(~F.coalesce(covered, F.lit(False))).withColumn("cut", _lowest_cut(scale))
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
    )
