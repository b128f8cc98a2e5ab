"""Language-model scores from a probabilistic suffix tree over words.

A node of the tree is a context: the symbols before a word, back to the start
of the text. A context is kept only if it is frequent and its next-symbol
distribution diverges from that of its suffix by more than chance. Its
distribution is smoothed with the suffix's, down to the root, where every word
has its own frequency and unseen words share the mass of words seen once.
A text's score adds up the probability of each word after the longest kept
suffix of what precedes it.

The tree is never held in one place. Texts lie in blocks. A block counts each of
its distinct pairs of a context and a next symbol, and sends them to the tasks
that hold the contexts. These add up the counts, decide which contexts are kept
and answer with the probability of every pair. Positions go on to longer contexts
if those are frequent, as the counts of the pairs tell, and could still gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import discard, pack, store, unpack
from reviewstar.session import ship_package

END, START, FIRST_WORD = 1, 2, 3  # 0 stands for all words that are not in the training texts
BLOCK_WORDS = 1_000_000
TASK_POSITIONS = 2_000_000
STILL, COMMON = 1, 2  # what a pair's answer says: longer contexts may change it; it is frequent itself


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all ``texts``, one after the other, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    # White space at either end of a text leaves an empty word there.
    full = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), np.diff(before[split.offsets.to_numpy()])


def distinct(keys: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key comes first, in that order, and for every key which of them it is."""
    which = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)), which


def longer_context(context: np.ndarray, before: np.ndarray) -> np.ndarray:
    """64-bit names of contexts with one more symbol ``before`` them."""
    x = context + before.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def after_contexts(
    context: np.ndarray, symbol: np.ndarray, learn: np.ndarray, shorter: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the probability of ``symbol`` after ``context``, whether longer contexts may change it, and its count.

    ``learn`` says how often a row was seen in training texts, and ``shorter`` is
    its probability after the context's suffix. A context is kept if it was seen
    ``min_count`` times and its symbols are likelier under its own distribution
    than under its suffix's by more than one unit of log-likelihood per kind of
    symbol.
    """
    first, pair = distinct(context + symbol.astype(np.uint64))
    n, p = np.bincount(pair, learn), shorter[first].astype(np.float64)
    _, of = distinct(context[first])
    total, kinds = np.bincount(of, n), np.bincount(of, n > 0)
    seen = np.maximum(n, 1)
    gain = np.bincount(of, n * np.log(seen / np.maximum(total, 1)[of] / p))
    frequent = total >= min_count
    kept = frequent & (gain > kinds)
    # P(x | context) = backoff * P(x | suffix) + the context's own share of x.
    p = np.where(kept[of], (kinds[of] * p + n) / np.maximum(total + kinds, 1)[of], p)
    # No longer context can gain more than what its symbols still lack to certainty.
    unsure = frequent & (np.bincount(of, -n * np.log(p)) > 1)
    return p[pair], unsure[of][pair], n[pair]


def _unpack(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The numbers of all ``parts``, one after the other."""
    return np.concatenate([np.empty(0, kind), *(unpack(part, kind) for part in parts)])


def _pack_places(at: np.ndarray) -> bytes:
    """Rising places as their distances."""
    return pack(np.diff(at, prepend=0).astype(np.uint32))


def _unpack_places(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack([packed], np.uint32), dtype=np.int64)


def _schema(columns: str) -> pa.Schema:
    """The Arrow schema of long and binary ``columns``."""
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _dealt(task: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every number in ``task``, and the places that have it."""
    order = np.argsort(task, kind="stable")
    numbers, begin = np.unique(task[order], return_index=True)
    return zip(numbers.tolist(), np.split(order, begin[1:]))


class _Block:
    """The open positions of a block of texts, and their distinct pairs of a context and a next symbol."""

    def __init__(self, row: dict, depth: int, longest: int) -> None:
        self.symbols, self.numbers = _unpack([row["symbols"]], np.uint32), np.cumsum(_unpack([row["numbers"]], np.int64))
        self.at, self.p = _unpack_places(row["open"]), _unpack([row["p"]], np.float32)
        if depth == 0:  # as yet a probability depends on the symbol alone, and is given once for each
            self.p = self.p[self.symbols[self.at]]
        begins = self.symbols == START
        self.text = np.cumsum(begins, dtype=np.int32)[self.at] - 1
        # The start of the text stands for all that is missing before it.
        self.start = np.flatnonzero(begins)[self.text]
        bits = len(self.numbers).bit_length()
        exact = bits * (longest + 1) <= 64
        context = np.zeros(len(self.at), np.uint64)
        for back in range(1, longest + 1):
            before = self.symbols[np.maximum(self.at - back, self.start)]
            context = context << np.uint64(bits) | before if exact else longer_context(context, before)
        symbol = self.symbols[self.at]
        keys = context << np.uint64(bits) | symbol if exact else context + symbol
        # In the order of their contexts, pairs take less room when packed.
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(keys), np.bool_)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        self.first, self.pair = order[new], np.empty_like(order)
        self.pair[order] = np.cumsum(new) - 1

    def before(self, back: int) -> np.ndarray:
        """Per pair the number of the symbol ``back`` places before."""
        return self.numbers[self.symbols[np.maximum(self.at[self.first] - back, self.start[self.first])]]


ASKED = "task long, team long, place binary, context binary, symbol binary, n binary, p binary"
ANSWERED = "from_team long, place binary, p binary, told binary"


def _lengthen(state: DataFrame, positions: int, depth: int, more: int, min_count: int) -> DataFrame:
    """``state`` after contexts of ``depth + 1`` to ``depth + more`` symbols."""
    tasks = positions // TASK_POSITIONS + 1
    asked_schema = _schema(ASKED).append(pa.field("older", pa.list_(pa.binary())))
    answered_schema = _schema(ANSWERED)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            block = _Block(row, depth, depth + more)
            n = np.bincount(block.pair, _unpack([row["learn"]], np.bool_)[block.text]).astype(np.uint32)
            context = np.zeros(len(n), np.uint64)
            for back in range(1, depth + 1):
                context = longer_context(context, block.before(back))
            older = [block.before(back) for back in range(depth + 1, depth + more + 1)]
            symbol, p = block.before(0), block.p[block.first]
            for number, own in _dealt((longer_context(context, older[0]) % np.uint64(tasks)).astype(np.int64)):
                packed = [_pack_places(own), *(pack(x[own]) for x in (context, symbol, n, p)), [pack(x[own]) for x in older]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], f.type) for x, f in zip([number, row["team"], *packed], asked_schema)], schema=asked_schema)

    def answered(rows: pa.Table) -> pa.Table:
        context, symbol, n, given = (
            _unpack(rows[c].to_pylist(), k) for c, k in (("context", np.uint64), ("symbol", np.int64), ("n", np.uint32), ("p", np.float32))
        )
        older = rows["older"].to_pylist()
        p, left, told = given.astype(np.float64), np.arange(len(given)), np.zeros(len(given), np.uint8)
        for step in range(more):
            context = longer_context(context, _unpack([x[step] for x in older], np.int64)[left])
            p[left], unsure, seen = after_contexts(context, symbol[left], n[left], p[left], min_count)
            told[left] = COMMON * (seen >= min_count)
            left, context = left[unsure], context[unsure]
        told[left] |= STILL
        p, out, end = p.astype(np.float32), [], 0
        for team, place in zip(rows["team"].to_pylist(), rows["place"].to_pylist()):
            place = _unpack_places(place)
            own = slice(end, end := end + len(place))
            new = (told[own] > 0) | (p[own] != given[own])
            out.append((team, _pack_places(place[new]), pack(p[own][new]), pack(told[own][new])))
        return pa.table(dict(zip(answered_schema.names, map(list, zip(*out)))), schema=answered_schema)

    def updated(state: pa.Table, answers: pa.Table) -> pa.Table:
        row = state.drop_columns(["ids"]).to_pylist()[0]
        block = _Block(row, depth, depth + more)
        p, told = block.p[block.first], np.zeros(len(block.first), np.uint8)
        for answer in answers.to_pylist():
            place = _unpack_places(answer["place"])
            p[place], told[place] = _unpack([answer["p"]], np.float32), _unpack([answer["told"]], np.uint8)
        p, told, score = p[block.pair], told[block.pair], _unpack([row["score"]], np.float64)
        score += np.bincount(block.text, np.log10(p.astype(np.float64) / block.p), minlength=len(score))
        rare = _unpack([row["rare"]], np.bool_)
        # What follows a rare phrase ends a rarer one.
        rare[1:] |= rare[:-1]
        rare[block.symbols == START] = False
        rare[block.at] = told & COMMON == 0
        left = np.flatnonzero((told & STILL > 0) & ~rare[block.at - 1])
        new = {
            "score": pack(score), "rare": pack(rare), "open": _pack_places(block.at[left]), "p": pack(p[left]), "positions": len(left),
        }
        for name, value in new.items():
            at = state.schema.get_field_index(name)
            state = state.set_column(at, state.schema.field(at), pa.array([value], state.schema.field(at).type))
        return state

    asks = state.mapInArrow(asked, ASKED + ", older array<binary>")
    # Stored on their own, the answers free the room of what was asked. A row of
    # the state is a whole block: one at a time is enough for a worker.
    answers = store(asks.groupBy("task").applyInArrow(answered, ANSWERED), batch_rows=1)
    longer = store(state.groupBy("team").cogroup(answers.groupBy("from_team")).applyInArrow(updated, state.schema), batch_rows=1)
    discard(answers)
    return longer


def _indexed(source: DataFrame) -> DataFrame:
    """Blocks of texts: a row each, with its distinct words and its texts as places among them."""
    id_type = source.schema["id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team = TaskContext.get().partitionId() << 32
        ids, learn, parts, sizes, held = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            known, size = np.array(learn, np.bool_), np.concatenate(sizes)
            words = pa.concat_arrays(parts)
            first, which = distinct(words)
            n = np.bincount(which, np.repeat(known, size), minlength=len(first)).astype(np.uint32)
            # Places 0 and 1 are the start and the end of a text.
            end = np.cumsum(size)
            texts = np.insert(which.astype(np.uint32) + 2, np.column_stack([end - size, end]).ravel(), np.tile([0, 1], len(size)))
            values = [pack(known), pack(texts), _pack_words(words.take(pa.array(first))), pack(n)]
            ids_of = pa.ListArray.from_arrays([0, len(known)], pa.concat_arrays(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([team]), ids_of, pa.array([len(first)]), *(pa.array([x], pa.binary()) for x in values)],
                names=["team", "ids", "kinds", "learn", "texts", "words", "n"])

        for batch in batches:
            words, size = words_of(batch.column("text"))
            ids.append(batch.column("id"))
            learn += batch.column("learn").to_pylist()
            parts.append(words)
            sizes.append(size)
            held += len(words) + 2 * len(size)
            if held > BLOCK_WORDS:
                yield row()
                team, ids, learn, parts, sizes, held = team + 1, [], [], [], [], 0
        if held:
            yield row()

    return store(source.mapInArrow(listed, f"team long, ids array<{id_type}>, kinds long, learn binary, texts binary, words binary, n binary"))


def _pack_words(words: pa.Array) -> bytes:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    return pack(np.frombuffer(joined[0].as_buffer(), np.uint8))


def _unpack_words(packed: bytes) -> pa.Array:
    return words_of(pa.array([unpack(packed, np.uint8).tobytes()], pa.binary()).view(pa.string()))[0]


def _counted(blocks: DataFrame) -> DataFrame:
    """How often the words of each block are in all training texts, and a number for each word that is.

    Every word belongs to one task, which adds up the counts of all blocks. Of a
    task's rows, one has the sums over its words: ``tokens``, ``kinds`` of words
    and those seen ``once``.
    """
    tasks = (blocks.agg(F.sum("kinds")).first()[0] or 0) // TASK_POSITIONS + 1
    asked_schema = _schema("task long, team long, place binary, words binary, n binary")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, n = _unpack_words(row["words"]), unpack(row["n"], np.uint32)
            code = np.fromiter(map(crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.int64, len(words))
            for number, own in _dealt(code % tasks):
                values = [number, row["team"], _pack_places(own), _pack_words(words.take(pa.array(own))), pack(n[own])]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, asked_schema)], schema=asked_schema)

    def answered(rows: pa.Table) -> pa.Table:
        words = pa.concat_arrays([_unpack_words(x) for x in rows["words"].to_pylist()])
        first, which = distinct(words)
        count = np.bincount(which, _unpack(rows["n"].to_pylist(), np.uint32), minlength=len(first)).astype(np.int64)
        number = (rows["task"][0].as_py() << 32) + FIRST_WORD + np.arange(len(first))
        sums, out, end = (int(count.sum()), int((count > 0).sum()), int((count == 1).sum())), [], 0
        for team, place in zip(rows["team"].to_pylist(), rows["place"].to_pylist()):
            place = _unpack_places(place)
            own = which[end:(end := end + len(place))]
            known = count[own] > 0
            out.append((team, _pack_places(place[known]), pack(count[own][known]), pack(number[own][known]), *sums))
            sums = 0, 0, 0
        return pa.table(dict(zip(answered_schema.names, map(list, zip(*out)))), schema=answered_schema)

    columns = "from_team long, place binary, count binary, number binary, tokens long, kinds long, once long"
    answered_schema = _schema(columns)
    asks = blocks.select("team", "words", "n").mapInArrow(asked, "task long, team long, place binary, words binary, n binary")
    return store(asks.groupBy("task").applyInArrow(answered, columns), batch_rows=1)


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", min_count: int = 10) -> DataFrame:
    """One row per input row: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where ``learn_from`` holds and scores all.
    Texts are lower-cased (A-Z); tokens are the words between white space and
    one end. ``score`` is the tree's log10 probability of the text, with all
    unseen words as one symbol; ``base_score`` that of add-one word frequencies.
    Contexts need ``min_count`` training tokens after them, however large the
    corpus, and have at most log2(training tokens) symbols: longer ones cannot
    be estimated from so much text. NULL counts as empty: one end token. With
    nothing to learn from, every word is unseen. Other columns are not read. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    texts = _indexed(source)
    words = _counted(texts)
    ends = source.where("learn").count()
    sums = words.agg(*map(F.sum, ("tokens", "kinds", "once"))).first()
    tokens, kinds, once = (sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0), sums[2] or 0
    unseen = (once + 1) / (tokens + 2)  # the share of tokens that were new when they came
    seen = (1 - unseen) / max(tokens, 1)
    packed = "learn symbols numbers n_tokens n_known base_score score rare open p".split()

    def begun(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Symbols of a block's texts, and their scores by single words."""
        places = _unpack(texts["texts"].to_pylist(), np.uint32)
        place = np.concatenate([np.empty(0, np.int64), *map(_unpack_places, words["place"].to_pylist())]) + 2
        counted, number = (_unpack(words[c].to_pylist(), np.int64) for c in ("count", "number"))
        numbers = np.sort(np.concatenate([[0, END, START], number]))
        # Words without a number are not in the training texts.
        symbol_of, n = np.zeros(int(places.max()) + 1, np.uint32), np.zeros(len(numbers), np.int64)
        symbol_of[:2], symbol_of[place] = (START, END), np.searchsorted(numbers, number)
        n[symbol_of[place]], n[END] = counted, ends
        symbols = symbol_of[places]
        text = np.cumsum(symbols == START, dtype=np.int32) - 1

        def added(values: np.ndarray) -> np.ndarray:
            values = values.astype(np.float64)
            values[START] = 0
            return np.bincount(text, values[symbols])

        p = np.where(n > 0, n * seen, unseen)
        rare = (n < min_count)[symbols]
        rare[symbols == START] = False
        # No context that ends with a rare word is frequent.
        left = 1 + np.flatnonzero((symbols[1:] != START) & ~rare[:-1])
        values = [
            symbols, np.diff(numbers, prepend=0), added(n >= 0).astype(np.int64), added(n > 0).astype(np.int64),
            added(np.log10((n + 1) / (tokens + kinds + 1))), added(np.log10(p)), rare,
        ]
        binary = [texts["learn"][0].as_py(), *map(pack, values), _pack_places(left), pack(p.astype(np.float32))]
        return pa.table(
            [texts["team"], texts["ids"], pa.array([len(left)]), *(pa.array([x], pa.binary()) for x in binary)],
            names=["team", "ids", "positions", *packed])

    id_type = source.schema["id"].dataType.simpleString()
    state = store(
        texts.select("team", "ids", "learn", "texts").groupBy("team")
        .cogroup(words.select("from_team", "place", "count", "number").groupBy("from_team"))
        .applyInArrow(begun, f"team long, ids array<{id_type}>, positions long, " + ", ".join(f"{c} binary" for c in packed))
    )
    discard(texts)
    discard(words)
    depth, longest = 0, int(math.log2(max(tokens, 1)))
    while depth < longest and (positions := state.agg(F.sum("positions")).first()[0]):
        more = min(max(depth, 1), longest - depth)
        longer = _lengthen(state, positions, depth, more, min_count)
        discard(state)
        state, depth = longer, depth + more

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                numbers = [_unpack(row[c].to_pylist(), k) for c, k in kinds_of.items()]
                yield pa.RecordBatch.from_arrays([row["ids"].flatten(), *map(pa.array, numbers)], names=["id", *kinds_of])

    kinds_of = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
    told = state.select("ids", *kinds_of).mapInArrow(listed, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return told.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
