"""Corpus operators on small tables against brute force, with odd rows in every one.

All texts are made up for the tests.
"""

from __future__ import annotations

import gc
import hashlib
import math
import random
import time
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewstar.llm import exact_dedup, jobs, packing, pages, simhash, suffix_tree, token_counts, token_files, tokens, vectors, warc
from reviewstar.llm.language_id import UNKNOWN, identify, train
from reviewstar.llm.mixing import mix
from reviewstar.llm.stages import numbered, store

DOCS = "doc_id long, text string, lang string, source string, kept string, length long"


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(tokens.tokenizer_json())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, near copies, NULLs, no words, one very long one, and columns named like results."""
    pick = random.Random(5)
    words = ["river", "Stone", "over", "lamp", "quiet", "seven,", "green", "wind.", "paper", "Éclair"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[3], None, "", " \n ", "12 34", texts[5] + "  ", "x " * 30_000, "a\n\nb\nc"]
    return [(i, t, pick.choice(["en", "de", None]), pick.choice(["a", "b", None]), "own", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + [(None, None, None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for first in sorted(links):
        waiting = [first]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = first
                waiting += links[node]
    return found


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (2, 3)])
def test_exact_copies_even_when_fingerprints_collide(docs, rows, moduli):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[lowered(text)].append(doc)
    groups[""].append(None)
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, chunk_bytes=64, moduli=moduli).collect()}
    assert len(found) == len(rows) + 1
    for text, ids in groups.items():
        keep = max(i for i in ids if i is not None)
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(ids), i == keep)
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_chunk_hashes_combine():
    base, modulus = exact_dedup.BASES[0], exact_dedup.MODULI[0]
    a, b = b"first part ", b"and the rest"
    joined = exact_dedup.shifted(exact_dedup.chunk_hash(a, base, modulus), len(b), base, modulus) + exact_dedup.chunk_hash(b, base, modulus)
    assert joined % modulus == exact_dedup.chunk_hash(a + b, base, modulus)


def test_repeated_rows_keep_their_number(spark):
    twice = spark.createDataFrame([(1, "same"), (1, "same"), (2, "SAME")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(twice).collect()
    assert sorted((r["doc_id"], r["group_size"], r["kept"]) for r in got) == [(1, 3, False), (1, 3, False), (2, 3, True)]


def test_near_codes_lose_no_link(spark):
    pick = random.Random(3)
    codes = {pick.getrandbits(64) for _ in range(300)}
    for code in list(codes)[:120]:
        codes.add(code ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)))
    codes |= {0, (1 << 64) - 1}
    signed = {c: c - (1 << 64) if c >> 63 else c for c in codes}
    near = simhash.near_codes(spark.createDataFrame([(c,) for c in signed.values()], "code long"), 2, page_codes=50)
    got = defaultdict(set, {c: set() for c in signed.values()})
    for r in near.collect():
        got[r["src"]].add(r["dst"])
        got[r["dst"]].add(r["src"])
    want = {signed[a]: {signed[b] for b in codes if a != b and (a ^ b).bit_count() <= 2} for a in codes}
    assert components(got) == components(want)


def test_simhash_groups(docs, rows):
    found = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    assert len(found) == len(rows) + 1
    assert found[43]["fingerprint"] == found[None]["fingerprint"] == "0" * 16
    assert found[41]["component_id"] == found[3]["component_id"] <= 3
    codes = {i: int(r["fingerprint"], 16) for i, r in found.items() if i is not None}
    want = components({a: {b for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2} for a in codes})
    assert {i: found[i]["component_id"] for i in codes} == want


def test_similar_vectors(spark):
    pick = np.random.default_rng(2)
    points = pick.normal(size=(60, 6))
    points = np.concatenate([points, points[:30] + pick.normal(scale=0.15, size=(30, 6)), points[:5]])
    odd = [None, [], [0.0] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [None] + [1.0] * 5]
    data = [(i, v) for i, v in enumerate([p.tolist() for p in points] + odd)]
    got = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), page_vectors=20).collect()}
    units = points / np.linalg.norm(points, axis=1)[:, None]
    links = {i: set(np.flatnonzero(units @ units[i] >= 0.9).tolist()) - {i} for i in range(len(units))}
    links |= {i: set() for i in range(len(units), len(data))}
    group = components(links)
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(links[i]), group[i], group[i] == i) for i in links
    }


def test_languages_are_told_apart(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(documents, "doc_id").where("lang is not null")
    share = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert share > 0.97


def test_texts_without_letters_have_no_language(docs):
    found = {r["doc_id"]: r for r in identify(docs, train(docs)).collect()}
    assert all(found[i]["lang_pred"] == UNKNOWN and found[i]["score"] == 0 for i in (43, 44, 45, 46, None))
    assert all(r["lang_pred"] in ("en", "de") and 0 < r["score"] <= 1 for i, r in found.items() if i is not None and i < 43)


def test_mix_meets_weights_and_refills_from_siblings(spark):
    # Source b has too little for its half; its sibling a takes over before the other language does.
    data = [(i, "w " * 10, "en", "a") for i in range(200)] + [(1000 + i, "w " * 10, "en", "b") for i in range(10)]
    data += [(2000 + i, "w " * 10, "de", "c") for i in range(200)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string")
    levels = {"lang": "lang", "source": "source"}
    got = mix(docs, levels, {"lang": {"en": 0.75, "de": 0.25}}, tokens=1600, seed=4)
    assert {r["source"]: r["count"] for r in got.groupBy("source").count().collect()} == {"a": 110, "b": 10, "c": 40}
    repeated = mix(docs, levels, {"lang": {"de": 0}}, tokens=4000, max_epochs=4, seed=4)
    counts = {(r["source"], r["epoch"]): r["count"] for r in repeated.groupBy("source", "epoch").count().collect()}
    assert counts == {("a", 1): 200, ("a", 2): 160, **{("b", e): 10 for e in (1, 2, 3, 4)}}


def test_archive_round_trip(spark):
    data = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "http://b.example", "<p>é</p>"), (4, "u", ""), (None, "n", "<p>é</p>")]
    pages = spark.createDataFrame(data, "page_id long, url string, html string")
    index = warc.write_archive(pages)
    got = {r["id"]: r for r in warc.read_records(index).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in got.items()} == {
        "1": ("response", None, 9), "2": ("response", None, 0), "3": ("revisit", "1", 9), "4": ("revisit", "2", 0), None: ("response", None, 9),
    }
    assert bytes(got["1"]["payload"]).decode() == "<p>é</p>"
    assert [r["id"] for r in warc.read_records(index.where("url = 'http://b.example'")).collect()] == ["3"]


def test_section_counts_add_up(docs, rows, library):
    got = defaultdict(list)
    for r in token_counts.section_tokens(docs, tokens.tokenizer_json()).orderBy("section").collect():
        got[r["doc_id"]].append(r)
    for doc, text, *_ in rows:
        assert sum(r["n_tokens"] for r in got[doc]) == len(library.encode(text or "", add_special_tokens=False).ids)
        assert sum(r["n_chars"] for r in got[doc]) == len(text or "")
    spans, starts = np.array([[0, 2], [2, 7], [7, 8]]), np.array([0, 4, 6])
    assert [token_counts.allocate(spans, starts, rule).tolist() for rule in token_counts.RULES] == [[2, 0, 1], [1, 0, 2], [2, 0, 1]]


def test_pieces_encode_like_the_library(library):
    texts = ["a\x1cb", "x  \n\n y. z", "foo.bar, 's don't it's ", " lead", "end \n", "1.5.", "", "<|endoftext|>x", ")). ,,", "日本語。 x"]
    assert [a.tolist() for a in tokens.PieceEncoder(tokens.tokenizer_json()).encode(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_plain_words_skip_the_whole_way_of_the_library(library, monkeypatch):
    encoder, sent = tokens.PieceEncoder(tokens.tokenizer_json()), []
    whole_way = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: sent.extend(texts) or whole_way(texts))
    texts = ["Größe naïve words, words", "many  words.\nél \u00ad x²"]
    assert [a.tolist() for a in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert set(sent) == {",", "  words", ".", "\nél", " \u00ad", " x²"}


def test_workers_keep_no_encoder_for_other_jobs(spark, docs):
    packing.token_pieces(docs.repartition(8), tokens.tokenizer_json()).collect()

    def kept(batches):
        yield pd.DataFrame({"n": [sum(type(x).__name__ == "PieceEncoder" for x in gc.get_objects())]})

    assert [r["n"] for r in spark.range(8).repartition(8).mapInPandas(kept, "n long").collect()] == [0] * 8


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[Path]:
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before = shuffle_files()
    store(spark.range(1000).repartition(8, "id"))
    for _ in range(50):  # they are deleted in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left


def test_token_files_round_trip(docs, rows, library):
    index = token_files.write_sequences(docs.where("doc_id is not null"), tokens.tokenizer_json(), length=16)
    start = 0
    for (doc, text, *_), r in zip(rows, token_files.read_documents(index).orderBy("doc_id").collect(), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (doc, start, want)
        start += len(want)


def test_packing_is_gapless_and_tight(docs, rows, library):
    pieces = packing.token_pieces(docs.where("doc_id is not null"), tokens.tokenizer_json(), capacity=64)
    placed = packing.best_fit(pieces, capacity=64).orderBy("sequence_id", "offset").collect()
    ids, fill = defaultdict(list), defaultdict(int)
    for r in placed:
        assert r["offset"] == fill[r["sequence_id"]] and r["length"] * 4 == len(r["ids"])
        fill[r["sequence_id"]] += r["length"]
    for r in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert max(fill.values()) <= 64 and len(fill) <= 1.05 * sum(fill.values()) / 64 + 1
    assert ids == {doc: library.encode(text or "", add_special_tokens=False).ids + [0] for doc, text, *_ in rows}


def test_scores_beat_word_frequencies_on_unseen_texts(spark, data_root):
    sums = jobs.document_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > sums[0] > sums[1]


def test_next_symbols_sum_to_one():
    symbol = np.array([2] * 90 + [3] * 5 + [0] * 5 + [1])
    learn, shorter = np.arange(101) < 100, np.array([0.2, 0.4, 0.3, 0.1])[symbol]
    p, *_ = suffix_tree.after_contexts(np.ones(101, np.uint64), symbol, learn, shorter, min_count=10)
    after = dict(zip(symbol.tolist(), p.tolist()))
    assert abs(sum(after.values()) - 1) < 1e-9 and after[2] > 0.8


def tree_scores(texts: list[str], learn: list[bool], min_count: int) -> list[float]:
    """Scores by a tree of all contexts of up to log2(training tokens) symbols, held in dictionaries."""
    split = [("<", *lowered(t).split(), ">") for t in texts]
    single = Counter(w for t, known in zip(split, learn) if known for w in t[1:])
    total = sum(single.values())
    unseen = (1 + sum(n == 1 for w, n in single.items() if w != ">")) / (total + 2)
    longest, after = int(math.log2(total)), defaultdict(Counter)
    for t in (t for t, known in zip(split, learn) if known):
        for i in range(1, len(t)):
            for start in range(i):
                after[t[start:i]][t[i]] += 1

    @cache
    def p(context: tuple, word: str) -> float:
        if not context:
            return single[word] * (1 - unseen) / total if single[word] else unseen
        n, shorter = after.get(context, {}), p(context[1:], word)
        count = sum(n.values())
        if count < min_count or sum(k * math.log(k / count / p(context[1:], w)) for w, k in n.items()) <= len(n):
            return shorter
        return (len(n) * shorter + n.get(word, 0)) / (count + len(n))

    return [sum(math.log10(p(t[max(0, i - longest):i], t[i])) for i in range(1, len(t))) for t in split]


def test_scores_equal_a_tree_of_all_contexts(spark):
    pick = random.Random(3)
    texts = [" ".join(f"{a} {'and so on ' * pick.randint(1, 2)}{b}" for a, b in pick.choices([("one", "two"), ("red", "blue"), ("up", "down")], k=4))
             for _ in range(60)] + ["", "red and new on", "up and so on and so on down"]
    learn = [i % 5 > 0 for i in range(len(texts))]
    table = spark.createDataFrame(list(zip(range(len(texts)), texts, learn)), "doc_id long, text string, learn boolean").repartition(3)
    found = [r["score"] for r in suffix_tree.score_texts(table, F.col("learn"), min_count=4).orderBy("doc_id").collect()]
    assert found == pytest.approx(tree_scores(texts, learn, 4), abs=1e-4)


def test_long_contexts_count_in_a_large_corpus(spark):
    texts = ["one and so on two", "red and so on blue"] * 12 + ["other " * 300_000, "one and so on blue"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(table, F.col("doc_id") < 25).collect()}
    assert scores[0] > scores[25] + 0.5
    assert len(scores) == len(texts)


def test_words_are_split_at_ascii_white_space_only():
    texts = [" One\x0btwo\x0c\x1cTHREE \n", None, "", "\t \r", "É\x85é\u00a0x y"]
    words, sizes = suffix_tree.words_of(pa.array(texts))
    assert words.to_pylist() == ["one", "two", "\x1cthree", "É\x85é\u00a0x", "y"] and sizes.tolist() == [3, 0, 0, 0, 2]


def test_scoring_keeps_a_row_for_each_block_and_not_for_each_word(spark):
    """Rows for single words would take most of the time of a large corpus."""
    texts = [(i, " ".join(f"w{j}" for j in range(i, i + 500)), i % 2 == 0) for i in range(0, 4000, 100)]
    source = spark.createDataFrame(texts, "id long, text string, learn boolean").repartition(3)
    assert suffix_tree._indexed(source).count() <= 3


def test_empty_tables(nothing):
    content = tokens.tokenizer_json()
    results = [
        exact_dedup.exact_duplicates(nothing), simhash.simhash_groups(nothing), identify(nothing, train(nothing)),
        token_counts.section_tokens(nothing, content), token_files.write_sequences(nothing, content),
        packing.best_fit(packing.token_pieces(nothing, content)), suffix_tree.score_texts(nothing, F.lit(True)),
        mix(nothing, jobs.LEVELS, jobs.WEIGHTS, share=0.5),
        vectors.similar_vectors(nothing.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
        warc.write_archive(nothing.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_and_clean_documents(spark, docs, rows):
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, "")
        if name != "packed":
            assert kept.columns == docs.columns
        if name == "exact":
            ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
            assert 42 in ids and not ids & {3, 40, 41, 43, 44, 45, 46}
    assert kept.count() > 0


def test_stages_tell_rows_with_repeated_and_missing_ids_apart(spark):
    same, other = "the river runs over green stones", "a quiet lamp burns in the paper house all night"
    rows = [(1, same), (1, other), (2, same), (2, same), (None, "seven winds"), (None, "seven winds"), (None, same), (3, "12"), (3, "one more text")]
    table = spark.createDataFrame([(i, t, "en", "a", "own", 7) for i, t in rows], DOCS).repartition(3)
    for stage in (corpus_pipeline.exact, corpus_pipeline.near):
        kept = [(r["doc_id"], r["text"]) for r in stage(spark, table, "").collect()]
        first = 2 if stage is corpus_pipeline.exact else 1
        assert Counter(kept) == Counter([(first, same), (1, other), (None, "seven winds"), (3, "12"), (3, "one more text")])
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.language(spark, table, "").collect()]
    assert Counter(kept) == Counter(r for r in rows if r[1] != "12")


def test_stages_drop_rows_without_shuffling_texts(spark):
    rows = numbered(store(spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))), corpus_pipeline.ROW)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        left = corpus_pipeline._without(rows, rows.where("doc_id % 3 = 0"))
        assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.columns == ["doc_id", "text"]
        assert {r["doc_id"] for r in left.select("doc_id").collect()} == {i for i in range(40_000) if i % 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_scores_without_training_words(spark):
    table = spark.createDataFrame([(None, None), (1, ""), (2**60 + 1, "one two")], "doc_id long, text string").repartition(3)
    for learn, tokens_learnt in ((F.lit(False), 0), (F.col("doc_id") == 1, 1)):
        found = {r["doc_id"]: r for r in suffix_tree.score_texts(table, learn).collect()}
        assert {doc: r["n_tokens"] for doc, r in found.items()} == {None: 1, 1: 1, 2**60 + 1: 3}
        assert all(r["train_tokens"] == tokens_learnt and r["n_known"] == tokens_learnt and r["score"] <= 0 for r in found.values())


def test_page_joins_send_no_packed_rows(spark):
    """Pages stay in files, so what a join of many page pairs shuffles does not grow with the pages."""
    rows = spark.range(400).select(F.col("id").alias("code"))
    packed = pages.to_pages(rows, ["code"], 20, lambda group: (b"", np.sort(group["code"].to_numpy()).tobytes()))
    assert packed.count() == 20 and "binary" not in {kind for name, kind in packed.dtypes if name != "summary"}
    pairs = np.array([(i, j) for i in range(20) for j in range(i, 20)])

    def compare(left: bytes, right: bytes, same: bool) -> pd.DataFrame:
        a, b = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
        return pd.DataFrame({"a": [a[0]], "b": [b[-1]], "same": [same]})

    found = pages.join_pages(packed, pairs, compare, "a long, b long, same boolean").collect()
    assert sorted(tuple(r) for r in found) == [(20 * i, 20 * j + 19, i == j) for i, j in pairs.tolist()]
