"""Merkle manifests, collocations and toxicity scores against brute force or held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from reviewstar.llm import jobs, merkle, phrases, simhash, toxicity, warc
from reviewstar.llm.language_id import UNKNOWN, LanguageModel
from reviewstar.llm.mixing import mix
from reviewstar.llm.toxicity import StemAutomaton

DOCS = "doc_id long, text string, lang string, source string, leaf string, n long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(8)
    words = ["river", "Stone", "over", "the", "the", "lamp", "quiet,", "seven.", "Éclair", "of"]
    made = [(i, " ".join(pick.choices(words, k=pick.randint(0, 50))), pick.choice(["en", "de", None]), pick.choice(["a", "a", "a", "b", "é", None]), "own", 7)
            for i in range(150)]
    # A NULL text, a repeated row, a NULL id, a source with one document, and blanks of every kind.
    return made + [(150, None, "en", "a", None, None), made[3], made[3], (None, "the river", None, "a", "own", 7), (152, "x", "en", "alone", "own", 7),
                   (153, "of the\tlamp\nof the\x0blamp  of the lamp", "en", "a", "own", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_over(nodes: list[str], fanout: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + fanout])) for i in range(0, len(levels[-1]), fanout)])
    return levels


@pytest.mark.parametrize("fanout, block_levels", [(2, 1), (3, 2), (16, 3)])
def test_manifest_equals_whole_trees(docs, rows, fanout, block_levels):
    groups = defaultdict(list)
    for doc, text, _, source, *_ in rows:
        groups[source].append((doc is not None, doc or 0, leaf_of(doc, text), text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_over([r[2] for r in sorted(groups[s], key=lambda r: r[:3])], fanout) for s in names}
    top = tree_over([trees[s][-1][0] for s in names], fanout)
    want = Counter()
    for at, source in enumerate(names):
        for place, (known, doc, leaf, text) in enumerate(sorted(groups[source], key=lambda r: r[:3])):
            now, others = leaf_of(doc if known else None, text and text.upper()), []
            for levels, i in ((trees[source], place), (top, at)):
                for nodes in levels[:-1]:
                    first = i - i % fanout
                    run = nodes[first:first + fanout]
                    others += run[:i - first] + run[i - first + 1:]
                    now = sha("".join(run[:i - first] + [now] + run[i - first + 1:]))
                    i //= fanout
            want[doc if known else None, leaf, trees[source][-1][0], top[-1][0], sha("".join(others)), now, now == top[-1][0]] += 1
    changed = docs.withColumn("text_now", F.upper("text"))
    got = merkle.manifest(changed, ["doc_id", "text"], now={"text": "text_now"}, fanout=fanout, block_levels=block_levels)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_proofs_lead_to_the_root(docs):
    for r in merkle.manifest(docs, ["doc_id", "text", "n"], with_proofs=True).collect():
        assert r["verified"] and merkle.fold(r["leaf"], r["at"], r["others"]) == r["root"]


def test_collocations_equal_a_count_of_all_phrases(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TASK_WORDS", 300)
    count, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                count[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 5}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in frequent.items():
            if not any(len(q) > len(p) and 10 * b >= 8 * a and inside(p, q) for q, b in frequent.items()):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:40], 1)]
    assert sorted(tuple(r) for r in phrases.collocations(docs, min_count=5, top=40).collect()) == sorted(want)


def errors_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_a_distance_table_finds():
    stems = ["idiot", "stupid", "scum", "moron", "morose", "idle"]
    automaton, pick = StemAutomaton(stems), random.Random(4)
    for _ in range(3000):
        word = list(pick.choice(stems) + pick.choice(["", "s", "ic"]))
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(1, len(word))
            word[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "o", "i"])
        word = "".join(word)
        # A stem matches if some beginning of the word, with the same first letter, is near it.
        near = [min(errors_between(word[:n], s) for n in range(1, len(word) + 1)) if word[0] == s[0] else 9 for s in stems]
        fits = [(e, -len(s)) for e, s in zip(near, stems) if e == 0 or (e == 1 and len(s) >= toxicity.FORGIVING)]
        found = automaton.match(word)
        assert (found and (found[1], -len(stems[found[0]]))) == min(fits, default=None), word


def test_quotation_speaks_against_abuse(spark):
    pick = random.Random(6)
    plain = ["people", "walk", "home", "after", "work", "today", "and", "talk"]
    text = lambda *extra: " ".join(pick.choices(plain, k=12) + list(extra) + pick.choices(plain, k=12))
    made = [(i, text("you", "utter", pick.choice(["grobnik", "zalfers"])), 1) for i in range(150)]
    made += [(1000 + i, text("she", "quoted", '"grobnik"', "verbatim"), 0) for i in range(60)] + [(2000 + i, text(), 0) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    abuse, misspelled, quoted, clean, empty = map(model.score, [text("you", "utter", "grobnik"), text("you", "utter", "grobnnik"), text("she", "quoted", '"grobnik"', "verbatim"), text(), None])
    assert min(abuse, misspelled) > 0.5 > quoted and max(clean, empty) < 0.1
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "zalfers " * 50_000)], "doc_id long, text string")
    assert toxicity.toxicity(odd, model).count() == 3


def test_toxic_documents_are_told_apart_by_unseen_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    held_out = jobs.toxic_documents(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = {(r["toxic"], r["predicted"]): r["count"] for r in held_out.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] > 0.8 * (right[1, 1] + right.get((1, 0), 0))
    assert right[0, 0] > 0.97 * (right[0, 0] + right.get((0, 1), 0))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCS)
    model = toxicity.train(nothing, nothing.select("doc_id", F.lit(1).alias("toxic")))
    assert [r.count() for r in (merkle.manifest(nothing, ["doc_id"]), phrases.collocations(nothing), toxicity.toxicity(nothing, model))] == [0, 0, 0]


def test_fingerprint_bits_are_the_majority_of_the_shingles():
    for text in ["One two  three\tfour five one two three", "a b", "Éa", ""]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == want


def test_payload_digests(spark):
    import base64

    pages = spark.createDataFrame([(1, "u", "<p>é</p>"), (2, "v", None)], "page_id long, url string, html string")
    digests = {r["id"]: r["payload_digest"] for r in warc.read_records(warc.write_archive(pages)).collect()}
    assert digests == {i: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode() for i, p in (("1", "<p>é</p>"), ("2", ""))}


def test_unlisted_values_get_their_stated_weight(spark):
    data = [(i, "w " * 10, lang, "a") for i, lang in enumerate(["en"] * 200 + ["de"] * 200 + [None] * 200)]
    table = spark.createDataFrame(data, "doc_id long, text string, lang string, source string").withColumn("epoch", F.lit(2020))
    shares = {"lang": {"en": 0.5, "de": 0.25, "*": 0.25}}
    got = mix(table, {"lang": "lang"}, shares, tokens=800, epoch_col="times")
    assert {r["lang"]: r["count"] for r in got.groupBy("lang").count().collect()} == {"en": 40, "de": 20, None: 20}
    assert {r["epoch"] for r in got.collect()} == {2020}


def test_signs_are_no_letters():
    import pandas as pd

    model = LanguageModel(pd.DataFrame({"lang": ["fr", "en"], "word": ["mot", "word"], "n": [1, 1]}))
    assert model.predict("½ ²") == (UNKNOWN, 0.0) and model.predict("½ mot")[0] == "fr"
