"""Graph, sketch, sampling and similarity jobs against brute-force Python versions."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import duckdb
import numpy as np
import pytest

import brute
from reviewstar import queries as q
from reviewstar.functions.time import year_month
from reviewstar.operators import graph
from reviewstar.plans import discovery


def _edges_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "src string, dst string")


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    nodes = {n for e in edges for n in e}
    comps = collections.defaultdict(set)
    for n in nodes:
        comps[find(n)].add(n)
    return {n: min(c, key=str.encode) for c in comps.values() for n in c}


def test_connected_components_on_chains_cycles_and_self_loops(spark):
    # Made-up graph: a long chain (many rounds for plain label propagation), a cycle, a self loop.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    cycle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    edges = chain + cycle + [("s", "s"), ("p", "q"), ("q", "p")]
    got = {r.node: r.component for r in graph.connected_components(_edges_df(spark, edges)).collect()}
    want = union_find([e for e in edges if e[0] != e[1]])
    assert got == want


def test_pagerank_matches_dense_solve(spark):
    rng = random.Random(3)
    edges = {(f"n{rng.randrange(40):02d}", f"n{rng.randrange(40):02d}") for _ in range(90)}
    got = {r.node: r.score for r in graph.pagerank(_edges_df(spark, edges)).collect()}
    e = [(a, b) for a, b in edges if a != b]
    nodes = sorted({n for x in e for n in x})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in e:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in e:
        m[idx[b], idx[a]] += 1 / out[idx[a]]
    dangling = (out == 0).astype(float)
    x = np.linalg.solve(np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n), np.full(n, 0.15 / n))
    x /= x.sum()
    assert set(got) == set(nodes)
    assert max(abs(got[v] - x[idx[v]]) / x[idx[v]] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def bfs_closure(edges):
    children = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            children[a].add(b)
    out = {}
    for start in list(children):
        dist = {start: 0}
        frontier = [start]
        while frontier:
            nxt = []
            for u in frontier:
                for v in children[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        for v, d in dist.items():
            if v != start:
                out[(v, start)] = d
    return out


def test_reachability_with_cycles(spark):
    # Made-up category graph with a cycle and two parents for one name.
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("X", "C"), ("C", "D"), ("D", "E"), ("E", "E")]
    got = {(r.node, r.ancestor): r.distance for r in graph.reachability(_edges_df(spark, edges)).collect()}
    assert got == bfs_closure(edges)


@pytest.fixture(scope="module")
def sf_records(data_root):
    rows = duckdb.sql(f"SELECT json_string, created_at FROM '{data_root}/sf0.01/product_lines.parquet'").fetchall()
    return brute.records(rows)


def _edges_of(records, names):
    out = set()
    for _, _, rec in records:
        for name in names:
            for e in brute.link_list(rec, name) or []:
                t = brute.strip(e)
                if t:
                    out.add((rec["asin"], t, name))
    return out


def test_graph_jobs_on_tables(spark, data_root, sf_records):
    d = f"{data_root}/sf0.01"
    edges = _edges_of(sf_records, ["also_bought", "buy_after_viewing"])
    comps = union_find([(a, b) for a, b, _ in edges if a != b])
    nodes = {n for a, b, _ in edges for n in (a, b)}
    sizes = collections.Counter(comps.get(n, n) for n in nodes)
    got = {r.asin: (r.component, r.component_size) for r in q.product_link_components(spark, d).collect()}
    assert got == {n: (comps.get(n, n), sizes[comps.get(n, n)]) for n in nodes}

    viewed = {(a, b) for a, b, k in edges if k == "buy_after_viewing" and a != b}
    out = collections.defaultdict(set)
    for a, b in viewed:
        out[a].add(b)
    want = collections.Counter()
    for a, b in viewed:
        for t in out.get(b, ()):
            if t != a and t not in out[a]:
                want[(a, t)] += 1
    got = {(r.asin, r.target): r.via_count for r in q.two_hop_after_viewing(spark, d).collect()}
    assert got == dict(want)

    labelled = {(a, b, "bought" if k == "also_bought" else "viewed") for a, b, k in edges}
    want = {(lab, a, b) for a, b, lab in labelled if a.encode() < b.encode() and (b, a, lab) in labelled}
    got = {(r.label, r.product_a, r.product_b) for r in q.reciprocal_links(spark, d).collect()}
    assert got == want

    cats = set()
    for _, _, rec in sf_records:
        for path in brute.category_paths(rec) or []:
            cats.update(zip(path, path[1:]))
    got = {(r.category_name, r.ancestor_name): r.distance for r in q.category_ancestors(spark, d).collect()}
    assert got == bfs_closure(cats)


def test_co_reviewed_products(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = duckdb.sql(f"SELECT DISTINCT asin, reviewerID FROM '{d}/review_lines.parquet' WHERE asin IS NOT NULL AND reviewerID IS NOT NULL").fetchall()
    sets = collections.defaultdict(set)
    for a, r in rows:
        sets[a].add(r)
    by_reviewer = collections.defaultdict(set)
    for a, r in rows:
        by_reviewer[r].add(a)
    common = collections.Counter()
    for prods in by_reviewer.values():
        for a, b in itertools.combinations(sorted(prods, key=str.encode), 2):
            common[(a, b)] += 1
    want = {k: (c, c / len(sets[k[0]] | sets[k[1]])) for k, c in common.items() if c >= 3}
    got = {(r.product_a, r.product_b): (r.common_reviewers, r.jaccard) for r in q.co_reviewed_products(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) for k in want)


def test_approximate_answers_meet_their_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW review_lines AS SELECT * FROM '{d}/review_lines.parquet'")
    mapping = q.staging.product_categories(q.records_of(spark, d)).toPandas()
    con.register("mapping", mapping)
    exact = dict(((c, ym), n) for c, ym, n in con.sql("""
        SELECT category_name, CAST(year(dd) AS VARCHAR) || '.' || CAST(month(dd) AS VARCHAR), count(DISTINCT reviewerID)
        FROM (SELECT *, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS dd FROM review_lines
              WHERE unixReviewTime IS NOT NULL AND reviewerID IS NOT NULL) r JOIN mapping USING (asin)
        GROUP BY ALL""").fetchall())
    got = {(r.category_name, r.year_month): r.approx_reviewers for r in q.approx_distinct_reviewers_by_category_month(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())

    values = con.sql("""SELECT category_name, overall FROM (SELECT DISTINCT reviewerID, asin, overall, unixReviewTime
        FROM review_lines WHERE overall IS NOT NULL) JOIN mapping USING (asin)""").fetchall()
    per_cat = collections.defaultdict(list)
    for c, v in values:
        per_cat[c].append(v)
    for r in q.approx_rating_quantiles_by_category(spark, d).collect():
        vals = sorted(per_cat[r.category_name])
        assert r.n == len(vals)
        for qv, got_v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert got_v in vals
            lo, hi = vals.index(got_v) + 1, len(vals) - vals[::-1].index(got_v)
            target = qv * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals)


def test_heavy_links_and_sample(spark, data_root, sf_records):
    d = f"{data_root}/sf0.01"
    counts = collections.Counter()
    for _, _, rec in sf_records:
        for name in ("also_bought", "also_viewed", "bought_together", "buy_after_viewing"):
            for e in brute.link_list(rec, name) or []:
                t = brute.strip(e)
                if t:
                    counts[t] += 1
    total = sum(counts.values())
    got = {r.asin: r.est_links for r in q.approx_top_linked_products(spark, d).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * total} <= set(got)
    assert all(counts[p] >= 0.004 * total and abs(got[p] - counts[p]) <= 0.0005 * total for p in got)

    first = q.sample_reviews_by_month(spark, d).collect()
    again = q.sample_reviews_by_month(spark, d).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert len(first) == len({tuple(r) for r in first})


def test_sample_sizes_of_the_tables(spark, data_root):
    d = f"{data_root}/sf0.1"
    staged = q.stg_reviews(spark, d).where("unixReviewTime is not null")
    sizes = collections.Counter(r.m for r in staged.select(year_month("unixReviewTime").alias("m")).collect())
    kept = collections.Counter(r.year_month for r in q.sample_reviews_by_month(spark, d).collect())
    assert all(abs(kept[m] - 0.01 * n) < 1 for m, n in sizes.items())


def test_sample_sizes_per_month(spark):
    # Made-up population: 40,000 distinct reviews in two months.
    rows = [(f"R{i}", f"P{i % 97}", float(i % 5 + 1), 1389744000 + (i % 2) * 2678400) for i in range(40000)]
    df = spark.createDataFrame(rows, "reviewerID string, asin string, overall double, unixReviewTime bigint")
    kept = discovery.sample_reviews_by_month(df).groupBy("year_month").count().collect()
    for r in kept:
        n = 20000
        assert abs(r["count"] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def shingles(text):
    words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(spark):
    # Made-up review texts: distinct base texts, lightly edited copies, and odd rows.
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    bases = [" ".join(rng.choice(vocab) for _ in range(60)) for _ in range(60)]
    texts = list(bases)
    for b in bases[:25]:
        words = b.split()
        words[rng.randrange(60)] = "edited"
        texts.append(" ".join(words))
        texts.append(b.upper() + " !!")
    texts += ["short text only", None, "", bases[0]]
    df = spark.createDataFrame([(t,) for t in texts], "reviewText string")
    got = {(r.text_a, r.text_b): r.similarity for r in discovery.near_duplicate_reviews(df).collect()}
    distinct = sorted({t for t in texts if t and len(re.findall(r"[^\W_]+", t)) >= 30}, key=str.encode)
    sh = {t: shingles(t) for t in distinct}
    sims = {}
    for a, b in itertools.combinations(distinct, 2):
        s = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        sims[(a, b)] = s
    high = {k for k, s in sims.items() if s >= 0.9}
    assert high, "the made-up data must contain near-duplicates"
    assert len(high & set(got)) >= 0.95 * len(high)
    assert all(sims[k] >= 0.7 and math.isclose(v, sims[k]) for k, v in got.items())


def test_frequent_itemsets_against_enumeration(spark):
    # Made-up also-bought baskets, with repeats and padding that trimming removes.
    rng = random.Random(5)
    lines = []
    for i in range(300):
        items = rng.sample([f"P{j}" for j in range(12)], rng.randrange(1, 6))
        if i % 17 == 0:
            items.append(" " + items[0] + "\t")
        lines.append((f'{{"asin": "A{i}", "related": {{"also_bought": {items!r}}}}}'.replace("'", '"'), None))
    df = spark.createDataFrame(lines, "json_string string, created_at timestamp")
    got = {tuple(r["items"]): r.freq for r in discovery.frequent_link_itemsets(q.product_records(df)).collect()}
    baskets = [frozenset(brute.strip(x) for x in brute.link_list(brute.parse_line(line), "also_bought")) for line, _ in lines]
    need = math.ceil(0.01 * len(baskets))
    universe = sorted({x for b in baskets for x in b})
    want = {}
    for k in range(1, len(universe) + 1):
        found = False
        for combo in itertools.combinations(universe, k):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= need:
                want[combo] = c
                found = True
        if not found:
            break
    assert got == want


def test_co_occurrence_with_a_reviewer_of_everything(spark):
    # Made-up memberships: reviewer H reviewed all 40 products, others reviewed a few each,
    # so many pairs reach three common reviewers only together with H.
    from reviewstar.operators.similarity import co_occurring_pairs

    rng = random.Random(9)
    rows = {(f"P{i:02d}", "H") for i in range(40)}
    for r in range(60):
        for p in rng.sample(range(40), rng.randrange(1, 6)):
            rows.add((f"P{p:02d}", f"R{r:02d}"))
    df = spark.createDataFrame(sorted(rows), "item string, member string")
    got = {(r.item_a, r.item_b): r.common for r in co_occurring_pairs(df, "item", "member", 3).collect()}
    sets = collections.defaultdict(set)
    for i, m in rows:
        sets[i].add(m)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        c = len(sets[a] & sets[b])
        if c >= 3:
            want[(a, b)] = c
    assert want and got == want


def test_dense_ids_are_a_permutation(spark):
    # Made-up values over several partitions, with repeats and NULLs.
    from reviewstar.operators.ranking import dense_ids

    df = spark.createDataFrame([(f"v{i % 997}",) for i in range(5000)] + [(None,)], "v string").repartition(7)
    ids = dense_ids(df, "v", "id").collect()
    assert sorted(r.id for r in ids) == list(range(997))
    assert len({r.v for r in ids}) == 997
