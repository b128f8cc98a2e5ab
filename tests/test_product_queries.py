"""Product-side jobs agree with brute-force pandas versions built on Python's own parsers."""

from __future__ import annotations

import collections
import math
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

import brute
from reviewstar import queries as q

SCALES = ["sf0.01", "odd"]


def month_key(seconds: pd.Series) -> pd.Series:
    months = (seconds // 86400).astype("int64").values.astype("datetime64[D]").astype("datetime64[M]").astype("int64")
    return pd.Series([f"{1970 + m // 12}.{m % 12 + 1}" for m in months], index=seconds.index)


def round_half_up(x, places: int = 6):
    """Round the shortest decimal text of ``x`` half away from zero, as Spark's round() does."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


class Data:
    """Python-side copies of one scale's tables."""

    def __init__(self, data_dir: str):
        con = duckdb.connect()
        lines = con.sql(f"SELECT json_string, created_at FROM '{data_dir}/product_lines.parquet'").fetchall()
        self.lines = lines
        self.records = brute.records(lines)
        self.reviews = con.sql(f"SELECT * FROM '{data_dir}/review_lines.parquet'").df()
        self.staged = self.reviews[["reviewerID", "asin", "overall", "unixReviewTime"]].drop_duplicates()

    def occurrences(self):
        out = []
        for _, _, rec in self.records:
            for path in brute.category_paths(rec) or []:
                for name in path:
                    out.append((rec["asin"], name))
        return out

    def mapping(self) -> pd.DataFrame:
        return pd.DataFrame(sorted(set(self.occurrences())), columns=["asin", "category_name"])

    def top_categories(self):
        out = []
        for _, _, rec in self.records:
            for path in brute.category_paths(rec) or []:
                if path:
                    out.append((rec["asin"], path[0]))
        return pd.DataFrame(sorted(set(out)), columns=["asin", "top_category"])


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    return request.param, f"{data_root}/{request.param}", Data(f"{data_root}/{request.param}")


def rows(df, cols=None):
    table = df.toPandas() if cols is None else df.select(*cols).toPandas()
    return table


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if v is pd.NaT or v is None:
        return None
    if hasattr(v, "to_dict"):
        return _canon(v.to_dict())
    return v


def as_multiset(records):
    return collections.Counter(tuple(_canon(x) for x in r) for r in records)


def test_stg_metadata(spark, scale):
    _, d, data = scale
    want = []
    for _, _, rec in data.records:
        for path in brute.category_paths(rec) or []:
            for name in path:
                want.append((rec["asin"], name, brute.text_value(rec.get("description")), brute.text_value(rec.get("title")),
                             brute.price_value(rec.get("price")), brute.integer_value(rec.get("salesRank")),
                             brute.text_value(rec.get("imUrl")), brute.link_list(rec, "also_bought"),
                             brute.link_list(rec, "buy_after_viewing")))
    got = [tuple(r) for r in q.stg_metadata(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)


def test_dimension_and_bridge_agree(spark, scale):
    _, d, data = scale
    dim = q.dim_category(spark, d).toPandas()
    assert set(dim.category_name) == {n for _, n in data.occurrences()}
    assert dim.category_id.notna().all() and dim.category_id.is_unique and dim.category_name.is_unique
    bridge = q.fact_product_category(spark, d).toPandas()
    assert not bridge.duplicated().any()
    names = bridge.merge(dim, on="category_id", how="left")
    assert names.category_name.notna().all()
    assert set(zip(names.product_asin, names.category_name)) == set(data.occurrences())


def test_dim_product_latest_line(spark, scale):
    _, d, data = scale
    best = {}
    for line, created, rec in data.records:
        key = (created, line.encode("utf-8"))
        if rec["asin"] not in best or key > best[rec["asin"]][0]:
            best[rec["asin"]] = (key, rec)
    want = [(a, brute.text_value(r.get("description")), brute.text_value(r.get("title")),
             brute.price_value(r.get("price")), brute.text_value(r.get("imUrl"))) for a, (_, r) in best.items()]
    got = [tuple(r) for r in q.dim_product(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("name,list_name,label", [
    ("related_bought", "also_bought", "bought"), ("related_viewed", "buy_after_viewing", "viewed")])
def test_related_edges(spark, scale, name, list_name, label):
    _, d, data = scale
    want = set()
    for _, _, rec in data.records:
        for e in brute.link_list(rec, list_name) or []:
            t = brute.strip(e)
            if t:
                want.add((rec["asin"], t, label))
    got = [tuple(r) for r in getattr(q, name)(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def _category_month(data: Data) -> pd.DataFrame:
    r = data.staged[data.staged.unixReviewTime.notna()].copy()
    r["year_month"] = month_key(r.unixReviewTime)
    pm = r.groupby(["asin", "year_month"], dropna=False).agg(avg_rating=("overall", "mean"), n=("overall", "size")).reset_index()
    joined = pm.merge(data.mapping(), on="asin")
    cm = joined.groupby(["category_name", "year_month"]).agg(
        avg=("avg_rating", "mean"), total=("n", "sum"), products=("n", "size")).reset_index()
    cm["avg"] = cm["avg"].map(round_half_up)
    cm = cm.sort_values(["year_month", "avg", "total", "category_name"], ascending=[True, False, False, True],
                        na_position="last", key=lambda s: s.map(lambda x: x.encode()) if s.name in ("category_name",) else s)
    cm["rank"] = cm.groupby("year_month").cumcount() + 1
    return cm


def test_category_month_ratings(spark, scale):
    _, d, data = scale
    cm = _category_month(data)
    want = [(r.category_name, r.year_month, r.avg, r.total, r.products, r.rank) for r in cm.itertuples()]
    got = [tuple(r) for r in q.category_month_ratings(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)


def test_top_categories_by_month(spark, scale):
    _, d, data = scale
    cm = _category_month(data)
    top = cm[cm["rank"] <= 5].sort_values(["year_month", "rank"], key=lambda s: s.map(lambda x: x.encode()) if s.name == "year_month" else s)
    want = [(r.category_name, r.avg, r.year_month, f"Top {r.rank}") for r in top.itertuples()]
    got = [tuple(r) for r in q.top_categories_by_month(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)
    # Stored rows come back in month-text then rank order.
    assert [g[2:] for g in got] == [w[2:] for w in want]


def _view_counts(data: Data, dedupe: bool):
    counts = collections.Counter()
    seen_lists = set()
    for _, _, rec in data.records:
        occ = sum(len(p) for p in brute.category_paths(rec) or [])
        links = brute.link_list(rec, "buy_after_viewing")
        if occ == 0 or links is None:
            continue
        if dedupe:
            key = (rec["asin"], tuple(links))
            if key in seen_lists:
                continue
            seen_lists.add(key)
        for e in links:
            counts[(rec["asin"], brute.strip(e))] += 1 if dedupe else occ
    per_asin = collections.defaultdict(list)
    for (asin, link), n in counts.items():
        per_asin[asin].append((link, n))
    top = {}
    for asin, items in per_asin.items():
        items.sort(key=lambda x: (-x[1], x[0] is None, (x[0] or "").encode()))
        top[asin] = items[:5]
    return top


@pytest.mark.parametrize("dedupe", [False, True])
def test_top_bought_after_viewing(spark, scale, dedupe):
    _, d, data = scale
    top = _view_counts(data, dedupe)
    groups = collections.Counter()
    for _, _, rec in data.records:
        for path in brute.category_paths(rec) or []:
            for name in path:
                groups[(rec["asin"], brute.text_value(rec.get("title")), name, brute.price_value(rec.get("price")))] += 1
    want = []
    for (asin, title, cat, price), n in groups.items():
        if asin not in top:
            continue
        if dedupe:
            entries = top[asin]
        else:
            entries = [e for e in top[asin] for _ in range(n)][:5]
        want.append((asin, title, cat, price, [tuple(e) for e in entries]))
    fn = q.top_bought_after_viewing_dedupe if dedupe else q.top_bought_after_viewing
    got = [(r.asin, r.title, r.categories, r.price, [tuple(x) for x in r.top_5_buy_after_viewing]) for r in fn(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)


def test_primary_key_check(spark, scale):
    _, d, data = scale
    groups = collections.defaultdict(list)
    for line, _ in data.lines:
        rec = brute.parse_line(line)
        if rec is None:
            continue
        key = rec.get("asin") if isinstance(rec.get("asin"), str) else None
        groups[key].append(line)
    want = [(k, len(v), len(set(v))) for k, v in groups.items() if len(v) > 1 or k is None]
    got = [tuple(r) for r in q.primary_key_check(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)


def test_foreign_key_check(spark, scale):
    _, d, data = scale
    known = {rec["asin"] for _, _, rec in data.records}
    counts = collections.Counter()
    for a in data.reviews.asin:
        if a is not None and a != "" and a not in known:
            counts[("review.asin", a)] += 1
    for name in ("also_bought", "buy_after_viewing"):
        for _, _, rec in data.records:
            for e in brute.link_list(rec, name) or []:
                t = brute.strip(e)
                if t and t not in known:
                    counts[(name, t)] += 1
    got = {(r.relationship, r.orphan_key): r.ref_count for r in q.foreign_key_check(spark, d).collect()}
    assert got == dict(counts)


def test_validate_product_lines(spark, scale):
    _, d, data = scale
    want = []
    for line, created in data.lines:
        rec = brute.parse_line(line)
        if rec is None:
            reasons = ["unparseable"]
        else:
            reasons = set()
            if not isinstance(rec.get("asin"), str):
                reasons.add("missing_asin")
            if "price" in rec and brute.price_value(rec["price"]) is None:
                reasons.add("bad_price")
            cats = rec.get("categories")
            paths = brute.category_paths(rec)
            if not isinstance(cats, list) or sum(len(p) for p in paths) == 0:
                reasons.add("no_category")
            if isinstance(cats, list) and any(not isinstance(p, list) for p in cats):
                reasons.add("bad_category_path")
            reasons = sorted(reasons)
        if reasons:
            want.append((line, tuple(reasons)))
    got = [(r.json_string, tuple(r.reasons)) for r in q.validate_product_lines(spark, d).collect()]
    assert as_multiset(got) == as_multiset(want)


def test_category_reports(spark, scale):
    _, d, data = scale
    occ = set(data.occurrences())
    # Hierarchy edges.
    edges = collections.defaultdict(set)
    for _, _, rec in data.records:
        for path in brute.category_paths(rec) or []:
            for a, b in zip(path, path[1:]):
                edges[(a, b)].add(rec["asin"])
    got = {(r.parent_name, r.child_name): r.product_count for r in q.category_hierarchy_edges(spark, d).collect()}
    assert got == {k: len(v) for k, v in edges.items()}
    # Name variants.
    forms = collections.defaultdict(lambda: (set(), set()))
    for asin, name in occ:
        f = forms[name.strip(brute.WS).lower()]
        f[0].add(name)
        f[1].add(asin)
    want = {k: (tuple(sorted(v[0], key=lambda s: s.encode())), len(v[1])) for k, v in forms.items() if len(v[0]) >= 2}
    got = {r.normal_form: (tuple(r.variants), r.product_count) for r in q.category_name_variants(spark, d).collect()}
    assert got == want


def test_review_category_reports(spark, scale):
    _, d, data = scale
    mapping = data.mapping()
    staged = data.staged
    hist = staged[staged.overall.isin([1.0, 2.0, 3.0, 4.0, 5.0])].merge(mapping, on="asin")
    want = {(r.category_name, r.overall): r.n for r in hist.groupby(["category_name", "overall"]).size().rename("n").reset_index().itertuples()}
    got = {(r.category_name, r.rating): r.review_count for r in q.rating_histogram_by_category(spark, d).collect()}
    assert got == want
    tops = data.top_categories()
    timed = staged[staged.unixReviewTime.notna()].copy()
    timed["year_month"] = month_key(timed.unixReviewTime)
    vol = timed.merge(tops, on="asin").groupby(["top_category", "year_month"]).agg(
        n=("asin", "size"), r=("reviewerID", "nunique")).reset_index()
    want = {(r.top_category, r.year_month): (r.n, r.r) for r in vol.itertuples()}
    got = {(r.top_category, r.year_month): (r.review_count, r.reviewer_count) for r in q.monthly_volume_by_top_category(spark, d).collect()}
    assert got == want


def test_top_level_rankings(spark, scale):
    _, d, data = scale
    tops = data.top_categories()
    staged = data.staged
    per = staged[staged.reviewerID.notna()].merge(tops, on="asin")
    counts = per.groupby(["top_category", "reviewerID"]).size().rename("n").reset_index()
    want = set()
    for cat, g in counts.groupby("top_category"):
        g = g.sort_values(["n", "reviewerID"], ascending=[False, True], key=lambda s: s.map(lambda x: x.encode()) if s.name == "reviewerID" else s)
        want |= {(cat, i + 1, r.reviewerID, r.n) for i, r in enumerate(g.head(10).itertuples())}
    got = {tuple(r) for r in q.top_reviewers_by_top_category(spark, d).collect()}
    assert got == want

    timed = staged[staged.unixReviewTime.notna()].copy()
    timed["year"] = (timed.unixReviewTime // 86400).astype("int64").values.astype("datetime64[D]").astype("datetime64[Y]").astype("int64") + 1970
    yearly = timed.merge(tops, on="asin").groupby(["top_category", "year"]).agg(n=("asin", "size"), avg=("overall", "mean")).reset_index()
    want = {(r.top_category, r.year): (r.n, None if pd.isna(r.avg) else round(r.avg, 9)) for r in yearly.itertuples()}
    got = {(r.top_category, r.year): (r.review_count, None if r.avg_rating is None else round(r.avg_rating, 9))
           for r in q.yearly_top_category_ratings(spark, d).collect()}
    assert got == want


def test_top_products_and_rises(spark, scale):
    _, d, data = scale
    r = data.staged[data.staged.unixReviewTime.notna()].copy()
    r["year_month"] = month_key(r.unixReviewTime)
    pm = r.groupby(["asin", "year_month"], dropna=False).agg(avg=("overall", "mean"), n=("overall", "size")).reset_index()
    pm["avg"] = pm["avg"].map(round_half_up)
    joined = pm.merge(data.mapping(), on="asin")
    want = set()
    for (cat, ym), g in joined.groupby(["category_name", "year_month"]):
        g = g.assign(_a=g.asin.map(lambda x: x.encode())).sort_values(["avg", "n", "_a"], ascending=[False, False, True], na_position="last")
        want |= {(cat, ym, i + 1, x.asin, x.avg, x.n) for i, x in enumerate(g.head(3).itertuples())}
    got = {tuple(_canon(v) for v in row) for row in q.top_products_by_category_month(spark, d).collect()}
    assert got == {tuple(_canon(v) for v in w) for w in want}

    cm = _category_month(data)
    cm = cm[cm["avg"].notna()].copy()
    parts = cm.year_month.str.split(".", expand=True).astype(int)
    cm["idx"] = parts[0] * 12 + parts[1] - 1
    prev = cm[["category_name", "idx", "avg"]].rename(columns={"avg": "prev"})
    prev["idx"] += 1
    rises = cm.merge(prev, on=["category_name", "idx"])
    rises["inc"] = (rises["avg"] - rises["prev"]).map(round_half_up)
    rises = rises[rises.inc > 0]
    want = set()
    for ym, g in rises.groupby("year_month"):
        g = g.assign(_n=g.category_name.map(lambda x: x.encode())).sort_values(["inc", "_n"], ascending=[False, True])
        want |= {(x.category_name, x.avg, ym, f"Top {i + 1}", x.inc) for i, x in enumerate(g.head(5).itertuples())}
    got = {tuple(_canon(v) for v in row) for row in q.top_rating_increase(spark, d).collect()}
    assert got == {tuple(_canon(v) for v in w) for w in want}


def test_price_stats_and_rank_leaders(spark, scale):
    _, d, data = scale
    best = {}
    for line, created, rec in data.records:
        key = (created, line.encode("utf-8"))
        if rec["asin"] not in best or key > best[rec["asin"]][0]:
            best[rec["asin"]] = (key, rec)
    price = {a: brute.price_value(r.get("price")) for a, (_, r) in best.items()}
    members = collections.defaultdict(set)
    for asin, name in data.occurrences():
        members[name].add(asin)
    want = {}
    for name, asins in members.items():
        ps = sorted(price[a] for a in asins if price[a] is not None)
        med = None
        if ps:
            mid = len(ps) // 2
            med = ps[mid] if len(ps) % 2 else (ps[mid - 1] + ps[mid]) / 2
        want[name] = (len(asins), len(ps), ps[0] if ps else None, ps[-1] if ps else None,
                      sum(ps) / len(ps) if ps else None, med)
    got = {r.category_name: tuple(r[1:]) for r in q.category_price_stats(spark, d).collect()}
    assert {k: tuple(_canon(v) for v in t) for k, t in got.items()} == {k: tuple(_canon(v) for v in t) for k, t in want.items()}

    entries = collections.defaultdict(list)
    for a, (_, r) in best.items():
        sr = r.get("salesRank")
        if isinstance(sr, dict):
            for k, v in sr.items():
                if isinstance(v, int) and not isinstance(v, bool):
                    entries[k].append((v, a))
    want = set()
    for k, vs in entries.items():
        vs.sort(key=lambda x: (x[0], x[1].encode()))
        want |= {(k, i + 1, a, v) for i, (v, a) in enumerate(vs[:10])}
    got = {tuple(r) for r in q.sales_rank_leaders(spark, d).collect()}
    assert got == want


def test_star_schema_sizes_and_fact(spark, scale):
    _, d, data = scale
    counts = {r.relation: r.row_count for r in q.build_star_schema(spark, d).collect()}
    occurrences = data.occurrences()
    assert counts == {
        "stg_reviews": len(data.staged),
        "stg_metadata": len(occurrences),
        "fact_reviews": len(data.staged),
        "dim_category": len({n for _, n in occurrences}),
        "fact_product_category": len(set(occurrences)),
    }
    fact = q.fact_reviews(spark, d)
    assert fact.count() == fact.select("review_id").distinct().count() == len(data.staged)
    assert fact.where("review_id IS NULL").count() == 0
    mismatched = fact.where("unix_seconds(event_timestamp) IS DISTINCT FROM CAST(NULL AS BIGINT) AND event_timestamp IS NULL")
    assert mismatched.count() == 0
    edges = {tuple(r) for r in q.fact_related_product(spark, d).collect()}
    assert edges == {tuple(r) for r in q.related_bought(spark, d).collect()} | {tuple(r) for r in q.related_viewed(spark, d).collect()}


def test_added_reports(spark, scale):
    _, d, data = scale
    cm = _category_month(data)
    cm = cm[cm["avg"].notna()].copy()
    parts = cm.year_month.str.split(".", expand=True).astype(int)
    cm["m"] = parts[0] * 12 + parts[1] - 1
    want = {}
    for cat, g in cm.groupby("category_name"):
        by_m = dict(zip(g.m, g["avg"]))
        for m, v in by_m.items():
            window = [by_m[k] for k in (m - 2, m - 1, m) if k in by_m]
            prev = by_m.get(m - 1)
            want[(cat, f"{m // 12}.{m % 12 + 1}")] = (
                v, round_half_up(sum(window) / len(window)), None if prev is None else round_half_up(v - prev))
    got = {(r.category_name, r.year_month): (r.avg_category_rating, r.moving_avg_3m, r.change_from_previous)
           for r in q.category_rating_trend(spark, d).collect()}
    assert {k: tuple(_canon(x) for x in v) for k, v in got.items()} == {k: tuple(_canon(x) for x in v) for k, v in want.items()}

    tops = data.top_categories()
    staged = data.staged[data.staged.reviewerID.notna()]
    totals = staged.groupby("reviewerID").size()
    per = staged.merge(tops, on="asin").groupby(["reviewerID", "top_category"]).size()
    want = {k: (n, n / totals[k[0]]) for k, n in per.items()}
    got = {(r.reviewerID, r.top_category): (r.review_count, r.share) for r in q.reviewer_category_affinity(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) for k in want)

    best = {}
    for line, created, rec in data.records:
        key = (created, line.encode("utf-8"))
        if rec["asin"] not in best or key > best[rec["asin"]][0]:
            best[rec["asin"]] = (key, rec)

    def band(p):
        if p is None:
            return "unpriced"
        for lo, hi, label in [(0, 10, "under 10"), (10, 25, "10-25"), (25, 50, "25-50"), (50, 100, "50-100")]:
            if lo <= p < hi:
                return label
        return "100 and over"

    bands = {a: band(brute.price_value(r.get("price"))) for a, (_, r) in best.items()}
    rows = data.staged.merge(tops, on="asin")
    rows = rows[rows.asin.isin(list(bands))].copy()
    rows["band"] = rows.asin.map(bands)
    agg = rows.groupby(["band", "top_category"]).agg(n=("asin", "size"), avg=("overall", "mean")).reset_index()
    want = {(r.band, r.top_category): (r.n, None if pd.isna(r.avg) else round(r.avg, 9)) for r in agg.itertuples()}
    got = {(r.price_band, r.top_category): (r.review_count, None if r.avg_rating is None else round(r.avg_rating, 9))
           for r in q.price_band_ratings(spark, d).collect()}
    assert got == want
