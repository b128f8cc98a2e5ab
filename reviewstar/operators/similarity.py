"""Set-similarity joins: co-occurrence pairs and MinHash near-duplicate search."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.operators.ranking import top_k_per_group
from reviewstar.session import ship_package

MERSENNE = (1 << 31) - 1


def co_occurring_pairs(memberships: DataFrame, item: str, member: str, min_common: int) -> DataFrame:
    """Pairs of items sharing at least ``min_common`` members, with both set sizes.

    ``memberships`` holds distinct ``(item, member)`` rows. Candidates come
    from prefix filtering: members are ordered globally by how many items they
    belong to (rarest first), and each item keeps as its prefix all its
    members except its ``min_common - 1`` most widespread ones. Two items with
    ``min_common`` common members always share a prefix member, so joining
    prefixes on the member finds every qualifying pair, while the most
    widespread members (the hot keys) appear in almost no prefix and never
    expand into all pairs of their items. The per-item cut is a bounded top-k,
    folded map-side however large the item is. Every candidate is then
    verified by counting its common members exactly, probing from the smaller
    of its two sets.
    """
    drop = min_common - 1
    m = memberships.select(F.col(item).alias("_item"), F.col(member).alias("_member"))
    freq = m.groupBy("_member").agg(F.count(F.lit(1)).alias("_freq"))
    sizes = m.groupBy("_item").agg(F.count(F.lit(1)).alias("_size"))
    ranked = m.join(freq, "_member").join(sizes.where(F.col("_size") >= min_common), "_item")
    order = [F.col("_freq").desc(), F.col("_member").desc()]
    widest = top_k_per_group(ranked, ["_item"], order, drop, "_pos").select("_item", "_member")
    prefix = ranked.join(widest, ["_item", "_member"], "left_anti").select("_item", "_member")
    left = prefix.select(F.col("_item").alias("item_a"), "_member")
    right = prefix.select(F.col("_item").alias("item_b"), "_member")
    candidates = left.join(right, "_member").where(F.col("item_a") < F.col("item_b")).select("item_a", "item_b").distinct()
    with_sizes = (
        candidates.join(sizes.select(F.col("_item").alias("item_a"), F.col("_size").alias("size_a")), "item_a")
        .join(sizes.select(F.col("_item").alias("item_b"), F.col("_size").alias("size_b")), "item_b")
    )
    # Probe from the smaller set: one row per member of the smaller item.
    oriented = with_sizes.withColumn(
        "_small", F.when(F.col("size_a") <= F.col("size_b"), F.col("item_a")).otherwise(F.col("item_b"))
    ).withColumn("_large", F.when(F.col("size_a") <= F.col("size_b"), F.col("item_b")).otherwise(F.col("item_a")))
    probes = oriented.join(m.select(F.col("_item").alias("_small"), "_member"), "_small")
    hits = probes.join(m.select(F.col("_item").alias("_large"), "_member"), ["_large", "_member"], "left_semi")
    counted = hits.groupBy("item_a", "item_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common"))
    return counted.where(F.col("common") >= min_common).select("item_a", "item_b", "common", "size_a", "size_b")


def shingle_hashes(text: Column, k: int = 3, token_pattern: str = r"[\p{L}\p{Nd}]+") -> Column:
    """Distinct 64-bit hashes of the runs of ``k`` consecutive lower-cased words of ``text``.

    The shingles come from zipping the word list with itself shifted by
    1..k-1 places, so the per-element lambda sees only its own words and the
    tokenisation runs once per text.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(token_pattern), 0), F.lower)
    n = F.size(words)
    shifted = [words] + [F.slice(words, j + 1, F.greatest(n - j, F.lit(1))) for j in range(1, k)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(n - (k - 1), F.lit(1)))
    fields = [str(j) for j in range(k)]
    hashed = F.array_distinct(F.transform(zipped, lambda z: F.xxhash64(F.concat_ws(" ", *[z[f] for f in fields]))))
    return F.when(n >= k, hashed).otherwise(F.array().cast("array<bigint>"))


def minhash_bands(hashes: Column, bands: int, rows: int, seed: int = 17) -> Column:
    """Band keys of a MinHash signature with ``bands * rows`` universal hash functions.

    Signature entry i is ``min((a_i * h + b_i) mod p)`` over the set's hashes
    ``h`` (reduced mod the Mersenne prime p); each band combines ``rows``
    consecutive entries and its index into one key. The signature is an
    Arrow-batched pandas UDF: numpy evaluates all hash functions of one set in
    a single array operation, where Spark's lambda functions would evaluate
    them element by element.
    """
    rnd = np.random.default_rng(seed)
    a = rnd.integers(1, MERSENNE, size=bands * rows, dtype=np.int64)
    b = rnd.integers(0, MERSENNE, size=bands * rows, dtype=np.int64)
    mix = np.int64(1_000_003)

    @F.pandas_udf("array<bigint>")
    def band_keys(sets: pd.Series) -> pd.Series:
        out = []
        for arr in sets:
            if arr is None or len(arr) == 0:
                out.append(None)
                continue
            h = np.mod(np.asarray(arr, dtype=np.int64), MERSENNE)
            sig = np.mod(a[:, None] * h[None, :] + b[:, None], MERSENNE).min(axis=1).reshape(bands, rows)
            keys = np.arange(bands, dtype=np.int64)
            for j in range(rows):
                keys = np.mod(keys * mix + sig[:, j], np.int64((1 << 61) - 1))
            out.append(keys.tolist())
        return pd.Series(out)

    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return band_keys(hashes)


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two arrays taken as sets."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union)
