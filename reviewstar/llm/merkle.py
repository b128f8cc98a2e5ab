"""Merkle manifest of a dataset: one root vouches for every document, and a short proof ties each to it.

A document's digest is a leaf. The leaves of a group (say, a source) form a tree
in the order of their ids, and the groups' roots form the tree above. Large
trees are cut into superblocks. On the way up each is reduced to its own root;
on the way down the superblock's leaves meet the nodes they need from outside,
and one task finishes the proofs and folds them, so no tree is held in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import running_start, store
from reviewstar.session import ship_package

FANOUT = 16
BLOCK_LEVELS = 3
NODE = "block_tree long, block_place long, tree long, place long, size long, digest string, subroot string"
OUTER = "block_tree long, block_place long, subroot string, at array<int>, others array<string>"
DIGEST_CHARS = 64


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of all ``values`` in turn: ``-`` for NULL, else the UTF-8 length, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def climb(nodes: list[str], whole: bool, levels: int = BLOCK_LEVELS, fanout: int = FANOUT) -> list[list[str]]:
    """All levels above ``nodes``: up to a single node for a ``whole`` tree, else the superblock's own."""
    found = [nodes]
    while len(found[-1]) > 1 if whole else len(found) <= levels:
        below = found[-1]
        found.append([digest("".join(below[i:i + fanout])) for i in range(0, len(below), fanout)])
    return found


def path(levels: list[list[str]], place: int, fanout: int = FANOUT) -> tuple[list[int], list[str]]:
    """Per level the node's place in its run, and the digests of the run's other nodes, joined."""
    at, others = [], []
    for nodes in levels[:-1]:
        first = place - place % fanout
        at.append(place - first)
        others.append("".join(nodes[first:place] + nodes[place + 1:first + fanout]))
        place //= fanout
    return at, others


def fold(leaf: str, at: Sequence[int], others: Sequence[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for place, run in zip(at, others):
        cut = place * DIGEST_CHARS
        leaf = digest(run[:cut] + leaf + run[cut:])
    return leaf


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def manifest(
    docs: DataFrame,
    fields: Sequence[str],
    now: dict[str, str] | None = None,
    group_col: str = "source",
    id_col: str = "doc_id",
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
    with_proofs: bool = False,
) -> DataFrame:
    """One row per input row: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``fields`` are the columns a leaf covers. ``now`` names, for fields that may
    have changed since, the column with their present value; ``folded_root``
    follows from the present leaf and the recorded neighbours, and ``verified``
    says whether it is still the root. ``with_proofs`` adds ``at`` and
    ``others``, the proof that ``fold`` takes.

    Groups are ordered by name, NULL first, and leaves by id, NULL first, then by
    digest, so repeated rows have leaves of their own. Every ``fanout`` nodes get
    a parent until one is left; a lone node is its own root. Columns not named
    are not read. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    block = fanout**block_levels
    then, present = [F.col(f) for f in fields], [F.col((now or {}).get(f, f)) for f in fields]
    changed = F.lit(False)
    for old, new in zip(then, present):
        changed = changed | ~old.eqNullSafe(new)
    leaves = store(docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("group"),
        leaf_digest(then).alias("digest"),
        (F.when(changed, leaf_digest(present)) if now else F.lit(None).cast("string")).alias("present"),
        F.lit(1).alias("one"),
    ))
    numbered = store(running_start(leaves, ["group", "id", "digest"], "one", "start"))
    trees = numbered.groupBy("group").agg(F.min("start").alias("tree"), F.count(F.lit(1)).alias("size"))
    # Ids pass through pandas as text, which has room for NULL and for every digit.
    placed = store(numbered.join(trees, "group").select(
        F.col("id").cast("string").alias("id"), "tree", (F.col("start") - F.col("tree")).alias("place"), "size", "digest", "present"
    ))
    own_block = F.floor(F.col("place") / block).alias("block")

    def reduced(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        size = int(nodes["size"].iloc[0])
        top = climb(nodes.sort_values("place")["digest"].tolist(), size <= block, block_levels, fanout)[-1][0]
        return pd.DataFrame([(*key, *key, -(-size // block), top, None)], columns=[c.split()[0] for c in NODE.split(", ")])

    def above(nodes: DataFrame) -> DataFrame:
        return store(nodes.select("tree", own_block, "place", "size", "digest").groupBy("tree", "block").applyInPandas(reduced, NODE))

    levels = [above(placed)]
    while _largest(levels[-1]) > 1:
        levels.append(above(levels[-1]))
    # Every group is down to its root; these are the leaves of the last tree.
    groups = levels[-1].count()
    roots = running_start(levels[-1].select("tree", "digest", F.lit(1).alias("one")), ["tree"], "one", "start")
    levels[-1] = store(roots.select(
        F.col("tree").alias("block_tree"), F.lit(0).cast("long").alias("block_place"), F.lit(-1).cast("long").alias("tree"),
        F.col("start").alias("place"), F.lit(groups).cast("long").alias("size"), "digest", F.col("digest").alias("subroot"),
    ))
    while _largest(levels[-1]) > 1:
        levels.append(above(levels[-1]))
    top = levels.pop()
    root = (top.select("digest").first() or [None])[0]

    def joined(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        inner, outside = climb(nodes["digest"].tolist(), nodes["size"].iloc[0] <= block, block_levels, fanout), outer.iloc[0]
        paths = [path(inner, i, fanout) for i in range(len(nodes))]
        return nodes.assign(
            at=[at + list(outside["at"]) for at, _ in paths], others=[others + list(outside["others"]) for _, others in paths],
            subroot=outside["subroot"] if "subroot" not in nodes else nodes["subroot"].where(nodes["subroot"].notna(), outside["subroot"]),
        )

    def lengthened(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        return joined(nodes, outer)[[c.split()[0] for c in OUTER.split(", ")]]

    def folded(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        done = joined(nodes, outer)
        present = done["present"].where(done["present"].notna(), done["digest"])
        done["proof_sha256"] = [digest("".join(others)) for others in done["others"]]
        done["folded_root"] = [fold(leaf, at, others) for leaf, at, others in zip(present, done["at"], done["others"])]
        return done[kept]

    proofs = {"at": "array<int>", "others": "array<string>"} if with_proofs else {}
    kinds = {"id": "string", "digest": "string", "subroot": "string", "proof_sha256": "string", "folded_root": "string"} | proofs
    kept = list(kinds)
    outer = top.select("block_tree", "block_place", "subroot", F.expr("cast(array() as array<int>)").alias("at"),
                       F.expr("cast(array() as array<string>)").alias("others"))
    for nodes in reversed(levels):
        outer = store(_meet(nodes.withColumn("block", own_block), outer).applyInPandas(lengthened, OUTER))
    done = _meet(placed.withColumn("block", own_block), outer).applyInPandas(folded, ", ".join(f"{n} {k}" for n, k in kinds.items()))
    return done.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("digest").alias("leaf"), "subroot",
        F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"), *proofs,
    )


def _meet(nodes: DataFrame, outer: DataFrame):
    """The nodes of every superblock together with what lies outside it."""
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("block_tree", "block_place"))
