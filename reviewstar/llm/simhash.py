"""SimHash near-duplicates through a hierarchical index in Gray-code order.

Fingerprints sorted by Gray rank put codes with long shared bit patterns next
to each other. A run of the order is a page; the bits all its codes agree on are
its pattern. The patterns of neighbouring nodes are factored into the node
above, down to single codes, and two nodes are compared only on the bits that
are new at their level: once the differences added up on the way down exceed
the limit, every pair below is ruled out together. Nothing is missed, because
shared bits that differ between two nodes differ for every pair of their codes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.pages import join_pages, merge_labels, to_pages
from reviewstar.llm.stages import store
from reviewstar.operators.graph import connected_components
from reviewstar.session import ship_package

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
FANOUT = 4
PAGE_CODES = 8192


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer (0 without words)."""
    found = WORD.findall((text or "").encode().lower())
    if not found:
        return 0
    body = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[words - 1:] or [len(body)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(ends), 1 << 16):  # bounds the unpacked bits of a very long text
        hashes = np.array([digest(body[a:b], 42) for a, b in zip(starts[i:], ends[i:i + (1 << 16)])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(ends))
    return int(bits.view(">i8")[0])


class PatternTree:
    """Nodes over a Gray-ordered run of codes; level 0 is the root, the last level the codes.

    ``ones`` and ``zeros`` hold the bits that all codes of a node share and
    that its parent's pattern lacks.
    """

    def __init__(self, codes: np.ndarray):
        levels = [(codes, ~codes)]
        while len(levels[-1][0]) > 1:
            at = np.arange(0, len(levels[-1][0]), FANOUT)
            levels.append(tuple(np.bitwise_and.reduceat(x, at) for x in levels[-1]))
        levels.reverse()
        self.levels = levels[:1]
        for above, below in zip(levels, levels[1:]):
            parent = np.arange(len(below[0])) // FANOUT
            known = (above[0] | above[1])[parent]
            self.levels.append((below[0] & ~known, below[1] & ~known))

    def matches(self, queries: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query position, code position) at ``limit`` or fewer differing bits."""
        for first in range(0, len(queries), 2048):
            chunk = queries[first:first + 2048]
            q = np.arange(len(chunk))
            node = np.zeros(len(chunk), dtype=np.int64)
            apart = np.zeros(len(chunk), dtype=np.int64)
            for depth, (ones, zeros) in enumerate(self.levels):
                if depth:
                    q = np.repeat(q, FANOUT)
                    apart = np.repeat(apart, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    real = node < len(ones)
                    q, apart, node = q[real], apart[real], node[real]
                code = chunk[q]
                apart = apart + np.bitwise_count((ones[node] & ~code) | (zeros[node] & code))
                near = apart <= limit
                q, apart, node = q[near], apart[near], node[near]
            yield q + first, node


def _pack(group: pd.DataFrame) -> tuple[bytes, bytes]:
    codes = group["code"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = np.array([np.bitwise_and.reduce(codes), np.bitwise_and.reduce(~codes)])
    return shared.tobytes(), codes.tobytes()


def _near_pages(pages: DataFrame, limit: int) -> np.ndarray:
    """Pairs of pages whose shared bits differ in at most ``limit`` places."""
    rows = pages.select("page", "summary").toPandas().sort_values("page")
    shared = np.frombuffer(b"".join(rows["summary"]), dtype=np.uint64).reshape(-1, 2)
    numbers = rows["page"].to_numpy()
    pairs = []
    for i, (ones, zeros) in enumerate(shared):
        apart = np.bitwise_count((ones & shared[i:, 1]) | (zeros & shared[i:, 0]))
        near = numbers[i:][apart <= limit]
        pairs.append(np.stack([np.full(len(near), numbers[i]), near], axis=1))
    return np.concatenate(pairs) if pairs else np.empty((0, 2), dtype=np.int64)


def near_codes(codes: DataFrame, limit: int, page_codes: int = PAGE_CODES) -> DataFrame:
    """``src, dst``: links that connect all codes within ``limit`` bits of each other.

    ``codes`` has one ``code`` (long) per distinct fingerprint. Each link
    follows a chain of pairs within the limit; of every two pages only a
    spanning forest is returned, so a dense group sends one row per code.
    """
    order = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        order = order.bitwiseXOR(F.shiftrightunsigned(order, shift))
    unsigned = order.bitwiseXOR(F.lit(-(1 << 63)))  # signed order of these is unsigned order of the ranks

    def compare(left: bytes, right: bytes, same: bool) -> pd.DataFrame:
        a, b = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
        both = a if same else np.concatenate([a, b])
        labels = np.arange(len(both))
        for q, hit in PatternTree(b).matches(a, limit):
            labels = merge_labels(labels, q, hit if same else hit + len(a))
        child = np.flatnonzero(labels != np.arange(len(both)))
        return pd.DataFrame({"src": both[labels[child]].view(np.int64), "dst": both[child].view(np.int64)})

    pages = to_pages(codes.select(unsigned.alias("rank"), "code"), ["rank"], page_codes, _pack)
    return join_pages(pages, _near_pages(pages, limit), compare, "src long, dst long")


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 3,
    max_bits: int = 2,
    page_codes: int = PAGE_CODES,
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are lower-cased (A-Z) and cut into shingles of ``words`` words,
    repeats included; a shorter text is one shingle. Texts without words, NULL
    among them, have fingerprint zero and link like any other. Fingerprints
    within ``max_bits`` bits link, and ``component_id`` is the smallest id
    reachable over links. Ids of NULL never name a component unless it has no
    other id. Copies share one fingerprint and are linked once, not in pairs.
    Other columns are not read. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "code": [fingerprint(t, words) for t in batch["text"]]})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    coded = store(source.mapInPandas(prints, f"id {id_type}, code long"))
    codes = store(coded.groupBy("code").agg(F.min("id").alias("first")))
    groups = connected_components(near_codes(codes.select("code"), max_bits, page_codes))
    grouped = codes.join(groups.select(F.col("node").alias("code"), "component"), "code", "left").withColumn(
        "component", F.coalesce("component", "code")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return coded.join(grouped.join(names, "component").select("code", "component_id"), "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
