"""Exact deduplication by composable polynomial fingerprints.

A text is cut into chunks of fixed size and each chunk is hashed on its own,
wherever it happens to be. With ``H(x)`` the polynomial hash of ``x`` and ``B``
its base, ``H(xy) = H(x) * B^len(y) + H(y)``: a chunk's hash, shifted by the
number of bytes behind it, is one term of a sum, so Spark adds up the
fingerprint of a document of any size from partial sums. Texts whose
fingerprints agree are then compared chunk by chunk before they count as equal.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import ascii_lower, store
from reviewstar.session import ship_package

CHUNK_BYTES = 1 << 16
MODULI = (2_147_483_647, 2_147_483_629)  # the two largest primes below 2**31
BASES = (1_000_003, 69_069_069)
KEY = ["n_bytes", "h0", "h1"]


@lru_cache(maxsize=8)
def _powers(base: int, modulus: int, size: int) -> np.ndarray:
    """``base**(size-1), ..., base, 1`` modulo ``modulus``."""
    out = np.ones(size, dtype=np.uint64)
    for i in range(size - 2, -1, -1):
        out[i] = int(out[i + 1]) * base % modulus
    return out


def chunk_hash(chunk: bytes, base: int, modulus: int, size: int = CHUNK_BYTES) -> int:
    """Polynomial hash of one chunk of at most ``size`` bytes."""
    if not chunk:
        return 0
    values = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64)
    return int(values @ _powers(base, modulus, size)[size - len(chunk):]) % modulus


def shifted(value: int, bytes_behind: int, base: int, modulus: int) -> int:
    """The hash's term in the sum for a text that goes on for ``bytes_behind`` bytes."""
    return value * pow(base, bytes_behind, modulus) % modulus


def _normalised(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_sha256, n_bytes, body``: the compared bytes of each text."""
    text = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).cast("binary").alias("body"))
    return text.select("id", F.sha2("body", 256).alias("text_sha256"), F.octet_length("body").alias("n_bytes"), "body")


def _split(texts: DataFrame, columns: list[str], size: int) -> DataFrame:
    """One row per chunk of ``body``: ``columns``, ``chunk_no`` and ``chunk``."""
    pieces = F.expr(
        f"transform(sequence(0, greatest(cast(ceil(n_bytes / {size}) as int), 1) - 1),"
        f" i -> substring(body, i * {size} + 1, {size}))"
    )
    return texts.select(*columns, F.posexplode(pieces).alias("chunk_no", "chunk"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    moduli: tuple[int, int] = MODULI,
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty, and all empty texts are equal. The largest id of a group stays.
    Rows repeating both id and text are counted in ``group_size`` and share
    their id's fate; ids of NULL stay only in a group that has no other id.
    Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("h0 long, h1 long")
    def term(chunk: pd.Series, bytes_behind: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            f"h{k}": [
                shifted(chunk_hash(c, base, modulus, chunk_bytes), int(n), base, modulus)
                for c, n in zip(chunk, bytes_behind)
            ]
            for k, (base, modulus) in enumerate(zip(BASES, moduli))
        })

    behind = F.greatest(F.col("n_bytes") - (F.col("chunk_no") + 1) * F.lit(chunk_bytes), F.lit(0))
    terms = _split(_normalised(docs, id_col, text_col), ["id", "text_sha256", "n_bytes"], chunk_bytes).select(
        "id", "text_sha256", "n_bytes", "chunk_no", term("chunk", behind).alias("t")
    )
    # A row that occurs m times adds each of its terms m times.
    copies = F.sum(F.when(F.col("chunk_no") == 0, 1).otherwise(0))
    prints = store(
        terms.groupBy("id", "text_sha256", "n_bytes")
        .agg(copies.alias("copies"), F.sum("t.h0").alias("s0"), F.sum("t.h1").alias("s1"))
        .select(
            "id", "text_sha256", "n_bytes", "copies",
            F.expr(f"(s0 div copies) % {moduli[0]}").alias("h0"),
            F.expr(f"(s1 div copies) % {moduli[1]}").alias("h1"),
        )
    )
    unequal = _unequal(docs, prints, id_col, text_col, chunk_bytes)
    # Texts that differ under one fingerprint are told apart by their digest.
    keyed = prints.join(unequal.withColumn("differs", F.lit(True)), KEY, "left").withColumn(
        "apart", F.when(F.col("differs"), F.col("text_sha256")).otherwise(F.lit(""))
    )
    groups = keyed.groupBy(*KEY, "apart").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        keyed.join(groups, [*KEY, "apart"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def _unequal(docs: DataFrame, prints: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> DataFrame:
    """Fingerprints shared by texts that are not the same, found by comparing their chunks.

    The smallest and the largest text at one place of a group are equal only if
    all are. Both are kept per task before anything is shuffled, so a group of
    any size sends one pair of chunks per task and place.
    """
    shared = prints.groupBy(*KEY).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts")
    name = F.coalesce(F.col("id").cast("string"), F.lit("")).alias("name")
    members = prints.join(shared, KEY, "left_semi").select(name, "text_sha256", "h0", "h1")
    texts = _normalised(docs, id_col, text_col).select(name, "text_sha256", "n_bytes", "body")
    return (
        _split(texts.join(members, ["name", "text_sha256"]), KEY, chunk_bytes)
        .groupBy(*KEY, "chunk_no")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low != high")
        .select(*KEY)
        .distinct()
    )
