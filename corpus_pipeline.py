"""From raw documents to packed training sequences.

Five stages run in order over a corpus: drop texts without a language, drop
exact copies, keep one document of every near-duplicate group, draw the
sources to the training mix, and pack the tokens. Every stage reads what the
stage before it kept, from stored Parquet files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.llm.exact_dedup import exact_duplicates
from reviewstar.llm.jobs import LEVELS, WEIGHTS
from reviewstar.llm.language_id import UNKNOWN, identify, train
from reviewstar.llm.mixing import mix
from reviewstar.llm.packing import best_fit, token_pieces
from reviewstar.llm.simhash import simhash_groups
from reviewstar.llm.stages import numbered, store
from reviewstar.llm.tokens import tokenizer_json
from reviewstar.tables import read_table


ROW = "__row"


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with the part of a file their number names (``__file``, ``__part``) and their place there."""
    index = F.substring_index(ROW, ":", -1)
    return rows.withColumns({
        "__file": F.expr(f"left({ROW}, length({ROW}) - length(substring_index({ROW}, ':', -1)))"),
        "__part": F.bitmap_bucket_number(index.cast("long")), "__place": F.bitmap_bit_position(index.cast("long")),
    })


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without the numbers in ``dropped``.

    These are stored as one bitmap for every 32,768 rows of a file, which are small
    enough to be sent to the texts, so that the texts stay where they are.
    """
    gone = store(_placed(dropped.select(ROW)).groupBy("__file", "__part").agg(F.bitmap_construct_agg("__place").alias("__gone")))
    byte = F.conv(F.hex(F.expr("substring(__gone, cast(__place div 8 as int) + 1, 1)")), 16, 10).cast("int")
    bit = F.expr("cast(shiftleft(1, cast(__place % 8 as int)) as int)")
    left = _placed(rows).join(gone, ["__file", "__part"], "left").where(F.col("__gone").isNull() | (byte.bitwiseAND(bit) == 0))
    return left.select(*[c for c in rows.columns if c != ROW])


def _one_of_each(rows: DataFrame, groups: DataFrame, choose: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with one row of every ``group``: the one ``choose`` finds by id, NULL only if there is no other."""
    members = store(groups.join(rows.select(ROW, "doc_id"), ROW))
    # min_by and max_by pass over rows whose order is NULL.
    by_id = choose(F.col(ROW), F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", ROW)))
    stays = members.groupBy("group").agg(F.coalesce(by_id, F.min(ROW)).alias("stays"))
    return _without(rows, members.join(stays, "group").where(F.col(ROW) != F.col("stays")))


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; NULL texts and texts without letters go."""
    rows = numbered(docs, ROW)
    return _without(rows, identify(rows, train(rows), id_col=ROW).where(F.col("lang_pred") == UNKNOWN))


def exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts (NULL counts as empty), the document with the largest id; of repeated rows, one."""
    rows = numbered(docs, ROW)
    copies = exact_duplicates(rows, id_col=ROW).where("group_size > 1").select(ROW, F.col("keep_id").alias("group"))
    return _one_of_each(rows, copies, F.max_by)


def near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by SimHash, the one with the smallest id; texts without words are all linked."""
    rows = numbered(docs, ROW)
    groups = simhash_groups(rows, id_col=ROW, words=3, max_bits=2).select(ROW, F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min_by)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Four fifths of the words, drawn to the training mix, each document at most once; NULL is a language of its own."""
    return mix(docs, LEVELS, WEIGHTS, share=0.8, max_epochs=1, epoch_col="__epoch").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids with their place in sequences of 2048; a NULL text is its end token."""
    return best_fit(token_pieces(docs, tokenizer_json(), capacity=2048, end_id=0), capacity=2048)


STAGES = [("language", language), ("exact", exact), ("near", near), ("mixture", mixture), ("packed", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs
