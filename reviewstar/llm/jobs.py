"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.llm.exact_dedup import exact_duplicates
from reviewstar.llm.language_id import identify, train
from reviewstar.llm.mixing import mix
from reviewstar.llm.packing import best_fit, token_pieces
from reviewstar.llm.phrases import collocations
from reviewstar.llm.simhash import simhash_groups
from reviewstar.llm.suffix_tree import score_texts
from reviewstar.llm.token_counts import section_tokens
from reviewstar.llm.token_files import read_documents, write_sequences
from reviewstar.llm.tokens import tokenizer_json
from reviewstar.llm.toxicity import toxicity, train as train_toxicity
from reviewstar.llm.vectors import similar_vectors
from reviewstar.llm.warc import read_records, write_archive
from reviewstar.tables import read_table

#: The training mix: half long and half short documents, then languages (a little of any other), then all sources alike.
LEVELS = {"domain": "CASE WHEN length(text) >= 2500 THEN 'long' ELSE 'short' END", "lang": "lang", "source": "source"}
WEIGHTS = {"domain": {"long": 0.5, "short": 0.5}, "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, "*": 0.02}}


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), words=3, max_bits=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = identify(docs, train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half the corpus in words, drawn to the training mix; scarce sources are used up to four times."""
    return mix(read_table(spark, data_dir, "documents"), LEVELS, WEIGHTS, share=0.5, max_epochs=4)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_json(), capacity=2048, end_id=0)
    placed = best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each document starts and a checksum of its ids."""
    index = write_sequences(read_table(spark, data_dir, "documents"), tokenizer_json(), end_id=2)
    return read_documents(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """A web archive of all pages, read back record by record."""
    return read_records(write_archive(read_table(spark, data_dir, "pages"))).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url",
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every paragraph of every document, as they count when the whole document is encoded."""
    return section_tokens(read_table(spark, data_dir, "documents"), tokenizer_json())


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model that has not seen a seventh of them (``held_out``)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model that has not seen the labels of a quarter of them (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
