"""The corpus operators with production settings, applied to whole tables.

Every job takes a session and the folder that holds one Parquet dataset per
table, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, language_model, mixing, near_dedup, pages, quality, sharding, tokenization
from marketlake.llm.common import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document's text stays, and the size of its group."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return sharding.byte_balanced_shards(read_table(spark, data_dir, "documents"), shards=16)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their sampling probability for the target mix."""
    return mixing.mix_to_targets(read_table(spark, data_dir, "documents"))


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The tokenizer's ranks, from ``tokenizer_dir`` or the folder TOKENIZER_DIR names."""
    return tokenization.read_rank_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_round_trip(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return tokenization.round_trip_digests(read_table(spark, data_dir, "documents"),
                                           rank_file(tokenizer_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, from its text and its site."""
    return quality.score_documents(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"), shingle_words=2)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a language model that nine in ten of them trained."""
    docs = read_table(spark, data_dir, "documents")

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))

    model = language_model.fit_model(docs.where(~held_out(F.col("doc_id"))))
    scores = language_model.score_texts(model, docs)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
