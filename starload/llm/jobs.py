"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one table over all rows of
``documents``, ``embeddings`` or ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    archives, mixing, near_duplicates, neighbours, packing, quality, repeated_lines, sentence_pieces, sharding, substrings,
    url_filter,
)
from starload.llm.tables import read_table

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judged(docs).select("doc_id", *quality.MEASURES, "base_failed", "kept")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and which one stands for it."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random into 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.sharded(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = mixing.mixed(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return docs.select("doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
                       F.col("__target").alias("target"), (F.col("__size") * F.col("__times")).alias("taken"), "source")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = substrings.without_repeats(docs).drop("kept_text")
    return docs.select("doc_id", substrings.digest("text").alias("digest")).join(cut, "digest").drop("digest")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address. The addresses that a rule decides
    are the labelled table for those that no rule covers."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host, path = url_filter.host_and_path(F.col("url"))
    labelled = pages.select("url", (url_filter.fitting_rule(host, path, URL_RULES)["verdict"] == "block").alias("blocked"))
    return url_filter.filtered(pages, labelled, URL_RULES).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a round trip through WARC archives."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    index = archives.write_archives(pages, archives.archive_folder(pages))
    return archives.read_records(index, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def word_tokenizer() -> str:
    """The word-level tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.packed(read_table(spark, data_dir, "documents"), word_tokenizer())


def piece_model() -> bytes:
    """The SentencePiece model of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def documents_as_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these give back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = sentence_pieces.encoded(docs, piece_model()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return sentence_pieces.decoded(ids, piece_model()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    docs = repeated_lines.without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("__n_lines").alias("n_lines"), F.col("__n_removed").alias("n_removed"), "text")
