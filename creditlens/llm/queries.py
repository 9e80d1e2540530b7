"""Jobs over the corpus tables ``documents``, ``pages`` and ``benchmark`` of one folder.

Each job applies one operator to a whole table and reports ids, counts and checksums in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (
    decontamination,
    host_rules,
    language_id,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    sharding,
    substring_dedup,
    url_filter,
    vector_dedup,
)
from creditlens.sources.landing import table_dir

#: Host, path and verdict of the rules for page addresses.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_dir(base_dir, name))


def held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None, capacity: int = 1024) -> DataFrame:
    """Place of every piece of every document in training sequences of ``capacity`` tokens."""
    pieces = packing.tokenise(read(spark, base_dir, "documents"), vocabulary or vocabulary_file(), capacity)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of lines and of dropped ones, and checksum of what stays, for every document."""
    out = line_dedup.dedup_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return near_dedup.near_duplicates(read(spark, base_dir, "documents"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its address and those of its aliases."""
    pages = read(spark, base_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.page_links(pages)).drop("url")


def remove_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of words and of removed ones, and checksum of what stays, for every document."""
    out = substring_dedup.remove_repeated_passages(read(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judge_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict on it and its host."""
    out = host_rules.judge_documents(read(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate")


def find_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return decontamination.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    documents = read(spark, base_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.shard_documents(documents).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = read(spark, base_dir, "documents").select("doc_id", "lang", "text").withColumn("held_out", held_out(4))
    return language_id.identify_languages(documents, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(7))
    return language_model.score_texts(documents, ~F.col("held_out"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of close vectors, and group, of every embedding."""
    return vector_dedup.near_duplicate_vectors(read(spark, base_dir, "embeddings"))
