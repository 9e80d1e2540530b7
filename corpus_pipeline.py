"""Prepare the ``documents`` table for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.lineage import ensure_checkpoint_dir, materialised
from creditlens.llm import decontamination, language_id, line_dedup, near_dedup, packing, queries


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, and mixtures where none has a third of the words."""
    named = language_id.identify_languages(docs, ~queries.held_out(4))
    return named.where((F.col("lang_pred") != "und") & (F.col("score") > 1 / 3)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line in one document; documents that had nothing else go."""
    kept = line_dedup.dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without(docs: DataFrame, ids: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Documents whose ``doc_id`` isn't among ``ids``. Up to ``broadcast_rows`` ids, 8 bytes each, go to all tasks, so that no text is shuffled."""
    ids = materialised(ids.select("doc_id"))
    return docs.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without(docs, decontamination.find_leaks(docs, queries.read(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 1024 tokens."""
    pieces = packing.tokenise(docs, queries.vocabulary_file())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table in the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
