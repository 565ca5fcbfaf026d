"""The corpus operators with production settings over the tables under one
location (``documents``, ``embeddings``, ``pages``, ``conversations``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scratch import new_run_folder
from tillroll.llm import (centroids, chat, embedding_dedup, host_quality, line_dedup, lm_scoring, mixing, packing,
                          simhash, substring_dedup, surrogates, token_alignment, warc)
from tillroll.sources.tables import table_path

#: Environment variable with the secret that surrogates are drawn by.
KEY_VARIABLE = "SURROGATE_KEY"
#: Environment variable with the folder of tokenizer files, the same on every executor.
TOKENIZER_VARIABLE = "TOKENIZER_DIR"


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 words, none of
    which holds two near-duplicates."""
    docs = _table(spark, location, "documents")
    return packing.pack(docs, merged=simhash.near_duplicate_texts(docs, shingle_words=4, max_bits=4))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words taken of each document to bring sources to their target weights."""
    return mixing.mix(_table(spark, location, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def host_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures of each document and the verdict on it and its host."""
    return host_quality.judge_documents(_table(spark, location, "documents"))


def personal_data_surrogates(spark: SparkSession, location: str) -> DataFrame:
    """Documents with personal data exchanged for consistent surrogates."""
    return surrogates.replace_personal_data(_table(spark, location, "documents"), os.environ[KEY_VARIABLE].encode())


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """SimHash of each document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, location, "documents"), shingle_words=4, max_bits=4)


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages and describe each from what is read back."""
    path = new_run_folder(spark, "archives")
    warc.write_archives(_table(spark, location, "pages").select("page_id", "url", F.col("html").alias("payload")), path)
    page = F.expr(f"cast(substring(record_id, {len(warc.PAGE) + 1}) as bigint)")
    records = warc.read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"), "complete")
    known = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("original")).agg(
        F.max("payload_bytes").alias("known_bytes"))
    return records.withColumn("original", F.coalesce("refers_to", "record_id")).join(known, "original", "left").select(
        page.alias("page_id"), F.coalesce("payload_bytes", "known_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", F.expr(f"cast(substring(refers_to, {len(warc.PAGE) + 1}) as bigint)").alias("refers_to"),
        "complete")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What removing passages of 35 repeated words leaves of each document."""
    return substring_dedup.remove_repeated_passages(_table(spark, location, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def training_chats(spark: SparkSession, location: str) -> DataFrame:
    """Conversations that are no snapshot of a longer one, in ChatML."""
    return chat.maximal_conversations(_table(spark, location, "conversations"))


def documents_without_common_lines(spark: SparkSession, location: str) -> DataFrame:
    """What removing lines shared by five documents leaves of each document."""
    return line_dedup.drop_common_lines(_table(spark, location, "documents"), least_chars=40, least_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.98 or more."""
    return embedding_dedup.near_vectors(_table(spark, location, "embeddings"), cosine=0.98)


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Eight clusters of vectors after ten rounds, with their inertia."""
    found = centroids.cluster_vectors(_table(spark, location, "embeddings"), clusters=8, rounds=10, seed=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def token_alignment_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in each document."""
    folder = os.environ[TOKENIZER_VARIABLE]
    return token_alignment.align_tokenizers(_table(spark, location, "documents"),
                                            f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log probability of each document by a model that learns from six
    sevenths of them, and by plain word counts."""
    docs = _table(spark, location, "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.score_documents(docs.withColumn("held", held), f"{os.environ[TOKENIZER_VARIABLE]}/byte_bpe_50k.json")
