"""Runnable corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import (
    alignment, chat, clustering, decontamination, language_model, languages, packing, sharding, shingles, simhash,
    token_counts, token_files, topk)
from paddock.llm.tables import read_table


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2,048 tokens."""
    return token_counts.document_lengths(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of at most 1,024 tokens."""
    return packing.packed_documents(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return topk.nearest_embeddings(read_table(spark, root, "embeddings"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all conversations as formatted for training and read back."""
    return chat.conversation_digests(read_table(spark, root, "conversations"))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability under a word model learned from the corpus."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place there, for 40 shards of near-equal bytes."""
    return sharding.shard_documents(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's languages and their shares."""
    return languages.identify(read_table(spark, root, "documents"))


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in packed token files, as read back from them."""
    return token_files.round_trip(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned on their bytes."""
    return alignment.token_alignments(read_table(spark, root, "documents"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster among 40, after five rounds."""
    return clustering.cluster_vectors(read_table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share at least 85% of their four-word shingles."""
    return shingles.linked_documents(read_table(spark, root, "documents"))
