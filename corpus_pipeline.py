"""From raw documents to packed training sequences.

Each stage works on what the stage before kept: documents in no known language go,
one document of each group of near duplicates stays, documents that hold benchmark
items go, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontamination, languages, packing, simhash
from paddock.llm.tables import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages of the corpus."""
    return languages.in_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most two bits."""
    return simhash.one_of_each(docs, words=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in sequences of 1,024 tokens."""
    return packing.packed_documents(docs, capacity=1024)


STAGES = [
    ("known language", known_language),
    ("without near duplicates", without_near_duplicates),
    ("without benchmark items", without_benchmark),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
