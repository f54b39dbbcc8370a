"""Named jobs over the ``documents``, ``benchmark`` and ``labels`` tables of a folder.

Each takes ``(spark, base_dir)`` and reads its whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_analytics.llm import (bpe, decontaminate, exact_dedup, language_id, personal_data, repeats, secrets,
                                   sharding, simhash, toxicity)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of three-word shingles."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), width=3, distance=3)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    return decontaminate.contamination(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), size=10)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in 24 shards of near-equal bytes."""
    return sharding.assign_shards(_table(spark, base_dir, "documents"), shards=24)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, as spans."""
    return secrets.find_secrets(_table(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mail addresses, telephone numbers and other personal data in every document, as spans."""
    return personal_data.find_personal_data(_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.encoding_digests(_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, predicted from its text."""
    return language_id.identify_languages(_table(spark, base_dir, "documents"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that also start elsewhere."""
    found = repeats.remove_repeats(_table(spark, base_dir, "documents"), repeats.Bytes, 200, later_only=False)
    return found.withColumnRenamed("n_units", "n_bytes")


def repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the words of 20-word passages that an earlier place already has."""
    found = repeats.remove_repeats(_table(spark, base_dir, "documents"), repeats.Words, 20, later_only=True)
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")
