"""Named jobs over the tables of a folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import exact, langid, mixing, packing, phrases, quality, secrets, simhash, substrings, toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1,024 tokens."""
    return packing.packed_pieces(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, a quarter of them unseen in training."""
    return langid.held_out_languages(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact.exact_copies(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, rated by how many sources hold them."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources to target weights takes from each document."""
    return mixing.source_mix(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that are repeated in long strings anywhere else."""
    return substrings.repeat_report(read_table(spark, data_dir, "documents"))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a phrase of an earlier one."""
    return phrases.phrase_report(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, a quarter of them unseen in training."""
    return toxicity.held_out_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
