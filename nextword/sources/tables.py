"""Readers for the corpus and request tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(base, name))


def read_corpus_lines(spark: SparkSession, base: str, name: str = "ngram_lines") -> DataFrame:
    """Raw corpus lines ``row_id, value``."""
    return read_table(spark, base, name).select("row_id", "value")


def read_line_updates(spark: SparkSession, base: str,
                      name: str = "ngram_line_updates") -> DataFrame:
    """Re-delivered corpus lines ``row_id, value, delivered_at``."""
    return read_table(spark, base, name).select("row_id", "value", "delivered_at")


def read_requests(spark: SparkSession, base: str,
                  name: str = "prediction_requests") -> DataFrame:
    """The next-word request log."""
    return read_table(spark, base, name)


def read_context_pairs(spark: SparkSession, base: str,
                       name: str = "context_pairs") -> DataFrame:
    """Pairs of contexts to compare side by side."""
    return read_table(spark, base, name)
