"""A membership filter of bounded size, to spare shuffling rows that can't join, and samples by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 16
#: Steps in which the size of a sample can be set; fine enough for any number of rows.
_STEPS = 1 << 62


def _slot(key: Column) -> tuple[Column, Column]:
    slot = F.pmod(F.xxhash64(key), F.lit(64 * _WORDS))
    return F.floor(slot / 64).cast("int"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))


def sample_by_hash(rows: DataFrame, key: str, about: int, total: int) -> DataFrame:
    """The distinct rows among about ``about`` of ``total``, chosen by the hash of ``key``: the same at every run.

    Copies count as one row, so that a value with very many of them can't fill the driver.
    """
    limit = _STEPS * min(about, total) // max(total, 1)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < F.lit(limit)).distinct()


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may occur in ``keys``; all that do occur are among them.

    The keys set bits in a table of at most 65,536 rows, which is broadcast.
    With very many keys most bits are set and the filter lets all rows pass,
    so a join must always follow. Null keys never pass.
    """
    return _flagged(rows, keys, key).where("_maybe").drop("_maybe")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` isn't in ``keys``; only rows that may be in it are shuffled. Null keys stay."""
    rows = _flagged(rows, keys, key)
    found = rows.where("_maybe").join(keys.select(key), key, "left_anti")
    return rows.where("not _maybe").unionByName(found).drop("_maybe")


def split_by_filter(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` surely isn't in ``keys``, and those that may be in it."""
    rows = _flagged(rows, keys, key)
    return rows.where("not _maybe").drop("_maybe"), rows.where("_maybe").drop("_maybe")


def _flagged(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    word, bit = _slot(F.col(key))
    bits = keys.where(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    maybe = F.col(key).isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return (rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
            .withColumn("_maybe", maybe).drop("_word", "_bits"))
