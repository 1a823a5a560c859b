"""Scoring every observed trigram and the [0, 1] range filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import drop_reason, in_unit_range, score, weight
from ..schemas import TRIGRAM


def score_trigrams(stats: DataFrame, weights: str = "compat") -> DataFrame:
    """Add ``k2 = k(n2)``, ``k3 = k(n3)`` and the unfiltered score ``prob``.

    Nothing is dropped or clamped here: with ``weights="compat"`` many scores
    are negative or above 1. ``prob`` is null when a denominator is 0.
    """
    k2 = weight(F.col("n2"), weights)
    k3 = weight(F.col("n3"), weights)
    scored = stats.withColumns({"k2": k2, "k3": k3})
    return scored.withColumn("prob", score(
        F.col("k2"), F.col("k3"), F.col("n1"), F.col("n2"), F.col("n3"),
        F.col("c0"), F.col("c1"), F.col("c2")))


def score_versions(stats: DataFrame, versions: Sequence[str], weights: str = "compat") -> DataFrame:
    """The kept score ``prob_<version>`` of every trigram in each version of a corpus, null where it isn't kept.

    ``stats`` has the counts of :func:`nextword.operators.counts.version_stats`. Trigrams that no version keeps are dropped.
    """
    def kept(version: str) -> Column:
        n1, n2, n3, c0, c1, c2 = (F.col(f"{c}_{version}") for c in ("n1", "n2", "n3", "c0", "c1", "c2"))
        prob = score(weight(n2, weights), weight(n3, weights), n1, n2, n3, c0, c1, c2)
        return F.when(in_unit_range(prob), prob).alias(f"prob_{version}")

    scored = stats.select(*TRIGRAM, *(kept(v) for v in versions))
    return scored.where(F.coalesce(*(F.col(f"prob_{v}") for v in versions)).isNotNull())


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep ``0 <= prob <= 1`` (both ends); drop negative, above-one, null and NaN.

    Scores are not clamped and counts are never recomputed afterwards.
    """
    # NaN sorts above every number in Spark, so it fails "<= 1"; null fails too.
    return scored.where(F.col("prob").between(0, 1)).select(*TRIGRAM, "prob")


def dropped_scores(scored: DataFrame) -> DataFrame:
    """The trigrams the range filter drops, with ``reason``."""
    return (
        scored.withColumn("reason", drop_reason(F.col("prob")))
        .where(F.col("reason").isNotNull())
        .select(*TRIGRAM, "n3", "prob", "reason")
    )
