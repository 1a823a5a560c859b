"""Validation and parsing of raw corpus lines.

Lines that do not have the corpus layout are dropped silently by
:func:`filter_trigram_lines`; :func:`parse_ngram_records` turns the rest into
typed records. :func:`quarantine_rejected_lines` and
:func:`rejected_lines_by_reason` keep the rejected side for inspection, and
together with the accepted records they partition the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lines import (
    HEBREW_TOKEN,
    field,
    is_accepted_line,
    is_valid_line,
    occurrences_of,
    parse_count,
    reject_reason,
    trigram_words,
)


def filter_trigram_lines(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Keep the rows whose whole ``value`` has the corpus line layout.

    ``token_pattern`` is the regex of one word (default: Hebrew letters);
    it may be widened, e.g. to ``\\p{L}+``, but must never match whitespace.
    Repeated lines are all kept.
    """
    return lines.where(is_valid_line(F.col("value"), token_pattern))


def _typed(lines: DataFrame) -> DataFrame:
    """Typed columns of lines already known to have the corpus layout."""
    value = F.col("value")
    w1, w2, w3 = trigram_words(value)
    return lines.select(
        "row_id",
        w1.alias("w1"),
        w2.alias("w2"),
        w3.alias("w3"),
        field(value, 1, checked=True).try_cast("int").alias("year"),
        occurrences_of(value, checked=True).alias("occurrences"),
        parse_count(field(value, 3)).alias("pages"),
        parse_count(field(value, 4)).alias("books"),
    )


def parse_ngram_records(lines: DataFrame, token_pattern: str = HEBREW_TOKEN,
                        validated: bool = False) -> DataFrame:
    """Typed yearly records from corpus lines.

    A line becomes a record when it passes :func:`filter_trigram_lines` and
    its third field, trailing spaces removed, is all ASCII digits: ``'12 '``
    gives 12, while ``'12x'`` and ``'12 34'`` give no record. Counts are
    64-bit. ``pages`` and ``books`` are null unless present and numeric.
    Pass ``validated=True`` when ``lines`` already went through the filter.
    """
    if not validated:
        lines = filter_trigram_lines(lines, token_pattern)
    return _typed(lines).where(F.col("occurrences").isNotNull())


def accepted_line_flag(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """``lines`` with a boolean ``accepted`` column (true when it gives a record)."""
    return lines.withColumn("accepted", is_accepted_line(F.col("value"), token_pattern))


def quarantine_rejected_lines(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Rows that give no record, unchanged: the complement of the records."""
    return lines.where(~is_accepted_line(F.col("value"), token_pattern))


def rejected_lines_by_reason(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Rejected lines counted by the first rule they break."""
    return (
        lines.select(reject_reason(F.col("value"), token_pattern).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
