"""Column expressions that validate and split raw corpus lines.

A corpus line is ``w1 w2 w3<TAB>year<TAB>occurrences<TAB>pages<TAB>books``.
Everything here is a plain Spark SQL expression, so validation runs inside
whole-stage code generation next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token of the default corpus: Hebrew letters U+05D0 (alef) .. U+05EA (tav),
# final forms included. Written with Java regex escapes.
HEBREW_TOKEN = r"[\u05D0-\u05EA]+"

# The characters Java's regex "." refuses: newline, carriage return,
# next line (U+0085), line separator (U+2028) and paragraph separator (U+2029).
LINE_TERMINATORS = r"[\n\r\u0085\u2028\u2029]"
NOT_LINE_TERMINATOR = r"[^\n\r\u0085\u2028\u2029]"

DIGITS = r"\A[0-9]+\z"
YEAR = r"\A[0-9]{4}\z"


def trigram_regex(token_pattern: str = HEBREW_TOKEN) -> str:
    """Whole-string pattern for three tokens joined by single spaces."""
    tok = f"(?:{token_pattern})"
    return rf"\A{tok} {tok} {tok}\z"


def line_regex(token_pattern: str = HEBREW_TOKEN) -> str:
    """Whole-string pattern of a valid corpus line.

    Three tokens separated by single spaces, a tab, exactly four ASCII
    digits, a tab, one or more ASCII digits and then anything but a line
    terminator. ``\\A`` and ``\\z`` anchor the match to the whole value, so a
    trailing newline fails (``$`` would accept it).
    """
    tok = f"(?:{token_pattern})"
    return rf"\A{tok} {tok} {tok}\t[0-9]{{4}}\t[0-9]+{NOT_LINE_TERMINATOR}*\z"


def tab_count(value: Column) -> Column:
    """Number of tabs in a line (fields minus one)."""
    return F.length(value) - F.length(F.replace(value, F.lit("\t"), F.lit("")))


def field(value: Column, index: int, checked: bool = False) -> Column:
    """Field ``index`` (0-based) of a tab-separated line.

    Uses byte-level ``substring_index`` instead of a regex split. Null when
    the line has fewer fields, unless ``checked`` says the layout was already
    validated.
    """
    part = F.substring_index(value, "\t", index + 1)
    if index > 0:
        part = F.substring_index(part, "\t", -1)
    if checked or index == 0:
        return part
    return F.when(tab_count(value) >= index, part)


def trigram_words(value: Column):
    """``(w1, w2, w3)`` of a line whose first field is three space-separated tokens."""
    tri = F.substring_index(value, "\t", 1)
    return (F.substring_index(tri, " ", 1),
            F.substring_index(F.substring_index(tri, " ", 2), " ", -1),
            F.substring_index(tri, " ", -1))


def count_text(raw: Column) -> Column:
    """A count field with its trailing spaces removed (``'12 '`` -> ``'12'``)."""
    return F.rtrim(raw)


def parse_count(raw: Column) -> Column:
    """64-bit count from a field that must be all ASCII digits, else null."""
    return F.when(raw.rlike(DIGITS), raw.try_cast("bigint"))


def occurrences_of(value: Column, checked: bool = False) -> Column:
    """Occurrences of a line: field 3 without trailing spaces, digits only."""
    return parse_count(count_text(field(value, 2, checked)))


def is_valid_line(value: Column, token_pattern: str = HEBREW_TOKEN) -> Column:
    """True when the whole value has the layout of a corpus line; null-safe."""
    return F.coalesce(value.rlike(line_regex(token_pattern)), F.lit(False))


def is_accepted_line(value: Column, token_pattern: str = HEBREW_TOKEN) -> Column:
    """True when a line passes the layout check and its count parses."""
    return is_valid_line(value, token_pattern) & occurrences_of(value).isNotNull()


def reject_reason(value: Column, token_pattern: str = HEBREW_TOKEN) -> Column:
    """The first rule a line breaks, or null for an accepted line.

    Rules in order: ``null_or_empty``, ``line_terminator``,
    ``too_few_fields``, ``bad_trigram``, ``bad_year``, ``bad_count``.
    """
    n_fields = tab_count(value) + 1
    count = count_text(field(value, 2, checked=True))
    return (
        F.when(value.isNull() | (value == ""), F.lit("null_or_empty"))
        .when(value.rlike(LINE_TERMINATORS), F.lit("line_terminator"))
        .when(n_fields < 3, F.lit("too_few_fields"))
        .when(~field(value, 0).rlike(trigram_regex(token_pattern)), F.lit("bad_trigram"))
        .when(~field(value, 1, checked=True).rlike(YEAR), F.lit("bad_year"))
        .when(parse_count(count).isNull(), F.lit("bad_count"))
    )
