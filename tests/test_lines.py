"""Line validation and parsing (layout rules, counts, rejection reasons)."""

from __future__ import annotations

import pytest
from fixtures import heb, lines_df

from nextword.operators.parse import (
    filter_trigram_lines,
    parse_ngram_records,
    quarantine_rejected_lines,
    rejected_lines_by_reason,
)

# Lines made up for the test, many deliberately malformed:
# (line in fixture letters, passes the layout check, occurrences after parsing or None)
CASES = [
    ("a b c\t1990\t3\t2\t1", True, 3),
    ("a b c\t1990\t3", True, 3),
    ("a b ם\t1990\t3", True, 3),
    ("a b c\t1990\t0", True, 0),
    ("a b c\t1990\t12 \t1\t1", True, 12),
    ("a b c\t1990\t3000000000", True, 3000000000),
    ("a b c\t1990\t12x", True, None),
    ("a b c\t1990\t12 34", True, None),
    ("a b\t1990\t3", False, None),
    ("a b c d\t1990\t3", False, None),
    ("a  b c\t1990\t3", False, None),
    ("a b .\t1990\t3", False, None),
    ("a b ALL\t1990\t3", False, None),
    ("a\u05b8 b c\t1990\t3", False, None),
    ("a b c\t990\t3", False, None),
    ("a b c\t1990\t-3", False, None),
    ("a b c\t1990\t3\n", False, None),
    ("a b c\t1990\t3\r", False, None),
    ("a b c\t1990\t3\t1\u2028", False, None),
    ("", False, None),
    (None, False, None),
]


@pytest.fixture(scope="module")
def cases(spark):
    return lines_df(spark, [heb(v) if v is not None else None for v, _, _ in CASES])


def test_layout_filter(cases):
    kept = {r.row_id for r in filter_trigram_lines(cases).collect()}
    assert kept == {i for i, (_, ok, _) in enumerate(CASES) if ok}


def test_parsed_counts(cases):
    got = {r.row_id: r.occurrences for r in parse_ngram_records(cases).collect()}
    assert got == {i: n for i, (_, _, n) in enumerate(CASES) if n is not None}


def test_records_are_typed(cases):
    row = parse_ngram_records(cases).where("row_id = 0").first()
    assert (row.w1, row.w2, row.w3) == (heb("a"), heb("b"), heb("c"))
    assert (row.year, row.occurrences, row.pages, row.books) == (1990, 3, 2, 1)
    missing = parse_ngram_records(cases).where("row_id = 1").first()
    assert missing.pages is None and missing.books is None


def test_quarantine_partitions_input(cases):
    accepted = {r.row_id for r in parse_ngram_records(cases).collect()}
    rejected = {r.row_id for r in quarantine_rejected_lines(cases).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(len(CASES)))


def test_reasons_sum_to_quarantine(cases):
    reasons = {r.reason: r.lines for r in rejected_lines_by_reason(cases).collect()}
    assert sum(reasons.values()) == quarantine_rejected_lines(cases).count()
    assert reasons["null_or_empty"] == 2
    assert reasons["line_terminator"] == 3
    assert reasons["bad_count"] == 3


def test_wider_token_pattern_accepts_latin(spark):
    df = lines_df(spark, [heb("a b ALL\t1990\t3")])
    assert filter_trigram_lines(df).count() == 0
    rec = parse_ngram_records(df, token_pattern=r"\p{L}+").first()
    assert rec.w3 == "ALL" and rec.occurrences == 3
