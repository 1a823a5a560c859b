"""The line rules against a plain-Python statement of them, on generated lines."""

from __future__ import annotations

from fixtures import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nextword.operators.parse import parse_ngram_records, rejected_lines_by_reason

HEBREW = "".join(chr(c) for c in range(0x05D0, 0x05EB))
TERMINATORS = "\n\r\u0085\u2028\u2029"


def _is_token(t: str) -> bool:
    return len(t) > 0 and all(c in HEBREW for c in t)


def reference_reason(value):
    """The first rule a line breaks, or None when it gives a record."""
    if value is None or value == "":
        return "null_or_empty"
    if any(c in TERMINATORS for c in value):
        return "line_terminator"
    fields = value.split("\t")
    if len(fields) < 3:
        return "too_few_fields"
    words = fields[0].split(" ")
    if len(words) != 3 or not all(_is_token(w) for w in words):
        return "bad_trigram"
    if not (len(fields[1]) == 4 and all(c in "0123456789" for c in fields[1])):
        return "bad_year"
    count = fields[2].rstrip(" ")
    if not count or not all(c in "0123456789" for c in count) or int(count) >= 2 ** 63:
        return "bad_count"
    return None


# Pieces a generated line is made of: Hebrew words, odd characters and separators.
# The lines are made up for the test and mostly malformed on purpose.
PIECES = st.sampled_from([
    "א", "בג", "ת", "ם", "a", "ALL", ".", "5", " ", "  ", "\t", "1990", "990", "12",
    "12x", "12 34", "-3", "0", "\n", "\r", "\u2028", "\u05b8", "\u200f", "3000000000",
])


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(PIECES, min_size=0, max_size=9).map("".join), min_size=30,
                max_size=60))
def test_rules_match_python_statement(spark, values):
    values = values + ["א ב ג\t1990\t3", "א ב ג\t1990\t12 \t1", None]
    df = lines_df(spark, values)
    accepted = {r.row_id for r in parse_ngram_records(df).collect()}
    assert accepted == {i for i, v in enumerate(values) if reference_reason(v) is None}
    reasons = {r.reason: r.lines for r in rejected_lines_by_reason(df).collect()}
    expected = {}
    for v in values:
        reason = reference_reason(v)
        if reason:
            expected[reason] = expected.get(reason, 0) + 1
    assert reasons == expected
