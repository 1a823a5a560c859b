"""Build funnel, histograms, profiles and audits."""

from __future__ import annotations

import pytest
from fixtures import heb, lines_df
from fixtures import F1_LINES

from nextword.operators.reports import (
    build_funnel_stats,
    deleted_interpolation_weights,
    dropped_top_continuation,
    duplicate_lines_report,
    int32_overflow_check,
    score_histogram,
    score_ties_report,
    top_words,
)
from nextword.plans.build import corpus_stats, count_corpus, knowledge_base, score_corpus


@pytest.fixture(scope="module")
def f1(spark):
    return lines_df(spark, [heb(v) for v in F1_LINES])


def test_funnel(spark, f1):
    got = {r.metric: r.value for r in build_funnel_stats(f1, score_corpus(f1)).collect()}
    assert got == {"input_lines": 13, "passing_lines": 13, "accepted_records": 13,
                   "subgram_rows": 91, "index_rows": 80, "distinct_trigrams": 12, "kept": 5,
                   "dropped_negative": 6, "dropped_above_one": 1, "dropped_undefined": 0}


def test_histogram_and_ties(spark, f1):
    kb = knowledge_base(f1)
    bins = {r.bin: r.trigrams for r in score_histogram(spark, kb).collect()}
    assert bins == {0: 3, 1: 0, 2: 0, 3: 1, 4: 0, 5: 1, 6: 0, 7: 0, 8: 0, 9: 0}
    ties = score_ties_report(kb).collect()
    assert len(ties) == 1 and ties[0].trigrams == 2 and ties[0].first_w3 == heb("f")
    edges = spark.createDataFrame([("a", "b", "c", 1.0), ("a", "b", "d", 0.3), ("a", "b", "e", 0.0)],
                                  "w1 string, w2 string, w3 string, prob double")
    bins = {r.bin: r.trigrams for r in score_histogram(spark, edges).collect()}
    assert bins[9] == 1 and bins[3] == 1 and bins[0] == 1


def test_dropped_top_continuation(f1):
    got = {r.w1 + r.w2: (r.w3, r.kept) for r in dropped_top_continuation(score_corpus(f1)).collect()}
    assert got[heb("ab")] == (heb("c"), 3)
    assert heb("bc") not in got


def test_deleted_interpolation_sums_to_one(f1):
    row = deleted_interpolation_weights(corpus_stats(f1)).first()
    assert row.l1 + row.l2 + row.l3 == pytest.approx(1.0)


def test_top_words_and_duplicates(spark, f1):
    words = [(r.rank, r.w, r.n) for r in top_words(count_corpus(f1).unigrams, 3).collect()]
    assert words == [(1, heb("e"), 107), (2, heb("f"), 101), (3, heb("g"), 101)]
    # Made-up lines: a malformed one and a valid one, each twice.
    dup = lines_df(spark, ["x", "x", heb("a b c\t1990\t1"), heb("a b c\t1990\t1"), None, None])
    got = {r.value: (r.copies, r.first_row_id, r.accepted) for r in
           duplicate_lines_report(dup).collect()}
    assert got == {"x": (2, 0, False), heb("a b c\t1990\t1"): (2, 2, True)}


def test_int32_overflow(spark):
    lines = lines_df(spark, [heb("a b c\t1990\t3000000000"), heb("a b d\t1990\t5")])
    c = count_corpus(lines)
    rows = {(r.kind, r.gram_order, r.gram) for r in int32_overflow_check(c.records, c.trigrams).collect()}
    assert ("record", 3, heb("a b c")) in rows
    assert ("gram", 0, "") in rows and ("gram", 1, heb("a")) in rows
