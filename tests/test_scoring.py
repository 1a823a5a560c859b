"""Scores under both weight modes, the range filter and numeric edges."""

from __future__ import annotations

import math

import pytest
from fixtures import heb, lines_df
from fixtures import F1_KB_ORDER, F1_LINES, F1_SCORES
from pyspark.sql import functions as F

from nextword.operators.scoring import filter_valid_scores, score_trigrams
from nextword.plans.build import corpus_stats, knowledge_base


@pytest.fixture(scope="module")
def f1_stats(spark):
    return corpus_stats(lines_df(spark, [heb(v) for v in F1_LINES])).persist()


@pytest.mark.parametrize("mode,col", [("compat", 6), ("published", 7)])
def test_f1_scores(f1_stats, mode, col):
    got = {r.w1 + r.w2 + r.w3: r.prob for r in score_trigrams(f1_stats, mode).collect()}
    for tri, values in F1_SCORES.items():
        assert got[heb(tri)] == pytest.approx(values[col], abs=1e-9)


def test_compat_weight_exceeds_one(f1_stats):
    row = score_trigrams(f1_stats).where(F.col("n3") == 30).first()
    assert row.k3 == pytest.approx(math.log(31) + 1 / (math.log(31) + 2))
    assert row.k3 > 1


def test_f1_knowledge_base_rows(spark):
    kb = knowledge_base(lines_df(spark, [heb(v) for v in F1_LINES]))
    assert {r.w1 + r.w2 + r.w3 for r in kb.collect()} == {heb(t) for t in F1_KB_ORDER}


def _kb_of(spark, rows):
    return knowledge_base(lines_df(spark, [heb(f"{t}\t1990\t{n}") for t, n in rows]))


def test_zero_count_gives_null_score(spark):
    scored = score_trigrams(corpus_stats(lines_df(spark, [heb("a b c\t1990\t0")])))
    assert scored.first().prob is None
    assert _kb_of(spark, [("a b c", 0)]).count() == 0


def test_zero_count_beside_positive_scores_zero(spark):
    kb = {r.w3: r.prob for r in _kb_of(spark, [("a b c", 0), ("a b d", 2)]).collect()}
    assert kb[heb("c")] == 0.0


def test_repeated_word_is_above_one_in_both_modes(spark):
    stats = corpus_stats(lines_df(spark, [heb("a b b\t1990\t1")]))
    compat = score_trigrams(stats, "compat").first().prob
    published = score_trigrams(stats, "published").first().prob
    assert compat == pytest.approx(1.038462619, abs=1e-9)
    assert published == pytest.approx(1.021153389, abs=1e-9)
    assert filter_valid_scores(score_trigrams(stats, "published")).count() == 0


def test_range_filter_limits(spark):
    probs = [0.0, 1.0, -1e-12, 1 + 1e-12, float("nan"), None, 0.5]
    df = spark.createDataFrame([("x", "y", str(i), p) for i, p in enumerate(probs)],
                               "w1 string, w2 string, w3 string, prob double")
    kept = {r.w3 for r in filter_valid_scores(df).collect()}
    assert kept == {"0", "1", "6"}
