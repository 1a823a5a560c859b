"""Lookups, request answers, hit rates and context comparisons."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import heb, lines_df
from fixtures import F1_LINES

from nextword.operators.lookup import (
    compare_contexts,
    compare_contexts_summary,
    context_coverage,
    predict_for_requests,
    predict_next_words,
    prediction_hit_rate,
    unanswered_demand,
)
from nextword.plans.build import count_corpus, knowledge_base
from nextword.schemas import REQUESTS


@pytest.fixture(scope="module")
def kb(spark):
    return knowledge_base(lines_df(spark, [heb(v) for v in F1_LINES])).persist()


def _requests(spark, rows):
    t = dt.datetime(2026, 3, 1, 12, 0)
    full = [(rid, 1, t, t, heb(w1) if w1 else w1, heb(w2) if w2 else w2, k,
             heb(nw) if nw else None) for rid, w1, w2, k, nw in rows]
    return spark.createDataFrame(full, REQUESTS)


def test_predict_next_words(spark, kb):
    ctx = spark.createDataFrame([(heb("a"), heb("b")), (heb("c"), heb("a")), (heb("h"), heb("h")),
                                 (heb("a"), heb("b"))], "w1 string, w2 string")
    got = sorted((r.w3, r.rank) for r in predict_next_words(kb, ctx, 2).collect())
    assert got == [(heb("f"), 1), (heb("g"), 2)]


def test_requests_answered_once_with_own_k(spark, kb):
    reqs = _requests(spark, [(1, "a", "b", 1, "f"), (1, "a", "b", 1, "f"), (2, "a", "b", None, "a"),
                             (3, "c", "a", 3, "b"), (4, None, "b", 5, "f"), (5, " a", "b", 5, "f")])
    rows = sorted((r.request_id, r.w3, r.rank) for r in predict_for_requests(kb, reqs).collect())
    assert rows == sorted([(1, heb("f"), 1), (2, heb("f"), 1), (2, heb("g"), 2), (2, heb("a"), 3)])
    rates = {r.k: (r.requests, r.answered, r.hits) for r in prediction_hit_rate(kb, reqs).collect()}
    assert rates == {1: (1, 1, 1), 5: (2, 1, 1), 3: (1, 0, 0)}


def test_coverage_and_unanswered(spark):
    counts = count_corpus(lines_df(spark, [heb(v) for v in F1_LINES]))
    kb = knowledge_base(lines_df(spark, [heb(v) for v in F1_LINES]))
    reqs = _requests(spark, [(1, "a", "b", 1, "f"), (2, "c", "a", 1, "b"), (3, "h", "h", 1, "b"),
                             (4, None, "b", 1, "b"), (4, None, "b", 1, "b")])
    cov = context_coverage(kb, counts.trigrams, reqs).first()
    assert tuple(cov) == (4, 1, 3, 2, 1, 1)
    un = {(r.w1, r.w2): (r.requests, r.seen) for r in
          unanswered_demand(kb, counts.trigrams, reqs).collect()}
    assert un == {(heb("c"), heb("a")): (1, True), (heb("h"), heb("h")): (1, False)}


def test_compare_contexts(spark, kb):
    pairs = spark.createDataFrame(
        [(1, heb("b"), heb("c"), heb("d"), heb("d")), (2, heb("a"), heb("b"), heb("b"), heb("c")),
         (3, heb("a"), None, heb("d"), heb("d")), (4, heb("b"), heb("c"), heb("b"), heb("c")),
         (5, heb("h"), heb("h"), heb("h"), heb("a"))],
        "pair_id long, a1 string, a2 string, b1 string, b2 string")
    rows = compare_contexts(kb, pairs).collect()
    shared = [r for r in rows if r.a1 == heb("b") and r.b1 == heb("d")]
    assert len(shared) == 1 and shared[0].shared
    assert shared[0].diff == pytest.approx(-0.164940810, abs=1e-9)
    ab_bc = [r for r in rows if r.a1 == heb("a") and r.a2 == heb("b")]
    assert len(ab_bc) == 4 and all(r.diff is None and not r.shared for r in ab_bc)
    null_side = [r for r in rows if r.a2 is None]
    assert len(null_side) == 1 and null_side[0].prob_a is None
    same = [r for r in rows if r.a1 == r.b1 == heb("b") and r.a2 == r.b2]
    assert same and all(r.diff == 0 for r in same)
    summary = {r.a1 + (r.a2 or "?") + r.b1 + r.b2: r for r in
               compare_contexts_summary(kb, pairs).collect()}
    assert len(summary) == 5
    hh = summary[heb("hhha")]
    assert (hh.kept_a, hh.kept_b, hh.shared, hh.overlap, hh.abs_diff_sum) == (0, 0, 0, None, 0.0)
    assert summary[heb("bcdd")].overlap == pytest.approx(1.0)


def test_compare_summary_matches_python(spark):
    import random

    rng = random.Random(8)
    words = ["a", "b", "c", None]
    kb_rows, seen = [], set()
    for _ in range(60):
        t = tuple(rng.choice("abc") for _ in range(3))
        if t not in seen:
            seen.add(t)
            kb_rows.append((*t, rng.choice([0.1, 0.5, rng.random()])))
    kb = spark.createDataFrame(kb_rows, "w1 string, w2 string, w3 string, prob double")
    pairs = [(i, *(rng.choice(words) for _ in range(4))) for i in range(30)]
    pairs += [pairs[0], (99, "a", "b", "a", "b")]
    pdf = spark.createDataFrame(pairs, "pair_id long, a1 string, a2 string, b1 string, b2 string")
    got = {(r.a1, r.a2, r.b1, r.b2): (r.kept_a, r.kept_b, r.shared, r.overlap, r.abs_diff_sum)
           for r in compare_contexts_summary(kb, pdf).collect()}
    cont = {}
    for w1, w2, w3, p in kb_rows:
        cont.setdefault((w1, w2), {})[w3] = p
    expected = {}
    for _, a1, a2, b1, b2 in pairs:
        ca = cont.get((a1, a2), {}) if None not in (a1, a2) else {}
        cb = cont.get((b1, b2), {}) if None not in (b1, b2) else {}
        both = set(ca) & set(cb)
        union = len(ca) + len(cb) - len(both)
        expected[(a1, a2, b1, b2)] = (len(ca), len(cb), len(both),
                                      len(both) / union if union else None,
                                      sum(abs(ca[w] - cb[w]) for w in both))
    assert set(got) == set(expected)
    for key, (ka, kb_, sh, ov, ad) in expected.items():
        g = got[key]
        assert g[:3] == (ka, kb_, sh)
        assert (g[3] is None and ov is None) or g[3] == pytest.approx(ov)
        assert g[4] == pytest.approx(ad)
