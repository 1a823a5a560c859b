"""Global order, positions, per-context ranks and top-k."""

from __future__ import annotations

import random

import pytest
from fixtures import heb, lines_df
from fixtures import F1_KB_ORDER, F1_LINES

from nextword.operators.ranking import positions, rank_all, top_k_next_words
from nextword.plans.build import knowledge_base


def _random_scores(spark, n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    seen = set()
    while len(rows) < n:
        # One hot context holds about a third of the rows.
        w1, w2 = ("h", "h") if rng.random() < 0.33 else (rng.choice("abcd"), rng.choice("abcd"))
        w3 = "".join(rng.choice("abcdefgh") for _ in range(3))
        if (w1, w2, w3) in seen:
            continue
        seen.add((w1, w2, w3))
        rows.append((w1, w2, w3, rng.choice([0.1, 0.2, 0.25, 0.5, rng.random()])))
    return spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double").repartition(7)


def _expected_order(rows):
    return sorted(rows, key=lambda r: (r[0], r[1], -r[3], r[2]))


def test_positions_match_sorted_order(spark):
    df = _random_scores(spark)
    got = {(r.w1, r.w2, r.w3): r.pos for r in positions(df).collect()}
    expected = _expected_order([tuple(r) for r in df.collect()])
    assert got == {(r[0], r[1], r[2]): i + 1 for i, r in enumerate(expected)}


def test_rank_all_matches_brute_force(spark):
    df = _random_scores(spark)
    got = {(r.w1, r.w2, r.w3): r.rank for r in rank_all(df).collect()}
    by_ctx = {}
    for r in _expected_order([tuple(r) for r in df.collect()]):
        by_ctx.setdefault((r[0], r[1]), []).append(r)
    expected = {(r[0], r[1], r[2]): i + 1 for rows in by_ctx.values() for i, r in enumerate(rows)}
    assert got == expected


@pytest.mark.parametrize("k", [1, 3, 5])
def test_top_k_matches_rank_all(spark, k):
    df = _random_scores(spark, 1500, 5)
    top = {(r.w1, r.w2, r.w3): r.rank for r in top_k_next_words(df, k).collect()}
    full = {key: rank for key, rank in
            ((((r.w1, r.w2, r.w3)), r.rank) for r in rank_all(df).collect()) if rank <= k}
    assert top == full


def test_f1_top1(spark):
    kb = knowledge_base(lines_df(spark, [heb(v) for v in F1_LINES]))
    top = {r.w1 + r.w2 + r.w3 for r in top_k_next_words(kb, 1).collect()}
    assert top == {heb("abf"), heb("bcd"), heb("ddd")}
    order = [r.w1 + r.w2 + r.w3 for r in positions(kb).orderBy("pos").collect()]
    assert order == [heb(t) for t in F1_KB_ORDER]


def test_ordered_knowledge_base_with_wider_tokens(spark):
    from nextword.plans.build import ordered_knowledge_base

    # Made-up Latin corpus: the default Hebrew token rule rejects it all.
    lines = lines_df(spark, [v.translate(str.maketrans({heb(c): c for c in "abcdefgh"}))
                             for v in [heb(x) for x in F1_LINES]])
    assert ordered_knowledge_base(lines).count() == 0
    rows = [r.w1 + r.w2 + r.w3 for r in ordered_knowledge_base(lines, r"\p{L}+").collect()]
    assert rows == F1_KB_ORDER
