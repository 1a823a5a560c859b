"""Physical plans: no Python in the build, pruned scans, no global windows."""

from __future__ import annotations

import os

from fixtures import heb, lines_df
from fixtures import F1_LINES

from nextword.operators.counts import trigram_counts
from nextword.operators.parse import parse_ngram_records
from nextword.operators.ranking import top_k_next_words
from nextword.plans.build import knowledge_base
from nextword.sources.tables import read_corpus_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_has_no_python_and_no_unpartitioned_window(spark):
    kb = knowledge_base(lines_df(spark, [heb(v) for v in F1_LINES]))
    plan = _plan(top_k_next_words(kb, 5))
    assert "Python" not in plan and "ArrowEval" not in plan
    window_lines = [line for line in plan.splitlines() if " Window [" in line]
    assert window_lines
    assert all("windowspecdefinition(w1" in line for line in window_lines)


def test_scan_reads_only_the_text_column(spark, data_dir):
    lines = read_corpus_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(trigram_counts(parse_ngram_records(lines)))
    assert "ReadSchema: struct<value:string>" in plan
    assert "BatchEvalPython" not in plan
    scan = read_corpus_lines(spark, os.path.join(data_dir, "sf0.001")).select("value")
    assert "ReadSchema: struct<value:string>" in _plan(scan.where("value IS NOT NULL")) or \
        "ReadSchema: struct<value:string>" in _plan(scan)


def test_fresh_builds_ignore_stages_of_other_corpora(spark, scratch):
    from nextword.plans.staged import build_knowledge_base

    def built(name, words):
        lines = lines_df(spark, [heb(f"{w}\t1990\t1\t1\t1") for w in words])
        rows = build_knowledge_base(spark, lines, f"{scratch}/{name}", f"{scratch}/work", "published").collect()
        return {(r.w1, r.w2, r.w3) for r in rows}

    first, second = built("one", ["a b c", "a b d", "c d e"]), built("two", ["f g h", "f g a", "b a h"])
    assert first and second and not first & second
