"""Stages, the exported text, the SequenceFile reader and resumable builds."""

from __future__ import annotations

import glob
import os

import pytest
from fixtures import heb, lines_df
from fixtures import F1_KB_ORDER, F1_LINES
from pyspark.sql import functions as F

from nextword.plans.build import corpus_stats, knowledge_base
from nextword.plans.staged import (
    build_knowledge_base,
    scores_stage_path,
    stats_stage_path,
)
from nextword.sources.stages import (
    load_stage,
    read_knowledge_base_text,
    read_ngram_sequencefile,
    save_stage,
    write_knowledge_base,
)


def _f1(spark):
    return lines_df(spark, [heb(v) for v in F1_LINES])


def _part_lines(path):
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_export_layout_and_order(spark, scratch):
    kb = knowledge_base(_f1(spark))
    tiny = spark.createDataFrame([(heb("a"), heb("b"), heb("h"), 0.0005)],
                                 "w1 string, w2 string, w3 string, prob double")
    path = f"{scratch}/kb"
    write_knowledge_base(kb.unionByName(tiny).repartition(4), path)
    lines = _part_lines(path)
    assert all(line.endswith("\t") and line.count("\t") == 1 for line in lines)
    assert heb("a b h 5.0E-4\t") in lines
    words = [line.rsplit(" ", 1)[0].replace(" ", "") for line in lines]
    assert words == [heb(t) for t in ["abf", "abg", "aba", "abh", "bcd", "ddd"]]
    back = read_knowledge_base_text(spark, path).where(F.col("w3") == heb("h")).first()
    assert back.prob == 0.0005
    with pytest.raises(Exception):
        write_knowledge_base(kb, path)


def test_single_file_export(spark, scratch):
    path = f"{scratch}/one"
    write_knowledge_base(knowledge_base(_f1(spark)), path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    assert [line.split(" ")[2] for line in _part_lines(path)] == [heb(t[2]) for t in F1_KB_ORDER]


def test_score_stage_round_trip_is_lossless(spark, scratch):
    rows = [("a", "b", "c", 0.1 + 0.2), ("a", "b", "d", 1e-300), ("a", "b", "e", 1.0),
            ("a", "b", "f", 0.0), ("a", "b", "g", 1 / 3)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double")
    save_stage(df, f"{scratch}/text", "text")
    save_stage(df, f"{scratch}/parquet", "parquet")
    text = sorted(tuple(r) for r in load_stage(spark, f"{scratch}/text", "text").collect())
    # A newer version supersedes the older one without deleting it.
    save_stage(df.limit(2), f"{scratch}/parquet", "parquet")
    assert load_stage(spark, f"{scratch}/parquet").count() == 2
    assert len(glob.glob(f"{scratch}/parquet/v=*")) == 2
    save_stage(df, f"{scratch}/parquet2", "parquet")
    parquet = sorted(tuple(r) for r in load_stage(spark, f"{scratch}/parquet2").collect())
    assert text == parquet == sorted(rows)


def test_sequencefile_reader(spark, scratch):
    values = [heb(v) for v in F1_LINES] + ["tab\tinside  trailing ", "x" * 5000]
    rdd = spark.sparkContext.parallelize([(2 ** 40 + i, v) for i, v in enumerate(values)], 3)
    rdd.saveAsSequenceFile(f"{scratch}/seq/part-a")
    got = read_ngram_sequencefile(spark, f"{scratch}/seq")
    assert sorted((r.row_id, r.value) for r in got.collect()) == \
        [(2 ** 40 + i, v) for i, v in enumerate(values)]


def test_resume_reuses_counts_and_replaces_partial_output(spark, scratch):
    work, out = f"{scratch}/work", f"{scratch}/kb"
    lines = _f1(spark)
    expected = sorted(tuple(r) for r in knowledge_base(lines).collect())
    # A stopped run: counts stored, a partial score stage without its marker.
    save_stage(corpus_stats(lines), stats_stage_path(work))
    partial = spark.createDataFrame([("x", "y", "z", 0.5)],
                                    "w1 string, w2 string, w3 string, prob double")
    attempt = save_stage(partial, scores_stage_path(work), "text")
    os.remove(os.path.join(attempt, "_SUCCESS"))
    resumed = build_knowledge_base(spark, None, out, work, resume=True)
    assert sorted(tuple(r) for r in resumed.collect()) == expected
    with pytest.raises(FileExistsError):
        build_knowledge_base(spark, lines, out, f"{scratch}/other")


def test_exported_table_lookup_pushes_context_filter(spark, scratch):
    from nextword.plans.staged import export_knowledge_base_table, lookup_context

    kb = knowledge_base(_f1(spark))
    table = export_knowledge_base_table(spark, kb, f"{scratch}/table")
    assert table.count() == kb.count()
    found = lookup_context(spark, f"{scratch}/table", heb("a"), heb("b"))
    assert [(r.w3, r.rank) for r in found.collect()] == \
        [(heb("f"), 1), (heb("g"), 2), (heb("a"), 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(w1), IsNotNull(w2), EqualTo(w1," in plan


def test_sequencefile_reader_mixed_key_widths(spark, scratch):
    sc = spark.sparkContext
    small = [(i, f"line {i}") for i in range(5)]
    large = [(2 ** 40 + i, f"far {i}\tx") for i in range(3)]
    sc.parallelize(small, 2).saveAsSequenceFile(f"{scratch}/seq/int-keys")
    sc.parallelize(large, 2).saveAsSequenceFile(f"{scratch}/seq/long-keys")
    got = sorted((r.row_id, r.value) for r in read_ngram_sequencefile(spark, f"{scratch}/seq").collect())
    assert got == sorted(small + large)
