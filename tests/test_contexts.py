"""Similar contexts, back-off, stored lookups, sessions and centuries against plain versions."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random

import pytest
from nextword.plans.build import count_corpus, knowledge_base, knowledge_base_from_records
from nextword.plans.staged import export_knowledge_base_table, files_with_contexts, lookup_contexts
from nextword.schemas import SCORES


def most_similar(sets: dict, k: int) -> list[tuple]:
    rows = []
    for asked, words in sets.items():
        found = sorted((-len(words & other) / len(words | other), -len(words & other), *name)
                       for name, other in sets.items() if name != asked and words & other)
        rows += [(*asked, i, *name, -shared, -overlap) for i, (overlap, shared, *name) in enumerate(found[:k], 1)]
    return sorted(rows)


def test_lookup_opens_only_files_that_can_hold_the_contexts(spark, scratch):
    rows = [(f"a{i:03}", "b", f"c{j}", (j + 1) / 10) for i in range(200) for j in range(4)]
    path = f"{scratch}/table"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export_knowledge_base_table(spark, spark.createDataFrame(rows, SCORES), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    listed = spark.createDataFrame([("a003", "b"), ("a003", "b"), ("a004", "b"), (" a003", "b"), (None, "b"), ("zz", "b")], "w1 string, w2 string")
    wanted = files_with_contexts(spark, path, listed)
    files = glob.glob(f"{path}/*.parquet")
    assert len(wanted) <= 2 < len(files)
    # Files without the contexts are broken here on purpose: the lookup must not open them.
    for file in files:
        if not any(file.endswith(w.rsplit("/", 1)[1]) for w in wanted):
            with open(file, "wb") as broken:
                broken.write(b"not a table")
    found = sorted(map(tuple, lookup_contexts(spark, path, listed).collect()))
    assert found == sorted((a, b, c, p, 4 - int(c[1])) for a, b, c, p in rows if a in ("a003", "a004"))
    assert lookup_contexts(spark, path, listed.where("w1 = 'zz'")).count() == 0
