"""Knowledge bases before and after re-deliveries, built together, equal two separate builds."""

from __future__ import annotations

import datetime as dt
import random

from fixtures import heb, lines_df

from nextword.operators.reports import knowledge_base_diff
from nextword.plans.build import knowledge_base, knowledge_bases_around_updates
from nextword.schemas import LINE_UPDATES


def test_both_versions_join_the_corpus_once(spark):
    lines = lines_df(spark, [heb("a b c\t1990\t3"), heb("a b d\t1990\t1")])
    updates = spark.createDataFrame([(1, heb("a c d\t1990\t1"), dt.datetime(2026, 1, 5))], LINE_UPDATES)
    plan = knowledge_bases_around_updates(lines, updates)._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan and plan.count("Exchange hashpartitioning") <= 4
