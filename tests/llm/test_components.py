"""Connected components of few and of many links."""

from __future__ import annotations

import random

import pytest

from nextword.llm import components


@pytest.mark.parametrize("few", [0, components.FEW_LINKS])
def test_components_equal_a_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    rng = random.Random(5)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 230)]
    links += [(7, None), (None, 3), (300, 300), links[0]]
    least = {x: x for a, b in links if None not in (a, b) and a != b for x in (a, b)}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(least.items())


def test_few_links_are_contracted_without_a_shuffle(spark):
    found = components.connected_components(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long"))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
