"""Connected components against a plain search, with and without the last step in one task."""

from __future__ import annotations

import random

import pytest

from gridpulse.llm import components


@pytest.mark.parametrize("few", [0, 3, 20_000])
def test_components_match_a_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    dice = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(50, i) for i in range(60, 80)]
    links = chain + star + [(7, 7), (8, 9), (9, 8), (8, 9)] + [(dice.randrange(200, 260), dice.randrange(200, 260)) for _ in range(40)]
    group = {n: {n} for link in links for n in link if link[0] != link[1]}
    for a, b in links:
        if a != b and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found.keys() == group.keys()
    for a in group:
        assert {b for b in group if found[b] == found[a]} == group[a]


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
