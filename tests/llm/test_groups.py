"""Connected groups against plain Python."""

from __future__ import annotations

import random

import pytest

from ridehouse.llm import groups


@pytest.mark.parametrize("few", [0, 1000])
def test_connected_groups(spark, monkeypatch, few):
    monkeypatch.setattr(groups, "FEW_LINKS", few)
    pick = random.Random(2)
    order = pick.sample(range(3000), 3000)
    links = [*zip(order[:600], order[1:600]), *((order[600], x) for x in order[601:900])]  # a chain and a star
    links += [(pick.choice(order[900:]), pick.choice(order[900:])) for _ in range(900)] + links[:5]
    group = {x: x for a, b in links if a != b for x in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = groups.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(group) and {r.id: r.group_id for r in found} == group
