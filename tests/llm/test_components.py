"""Connected components of random graphs, with nodes that hold most of the links."""

from __future__ import annotations

import random

import pytest

from voltaframe.llm import counted_join
from voltaframe.llm.components import connected


@pytest.mark.parametrize("hub", [0, 999])
def test_components_with_a_hub(spark, monkeypatch, hub):
    monkeypatch.setattr(counted_join, "PARTS", 20)
    rng = random.Random(hub)
    links = [(hub, i) for i in range(100, 400)] + [(rng.randint(400, 900), rng.randint(400, 900)) for _ in range(250)] + [(5, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = {r.id: r.root for r in connected(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()}
    assert got == {x: find(x) for x in linked}
