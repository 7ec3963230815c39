"""Connected components of long chains, hubs and odd edges."""

import random

from creditloop.llm.components import connected_components
from creditloop.session import Scratch


class CountingScratch(Scratch):
    rounds = 0

    def keep(self, df, name):
        self.rounds += name.startswith("lowest")
        return super().keep(df, name)


def test_chain_of_rising_ids_needs_few_rounds(spark):
    scratch = CountingScratch(spark)
    chain = spark.range(10_000).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain, scratch)
    assert found.count() == 10_001 and found.where("component != 0").count() == 0
    assert scratch.rounds <= 20


def test_equals_a_union_find(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(180)] + [(900, i) for i in range(700, 760)] + [(5, 5), (None, 3), (3, None)]
    parent = list(range(1000))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    linked = {x for a, b in edges if None not in (a, b) and a != b for x in (a, b)}
    for a, b in edges:
        if None not in (a, b):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark))
    assert {r["id"]: r["component"] for r in found.collect()} == {x: root(x) for x in linked}
