"""Connected groups against a plain search."""

import random

import pytest
from pyspark.sql import functions as F

from carebase.operators.components import connected


def reached(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [] if start in out else [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return {i: low for i, low in out.items() if i != low}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(None, 3), (5, None), (7, 7), (200, 100)]
    found = connected(spark.createDataFrame(links * 2, "a long, b long")).collect()
    assert {r.id: r.smallest for r in found} == reached(links) and len(found) == len(reached(links))


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from carebase.operators import components
    rounds = []
    real = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or real(df))
    chain = spark.range(200).select("id", (F.col("id") + 1).alias("next"))
    assert {(r.id, r.smallest) for r in connected(chain).collect()} == {(i, 0) for i in range(1, 201)}
    assert len(rounds) < 12
    assert connected(chain.limit(0)).count() == 0
