"""Connected components against a plain walk. All graphs are made up."""

import random

from saldora.llm.shared import components

SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def smallest(edges):
    """Smallest node that each node reaches, without the smallest ones."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return {node: low for node, low in found.items() if node != low}


def test_components_with_split_hubs_equal_a_walk(spark):
    dice = random.Random(4)
    hub = [(9_000_000, node) for node in range(-20_000, 0)]
    chain = [(node, node + 1) for node in range(100, 130)]
    loose = [(dice.randrange(1000, 3000), dice.randrange(1000, 3000)) for _ in range(900)]
    edges = [*hub, *chain, *loose, *chain[:5], (7, 7)]
    before = {name: spark.conf.get(name) for name in SPLIT}
    try:
        for name, value in SPLIT.items():
            spark.conf.set(name, value)
        rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == len({row["node"] for row in rows})
    assert {row["node"]: row["component"] for row in rows} == smallest(edges)


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
