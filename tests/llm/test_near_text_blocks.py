"""Which blocks of candidates are compared with each other, on made-up band keys."""

from collections import defaultdict

from saldora.llm import near_text


def met(spark, monkeypatch, bands):
    """Blocks of all nodes and the blocks they meet, with all nodes in one cluster."""
    monkeypatch.setattr(near_text, "BLOCK", 5)
    keys = spark.createDataFrame([(node, band) for node, own in bands.items() for band in own], "node long, band long")
    clusters = spark.createDataFrame([(node, 0) for node in bands], "node long, component long")
    return {r.node: (r.block, set(r.others)) for r in near_text.partner_blocks(keys, clusters).collect()}


def test_long_chains_cost_what_their_links_cost(spark, monkeypatch):
    for length in (100, 1000):
        got = met(spark, monkeypatch, {k: [k, k + 1] for k in range(length)})
        assert len({block for block, _ in got.values()}) > length // 10
        assert all(len(others) <= 3 for _, others in got.values())


def test_classes_with_an_equal_band_always_meet(spark, monkeypatch):
    bands = {k: [k % 7, 100 + k % 11, 1000 + k] for k in range(200)}
    got, holders = met(spark, monkeypatch, bands), defaultdict(list)
    for node, own in bands.items():
        for band in own:
            holders[band].append(node)
    assert all(got[b][0] in got[a][1] for nodes in holders.values() for a in nodes for b in nodes)


def test_a_small_cluster_is_one_block(spark, monkeypatch):
    assert met(spark, monkeypatch, {k: [k, k + 1] for k in range(5)}) == {k: (0, {0}) for k in range(5)}
