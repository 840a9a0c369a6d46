"""Test that wallets that cannot be part of a cycle are pruned before wedges are built."""

from chainsift.graph import cycles
from chainsift.plans.lineage import row_count
from tests.support import collect_column_by_key, make_graph


def test_prunes_source_and_sink_wallets_before_building_wedges(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a")]
    edges += [(hub, f"sink{i}") for hub in "abc" for i in range(20)]
    edges += [(f"source{i}", hub) for hub in "abc" for i in range(20)]
    graph = make_graph(spark, edges)
    assert row_count(cycles._rank_candidate_edges(graph)) == 6
    counts = collect_column_by_key(cycles.short_cycles(graph), "cycle_count")
    assert counts == {
        address: int(address in ("a", "b", "c")) for edge in edges for address in edge
    }
