"""Test the graph algorithms against brute-force reference implementations."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from chainsift.graph import connectivity, distances, paths
from chainsift.graph.centrality import closeness, path_centralities
from chainsift.graph.cycles import short_cycles
from chainsift.graph.distances import distances_from
from chainsift.graph.model import WalletGraph
from chainsift.graph.pagerank import pagerank
from chainsift.graph.peeling import peel_chains
from chainsift.graph.searches import MAX_SEARCHES
from chainsift.graph.shards import ShardedGraph
from chainsift.operators.edges import directed_edges
from chainsift.operators.wallets import wallet_neighbours
from chainsift.plans.joins import Adjacency
from chainsift.plans.lineage import materialise
from chainsift.queries import inputs
from chainsift.sources.tables import create_small_table
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_column_by_key,
    make_graph,
    collect_ordered_column,
    collect_rows_by_key,
    make_payment,
    run_sql,
    settings,
    make_clean_transfers_df,
)

# A random core with a hub, two cycles joined by a one-way edge, a dangling path and two isolated pairs.
EDGES = [
    *brute_force.generate_random_edges(wallets=24, count=70, seed=1),
    *[(f"ring{i}", f"ring{(i + 1) % 6}", 2) for i in range(6)],
    *[
        ("w001", "loop0", 1),
        ("loop0", "loop1", 1),
        ("loop1", "loop0", 3),
        ("loop1", "ring3", 1),
    ],
    *[
        ("w002", "tail0", 1),
        ("tail0", "tail1", 1),
        ("isle0", "isle1", 4),
        ("spam0", "spam1", 0),
    ],
]
NAMES, COUNTS = brute_force.to_adjacency_matrix(edge[:2] for edge in EDGES)


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, EDGES)


@pytest.fixture(scope="module")
def table_counts(tables):
    edges = run_sql(tables, "directed_edges").select(["src", "dst"]).to_pylist()
    return brute_force.to_adjacency_matrix(tuple(edge.values()) for edge in edges)[1]


@pytest.mark.usefixtures("any_size")
def test_pagerank_is_zero_for_wallets_without_positive_amounts(graph):
    addresses, weights = brute_force.to_adjacency_matrix(
        edge for edge in EDGES if edge[2]
    )
    expected = dict.fromkeys(NAMES, 0) | dict(
        zip(addresses, brute_force.pagerank(weights), strict=True)
    )
    assert collect_column_by_key(pagerank(graph, 1e-4), "pagerank") == pytest.approx(
        expected, rel=1e-4, abs=0
    )


def test_pagerank_avoids_per_iteration_joins_on_large_graphs(spark, monkeypatch):
    rows = [(f"w{i}", "hub", 1.0 + i) for i in range(40)]
    rows += [
        ("hub", "hub", 1.0),
        ("hub", "w1", 2.0),
        ("hub", "end", 9.0),
        ("w2", "idle", 0.0),
    ]
    edges_df = create_small_table(spark, rows, "src string, dst string, amount double")
    graph = WalletGraph.from_links(edges_df)
    expected = collect_column_by_key(
        pagerank(graph, 1e-4, all_wallets=True), "pagerank"
    )
    monkeypatch.setattr("chainsift.graph.pagerank._EDGES_PER_SHARD", 20)
    with (
        settings(spark, LARGE_DATA_CONF),
        patch.object(Adjacency, "join", side_effect=AssertionError),
    ):
        actual = collect_column_by_key(
            pagerank(graph, 1e-4, all_wallets=True), "pagerank"
        )
        zero_amount_ranks = collect_column_by_key(
            pagerank(WalletGraph.from_links(edges_df.filter("amount = 0"))), "pagerank"
        )
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)
    assert zero_amount_ranks == {"w2": 0, "idle": 0}


def test_connected_components_converge_in_few_iterations_on_long_chain(spark):
    chain_df = (
        spark.range(2000).selectExpr("id AS src", "id + 1 AS dst").filter("src != 1500")
    )
    with patch.object(
        connectivity, "_leaders", wraps=connectivity._leaders
    ) as leaders_spy:
        actual = collect_column_by_key(
            connectivity.connected_components(chain_df), "component", "node"
        )
    assert actual == {node: 0 if node <= 1500 else 1501 for node in range(2001)}
    assert leaders_spy.call_count <= 15


def test_peel_chains_traces_full_chain(spark):
    chain_payments = [
        make_payment(f"p{i:02}", f"p{i + 1:02}", 100 - i) for i in range(21)
    ]
    side_payments = [
        make_payment("p05", "deposit", "0.25"),
        make_payment("p21", "half", 40),
        make_payment("spam", "p09", 0),
    ]
    deposits_df = create_small_table(spark, [["deposit"], ["p06"]], "address string")
    actual = collect_rows_by_key(
        peel_chains(
            make_clean_transfers_df(spark, chain_payments + side_payments), deposits_df
        )
    )
    assert {address: row["chain_position"] for address, row in actual.items()} == {
        f"p{i:02}": i for i in range(1, 21)
    }
    assert tuple(actual["p05"].values()) == ("p05", "p01", "p00", 5, 20, 96, 95, 0.25)


@pytest.mark.usefixtures("any_size")
def test_short_cycle_counts_match_brute_force(graph):
    cycle_counts = brute_force.count_cycles_per_wallet(EDGES)
    expected = {
        address: [cycle_counts[address, length] for length in (2, 3, 4)]
        for address in NAMES
    }
    assert all(np.sum(list(expected.values()), axis=0))
    assert_same_rows(
        short_cycles(graph).collect(),
        [(address, *counts, sum(counts)) for address, counts in expected.items()],
    )


@pytest.mark.usefixtures("any_size")
def test_hop_and_weighted_distances_can_use_different_paths(spark, graph):
    distances_df = distances_from(graph, "w000")
    for column, costs in (
        ("hop_distance", np.sign(COUNTS)),
        ("weighted_distance", COUNTS),
    ):
        expected = brute_force.compute_shortest_distances(costs)[NAMES.index("w000")]
        assert collect_ordered_column(distances_df, column) == [
            None if np.isinf(value) else value for value in expected
        ]
    detour_graph = make_graph(spark, [("a", "c")] * 5 + [("a", "b"), ("b", "c")])
    assert distances_from(detour_graph, "a").filter("address = 'c'").first() == (
        "c",
        1,
        2,
    )


def test_distances_converge_in_few_iterations_on_long_chain(spark):
    chain_edges = [(str(i), str(i + 1), 2) for i in range(2000)]
    cycle_edges = [("ring0", "ring1", 1), ("ring1", "ring2", 1), ("ring2", "ring0", 1)]
    rows = [
        *chain_edges,
        *cycle_edges,
        ("ring0", "700", 1),
        ("500", "1500", 5000),
        ("2000", "10", 1),
    ]
    graph = WalletGraph.from_links(
        create_small_table(spark, rows, "src string, dst string, cost long")
    )
    with (
        patch.object(distances, "_climb", wraps=distances._climb) as climb_spy,
        patch.object(
            Adjacency, "join", autospec=True, side_effect=Adjacency.join
        ) as join_spy,
    ):
        actual = {
            row[0]: row[1:] for row in distances_from(graph, "10", "cost").collect()
        }
    expected = dict.fromkeys(
        [*map(str, range(10)), "ring0", "ring1", "ring2"], (None, None)
    )
    expected |= {
        str(i): (i - 10 - 999 * (i >= 1500), 2 * (i - 10)) for i in range(10, 2001)
    }
    assert actual == expected
    assert climb_spy.call_count + join_spy.call_count <= 20


@pytest.mark.parametrize("address", [None, "unknown"])
def test_distances_are_null_when_source_is_not_in_graph(graph, address):
    assert sorted(distances_from(graph, address).collect()) == [
        (wallet, None, None) for wallet in NAMES
    ]


def assert_exact_centralities(centralities_df, adjacency_matrix):
    expected = brute_force.compute_path_centralities(adjacency_matrix)
    for column, values in zip(centralities_df.columns[1:], expected, strict=True):
        assert collect_ordered_column(centralities_df, column) == pytest.approx(
            values, rel=1e-9, abs=0
        )


def test_exact_centralities_with_hubs_split_across_shards(spark):
    spokes = [(hub, f"w{i:03}", 1) for hub in ("ring0", "tail1") for i in range(10, 60)]
    graph = make_graph(spark, EDGES + spokes)
    edges = [edge[:2] for edge in EDGES + spokes]
    with settings(spark, LARGE_DATA_CONF):
        centralities_df = path_centralities(graph, sources=None, edges_per_shard=20)
    assert_exact_centralities(
        centralities_df, brute_force.to_adjacency_matrix(edges)[1]
    )


def test_deep_bfs_levels_process_only_frontier_shards(spark):
    star_edges = [("hub", f"spoke{i:03}") for i in range(400)]
    edges = star_edges + [(f"chain{i}", f"chain{i + 1}") for i in range(7)]
    original_compute = ShardedGraph.compute
    with patch.object(
        ShardedGraph, "compute", autospec=True, side_effect=original_compute
    ) as compute_spy:
        centralities_df = path_centralities(
            make_graph(spark, edges), sources=None, edges_per_shard=20
        )
    assert_exact_centralities(
        centralities_df, brute_force.to_adjacency_matrix(edges)[1]
    )
    frontier_shards = [
        call.args[-1]
        for call in compute_spy.call_args_list
        if isinstance(call.args[-1], list)
    ]
    assert list(map(len, frontier_shards)) == [8, 6, 4, 4, 6, 8]


@pytest.mark.parametrize(
    ("measure", "most_bytes"), [(closeness, 1), (path_centralities, 8)]
)
def test_bfs_message_size_is_bounded_per_wallet_and_source(spark, measure, most_bytes):
    edges = [(f"hub{i}", f"spoke{spoke}") for i in range(4) for spoke in range(300)]
    original_compute = ShardedGraph.compute
    message_sizes = []

    def compute_and_record_size(*args):
        messages_df = materialise(original_compute(*args))
        message_sizes.append(messages_df.toArrow().nbytes)
        return messages_df

    with patch.object(ShardedGraph, "compute", compute_and_record_size):
        actual = collect_column_by_key(
            measure(make_graph(spark, edges)), "closeness_centrality"
        )
    assert (actual["hub0"], actual["spoke0"]) == pytest.approx((303 / 306, 303 / 602))
    assert max(message_sizes) < most_bytes * 304**2


def test_stored_bfs_levels_are_not_sent_again(spark):
    edges = [
        (f"{layer}-{a}", f"{layer + 1}-{b}")
        for layer in range(8)
        for a in range(9)
        for b in {a, 0, 1}
    ]
    original_compute = ShardedGraph.compute
    kinds_per_step = []

    def compute_and_record_kinds(*args):
        messages_df = materialise(original_compute(*args))
        kinds_per_step.append(set(messages_df.toArrow()["kind"].to_pylist()))
        return messages_df

    with patch.object(ShardedGraph, "compute", compute_and_record_kinds):
        centralities_df = path_centralities(make_graph(spark, edges))
    assert_exact_centralities(
        centralities_df, brute_force.to_adjacency_matrix(edges)[1]
    )
    assert {4, 5} <= set.union(*kinds_per_step)
    assert not any({4, 5} <= kinds for kinds in kinds_per_step)


def test_centralities_are_exact_by_default_for_small_components(graph):
    assert_exact_centralities(path_centralities(graph), COUNTS)


def test_exact_centralities_over_multiple_passes(spark, tables, table_counts):
    assert len(table_counts) > MAX_SEARCHES
    centralities_df = path_centralities(
        inputs.load_unweighted_graph(spark, tables), sources=None
    )
    assert_exact_centralities(centralities_df, table_counts)


def test_estimated_centralities_are_within_error_bounds(spark, tables, table_counts):
    component_sizes, exact_closeness, exact_betweenness = (
        brute_force.compute_path_centralities(table_counts)
    )
    centralities_df = path_centralities(inputs.load_unweighted_graph(spark, tables))
    assert (
        collect_ordered_column(centralities_df, "component_size")
        == component_sizes.tolist()
    )
    assert collect_ordered_column(
        centralities_df, "closeness_centrality"
    ) == pytest.approx(exact_closeness, rel=0.05)
    estimates = np.array(
        collect_ordered_column(centralities_df, "betweenness_centrality")
    )
    assert (
        np.abs(estimates - exact_betweenness) <= 0.01 + 0.1 * exact_betweenness
    ).all()
    assert estimates.sum() == pytest.approx(exact_betweenness.sum(), rel=0.05)
    assert not estimates[exact_betweenness == 0].any()


def test_closeness_is_one_in_two_wallet_graph(spark):
    assert sorted(closeness(make_graph(spark, [("a", "b")])).collect()) == [
        ("a", 2, 1),
        ("b", 2, 1),
    ]


@pytest.fixture(scope="module")
def netted(spark):
    rows = [
        (src, dst, float(COUNTS[i, j]))
        for i, src in enumerate(NAMES)
        for j, dst in enumerate(NAMES)
        if COUNTS[i, j] > COUNTS[j, i]
    ]
    return create_small_table(spark, rows, "src string, dst string, net_value double")


@pytest.fixture(scope="module")
def deposits(spark):
    rows = [(f"w{i:03}", "w000") for i in range(0, 24, 3)]
    return create_small_table(spark, rows, "address string, exchange_address string")


@pytest.mark.parametrize("max_hops", [1, 5])
def test_finds_risky_paths_up_to_max_hops(spark, netted, deposits, max_hops):
    successors = defaultdict(set)
    targets = set(collect_rows_by_key(deposits))
    expected = []
    for src, dst, _ in netted.collect():
        successors[src].add(dst)
    simple_paths = sources = [(address,) for address in NAMES if address < "w010"]
    for _ in range(max_hops):
        simple_paths = [
            (*path, node)
            for path in simple_paths
            for node in successors[path[-1]] - set(path)
        ]
        expected += [
            ">".join(path)
            for path in simple_paths
            if path[-1] in targets and "w000" not in path[1:-1]
        ]
    risky_df = create_small_table(spark, sources, "address string")
    paths_df = paths.find_risky_deposit_paths(netted, deposits, risky_df, max_hops)
    assert expected and sorted(collect_rows_by_key(paths_df, "path")) == sorted(
        expected
    )


@pytest.mark.usefixtures("any_size")
def test_risky_path_counts_match_brute_force_enumeration(spark, netted, deposits):
    successors = defaultdict(set)
    targets = set(collect_rows_by_key(deposits))
    path_lengths = defaultdict(list)
    for src, dst, _ in netted.collect():
        successors[src].add(dst)
    simple_paths = sources = [(address,) for address in NAMES]
    for hops in (1, 2, 3):
        simple_paths = [
            (*path, node)
            for path in simple_paths
            for node in successors[path[-1]] - set(path)
        ]
        for start, *intermediates, end in simple_paths:
            if end in targets and "w000" not in intermediates:
                path_lengths[start, end].append(hops)
    expected = [
        (*endpoints, len(lengths), min(lengths))
        for endpoints, lengths in path_lengths.items()
    ]
    risky_df = create_small_table(spark, sources, "address string")
    counts_df = paths.risky_path_counts(netted, deposits, risky_df)
    assert max(map(len, path_lengths.values())) > 1 and sorted(
        counts_df.collect()
    ) == sorted(expected)


def test_exchange_paths_can_be_filtered_by_endpoints(netted, deposits):
    all_paths = paths.find_exchange_paths(netted, deposits).collect()
    target = all_paths[0].deposit_wallet
    filtered_paths = paths.find_exchange_paths(
        netted, deposits, " W000", target
    ).collect()
    assert sorted(filtered_paths) == sorted(
        row for row in all_paths if row.deposit_wallet == target
    )


def test_extracts_ego_networks_with_radius_two(spark):
    payments = [
        make_payment("a", "b"),
        make_payment("c", "b"),
        make_payment("c", "d"),
        make_payment("x", "y"),
    ]
    targets_df = create_small_table(
        spark, [("a", 2.0), ("x", 1.0)], "address string, recon_mse double"
    )
    ego_edges_df = paths.extract_ego_networks(
        directed_edges(make_clean_transfers_df(spark, payments)),
        targets_df,
        1,
        radius=2,
    )
    assert sorted(ego_edges_df.collect()) == [
        ("a", "a", "b", 1, 1, True),
        ("a", "c", "b", 1, 1, False),
    ]
