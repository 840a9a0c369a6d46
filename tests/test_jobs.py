"""Test the jobs end to end through the CLI and their output files."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from chainsift.jobs import graphs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_ordered_column,
    make_payment,
    make_raw_transfers_df,
    run_sql,
)

SHARED_STATEMENTS = (
    "sole_counterparties",
    "wallet_neighbours",
    "wallet_flows",
    "wallet_activity",
)


def read_csv_parts(directory):
    """Read a directory's CSV part files in filename order, without using Spark."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(directory).glob("*.csv"))), ignore_index=True
    )


@pytest.fixture(scope="module")
def counts(small_tables):
    edges = run_sql(small_tables, "keyed_edges").to_pylist()
    return brute_force.to_adjacency_matrix(
        (edge["src"], edge["dst"]) for edge in edges
    )[1]


def assert_columns_match(wallets_df, tables_dir, *query_names):
    """Assert that a wallet table matches each named DuckDB query on their shared columns."""
    for query_name in query_names:
        expected = run_sql(tables_dir, query_name)
        shared_columns = [
            column for column in expected.column_names if column in wallets_df.columns
        ]
        expected_rows = [
            tuple(row.values()) for row in expected.select(shared_columns).to_pylist()
        ]
        assert_same_rows(wallets_df.select(*shared_columns).collect(), expected_rows)


def read_embeddings(spark, path):
    return np.array(collect_ordered_column(spark.read.parquet(str(path)), "embedding"))


def test_summary_graph_uses_raw_rows_without_normalising(spark, tmp_path, caplog):
    edges = [("a", "B", 3), ("B", "a", 1), ("a", "a", 1), ("b", "a", 0)]
    payments = [make_payment(*edge, time_stamp="n/a") for edge in edges] + [
        make_payment("a", "huge", 10**20)
    ]
    payments += [
        make_payment("lone", "", 1 + 50 * (day == 0), day) for day in range(12)
    ]
    nodes_df = graphs.build_summary_graph(
        make_raw_transfers_df(spark, payments).drop("nonce"), str(tmp_path)
    )
    assert "nonce" in caplog.text
    expected = brute_force.pagerank(brute_force.to_adjacency_matrix(edges, ["lone"])[1])
    assert collect_ordered_column(nodes_df, "pagerank") == pytest.approx(
        expected, rel=1e-7
    )
    assert sorted(nodes_df.drop("pagerank").collect()) == [
        ("B", 1, 2, False),
        ("a", 3, 2, False),
        ("b", 0, 0, False),
        ("lone", 0, 0, True),
    ]
    saved_edges_df = graphs.load_summary_graph(spark, str(tmp_path))[1]
    assert sorted(saved_edges_df.collect()) == sorted((*edge, 1, 0) for edge in edges)
