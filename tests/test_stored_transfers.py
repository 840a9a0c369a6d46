"""Tests that stored transfers are shuffled with their hashes only if they may be duplicates."""

import pytest
from pyspark.sql.functions import col

from chainsift.operators.cleaning import clean_transfers, parse_transfers_lenient
from chainsift.operators.edges import keyed_edges
from chainsift.operators.wallets import wallet_neighbours
from chainsift.plans.lineage import materialise
from tests.support import make_payment, make_raw_transfers_df, settings
from tests.test_intake_shuffles import (
    PAYMENTS,
    LARGE_DATA_NO_AQE_CONF,
    count_shuffled_rows,
)


@pytest.fixture(scope="module")
def raw(spark):
    edges = [("a", "b", 1), ("a", "b", 2), ("b", "a", 3)]
    shared_hash_payments = [
        make_payment(*edge, tx_hash=tx_hash)
        for edge in edges
        for tx_hash in ("0xsame", None)
    ]
    transfers_df = make_raw_transfers_df(spark, shared_hash_payments + PAYMENTS)
    duplicates_df = transfers_df.filter("load_seq <= 3").withColumn(
        "load_seq", col("load_seq") + 1000
    )
    return materialise(transfers_df.union(duplicates_df).union(duplicates_df))


def test_cleaning_does_not_shuffle_unique_transfers(spark, raw):
    with settings(spark, LARGE_DATA_NO_AQE_CONF):
        cleaned_df = clean_transfers(raw, stored=True)
        assert sorted(cleaned_df.collect()) == sorted(clean_transfers(raw).collect())
    assert count_shuffled_rows(cleaned_df) < 30


def test_lenient_parsing_does_not_shuffle_unique_transfers(spark, raw):
    partial_df = raw.drop("transaction_index", "gas")
    with settings(spark, LARGE_DATA_NO_AQE_CONF):
        parsed_df = parse_transfers_lenient(partial_df, stored=True)
        assert sorted(parsed_df.collect()) == sorted(
            parse_transfers_lenient(partial_df).collect()
        )
    assert count_shuffled_rows(parsed_df) < 30


def test_edge_merge_shuffles_only_transfers_sharing_a_transaction(spark, raw):
    transfers_df = materialise(clean_transfers(raw))
    with settings(spark, LARGE_DATA_NO_AQE_CONF):
        actual_df = keyed_edges(transfers_df, stored=True)
        expected_df = keyed_edges(transfers_df)
        assert sorted(actual_df.collect(), key=str) == sorted(
            expected_df.collect(), key=str
        )
    assert actual_df.dtypes == expected_df.dtypes
    assert count_shuffled_rows(actual_df) < 30


def test_degree_counts_each_transaction_once(raw):
    transfers_df = materialise(clean_transfers(raw))
    neighbour_counts = sorted(wallet_neighbours(transfers_df, stored=True).collect())
    assert neighbour_counts == sorted(wallet_neighbours(transfers_df).collect())
    assert neighbour_counts[1] == ("b", 1, 1, 1, 1, 2 / 301)
