"""Tests for aligning, scaling, projecting and training wallet embeddings."""

import math

import numpy as np
import pytest
from chainsift.learning.vectors import align_vectors
from chainsift.sources.tables import create_small_table
from tests.support import collect_column_by_key

ADDRESSES = [f"w{i:03}" for i in range(150)]
RNG = np.random.default_rng(4)
VECTORS = (RNG.normal(size=(150, 64)) * np.linspace(0.1, 3, 64) + 50).astype(np.float32)
FEATURES = RNG.lognormal(size=(150, 3))
FEATURE_SCHEMA = "address string, in_amount double, gas double, other double"


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        (address, *row)
        for address, row in zip(ADDRESSES, FEATURES.tolist(), strict=True)
    ]
    return create_small_table(spark, rows, FEATURE_SCHEMA)


def standardise(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_invalid_and_missing_vectors_are_zero_filled(spark):
    prefixes = {
        "ok": [0.0],
        "nan": [math.nan],
        "inf": [-math.inf],
        "hole": [None],
        "short": [],
    }
    rows = [(address, prefix + [1.0] * 63) for address, prefix in prefixes.items()] + [
        ("null", None),
        ("old", None),
    ]
    saved_df = create_small_table(spark, rows, "address string, embedding array<float>")
    wallets_df = create_small_table(
        spark, [[address] for address in [*prefixes, "null", "new"]], "address string"
    )
    alignment = align_vectors(wallets_df, saved_df)
    assert alignment.counts == {"ok": 1, "bad": 5, "missing": 1, "stale": 1}
    embeddings = collect_column_by_key(alignment.vectors, "embedding")
    assert {
        address for address, embedding in embeddings.items() if embedding != [0] * 64
    } == {"ok"}
    assert alignment.stale.collect() == [("old",)]
    assert not alignment.matches_in_full
    assert align_vectors(wallets_df.limit(1), saved_df.limit(1)).matches_in_full
