"""Test the sharded small-world index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from chainsift.llm import neighbours, queries, small_world
from chainsift.sources.tables import create_small_table
from tests.llm.corpus import stored
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, shard string"


def brute_force_knn(vectors, query_id, k=10):
    query = np.array(vectors[query_id], float)
    candidate_ids = [
        vec_id
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query)
    ]
    ranked = sorted(
        (float(np.linalg.norm(vectors[vec_id] - query)), vec_id)
        for vec_id in candidate_ids
    )
    return [
        (query_id, rank, vec_id, distance)
        for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
    ]


def test_recall_on_full_shard_of_random_vectors():
    points = np.random.default_rng(0).normal(size=(neighbours.SHARD_ROWS + 100, 64))
    unit_vectors = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.float32
    )
    query_vectors = unit_vectors[:100]
    indexed = unit_vectors[100:]
    layers = small_world.build(indexed, 32, 64)
    assert [len(layer) for layer in layers] == [8192, 512, 32, 2]
    approx = small_world.search(indexed, layers, query_vectors, 160)
    exact = np.argsort(-query_vectors @ indexed.T)
    assert (
        np.mean([np.isin(a[:10], b[:10]) for a, b in zip(exact, approx, strict=True)])
        >= 0.95
    )


def test_neighbours_of_every_hundredth_embedding_match_brute_force(spark, tables):
    vectors = stored(tables, "embeddings", "embedding")
    expected = [
        row
        for vec_id in vectors
        if vec_id % 100 == 0
        for row in brute_force_knn(vectors, vec_id)
    ]
    assert_same_rows(queries.nearest_neighbours(spark, tables).collect(), expected)


def test_sharded_search_handles_ties_duplicates_and_invalid_vectors(spark, monkeypatch):
    grid = np.random.default_rng(1).integers(1, 4, size=(150, 3)).astype(float).tolist()
    vectors = dict(
        enumerate(grid + [[2.0, 2.0, 2.0]] * 90 + [[1.0], [2.0**100], [5.0, 5.0]])
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [np.inf, 1.0, 1.0],
    ]
    rows = [*vectors.items(), *enumerate(invalid_vectors, 900)]
    rows += [(None, [2.0] * 3), (3, grid[3]), (4, [9.0] * 3)]
    vectors_df = create_small_table(
        spark, [(*row, "clash") for row in rows], VECTOR_SCHEMA
    )
    index_df = neighbours.build_index(vectors_df, shard_rows=60)
    query_ids = [3, 4, 200, 240, 242]
    assert sorted(
        vec_id for row in index_df.collect() for vec_id in row.vec_ids
    ) == list(vectors)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 2)
    result_df = neighbours.search_index(
        index_df, vectors_df.filter(vectors_df.vec_id.isin(*query_ids, 900, 902, 904))
    )
    assert_same_rows(
        result_df.collect(),
        [row for vec_id in query_ids for row in brute_force_knn(vectors, vec_id)],
    )


def test_handles_empty_input_and_rejects_invalid_degree(spark):
    empty_df = create_small_table(spark, [], VECTOR_SCHEMA)
    assert neighbours.search_index(neighbours.build_index(empty_df), empty_df).isEmpty()
    with pytest.raises(ValueError, match="four links"):
        neighbours.build_index(empty_df, degree=2)
