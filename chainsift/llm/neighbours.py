"""Approximate nearest neighbour search using one small-world graph per shard and a top-k merge.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if
the vector is null, empty, all zeros or contains a null or non-finite value. Only vectors of the
same dimension are compared. Duplicate ids are deduplicated by keeping the vector that sorts first.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, forall, size

from chainsift.functions.draws import SEED, random_int
from chainsift.functions.numeric import is_finite
from chainsift.learning.noise import mix64
from chainsift.llm import small_world
from chainsift.plans.lineage import materialise, pinned_result, row_count
from chainsift.plans.parallel import repartition_for_fan_out
from chainsift.plans.ranking import first_per_group, top_k
from chainsift.plans.shipping import ship_package

SHARD_ROWS = 8192

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BLOCK, _QUERIES_AT_ONCE = 16_384, 256
# Graph traversal uses float32, so values are clipped to keep their squares from overflowing.
_MAX_ABS_VALUE = 1e16


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    rows = vectors.filter(col("vec_id").isNotNull() & is_valid)
    dimension = size("embedding").alias("dimension")
    return rows.select(col("vec_id").cast("bigint"), "embedding", dimension)


def _column_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _clip_to_float32(vectors: np.ndarray) -> np.ndarray:
    return np.clip(vectors, -_MAX_ABS_VALUE, _MAX_ABS_VALUE).astype(np.float32)


def _index_shard(rows: pa.Table, degree: int, width: int) -> pa.Table:
    matrix = _column_to_numpy(rows, "embedding").reshape(len(rows), -1)
    unique_vectors, point_ids = np.unique(matrix, axis=0, return_inverse=True)
    vector_order = point_ids.argsort(kind="stable")
    ids, first_indices = np.unique(
        rows["vec_id"].to_numpy()[vector_order], return_index=True
    )
    point_ids = point_ids[vector_order][first_indices]
    order = mix64(point_ids).argsort(kind="stable")
    starts = np.flatnonzero(np.diff(point_ids[order], prepend=-1))
    points = unique_vectors[point_ids[order][starts]]
    arrays = {
        "vec_ids": ids[order],
        "id_bounds": np.append(starts, len(ids)),
        "points": points.ravel(),
        "links": np.concatenate(
            small_world.build(_clip_to_float32(points), degree, width)
        ).ravel(),
    }
    lists = {
        name: pa.ListArray.from_arrays([0, len(flat)], flat)
        for name, flat in arrays.items()
    }
    keys = {name: rows[name][:1] for name in ("dimension", "shard")}
    return pa.table(keys | {"degree": [degree]} | lists)


@pinned_result
def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, degree: int = 32, width: int = 64
) -> DataFrame:
    """Build an index with one row of flat arrays per shard, suitable for storing as Parquet.

    Rows are hash-partitioned by id, so shard sizes stay close to ``shard_rows`` regardless of how
    the vectors cluster. Identical vectors in a shard share one point, which stores their ids. Each
    point has up to ``degree`` links per layer, chosen from ``width`` candidates.
    """
    if degree < 4:
        raise ValueError("a point needs room for at least four links")
    ship_package(vectors.sparkSession)
    shard = random_int(max(math.ceil(vectors.count() / shard_rows), 1), SEED, "vec_id")
    sharded_df = repartition_for_fan_out(
        _filter_valid_vectors(vectors).withColumn("shard", shard), "dimension", "shard"
    )
    schema = (
        "dimension int, shard long, degree long, vec_ids array<long>, id_bounds array<long>, "
        f"points {vectors.schema['embedding'].dataType.simpleString()}, links array<int>"
    )
    grouped = sharded_df.groupBy("dimension", "shard")
    return grouped.applyInArrow(lambda rows: _index_shard(rows, degree, width), schema)


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    if not len(shard) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    ids = _column_to_numpy(shard, "vec_ids")
    bounds = _column_to_numpy(shard, "id_bounds")
    points = _column_to_numpy(shard, "points").reshape(len(bounds) - 1, -1)
    degree = shard["degree"][0]
    layer_ends = np.cumsum(small_world.layer_sizes(len(points), degree.as_py()))
    layers = np.split(
        _column_to_numpy(shard, "links").reshape(layer_ends[-1], -1), layer_ends[:-1]
    )
    points_f32, hits = _clip_to_float32(points), []
    for batch_start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = queries.slice(batch_start, _QUERIES_AT_ONCE)
        query_vectors = (
            _column_to_numpy(batch, "embedding").reshape(len(batch), -1).astype(float)
        )
        results = small_world.search(
            points_f32, layers, _clip_to_float32(query_vectors), max(width, k + 1)
        )
        for query_id, vector, neighbours in zip(
            batch["vec_id"].to_numpy(), query_vectors, results, strict=True
        ):
            neighbours = neighbours[neighbours >= 0]
            positions = bounds[neighbours, None] + np.arange(k + 1)
            rows, cols = np.nonzero(positions < bounds[neighbours + 1, None])
            candidate_ids = ids[positions[rows, cols]]
            scores = np.linalg.norm(points[neighbours] - vector, axis=1)[rows]
            nearest = np.lexsort((candidate_ids, scores))
            nearest = nearest[candidate_ids[nearest] != query_id][:k]
            hits.append(
                (
                    np.full(len(nearest), query_id),
                    candidate_ids[nearest],
                    scores[nearest],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)],
        schema=_HITS_SCHEMA,
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, width: int = 160
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact
    Euclidean distance in double precision. Ties are broken by the smaller id. A larger beam
    ``width`` improves recall. Each task searches one shard for one bounded block of queries and
    returns up to ``k`` rows per query.
    """
    ship_package(index.sparkSession)
    deduped_df = materialise(
        first_per_group(_filter_valid_vectors(queries), ["embedding"], ["vec_id"])
    )
    num_blocks = max(math.ceil(row_count(deduped_df) / _QUERIES_PER_BLOCK), 1)
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    replicated_index_df = index.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )
    replicated_queries_df = deduped_df.withColumn(
        "shard", expr(f"explode(sequence(0L, {max_shard}))")
    )
    group_keys = ("dimension", "shard", "block")
    grouped_shards, grouped_queries = [
        repartition_for_fan_out(df, *group_keys).groupBy(*group_keys)
        for df in (
            replicated_index_df,
            replicated_queries_df.withColumn(
                "block", random_int(num_blocks, 0, "vec_id")
            ),
        )
    ]
    hits_df = grouped_shards.cogroup(grouped_queries).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, width),
        "query_id long, vec_id long, score double",
    )
    top_k_df = top_k(hits_df, ["score", "vec_id"], "rank", ["query_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")
