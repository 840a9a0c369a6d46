"""PageRank on the wallet graph, weighted by transfer amount."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from chainsift.functions.numeric import safe_divide
from chainsift.graph.blocks import Block
from chainsift.graph.model import WalletGraph
from chainsift.graph.shards import ShardedGraph, group_by_destination
from chainsift.plans.joins import Adjacency, fits_broadcast, with_group_totals
from chainsift.plans.lineage import (
    release_materialised,
    materialise,
    pin_measured,
    pinned_result,
)
from chainsift.plans.packing import pack_deltas, unpack_rising
from chainsift.plans.shipping import settle_worker

DAMPING = 0.85
FINE_TOLERANCE = 1e-8
FEATURE_TOLERANCE = 1e-4

_CHECKPOINT_INTERVAL = 8
# Each edge carries only a scalar, so these shards can be larger than the neural networks' shards.
_EDGES_PER_SHARD = 500_000
# A serialised shard: its block's arrays, plus the indices of the nodes each ``reader`` needs.
_ARRAY_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "name": pa.string(),
        "reader": pa.int32(),
        "data": pa.binary(),
    }
)
_ARRAY_DTYPES = {
    "nodes": np.int64,
    "src": np.int32,
    "dst": np.int32,
    "weight": np.float64,
}
# Partial inflow sums from a ``sender`` shard, or the shard's own masses if ``sender`` is null.
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "sender": pa.int32(),
        "nodes": pa.binary(),
        "values": pa.binary(),
    }
    | dict.fromkeys(("total", "growth"), pa.float64())
)


def _has_converged(growth: float | None, tolerance: float) -> bool:
    return (growth or 0.0) <= tolerance * (1 - DAMPING)


def _iterate_with_joins(
    nodes: DataFrame, shares: DataFrame, tolerance: float
) -> tuple[DataFrame, float | None]:
    """Iterate using joins, with one row per node. Return each node's ``mass`` and the total."""
    # A zero-weight self-loop keeps every node in the state and exposes its previous mass.
    edges = shares.union(nodes.select("node", "node", lit(0.0)))
    mass = (1 + DAMPING * F.sum(col("mass") * col("share"))).alias("mass")
    previous_mass = F.max(when(col("node") == col("dst"), col("mass"))).alias("before")

    state = nodes.withColumn("mass", lit(1.0))
    previous_states = []
    with Adjacency(edges, "node") as adjacency:
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                state = (
                    adjacency.join(state)
                    .groupBy(col("dst").alias("node"))
                    .agg(mass, previous_mass)
                )
            state, metrics = pin_measured(
                state,
                total=F.sum("mass"),
                growth=F.max(1 - col("before") / col("mass")),
            )
            release_materialised(*previous_states)
            if _has_converged(metrics["growth"], tolerance):
                return state, metrics["total"]
            previous_states = [state]


def _serialise_shard(shard: int, rows: pa.Table, _: pa.Table) -> pa.Table:
    block = Block.from_rows(rows)
    arrays = [
        {"name": name, "data": getattr(block, name).astype(dtype).tobytes()}
        for name, dtype in _ARRAY_DTYPES.items()
    ]
    for reader, indices in group_by_destination(rows["readers"], np.unique(block.dst)):
        arrays.append({"reader": reader, "data": indices.astype(np.int32).tobytes()})
    return pa.Table.from_pylist(
        [{"shard": shard, **row} for row in arrays], _ARRAY_SCHEMA
    )


def _run_superstep(
    step: int, shards: int, layout: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Compute a shard's next inflow messages, plus its masses and metrics for checkpoints."""
    settle_worker()
    shard = layout["shard"][0].as_py()
    arrays = layout.to_pylist()
    buffers = {row["name"]: row["data"] for row in arrays}
    nodes, src, dst, shares = (
        np.frombuffer(buffers[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
    )
    inflow = np.zeros(len(nodes))
    for row in (
        inbox.filter(pc.field("sender").is_valid()).sort_by("sender").to_pylist()
    ):
        inflow[np.searchsorted(nodes, unpack_rising(row["nodes"]))] += np.frombuffer(
            row["values"]
        )
    mass = 1 + DAMPING * inflow

    def pack_payload(indices: np.ndarray, values: np.ndarray) -> dict:
        return {
            "nodes": pack_deltas(nodes[indices]),
            "values": values[indices].tobytes(),
        }

    next_inflow = np.bincount(dst, mass[src] * shares, len(nodes))
    outbox = []
    for row in arrays:
        if row["reader"] is not None:
            indices = np.frombuffer(row["data"], np.int32)
            outbox.append(
                {
                    "shard": row["reader"],
                    "sender": shard,
                    **pack_payload(indices, next_inflow),
                }
            )
    if (step + 1) % _CHECKPOINT_INTERVAL <= 1:
        home_indices = np.flatnonzero(nodes % shards == shard)
        state_row = {
            "shard": shard,
            "total": mass[home_indices].sum(),
            **pack_payload(home_indices, mass),
        }
        for previous_mass in inbox.filter(pc.field("sender").is_null())[
            "values"
        ].to_pylist():
            state_row["growth"] = (
                1 - np.frombuffer(previous_mass) / mass[home_indices]
            ).max(initial=0)
        outbox.append(state_row)
    return pa.Table.from_pylist(outbox, _MESSAGE_SCHEMA)


def _unpack_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            nodes = unpack_rising(row["nodes"])
            masses = np.frombuffer(row["values"])
            yield pa.record_batch({"node": nodes, "mass": masses})


def _iterate_with_shards(
    nodes: DataFrame, shares: DataFrame, tolerance: float
) -> tuple[DataFrame, float | None]:
    """Run the same iteration on cached arrays, sending one packed message per pair of shards."""
    with ShardedGraph(
        nodes, shares.toDF("src", "dst", "weight"), _EDGES_PER_SHARD
    ) as shards:
        arrays = materialise(
            shards.compute(
                _serialise_shard, ["readers"], schema=from_arrow_schema(_ARRAY_SCHEMA)
            )
        )
    num_shards = shards.count
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    layout = arrays.repartitionById(num_shards, "shard").persist()

    def apply_superstep(step: int, messages: DataFrame) -> DataFrame:
        kernel = partial(_run_superstep, step, num_shards)
        inboxes = messages.repartitionById(num_shards, "shard")
        cogrouped = layout.groupBy("shard").cogroup(inboxes.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard_layout, inbox: kernel(shard_layout, inbox), schema
        )

    state = nodes.sparkSession.createDataFrame(_MESSAGE_SCHEMA.empty_table())
    previous_states = []
    try:
        for step in itertools.count():
            state = apply_superstep(step, state)
            if step and step % _CHECKPOINT_INTERVAL == 0:
                state, metrics = pin_measured(
                    state, total=F.sum("total"), growth=F.max("growth")
                )
                release_materialised(*previous_states)
                if _has_converged(metrics["growth"], tolerance):
                    break
                previous_states = [state]
    finally:
        layout.unpersist()
    masses = state.where(col("sender").isNull())
    return (
        masses.mapInArrow(_unpack_masses, "node bigint, mass double"),
        metrics["total"],
    )


@pinned_result
def pagerank(
    graph: WalletGraph, tolerance: float = FINE_TOLERANCE, all_wallets: bool = False
) -> DataFrame:
    """Compute each wallet's ``pagerank`` to a relative error of about ``tolerance``.

    Ranks sum to 1. Only links with a positive ``amount`` contribute. A wallet with no such link
    gets exactly 0, unless ``all_wallets`` is set to include it.

    Dangling nodes (wallets that send nothing) distribute their rank uniformly, like teleportation,
    which only scales the solution. The loop therefore solves ``x = 1 + DAMPING * inflow(x)`` and
    normalises once at the end. No iteration needs a global sum, so several run in one query plan.
    """
    flows = materialise(
        graph.links.where(col("amount") > 0).select("src", "dst", "amount")
    )
    endpoints = flows.select(explode(array("src", "dst")).alias("node")).distinct()
    nodes = graph.index.select("node") if all_wallets else endpoints
    shares = with_group_totals(flows, "src", F.sum("amount").alias("sent")).select(
        col("src").alias("node"), "dst", (col("amount") / col("sent")).alias("share")
    )
    solve = _iterate_with_joins if fits_broadcast(flows) else _iterate_with_shards
    masses, total_mass = solve(nodes, shares, tolerance)
    rank = safe_divide(col("mass"), lit(total_mass).cast("double"))
    return graph.by_address(masses).select("address", rank.alias("pagerank"))
