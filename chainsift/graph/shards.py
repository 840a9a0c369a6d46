"""Partition a graph into bounded-size shards, so each round of message passing takes one shuffle.

Each node is assigned by ID to a home shard, which stores its incoming edges. The incoming edges of
a hub are split into slices across several shards. In each exchange, a shard computes partial
results for its destination nodes and sends them to the shards that reference those nodes, which
merge a hub's partial results on receipt. A vector is therefore sent once per shard rather than once
per edge, no task holds an entire hub, and no edge is dropped. Both the messages and the layout are
serialised in batches, so Spark does no per-node work during an exchange.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainsift.functions.vectors import flatten_values, from_matrix
from chainsift.plans.lineage import release_materialised, materialise, row_count
from chainsift.plans.packing import (
    pack_table,
    group_indices_by_key,
    find_run_starts,
    iter_runs,
    unpack_tables,
)
from chainsift.plans.parallel import deal
from chainsift.plans.shipping import settle_worker, ship_package

MESSAGE_SCHEMA = "shard int, kind int, node bigint, numbers binary"
BLOCK_COLUMNS = ("node", "in_degree", "senders", "weights")
EDGES_PER_SHARD = 100_000

# Takes a shard ID, the shard's layout rows sorted by node, and its incoming messages.
Kernel = Callable[[int, pa.Table, pa.Table], pa.Table]

_MIN_SHARDS = 4
_MIN_SHARD_SIZE = 4_000
_CHUNK_BYTES = 1 << 23
_MESSAGE_BATCH_SIZE = 2048

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"kind": pa.int32(), "node": pa.int64(), "numbers": pa.binary()}
)
_EDGE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "senders": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
    }
)
# A shard (``user``) reports each node it uses to that node's home shard and gets routing data back.
_NODE_USAGE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "user": pa.int32(),
        "is_target": pa.bool_(),
        "weight": pa.float64(),
    }
)
_ROUTING_SCHEMA = pa.schema(
    {"in_degree": pa.float64(), "is_hub": pa.bool_()}
    | dict.fromkeys(("home", "writers", "readers"), pa.list_(pa.int32()))
)
_PARTITION_SCHEMA = "shard int, edges binary, uses binary"


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the rows of ``data`` between each pair of consecutive offsets as one binary value."""
    data = np.ascontiguousarray(data)
    row_bytes = math.prod(data.shape[1:]) * data.itemsize
    byte_offsets = pa.array(offsets * row_bytes).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode all values of a binary column into one flat array."""
    if not len(payloads):
        return np.empty(0, dtype)
    combined = pa.concat_arrays(payloads.chunks)
    return np.frombuffer(combined.buffers()[2][: combined.total_values_length], dtype)


def post(kind: int, nodes: pa.Table, route_col: str, payloads: pa.Array) -> pa.Table:
    """Build a message with each node's payload for every shard listed in its ``route_col``."""
    row_indices = np.repeat(
        np.arange(len(nodes)), pc.list_value_length(nodes[route_col]).to_numpy()
    )
    return pa.table(
        {
            "shard": flatten_values(nodes[route_col]).astype(np.int32),
            "kind": np.full(len(row_indices), kind, np.int32),
            "node": nodes["node"].take(row_indices),
            "numbers": payloads.take(row_indices),
        }
    )


def group_by_destination(
    routes: pa.ChunkedArray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard listed in the routes at ``indices``, with the indices routed to it."""
    routes = routes.take(indices)
    shards = flatten_values(routes)
    order = np.argsort(shards, kind="stable")
    sorted_indices = indices.repeat(pc.list_value_length(routes).to_numpy())[order]
    return ((shard, sorted_indices[run]) for shard, run in iter_runs(shards[order]))


def build_messages(
    kind: int, nodes: pa.Table, route_col: str, matrix: np.ndarray
) -> pa.Table:
    """Build messages with :func:`post` from a matrix with one row per node."""
    return post(kind, nodes, route_col, to_binary(matrix, np.arange(len(matrix) + 1)))


def build_direct_messages(
    kind: int, shards: np.ndarray, nodes: np.ndarray, matrix: np.ndarray
) -> pa.Table:
    """Build one message per matrix row, for the corresponding node and destination shard."""
    routes = pa.ListArray.from_arrays(np.arange(len(nodes) + 1), shards)
    return build_messages(
        kind, pa.table({"node": nodes, "route": routes}), "route", matrix
    )


def decode_messages(
    inbox: pa.Table, kind: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one kind of :func:`build_messages` output into sorted node IDs and matrix rows."""
    kind_mask = inbox["kind"].to_numpy() == kind
    nodes = inbox["node"].to_numpy()[kind_mask]
    if not len(nodes):
        return nodes, np.empty((0, 0), dtype)
    order = np.argsort(nodes, kind="stable")
    first_row = np.frombuffer(inbox["numbers"][kind_mask.argmax()].as_buffer(), dtype)
    # The inbox is the largest object in a task's memory, so copy it only once.
    matrix = np.empty((len(nodes), len(first_row)), dtype)
    positions = np.empty_like(order)
    positions[order] = np.arange(len(order))
    for batch in inbox.to_batches(_MESSAGE_BATCH_SIZE):
        payloads = batch["numbers"]
        kind_mask = batch["kind"].to_numpy() == kind
        if not kind_mask.any():
            continue
        payloads = pa.chunked_array(
            [payloads if kind_mask.all() else payloads.filter(kind_mask)]
        )
        batch_positions, positions = np.split(positions, [len(payloads)])
        matrix[batch_positions] = from_binary(payloads, dtype).reshape(
            len(batch_positions), len(first_row)
        )
    return nodes[order], matrix


def _pack_messages(messages: pa.Table) -> pa.Table:
    """Pack messages into batches by destination shard, each one row with a null kind and node."""
    destinations, packed = [], []
    rows_per_chunk = max(len(messages) * _CHUNK_BYTES // max(messages.nbytes, 1), 1)
    for offset in range(0, len(messages), rows_per_chunk):
        chunk = messages.slice(offset, rows_per_chunk)
        content = (
            chunk.select(_MESSAGE_ARROW_SCHEMA.names)
            .cast(_MESSAGE_ARROW_SCHEMA)
            .combine_chunks()
        )
        for shard, indices in group_indices_by_key(chunk["shard"].to_numpy()):
            destinations.append(shard)
            packed.append(pack_table(content.take(indices)))
    return pa.table(
        {
            "shard": pa.array(destinations, pa.int32()),
            "kind": pa.nulls(len(destinations), pa.int32()),
            "node": pa.nulls(len(destinations), pa.int64()),
            "numbers": pa.chunked_array(packed, pa.binary()),
        }
    )


def _unpack_messages(shard: int, inbox: pa.Table) -> pa.Table:
    """Unpack the batches from :func:`_pack_messages` and append any unbatched messages."""
    content = inbox.select(_MESSAGE_ARROW_SCHEMA.names).cast(_MESSAGE_ARROW_SCHEMA)
    is_packed = inbox["kind"].is_null()
    unbatched = content.filter(pc.invert(is_packed))
    packed = (
        content["numbers"].filter(is_packed) if len(unbatched) else content["numbers"]
    )
    messages = pa.concat_tables(
        [unpack_tables(packed, _MESSAGE_ARROW_SCHEMA), unbatched]
    )
    return messages.add_column(
        0, "shard", pa.array(np.full(len(messages), shard, np.int32))
    )


def _by_node(edges: pa.Table) -> pa.Table:
    """Build incoming adjacency lists (``_EDGE_SCHEMA``) for all edge endpoints, sorted by node."""
    src, dst, weight = (edges[name].to_numpy() for name in ("src", "dst", "weight"))
    order = np.lexsort((src, dst))
    endpoints = np.sort(np.append(src, dst))
    nodes = endpoints[find_run_starts(endpoints)]
    offsets = np.append(np.searchsorted(dst[order], nodes), len(order)).astype(np.int32)
    list_columns = [
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (src, weight.astype(float))
    ]
    return pa.table([nodes, *list_columns], schema=_EDGE_SCHEMA)


def build_block_rows(edges: DataFrame, *keys: str) -> DataFrame:
    """Group edges by ``keys`` and collect the ``senders`` and ``weights`` of every endpoint.

    Each group is processed by a single task, so its size must be bounded.
    """

    def build_adjacency(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        settle_worker()
        rows = _by_node(block)
        for i, (name, value) in enumerate(zip(keys, key, strict=True)):
            rows = rows.add_column(i, name, pa.repeat(value, len(rows)))
        return rows

    schema = "node bigint, senders array<bigint>, weights array<double>"
    groups = edges.select(*keys, "src", "dst", "weight").groupBy(*keys)
    return groups.applyInArrow(
        build_adjacency, f"{edges.select(*keys).schema.toDDL()}, {schema}"
    )


def _pack_edge_partition(num_shards: int, edges: pa.Table) -> pa.Table:
    """Pack a shard's edges, and its node usage per home shard, into ``_PARTITION_SCHEMA`` rows."""
    settle_worker()
    shard = edges["shard"][0]
    rows = _by_node(edges)
    null_payload = pa.nulls(1, pa.binary())
    nodes = rows["node"].to_numpy()
    edge_counts = pc.list_value_length(rows["senders"]).to_numpy()
    targets = np.arange(len(rows)).repeat(edge_counts)
    weights = np.bincount(targets, flatten_values(rows["weights"]), len(rows))
    usage = pa.table(
        [nodes, pa.repeat(shard, len(rows)), edge_counts > 0, weights],
        schema=_NODE_USAGE_SCHEMA,
    )
    messages = [(shard.as_py(), pack_table(rows), null_payload)]
    for home_shard, indices in group_indices_by_key(nodes % num_shards):
        messages.append((home_shard, null_payload, pack_table(usage.take(indices))))
    destinations, *packed = zip(*messages, strict=True)
    columns = [pa.array(destinations, pa.int32()), *map(pa.chunked_array, packed)]
    return pa.table(columns, names=["shard", "edges", "uses"])


def _build_routing_messages(
    schema: pa.Schema, nodes: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Pack a home shard's node metadata, column by column, for each shard that uses the nodes."""
    settle_worker()
    usage = unpack_tables(inbox["uses"], _NODE_USAGE_SCHEMA)
    usage = usage.take(np.lexsort((usage["user"].to_numpy(), usage["node"].to_numpy())))
    node_ids, shard_ids, is_target, weights = (
        column.to_numpy() for column in usage.columns
    )
    nodes, starts = nodes.sort_by("node"), find_run_starts(node_ids)
    if not np.array_equal(nodes["node"].to_numpy(), node_ids[starts]):
        raise ValueError(
            "the nodes must be distinct and include both ends of every edge"
        )
    offsets = np.append(starts, len(node_ids))
    node_indices = np.arange(len(nodes)).repeat(np.diff(offsets))
    writer_offsets = np.append(0, is_target.cumsum())[offsets]
    readers = pa.ListArray.from_arrays(offsets, shard_ids)
    metadata = {name: nodes[name] for name in nodes.column_names if name != "shard"} | {
        "in_degree": pa.array(np.bincount(node_indices, weights)),
        "is_hub": pa.array(np.diff(writer_offsets) > 1),
        "home": from_matrix(nodes["shard"].to_numpy()[:, None]),
        "writers": pa.ListArray.from_arrays(writer_offsets, shard_ids[is_target]),
    }
    messages = []
    for shard, indices in group_indices_by_key(shard_ids):
        selected = pa.array(node_indices[indices])
        shard_columns = {
            name: column.take(selected) for name, column in metadata.items()
        }
        shard_columns["readers"] = readers.take(
            pa.array(node_indices[indices], mask=~is_target[indices])
        )
        shard_metadata = pa.table(shard_columns, schema=schema)
        packed = {
            name: pack_table(shard_metadata.select([name])) for name in schema.names
        }
        messages.append(pa.table({"shard": pa.array([shard], pa.int32()), **packed}))
    return pa.concat_tables(messages)


def _build_layout_rows(schema: pa.Schema, packed_layout: pa.Table) -> pa.Table:
    """Build a shard's layout rows, sorted by node, from its packed edges and node metadata."""

    def unpack_column(name: str) -> pa.ChunkedArray:
        return unpack_tables(packed_layout[name], pa.schema([schema.field(name)]))[name]

    rows = unpack_tables(packed_layout["edges"], _EDGE_SCHEMA)
    order = np.argsort(unpack_column("node").to_numpy(), kind="stable")
    for name in packed_layout.drop_columns(["shard", "edges", "node"]).column_names:
        rows = rows.append_column(name, unpack_column(name).take(order))
    return rows


def _release_unused_memory(table: pa.Table) -> pa.Table:
    """Release the memory that Arrow's pool would otherwise retain after building a large table."""
    if table.nbytes > _CHUNK_BYTES:
        pa.default_memory_pool().release_unused()
    return table


def key_by_shard(
    sender: int, messages: pa.Table
) -> Iterator[tuple[int, tuple[int, pa.Buffer]]]:
    """Pack messages into ``(shard, (sender, batch))`` pairs for :class:`ResidentShards`."""
    packed = _pack_messages(messages)
    for shard, payload in zip(
        packed["shard"].to_pylist(), packed["numbers"], strict=True
    ):
        yield shard, (sender, payload.as_buffer())


def _run_resident_kernel(
    kernel: Kernel, shard: int, pairs: Iterable[tuple]
) -> list[pa.Table]:
    """Run a kernel on a partition containing a shard's layout columns and message batches."""
    settle_worker()
    columns, packed = {}, []
    for _, item in pairs:
        if isinstance(item, pa.Table):
            columns.update(zip(item.column_names, item.columns, strict=True))
        else:
            packed.append(item)
    packed.sort(key=itemgetter(0))
    batches = [
        pa.ipc.read_record_batch(payload, _MESSAGE_ARROW_SCHEMA)
        for _, payload in packed
    ]
    inbox = pa.Table.from_batches(batches, _MESSAGE_ARROW_SCHEMA)
    return (
        [_release_unused_memory(kernel(shard, pa.table(columns), inbox))]
        if columns
        else []
    )


class ShardedGraph:
    """A cached layout of ``nodes`` and weighted ``edges`` without self-loops; a context manager.

    Each shard has one layout row per node it uses, with ``BLOCK_COLUMNS``, any additional columns
    of ``nodes``, ``is_hub``, and three routing columns: ``home`` (the node's home shard),
    ``writers`` (shards storing its incoming edges) and ``readers`` (shards using it, populated only
    on writers).
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
    ) -> None:
        ship_package(nodes.sparkSession)
        nodes = materialise(nodes)
        edges = materialise(edges)
        total_rows = row_count(nodes) + row_count(edges)
        # Any shard may receive from all others, so avoid having more shards than edges per shard.
        edges_per_slice = max(edges_per_shard, math.isqrt(total_rows))
        cores = nodes.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, total_rows // _MIN_SHARD_SIZE)
        self.count = max(
            math.ceil(total_rows / edges_per_slice), usable_cores, _MIN_SHARDS
        )
        hubs = (
            self._hubs(edges, edges_per_slice)
            if row_count(nodes) > edges_per_slice
            else None
        )
        self.has_hubs = hubs is not None
        self._facts = pa.schema([*to_arrow_schema(nodes.schema), *_ROUTING_SCHEMA])
        self._stored = self._store(nodes, self._place(edges, hubs))
        self._layout = self._lay_out(nodes).persist()
        self._is_filled = False

    def home(self, node_col: str, slice_index: Column | int = 0) -> Column:
        """Return each node's home shard, or the shard storing the given slice of its edges."""
        return pmod(col(node_col) + slice_index, self.count).cast("int")

    @staticmethod
    def _hubs(edges: DataFrame, edges_per_slice: int) -> DataFrame | None:
        num_slices = ceil(count(lit(1)) / edges_per_slice).alias("slices")
        hubs = materialise(
            edges.groupBy("dst").agg(num_slices).where(col("slices") > 1)
        )
        return hubs if row_count(hubs) else None

    def _place(self, edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
        slice_index = 0
        if hubs is not None:
            slice_index = coalesce(pmod(xxhash64("dst", "src"), col("slices")), lit(0))
            # Safe to broadcast: there are fewer hubs than shards.
            edges = edges.join(broadcast(hubs), "dst", "left")
        return edges.select(
            self.home("dst", slice_index).alias("shard"), "src", "dst", "weight"
        )

    def _store(self, nodes: DataFrame, sharded_edges: DataFrame) -> DataFrame:
        self_loops = nodes.select(self.home("node"), "node", "node", lit(0))
        num_shards = self.count
        shards = self._deliver(sharded_edges.union(self_loops)).groupBy("shard")
        return materialise(
            shards.applyInArrow(
                lambda edges: _pack_edge_partition(num_shards, edges), _PARTITION_SCHEMA
            )
        )

    def _lay_out(self, nodes: DataFrame) -> DataFrame:
        edges, usage = (
            self._stored.select("shard", name).dropna() for name in ("edges", "uses")
        )
        sharded_nodes = self._deliver(nodes.withColumn("shard", self.home("node")))
        metadata_schema = self._facts
        schema = ", ".join(
            ["shard int", *[f"`{name}` binary" for name in metadata_schema.names]]
        )
        cogrouped = sharded_nodes.groupBy("shard").cogroup(
            self._deliver(usage).groupBy("shard")
        )
        routing = cogrouped.applyInArrow(
            lambda home_nodes, inbox: _build_routing_messages(
                metadata_schema, home_nodes, inbox
            ),
            schema,
        )
        packed_layout = routing.unionByName(edges, allowMissingColumns=True)
        return self._deliver(packed_layout).sortWithinPartitions("shard")

    def _deliver(self, df: DataFrame) -> DataFrame:
        """Repartition by ``shard``, with exactly one shard per partition."""
        return df.repartitionById(self.count, "shard")

    def compute(
        self,
        kernel: Kernel,
        columns: Sequence[str],
        messages: DataFrame | None = None,
        schema: StructType | str = MESSAGE_SCHEMA,
        shard_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Shuffle ``messages`` to their ``shard`` and run a kernel on every shard.

        The kernel receives the layout's ``columns`` in addition to ``BLOCK_COLUMNS``. If
        ``shard_ids`` is given, other shards are not read and messages to them are dropped. Rows of
        ``MESSAGE_SCHEMA`` are packed into batches and unpacked before the next kernel runs.
        """
        metadata_schema = self._facts
        sends_messages = schema == MESSAGE_SCHEMA

        def process_cogroup(
            key: tuple[pa.Scalar, ...], packed_layout: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            settle_worker()
            shard = key[0].as_py()
            has_messages = incoming.column_names[1:] == _MESSAGE_ARROW_SCHEMA.names
            inbox = _unpack_messages(shard, incoming) if has_messages else incoming
            result = _release_unused_memory(
                kernel(
                    shard,
                    _release_unused_memory(
                        _build_layout_rows(metadata_schema, packed_layout)
                    ),
                    inbox,
                )
            )
            return _pack_messages(result) if sends_messages else result

        def process_group(
            key: tuple[pa.Scalar, ...], packed_layout: pa.Table
        ) -> pa.Table:
            return process_cogroup(key, packed_layout, pa.table({}))

        def filter_shards(df: DataFrame) -> DataFrame:
            return df if shard_ids is None else df.where(col("shard").isin(*shard_ids))

        packed_layout = filter_shards(self._layout).select(
            "shard", "edges", "node", "in_degree", *columns
        )
        shards = packed_layout.groupBy("shard")
        if messages is None:
            return shards.applyInArrow(process_group, schema)
        if not self._is_filled:
            # Populate the cache first, or the planner cannot see its partitioning and reshuffles.
            self._layout.count()
            self._is_filled = True
        inboxes = self._deliver(filter_shards(messages)).groupBy("shard")
        return shards.cogroup(inboxes).applyInArrow(process_cogroup, schema)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._layout.unpersist()
        release_materialised(self._stored)


class ResidentShards:
    """A graph layout cached in the kernels' input format, for algorithms with many iterations.

    Query planning, row conversion and layout assembly cost as much as the kernels themselves.
    Here a chain of exchanges runs as a single RDD job, and an inbox can be read twice.
    The ``wide`` columns are cached separately from the other ``columns`` and read only on request.
    """

    def __init__(
        self, graph: ShardedGraph, columns: Sequence[str], wide: Sequence[str]
    ) -> None:
        self.count = graph.count
        self._layout = self._cached(graph, columns, [*BLOCK_COLUMNS, *columns])
        self._wide = self._cached(graph, wide, wide)

    @staticmethod
    def _cached(
        graph: ShardedGraph, input_columns: Sequence[str], cached_columns: Sequence[str]
    ) -> RDD:
        def serialise_layout(shard: int, rows: pa.Table, _: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": [shard],
                    "layout": [pickle.dumps(rows.select(cached_columns))],
                }
            )

        serialised = graph.compute(
            serialise_layout, input_columns, schema="shard bigint, layout binary"
        ).rdd
        layouts = deal(serialised.mapValues(pickle.loads), graph.count)
        return layouts.persist(StorageLevel.MEMORY_AND_DISK)

    def compute(self, kernel: Kernel, *inboxes: RDD, wide: bool = False) -> RDD:
        """Run a kernel on every shard with the messages from all ``inboxes``."""
        layouts = [self._layout, self._wide] if wide else [self._layout]
        combined = reduce(RDD.union, [*layouts, *inboxes])
        return combined.mapPartitionsWithIndex(partial(_run_resident_kernel, kernel))

    def exchange(self, kernel: Kernel, *inboxes: RDD, wide: bool = False) -> RDD:
        """Run :meth:`compute` and shuffle the kernel's output messages into a new inbox."""

        def emit_messages(shard: int, results: Iterable[pa.Table]) -> Iterator[tuple]:
            return (
                pair for messages in results for pair in key_by_shard(shard, messages)
            )

        results = self.compute(kernel, *inboxes, wide=wide)
        return deal(results.mapPartitionsWithIndex(emit_messages), self.count)

    def close(self) -> None:
        """Unpersist the cached layouts."""
        self._layout.unpersist()
        self._wide.unpersist()
