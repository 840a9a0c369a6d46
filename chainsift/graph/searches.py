"""Hundreds of breadth-first searches at once over a sharded, undirected graph.

A row per node and search would shuffle the graph once for every search. Here a node has one bit,
its *mark*, for each search that has just reached it, and all that one shard tells another is one
packed row. Distances need nothing more. For credit, each mark has a value. On the way out it counts
shortest paths. On the way back it carries the pull of all targets behind the node (Brandes, 2001),
each weighted by 1 / its distance; that is summed before it is sent, and goes only to *parents*, the
neighbours that lie one level further in.

A node's marks go to every shard that holds one of its neighbours, so few shards mean little
traffic. To let them be large, a task takes the searches in turns, one *word* of 64 at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from chainsift.functions.vectors import flat_values
from chainsift.graph.blocks import Block
from chainsift.graph.shards import ShardedGraph, by_destination
from chainsift.plans.lineage import discard, pin, pin_measured
from chainsift.plans.packing import (
    pack_doubles,
    pack_rising,
    pack_words,
    places_by_key,
    unpack_doubles,
    unpack_rising,
    unpack_words,
)

MAX_SEARCHES = 512
SUMS = ("distance", "searches", "credit")

# A shard keeps the levels of its targets and their parents, with the distance as the kind of the
# row. Other rows are on their way to the next level, or hold the credit that nodes have earned.
_UNDER_WAY, _CREDITED = -1, -2
_ROWS = pa.schema(
    {
        "shard": pa.int32(),
        "word": pa.int32(),
        "kind": pa.int32(),
        "are_parents": pa.bool_(),
    }
    | dict.fromkeys(("nodes", "marks", "values"), pa.binary())
)
_SCHEMA = from_arrow_schema(_ROWS)
_SUMS_SCHEMA = "node bigint, distance bigint, searches bigint, credit double"
_EDGES_AT_ONCE = 4096
_LEVELS_PER_PIN = 5
# A frontier is narrow if it touches at most this share of the shards.
_NARROW_SHARE = 0.25

# Each shard that hears from this one, with the positions of the nodes that it hears about.
_Routes = list[tuple[int, np.ndarray]]
# From a shard's number, block and routes, and the rows of one word, to that word's next rows.
_Step = Callable[[int, Block, _Routes, list[dict]], list[dict]]


def _set_bits(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bits are set in each of some words, and how far each lies below the top bit."""
    bits = np.flatnonzero(
        np.unpackbits(marks.view(np.uint8), bitorder="little").view(bool)
    )
    return np.bitwise_count(marks), ~bits.astype(np.uint8) & 63


def _spread(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Per node, all marks at the ``start`` of the edges that ``end`` in it."""
    reached = np.zeros_like(marks)
    carries = np.flatnonzero((marks != 0)[start])
    np.bitwise_or.at(reached, end[carries], marks[start[carries]])
    return reached


def _read(inbox: list[dict], kind: int, are_parents: bool = False) -> list[dict]:
    return [
        row for row in inbox if (row["kind"], row["are_parents"]) == (kind, are_parents)
    ]


def _located(block: Block, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The positions and the marks of the nodes in a packed row."""
    return np.searchsorted(block.nodes, unpack_rising(row["nodes"])), unpack_words(
        row["marks"]
    )


def _marks(block: Block, rows: list[dict]) -> np.ndarray:
    """For all nodes of a block, the marks in some packed rows."""
    marks = np.zeros(len(block.nodes), np.uint64)
    for places, own in map(partial(_located, block), rows):
        marks[places] |= own
    return marks


class _Level:
    """The ``marks`` of all nodes of a block and, on request, ``values`` in the order of those."""

    def __init__(self, block: Block, marks: np.ndarray, with_values: bool) -> None:
        self.block, self.marks = block, marks
        self.values = np.zeros(self._starts[-1]) if with_values else None

    @classmethod
    def of(cls, block: Block, rows: list[dict], with_values: bool) -> Self:
        """The level that some packed rows make up; the slices of a hub add up."""
        level = cls(block, _marks(block, rows), with_values)
        if with_values:
            level.add_rows(rows)
        return level

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.append(0, np.bitwise_count(self.marks).cumsum(dtype=np.int64))

    @cached_property
    def places(self) -> np.ndarray:
        """The positions of the nodes that have a mark."""
        return np.flatnonzero(self.marks != 0)

    def _entries(
        self, places: np.ndarray, counts: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Where the values stand for the :func:`_set_bits` of some marks of some nodes."""
        up_to_here = self.marks[places].repeat(counts)
        up_to_here <<= shifts
        entries = (self._starts[places] - 1).repeat(counts)
        entries += np.bitwise_count(up_to_here)
        return entries

    def add_rows(self, rows: list[dict]) -> None:
        """Add the values of packed rows, in an order that does not depend on their arrival."""
        for row in sorted(
            rows, key=lambda row: (row["values"], row["nodes"], row["marks"])
        ):
            places, marks = _located(self.block, row)
            entries = self._entries(places, *_set_bits(marks))
            np.add.at(self.values, entries, unpack_doubles(row["values"]))

    def add_along(self, other: Self, start: np.ndarray, end: np.ndarray) -> None:
        """Add the values that another level has at the ``start`` of edges to their ``end``."""
        edges = np.flatnonzero((other.marks != 0)[start])
        edges = edges[other.marks[start[edges]] & self.marks[end[edges]] != 0]
        for first in range(0, len(edges), _EDGES_AT_ONCE):
            some = edges[first : first + _EDGES_AT_ONCE]
            there, here = start[some], end[some]
            shared = _set_bits(other.marks[there] & self.marks[here])
            carried = other.values[other._entries(there, *shared)]
            np.add.at(self.values, self._entries(here, *shared), carried)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each of the :attr:`places`, the sum of some values over its marks."""
        return np.add.reduceat(values, self._starts[self.places])

    def row(
        self, shard: int, kind: int, places: np.ndarray, are_parents: bool = False
    ) -> dict:
        """The packed row for some of the :attr:`places`."""
        row = {"shard": shard, "kind": kind, "are_parents": are_parents}
        row["nodes"] = pack_rising(self.block.nodes[places])
        row["marks"] = pack_words(self.marks[places])
        if self.values is not None:
            row["values"] = pack_doubles(flat_values(self._by_node.take(places)))
        return row

    @cached_property
    def _by_node(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self._starts, self.values)

    def post(self, routes: _Routes) -> list[dict]:
        """Send every marked node to the shards that hear about it."""
        is_marked = self.marks != 0
        bound = ((shard, places[is_marked[places]]) for shard, places in routes)
        return [
            self.row(shard, _UNDER_WAY, places)
            for shard, places in bound
            if len(places)
        ]


def _word_by_word(
    step: _Step, route: str, shard: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Take a step for each word of searches that the inbox has rows for."""
    if not len(inbox):
        return _ROWS.empty_table()
    block, sent = Block.from_rows(rows), []
    routes = list(by_destination(rows[route], np.flatnonzero(rows[route].is_valid())))
    for word, places in places_by_key(inbox["word"].to_numpy()):
        onward = step(shard, block, routes, inbox.take(places).to_pylist())
        sent.append(
            pa.Table.from_pylist([row | {"word": word} for row in onward], _ROWS)
        )
    return pa.concat_tables(sent)


def _start(
    with_paths: bool, _: int, block: Block, readers: _Routes, sources: list[dict]
) -> list[dict]:
    marks = np.zeros(len(block.nodes), np.uint64)
    places = np.searchsorted(block.nodes, [source["node"] for source in sources])
    marks[places] = 1 << np.array([source["bit"] for source in sources], np.uint64)
    level = _Level(block, marks, with_paths)
    if with_paths:
        level.values += 1
    return level.post(readers)


def _step_out(
    with_paths: bool,
    first: int,
    distance: int,
    shard: int,
    block: Block,
    readers: _Routes,
    inbox: list[dict],
) -> list[dict]:
    """Keep the level at ``distance``, which has just arrived, and send out the next.

    Levels before the ``first`` are stored already, and travel no further.
    """
    sent = [
        row | {"kind": distance} for row in _read(inbox, _UNDER_WAY, are_parents=True)
    ]
    sent += [row for row in inbox if row["kind"] >= first]
    if not (arrived := _read(inbox, _UNDER_WAY)):
        return sent
    level = _Level.of(block, arrived, with_paths)
    inner = _marks(block, _read(inbox, max(distance - 1, 0)))
    # In an undirected graph, a neighbour that was already found is in the last two levels.
    fresh = _spread(level.marks, block.src, block.dst) & ~level.marks & ~inner
    onward = _Level(block, fresh, with_paths)
    if len(own := level.places[block.is_target[level.places]]):
        sent.append(level.row(shard, distance, own))
    if with_paths and len(onward.places):
        onward.add_along(level, block.src, block.dst)
        parents = _Level(
            block, _spread(fresh, block.dst, block.src) & level.marks, False
        )
        sent.append(parents.row(shard, _UNDER_WAY, parents.places, are_parents=True))
    return sent + onward.post(readers)


def _step_back(
    distance: int, shard: int, block: Block, writers: _Routes, inbox: list[dict]
) -> list[dict]:
    """Credit the level at ``distance`` with the pull from behind it, and pass the pull inward."""
    sent = [row for row in inbox if row["kind"] not in (_UNDER_WAY, distance)]
    if not (kept := _read(inbox, distance)):
        return sent
    paths = _Level.of(block, kept, with_values=True)
    pull = _Level(block, paths.marks, with_values=True)
    pull.add_rows(_read(inbox, _UNDER_WAY))
    credit = 2 * distance * paths.totals(paths.values * pull.values)
    # Every slice of a hub gets all of its pull; only the one at home takes the credit.
    earns = (credit > 0) & np.isin(paths.places, block.home, kind="table")
    if earns.any():
        nodes = pack_rising(block.nodes[paths.places[earns]])
        values = pack_doubles(credit[earns])
        sent.append(
            {"shard": shard, "kind": _CREDITED, "nodes": nodes, "values": values}
        )
    pull.values += 1 / (paths.values * distance)
    marks = _marks(block, _read(inbox, distance, are_parents=True))
    parents = _Level(block, marks, with_values=True)
    parents.add_along(pull, block.dst, block.src)
    return sent + parents.post(writers)


def _sums(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_SUMS_SCHEMA`` from packed levels and credits; a node counts only at home."""
    for batch in batches:
        for row in batch.to_pylist():
            nodes = unpack_rising(row["nodes"])
            if row["kind"] == _CREDITED:
                searches = np.zeros_like(nodes)
                credit = unpack_doubles(row["values"])
            else:
                counts = np.bitwise_count(unpack_words(row["marks"]))
                searches = counts.astype(np.int64)
                credit = np.zeros(len(nodes))
            sums = [nodes, row["kind"] * searches, searches, credit]
            is_home = nodes % shards == row["shard"]
            yield pa.record_batch(sums, names=["node", *SUMS]).filter(is_home)


@dataclass(frozen=True)
class _Stretch:
    """Pinned rows, the ``distances`` that they add, and their shards if those are ``few``."""

    distances: range
    stored: DataFrame
    few: list[int] | None

    def levels(self) -> DataFrame:
        is_own = col("kind").between(self.distances.start, self.distances.stop - 1)
        return self.stored.where(is_own)


def _go_out(
    shards: ShardedGraph, sources: DataFrame, with_paths: bool
) -> list[_Stretch]:
    """Search until nothing is under way.

    A wide frontier takes several levels in one plan. A narrow one, as on a long chain, takes one
    level at a time, on the few shards that it touches.
    """
    word = expr("search div 64 AS word")
    bit = expr("search % 64 AS bit")
    at_home = sources.select(shards.home("node").alias("shard"), "node", word, bit)
    start = partial(_word_by_word, partial(_start, with_paths), "readers")
    state = shards.compute(start, ["readers"], at_home, _SCHEMA)
    is_under_way = col("kind") == _UNDER_WAY
    busy = collect_set(when(is_under_way, col("shard")))
    stretches, first, few = [], 0, None
    while True:
        for distance in range(first, first + (1 if few else _LEVELS_PER_PIN)):
            step = partial(_step_out, with_paths, first, distance)
            kernel = partial(_word_by_word, step, "readers")
            state = shards.compute(kernel, ["readers"], state, _SCHEMA, few)
        state, found = pin_measured(state, busy=busy, far=F.max("kind"))
        stretches.append(_Stretch(range(max(first, 1), found["far"] + 1), state, few))
        if not found["busy"]:
            return stretches
        is_inner = (col("kind") == found["far"]) & ~col("are_parents")
        values = when(is_under_way, col("values"))
        state = state.where(is_under_way | is_inner).withColumn("values", values)
        first = found["far"] + 1
        few = (
            found["busy"]
            if len(found["busy"]) <= _NARROW_SHARE * shards.count
            else None
        )


def _go_back(shards: ShardedGraph, stretches: list[_Stretch]) -> list[DataFrame]:
    """Return pinned rows whose ``credit`` adds up to each node's."""
    credited = []
    for stretch in reversed(stretches):
        state = credited[-1].where(col("kind") == _UNDER_WAY) if credited else None
        for distance in reversed(stretch.distances):
            level = stretch.stored.where(col("kind") == distance)
            state = level if state is None else level.union(state)
            kernel = partial(_word_by_word, partial(_step_back, distance), "writers")
            state = shards.compute(kernel, ["writers"], state, _SCHEMA, stretch.few)
        if stretch.distances:
            credited.append(pin(state))
    return credited


def add_sums(*parts: DataFrame) -> DataFrame:
    """Add up, per ``node``, tables that each have some of the ``SUMS``."""
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return pin(rows.groupBy("node").agg(*[F.sum(name).alias(name) for name in SUMS]))


def search_from(
    shards: ShardedGraph, sources: DataFrame, with_credit: bool
) -> DataFrame:
    """Search from every ``node`` of ``sources``, which must not be empty.

    Their ``search`` numbers lie below ``MAX_SEARCHES`` and differ within a component. Per node
    that another reaches, the result has the number of those ``searches``, their summed ``distance``
    and, on request, its ``credit`` for lying on their shortest paths.
    """
    stretches = _go_out(shards, sources, with_credit)
    credited = _go_back(shards, stretches) if with_credit else []
    counted = [
        stretch.levels().where("NOT are_parents").drop("values")
        for stretch in stretches
    ]
    earned = [rows.where(col("kind") == _CREDITED).drop("marks") for rows in credited]
    packed = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counted + earned
    )
    sums = add_sums(packed.mapInArrow(partial(_sums, shards.count), _SUMS_SCHEMA))
    discard(*[stretch.stored for stretch in stretches], *credited)
    return sums
