"""NumPy representation of a bounded-size subgraph processed by a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainsift.functions.vectors import flatten_values
from chainsift.plans.packing import group_indices_by_key, find_run_starts

# Small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


class Groups:
    """Rows grouped by an integer key, with aggregates returned in ascending key order.

    Groups of equal size are reduced together as one dense array, which is over ten times faster
    than ``ufunc.reduceat`` on wide rows.
    """

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        self.keys = keys[order[starts]]
        sizes = np.diff(starts, append=len(keys))
        self.of_row = np.empty_like(order)
        self.of_row[order] = np.arange(len(sizes)).repeat(sizes)
        self.batches = [
            (groups, order[starts[groups, None] + np.arange(size)])
            for size, groups in group_indices_by_key(sizes)
        ]
        # True if the keys are already unique and sorted, so no reduction is needed.
        self.are_single = np.array_equal(self.keys, keys)

    def _reduce(self, operation: np.ufunc, rows: np.ndarray) -> np.ndarray:
        if self.are_single:
            return rows
        rows = np.ascontiguousarray(rows)
        result = np.empty((len(self.keys), *rows.shape[1:]), rows.dtype)
        for groups, members in self.batches:
            result[groups] = operation.reduce(rows.take(members, axis=0), axis=1)
        return result

    def sum(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of each group's rows."""
        return self._reduce(np.add, rows)

    def max(self, rows: np.ndarray) -> np.ndarray:
        """Return the element-wise maximum of each group's rows."""
        return self._reduce(np.maximum, rows)

    def _portions(self, row_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the batches in cache-sized chunks; a large group spans several chunks."""
        chunk_rows = max(_CHUNK_BYTES // row_bytes, 1)
        for groups, members in self.batches:
            step = max(chunk_rows // members.shape[1], 1)
            for row, column in product(
                *map(range, (0, 0), members.shape, (step, chunk_rows))
            ):
                yield groups[row : row + step], members[
                    row : row + step, column : column + chunk_rows
                ]

    def mix(
        self, weights: np.ndarray, table: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Compute each group's weighted sum of ``table[indices]`` without materialising it in full.

        ``weights`` has the shape of ``table[indices]`` without the last axis.
        """
        result = np.zeros((len(self.keys), *table.shape[1:]), table.dtype)
        table = np.ascontiguousarray(table)
        weights = np.ascontiguousarray(weights)
        for groups, members in self._portions(max(table[:1].nbytes, 1)):
            gathered = table.take(indices[members], axis=0)
            sums = np.einsum(
                "gm...,gm...d->g...d", weights.take(members, axis=0), gathered
            )
            # Only a group that is alone in its chunk can span chunks and need accumulating.
            result[groups] = sums if len(groups) > 1 else result[groups] + sums
        return result

    def scatter(self, rows: np.ndarray, size: int) -> np.ndarray:
        """Return a ``size``-row matrix with each group's sum at its key, and zeros elsewhere."""
        dense = np.zeros((size, *rows.shape[1:]), rows.dtype)
        dense[self.keys] = self.sum(rows)
        return dense

    def softmax(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's softmax weight within its group, and each group's log-sum-exp."""
        group_max = self.max(scores)
        exp_scores = np.exp(scores - group_max.take(self.of_row, axis=0))
        exp_sums = self.sum(exp_scores)
        return exp_scores / exp_sums.take(self.of_row, axis=0), group_max + np.log(
            exp_sums
        )


def paired_dots(
    left: np.ndarray, right: np.ndarray, *indices: np.ndarray
) -> np.ndarray:
    """Compute dot products of ``left[indices[0]]`` and ``right[indices[1]]`` on the last axis."""
    dots = np.empty((len(indices[0]), *left.shape[1:-1]), left.dtype)
    chunk_rows = max(_CHUNK_BYTES // max(left[:1].nbytes, 1), 1)
    for start in range(0, len(dots), chunk_rows):
        chunk = slice(start, start + chunk_rows)
        dots[chunk] = np.einsum(
            "...d,...d->...", left[indices[0][chunk]], right[indices[1][chunk]]
        )
    return dots


@dataclass(frozen=True)
class Block:
    """A subgraph whose edges are ``src`` and ``dst`` indices into the sorted endpoint ``nodes``.

    A *home node* is owned by this block and is marked by a self-loop of weight 0. ``in_degree`` is
    the total weight of a node's incoming edges, including those in other blocks.
    """

    nodes: np.ndarray
    in_degree: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Self:
        """Build from rows sorted by ``node``, with ``in_degree``, ``senders`` and ``weights``."""
        nodes = rows["node"].to_numpy()
        return cls(
            nodes,
            rows["in_degree"].to_numpy(),
            np.searchsorted(nodes, flatten_values(rows["senders"])),
            np.repeat(
                np.arange(len(nodes)), pc.list_value_length(rows["senders"]).to_numpy()
            ),
            flatten_values(rows["weights"]),
        )

    @cached_property
    def is_loop(self) -> np.ndarray:
        """Boolean mask of the edges that are self-loops of home nodes."""
        return self.src == self.dst

    @cached_property
    def is_target(self) -> np.ndarray:
        """Boolean mask of the nodes with an incoming edge in this block."""
        return np.bincount(self.dst, minlength=len(self.nodes)) > 0

    @cached_property
    def home(self) -> np.ndarray:
        """Indices of the home nodes."""
        return self.dst[self.is_loop]

    @cached_property
    def by_src(self) -> Groups:
        """Edges grouped by source node."""
        return Groups(self.src)

    @cached_property
    def by_dst(self) -> Groups:
        """Edges grouped by destination node."""
        return Groups(self.dst)

    @property
    def targets(self) -> np.ndarray:
        """Indices of the nodes with an incoming edge in this block."""
        return self.by_dst.keys

    def portions(self, chunk_size: int) -> Iterator[range]:
        """Yield ranges of about ``chunk_size`` edges, never splitting one destination's edges."""
        starts = np.unique(np.searchsorted(self.dst, self.dst[::chunk_size]))
        return (
            range(*bounds) for bounds in pairwise([*starts.tolist(), len(self.dst)])
        )

    def piece(self, edge_range: range) -> tuple[np.ndarray, Self]:
        """Return the endpoint node indices and the sub-block for a range of edges."""
        edge_slice = slice(edge_range.start, edge_range.stop)
        node_indices, endpoints = np.unique(
            np.append(self.src[edge_slice], self.dst[edge_slice]), return_inverse=True
        )
        nodes = self.nodes[node_indices]
        in_degree = self.in_degree[node_indices]
        return node_indices, type(self)(
            nodes, in_degree, *np.split(endpoints, 2), self.weight[edge_slice]
        )
