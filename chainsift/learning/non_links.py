"""Sample negative edges (unlinked wallet pairs) per epoch, as arrays rather than one row per pair.

Each partition generates candidates for a contiguous range of sample indices. Candidates are
hash-partitioned by pair, which co-locates them with their duplicates and any existing edge. Valid
candidates are shuffled back to their range, along with the count of valid ones in earlier ranges.
A *pair id* is the pair's flat index in the adjacency matrix.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from chainsift.functions.draws import SEED, random_int
from chainsift.graph.model import WalletGraph
from chainsift.learning.noise import to_bounded_ints, update_xxhash64, random_sort_keys
from chainsift.plans.lineage import row_count
from chainsift.plans.packing import (
    pack,
    pack_deltas,
    group_indices_by_key,
    unpack,
    unpack_rising,
)
from chainsift.plans.parallel import deal
from chainsift.plans.shipping import settle_worker, ship_package

_MOST_DRAWS_PER_PART = 1_000_000
_FEWEST_DRAWS_PER_PART = 50_000


def _group_by_epoch(records: Iterable[tuple]) -> dict[int | None, list[list]]:
    settle_worker()
    chunks = defaultdict(list)
    for _, (epoch, *chunk) in records:
        chunks[epoch].append(chunk)
    return chunks


def _sort_by_sample_index(chunks: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack sample indices and pair ids (each chunk's first two fields), sorted by index."""
    indices = np.concatenate([unpack_rising(chunk[0]) for chunk in chunks])
    order = np.argsort(indices, kind="stable")
    return indices[order], np.concatenate([unpack(chunk[1]) for chunk in chunks])[order]


@dataclass(frozen=True)
class _SamplingKernels:
    """Kernels that select the first ``wanted`` valid pairs from ``draws`` candidates per epoch."""

    size: int
    wanted: int
    draws: int
    parts: int
    epochs: range
    seed: int

    @property
    def _stretches(self) -> np.ndarray:
        return np.arange(self.parts + 1) * self.draws // self.parts

    def propose(self, range_id: int) -> Iterator[tuple]:
        indices = np.arange(*self._stretches[range_id : range_id + 2])
        for epoch in self.epochs:
            hashes = random_sort_keys(self.seed, np.int32(epoch), indices)
            src, dst = (
                to_bounded_ints(self.size, update_xxhash64(hashes, salt))
                for salt in (b"src", b"dst")
            )
            non_loop_indices = indices[src != dst]
            pair_ids = (src * self.size + dst)[src != dst]
            for partition_id, rows in group_indices_by_key(
                to_bounded_ints(self.parts, random_sort_keys(SEED, pair_ids))
            ):
                yield partition_id, (
                    epoch,
                    pack_deltas(non_loop_indices[rows]),
                    pack(pair_ids[rows]),
                )

    def sift(self, records: Iterable[tuple]) -> Iterator[tuple]:
        candidates = _group_by_epoch(records)
        edge_chunks = [pair_ids for (pair_ids,) in candidates.pop(None, [])]
        edge_ids = np.concatenate([*edge_chunks, [self.size**2]])
        for epoch, chunks in candidates.items():
            indices, pair_ids = _sort_by_sample_index(chunks)
            unique_ids, first_rows = np.unique(pair_ids, return_index=True)
            valid_rows = np.sort(
                first_rows[
                    edge_ids[np.searchsorted(edge_ids, unique_ids)] != unique_ids
                ]
            )
            bounds = np.searchsorted(indices[valid_rows], self._stretches).tolist()
            for range_id, (offset, end) in enumerate(pairwise(bounds)):
                rows = valid_rows[offset:end]
                yield range_id, (
                    epoch,
                    pack_deltas(indices[rows]),
                    pack(pair_ids[rows]),
                    offset,
                )

    def choose(
        self, records: Iterable[tuple]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for epoch, chunks in _group_by_epoch(records).items():
            remaining = max(self.wanted - sum(offset for *_, offset in chunks), 0)
            yield epoch, *np.divmod(
                _sort_by_sample_index(chunks)[1][:remaining], self.size
            )


class NegativeEdgeSampler:
    """Samples negative edges, caching the graph's links for reuse across samples.

    Each sample has ``count`` pairs: one per multigraph edge, or all non-edges if there are fewer.
    Close the sampler after the last sample has been materialised.
    """

    def __init__(self, graph: WalletGraph) -> None:
        ship_package(graph.spark)
        self._size = num_nodes = graph.size
        num_non_edges = num_nodes * (num_nodes - 1) - row_count(graph.links)
        self.count = min(
            graph.links.agg(F.sum("multiplicity")).first()[0] or 0, num_non_edges
        )
        self._draws = (
            int(1.1 * self.count * num_nodes * num_nodes / num_non_edges) + 100
            if self.count
            else 0
        )
        cores = graph.spark.sparkContext.defaultParallelism
        min_partitions = min(cores, self._draws // _FEWEST_DRAWS_PER_PART)
        self._parts = max(self._draws // _MOST_DRAWS_PER_PART + 1, min_partitions)
        pair_id = col("src").cast("bigint") * num_nodes + col("dst")
        edge_lists = graph.links.groupBy(random_int(self._parts, SEED, pair_id)).agg(
            collect_list(pair_id)
        )
        edge_arrays = edge_lists.rdd.mapValues(
            lambda pair_ids: (None, np.sort(pair_ids))
        )
        self._links = deal(edge_arrays, self._parts).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def draw(self, epochs: range, seed: int = SEED) -> RDD:
        """Sample distinct pairs for each epoch, as ``(epoch, src array, dst array)`` chunks.

        Candidates are sampled uniformly and the first valid ones kept, so each is equally likely.
        """
        num_partitions = self._parts
        kernels = _SamplingKernels(
            self._size, self.count, self._draws, num_partitions, epochs, seed
        )
        range_ids = self._links.context.parallelize(
            list(range(num_partitions)), num_partitions
        )
        while True:
            candidates = self._links.union(
                deal(range_ids.flatMap(kernels.propose), num_partitions)
            )
            sampled = deal(
                candidates.mapPartitions(kernels.sift), num_partitions
            ).mapPartitions(kernels.choose)
            if sampled.map(lambda chunk: len(chunk[1])).sum() == self.count * len(
                epochs
            ):
                return sampled
            kernels = replace(kernels, draws=4 * kernels.draws)

    def close(self) -> None:
        """Unpersist the cached links."""
        self._links.unpersist()
