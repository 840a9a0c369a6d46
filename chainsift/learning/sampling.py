"""Deterministic graph sampling: train/validation split, negative edges and neighbour batches."""

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from chainsift.functions.draws import SEED, sample_distinct_ints, random_sort_key
from chainsift.functions.numeric import floor_div
from chainsift.graph.model import WalletGraph
from chainsift.learning.non_links import NegativeEdgeSampler
from chainsift.plans.joins import lookup
from chainsift.plans.lineage import materialise
from chainsift.plans.packing import pack, unpack
from chainsift.plans.parallel import repartition_for_fan_out
from chainsift.plans.ranking import number_rows

TRAIN_PERCENT = 80
BATCH_SEEDS = 1024
FAN_OUTS = (15, 10, 5)


def split_wallets(
    wallets: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Split wallets by address hash: exactly ``train_percent`` percent 'train', the rest 'val'."""
    order = [random_sort_key(seed, "address"), "address"]
    ranked = number_rows(wallets.select("address"), order, "place", size="wallets")
    is_train = col("place") < floor_div(col("wallets") * train_percent, 100)
    return ranked.select(
        "address", when(is_train, "train").otherwise("val").alias("split")
    )


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for epoch, *packed in zip(*batch.columns, strict=True):
            src, dst = (unpack(nodes.as_py()) for nodes in packed)
            yield pa.record_batch(
                {"epoch": pa.repeat(epoch, len(src)), "src": src, "dst": dst}
            )


def sample_non_edges_by_epoch(
    graph: WalletGraph, epochs: range, seed: int = SEED
) -> DataFrame:
    """Return a new :class:`NegativeEdgeSampler` sample per ``epoch``, with one row per pair."""
    with closing(NegativeEdgeSampler(graph)) as sampler:
        chunks = sampler.draw(epochs, seed).map(
            lambda chunk: (chunk[0], *map(pack, chunk[1:]))
        )
        packed = graph.spark.createDataFrame(
            chunks, "epoch int, src binary, dst binary"
        )
        return materialise(
            packed.mapInArrow(_unpack_pairs, "epoch int, src bigint, dst bigint")
        )


def sample_non_edges(graph: WalletGraph, seed: int = SEED) -> DataFrame:
    """Run :func:`sample_non_edges_by_epoch` for a single epoch."""
    return sample_non_edges_by_epoch(graph, range(1), seed).drop("epoch")


class NeighbourSampler:
    """Splits a graph into mini-batches of seed nodes with a few hops of sampled incoming edges.

    ``edges`` has one row per multigraph edge: nodes ``src`` and ``dst``, plus any columns that
    distinguish parallel edges. Each node's incoming edges are indexed once. Sampling selects
    indices and looks up only those edges, so a high-degree node costs no more than any other.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        batch_seeds: int = BATCH_SEEDS,
        fan_outs: Sequence[int] = FAN_OUTS,
        seed: int = SEED,
    ) -> None:
        self.batch_seeds = batch_seeds
        self._nodes = nodes.select("node")
        self._fan_outs = fan_outs
        self._seed = seed
        self._columns = edges.columns
        order = [name for name in edges.columns if name != "dst"]
        self._slots = materialise(number_rows(edges, order, "slot", ["dst"]))
        self._degrees = materialise(
            self._slots.groupBy("dst").agg(count(lit(1)).alias("degree"))
        )

    def draw(self, epochs: Sequence[int]) -> DataFrame:
        """Batch all nodes once per epoch; return ``epoch``, ``batch_no``, ``hop`` and edge columns.

        A seed node is a row at hop 0 with itself as ``dst``. Each later hop samples, without
        replacement, the incoming edges of the nodes first visited in the previous hop.
        """
        return self._as_batches(*self._sample(epochs, self._slots))

    def draw_named(self, epochs: Sequence[int], graph: WalletGraph) -> DataFrame:
        """Sample batches like :meth:`draw`, with node ids resolved to addresses.

        Many batches sample the same edge, so addresses are resolved once per edge, and the samples
        keep numeric ids until the final join.
        """
        seeds, *hops = self._sample(
            epochs, materialise(self._slots.select("dst", "slot", "src"))
        )
        resolved_hops = []
        if hops:
            edges = graph.name_nodes(
                self._slots.withColumn("_into", col("dst")), "src", "dst"
            )
            sampled_slots = (
                reduce(DataFrame.union, hops)
                .drop("src")
                .withColumnRenamed("dst", "_into")
            )
            resolved_hops = [lookup(sampled_slots, edges, ["_into", "slot"])]
        return self._as_batches(graph.name_nodes(seeds, "dst"), *resolved_hops)

    def _as_batches(self, *hops: DataFrame) -> DataFrame:
        batches = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), hops
        )
        return batches.select("epoch", "batch_no", "hop", *self._columns)

    def _sample(self, epochs: Sequence[int], edges: DataFrame) -> list[DataFrame]:
        """Return the seed nodes, then each hop's sampled ``edges``, including their ``slot``."""
        epoch_nodes = self._nodes.withColumn("epoch", explode(lit(list(epochs))))
        order = [random_sort_key(self._seed, "epoch", "node"), "node"]
        frontier = visited = number_rows(epoch_nodes, order, "place", ["epoch"]).select(
            "epoch",
            floor_div(col("place"), self.batch_seeds).alias("batch_no"),
            col("node").alias("dst"),
        )
        keys = frontier.columns
        hops = [frontier.withColumn("hop", lit(0))]
        for hop, fan_out in enumerate(self._fan_outs, 1):
            slots = sample_distinct_ints(fan_out, col("degree"), self._seed, *keys)
            sampled_slots = lookup(
                repartition_for_fan_out(frontier, *keys), self._degrees, "dst"
            ).select(*keys, explode(slots).alias("slot"))
            sampled_edges = materialise(lookup(sampled_slots, edges, ["dst", "slot"]))
            hops.append(sampled_edges.withColumn("hop", lit(hop)))
            neighbours = sampled_edges.select(
                "epoch", "batch_no", col("src").alias("dst")
            )
            frontier = neighbours.subtract(visited)
            visited = visited.union(neighbours)
        return hops
