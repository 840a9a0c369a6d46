"""Wallet graph with integer node IDs, used by the iterative algorithms and the models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
)

from chainsift.functions import exact
from chainsift.operators.edges import keyed_edges, wallets, with_reverse_edges
from chainsift.plans.joins import HotKeys, lookup
from chainsift.plans.lineage import (
    materialise,
    pinned_result,
    row_count,
    temporary_pins,
)
from chainsift.plans.ranking import number_rows

LINK_WEIGHTS = ("multiplicity", "tx_count", "amount")

# One wallet pair may account for a large share of all edges, so its copies are exploded in chunks.
_MAX_COPIES_PER_ARRAY = 100_000


@pinned_result
def index_addresses(addresses: DataFrame) -> DataFrame:
    """Assign zero-based ``node`` IDs to distinct addresses in code point order."""
    return number_rows(addresses.select("address"), ["address"], "node")


def find_hubs(edges: DataFrame) -> HotKeys:
    """Return high-degree wallets or nodes as hot keys for joins on either endpoint."""
    return HotKeys.of(edges.select(explode(array("src", "dst")).alias("end")), "end")


def find_relay_nodes(links: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the ``degree`` of each relay ``node``, and the hot keys of ``links``.

    A relay node has both incoming and outgoing links. Only such nodes can lie on a cycle.
    """
    endpoints = links.selectExpr("stack(2, src, true, dst, false) AS (node, pays)")
    count_exprs = count(lit(1)).alias("degree"), count_if("pays").alias("payees")
    degrees = materialise(endpoints.groupBy("node").agg(*count_exprs))
    relay_nodes = degrees.filter("payees BETWEEN 1 AND degree - 1")
    return relay_nodes.drop("payees"), HotKeys(degrees.drop("payees"))


def index_edges(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with node IDs, dropping edges with an unknown endpoint."""
    hubs, index = find_hubs(edges), materialise(index)
    for endpoint in ("src", "dst"):
        joined = lookup(
            edges.withColumnRenamed(endpoint, "address"), index, "address", hot=hubs
        )
        edges = joined.withColumnRenamed("node", endpoint).select(*edges.columns)
    return edges


@dataclass(frozen=True)
class WalletGraph:
    """A graph of two materialised tables: a wallet ``index`` and ``links``, one per ordered pair.

    Node IDs follow address order, so the smallest ID in any set maps to its smallest address.
    """

    index: DataFrame
    links: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame, addresses: DataFrame | None = None) -> Self:
        """Build from distinct ``src`` to ``dst`` links; ``addresses`` may add isolated wallets."""
        with temporary_pins() as retain:
            links = materialise(links)
            index = index_addresses(wallets(links) if addresses is None else addresses)
            return cls(retain(index), retain(materialise(index_edges(links, index))))

    @classmethod
    def from_keyed_edges(
        cls, edges: DataFrame, weights: Sequence[str] = LINK_WEIGHTS
    ) -> Self:
        """Aggregate parallel edges into links, computing only the requested ``weights``."""
        links = edges.groupBy("src", "dst").agg(
            count(lit(1)).alias("multiplicity"),
            F.sum("merged_count").alias("tx_count"),
            exact.sum_as_double(col("amount")).alias("amount"),
        )
        return cls.from_links(links.select("src", "dst", *weights))

    @classmethod
    def from_transfers(
        cls, transfers: DataFrame, weights: Sequence[str] = LINK_WEIGHTS
    ) -> Self:
        """Build the graph from the multigraph edges of cleaned transfers."""
        return cls.from_keyed_edges(keyed_edges(transfers), weights)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the graph belongs to."""
        return self.index.sparkSession

    @property
    def size(self) -> int:
        """The number of wallets."""
        return row_count(self.index)

    def contacts(self) -> DataFrame:
        """Return the simple undirected graph as one ``node``, ``dst`` row per edge direction."""
        undirected = with_reverse_edges(self.links.select("src", "dst")).distinct()
        return undirected.withColumnRenamed("src", "node")

    def parallel_edges(self) -> DataFrame:
        """Explode links back into multigraph edges with ``src``, ``dst`` and a ``copy`` index."""
        offsets = explode(sequence(lit(1), least("left", lit(_MAX_COPIES_PER_ARRAY))))
        chunk_bounds = sequence(
            col("multiplicity"), lit(1), lit(-_MAX_COPIES_PER_ARRAY)
        )
        return (
            self.links.select("src", "dst", explode(chunk_bounds).alias("left"))
            .repartition("src", "dst", "left")
            .select("*", offsets.alias("offset"))
            .select("src", "dst", (col("left") - col("offset")).alias("copy"))
        )

    def by_address(self, node_df: DataFrame) -> DataFrame:
        """Re-key a per-``node`` table by address: one row per wallet, with nulls if unmatched."""
        return self.index.join(node_df, "node", "left").drop("node")

    def name_nodes(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node IDs in ``columns`` with addresses; IDs may repeat or be null."""
        for column in columns:
            address_lookup = self.index.select(
                col("node").alias(column), col("address").alias("_name")
            )
            joined = lookup(df.fillna(-1, [column]), address_lookup, column, "left")
            df = joined.withColumn(column, col("_name")).select(*df.columns)
        return df
