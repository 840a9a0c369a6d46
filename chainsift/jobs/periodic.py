"""Score cumulative graph snapshots per period and report wallets whose anomaly status changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    lag,
    lit,
    posexplode,
    trunc,
    unix_date,
    when,
)

from chainsift.graph.model import WalletGraph
from chainsift.learning.checkpoints import load_weights
from chainsift.learning.networks import ATTENTION_NETWORK
from chainsift.learning.vectors import align_vectors
from chainsift.learning.whole_graph import WholeGraph
from chainsift.operators.scoring import compute_z_scores
from chainsift.plans.lineage import materialise, temporary_pins
from chainsift.sources.tables import write_parquet

PERIODS = ("year", "quarter", "month", "week")


def _build_combined_graph(
    incremental_graph: WalletGraph, period_starts: list[int], saved_vectors: DataFrame
) -> tuple[WalletGraph, DataFrame]:
    """Build the disjoint union of all snapshots, and its vectors, from edges tagged with ``start``.

    Wallets are indexed and joined to their vectors once, then replicated with offset node IDs into
    every snapshot from their ``start`` period onwards.
    """

    def replicate_per_snapshot(df: DataFrame, *node_cols: str) -> DataFrame:
        snapshots = posexplode(lit(period_starts).cast("array<int>")).alias(
            "review_no", "review"
        )
        node_offset = col("review_no").cast("bigint") * incremental_graph.size
        replicated = df.select("*", snapshots).filter(col("start") <= col("review"))
        return replicated.withColumns(
            {name: col(name) + node_offset for name in node_cols}
        )

    endpoints = incremental_graph.links.select(
        explode(array("src", "dst")).alias("node"), "start"
    )
    wallets = materialise(
        incremental_graph.index.join(
            endpoints.groupBy("node").agg(F.min("start").alias("start")), "node"
        )
    )
    vectors = wallets.join(align_vectors(wallets, saved_vectors).vectors, "address")
    pairs = replicate_per_snapshot(incremental_graph.links, "src", "dst").groupBy(
        "src", "dst"
    )
    graph = WalletGraph(
        materialise(
            replicate_per_snapshot(wallets, "node").select("address", "review", "node")
        ),
        materialise(pairs.agg(F.sum("count").alias("multiplicity"))),
    )
    return graph, replicate_per_snapshot(vectors, "node")


@temporary_pins()
def review_periods(
    transfers: DataFrame,
    saved_vectors: DataFrame,
    checkpoints: DataFrame,
    output: str,
    period: str = "year",
) -> DataFrame:
    """Score a snapshot of the graph at the end of each UTC ``period`` that has a transfer.

    Writes and returns ``reviews``, with one row per period start date and wallet seen so far. Each
    row has the reconstruction error from the saved attention model, whether it is more than two
    standard deviations above the snapshot's mean, and the ``alert`` status relative to the previous
    snapshot. Rows with a raised or cleared alert are also written to ``alerts``.

    All snapshots are combined into one graph as a disjoint union, so inference runs only once.
    """
    if period not in PERIODS:
        raise ValueError(f"the period must be one of {', '.join(PERIODS)}")
    weights = load_weights(checkpoints, "gat", ATTENTION_NETWORK)
    period_start = unix_date(trunc("tx_day", period)).alias("start")
    period_transfers = materialise(
        transfers.select("src", "dst", "tx_hash", period_start)
    )
    period_starts = sorted(
        row.start for row in period_transfers.select("start").distinct().collect()
    )
    incremental_graph = WalletGraph.from_links(
        period_transfers.groupBy("src", "dst", "tx_hash")
        .agg(F.min("start").alias("start"))
        .groupBy("src", "dst", "start")
        .count()
    )
    with WholeGraph(
        *_build_combined_graph(incremental_graph, period_starts, saved_vectors)
    ) as combined_graph:
        errors = combined_graph.errors(ATTENTION_NETWORK, weights)
    scores = compute_z_scores(
        errors.withColumn("model_name", col("review").cast("string"))
    )
    epoch_day = col("model_name").cast("int")
    is_anomaly = col("anomaly_z2")
    was_anomaly = lag(is_anomaly, default=False).over(
        Window.partitionBy("address").orderBy(epoch_day)
    )
    alert = (
        when(is_anomaly & was_anomaly, "kept")
        .when(is_anomaly, "raised")
        .when(was_anomaly, "cleared")
    )
    results = scores.select(
        date_from_unix_date(epoch_day).alias("period"),
        "address",
        "recon_mse",
        is_anomaly.alias("is_anomaly"),
        alert.otherwise("none").alias("alert"),
    )
    reviews = write_parquet(results, output, "reviews")
    write_parquet(
        reviews.filter(col("alert").isin("raised", "cleared")), output, "alerts"
    )
    return reviews
