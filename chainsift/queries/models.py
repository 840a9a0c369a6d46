"""Queries for training graph autoencoders and scoring wallets with saved checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from chainsift.jobs import detection, graphs, periodic, validation
from chainsift.learning import links, projection
from chainsift.operators.edges import wallets
from chainsift.operators.scoring import (
    ATTENTION_MODEL,
    MEAN_MODEL,
    compute_anomaly_scores,
)
from chainsift.queries import inputs
from chainsift.sources.tables import read_table


def _compute_reconstruction_errors(
    spark: SparkSession, folder: str, checkpoint: str
) -> DataFrame:
    graph = inputs.graph(spark, folder)
    vectors = inputs.vectors(spark, folder, graph.index)
    checkpoints = read_table(spark, folder, "model_weights")
    return validation.reconstruction_errors(graph, vectors, checkpoints, checkpoint)


def _detect_from_embeddings(spark: SparkSession, folder: str, model: str) -> DataFrame:
    graph = inputs.graph(spark, folder)
    scores = detection.detect_from_embeddings(
        graph, model, inputs.new_output_path(spark)
    )
    return scores.select(*detection.RESULT_COLUMNS)


def _load_summary_graph(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    output_path = inputs.new_output_path(spark)
    graphs.build_summary_graph(inputs.read_raw_transfers(spark, folder), output_path)
    return graphs.load_summary_graph(spark, output_path)


def sage_reconstruction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each wallet's reconstruction error with the saved GraphSAGE autoencoder."""
    return _compute_reconstruction_errors(spark, sf_dir, "sage")


def gcn_reconstruction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each wallet's reconstruction error with the saved GCN autoencoder."""
    return _compute_reconstruction_errors(spark, sf_dir, "gcn")


def gat_reconstruction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each wallet's reconstruction error with the saved GAT autoencoder."""
    return _compute_reconstruction_errors(spark, sf_dir, "gat")


def summary_graph_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each summary graph node's error with the saved four-feature autoencoder."""
    nodes, edges = _load_summary_graph(spark, sf_dir)
    checkpoints = read_table(spark, sf_dir, "model_weights")
    return validation.score_summary_graph(nodes, edges, checkpoints, "gcn_narrow")


def validate_shallow_gat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the shallow GAT on the summary graph and flag anomalous held-out nodes."""
    nodes, edges = _load_summary_graph(spark, sf_dir)
    return validation.validate_on_summary_graph(
        nodes, edges, inputs.new_output_path(spark)
    )


def periodic_anomaly_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the cumulative graph at each year end and report changes in wallet anomaly status."""
    checkpoints = read_table(spark, sf_dir, "model_weights")
    transfers = inputs.transfers(spark, sf_dir)
    saved_vectors = inputs.read_saved_vectors(spark, sf_dir)
    reviews = periodic.review_periods(
        transfers, saved_vectors, checkpoints, inputs.new_output_path(spark)
    )
    return reviews.select(year("period").alias("review_year"), *reviews.columns[1:])


def score_validation_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute errors for all saved checkpoints and flag held-out wallets far above the mean."""
    graph = inputs.graph(spark, sf_dir)
    return validation.score_validation(
        graph,
        inputs.vectors(spark, sf_dir, graph.index),
        read_table(spark, sf_dir, "model_weights"),
        read_table(spark, sf_dir, "wallet_tags"),
        inputs.new_output_path(spark),
    )


def link_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved embeddings' link prediction scores and losses with negative sampling."""
    graph = inputs.graph(spark, sf_dir)
    return links.link_losses(graph, inputs.vectors(spark, sf_dir, graph.index))


def embedding_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved embeddings' training objective on random walks over the current graph."""
    graph = inputs.graph(spark, sf_dir)
    return links.walk_losses(graph, inputs.vectors(spark, sf_dir, graph.index))


def low_rank_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score valid embeddings with a cheap 32-component PCA baseline and flag the top 5%."""
    vectors = inputs.vectors(spark, sf_dir, wallets(inputs.transfers(spark, sf_dir)))
    errors = projection.low_rank_errors(vectors.filter(col("status") == "ok"))
    scores = compute_anomaly_scores(errors.withColumn("model_name", lit("low_rank")))
    return scores.select("address", "recon_mse", "is_anomaly_top5pct")


def compare_autoencoders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train three autoencoders on 80% of the wallets and compare them on the held-out 20%."""
    graph = inputs.load_unweighted_graph(spark, sf_dir)
    vectors = inputs.vectors(spark, sf_dir, graph.index)
    return validation.compare_autoencoders(
        graph, vectors, inputs.new_output_path(spark)
    )


def detect_sage_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed the graph, train the GraphSAGE autoencoder and flag the top 5% of wallets by error."""
    return _detect_from_embeddings(spark, sf_dir, MEAN_MODEL)


def detect_gat_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed the graph, train the GAT autoencoder and flag the top 5% of wallets by error."""
    return _detect_from_embeddings(spark, sf_dir, ATTENTION_MODEL)


def detect_feature_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an autoencoder on saved embeddings and log-scaled features, and flag the top 5%."""
    feature_graph = inputs.load_feature_graph(spark, sf_dir)
    saved_vectors = inputs.read_saved_vectors(spark, sf_dir)
    scores = detection.detect_from_features(
        feature_graph, saved_vectors, inputs.new_output_path(spark)
    )
    return scores.select(*detection.RESULT_COLUMNS)


def detect_joint_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the top 5% of wallets for two autoencoders that reconstruct both vectors and edges."""
    feature_graph = inputs.load_feature_graph(spark, sf_dir)
    saved_vectors = inputs.read_saved_vectors(spark, sf_dir)
    scores = detection.detect_jointly(
        feature_graph, saved_vectors, inputs.new_output_path(spark)
    )
    return scores.select("model_name", *detection.RESULT_COLUMNS)


def detect_minibatch_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the top 5% of wallets for both joint-loss autoencoders, using neighbourhood sampling."""
    feature_graph = inputs.load_feature_graph(spark, sf_dir)
    saved_vectors = inputs.read_saved_vectors(spark, sf_dir)
    scores = detection.detect_in_batches(
        feature_graph, saved_vectors, inputs.new_output_path(spark)
    )
    return scores.select("model_name", *detection.RESULT_COLUMNS)


def train_to_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the GAT detector until its validation error plateaus and return the learning curve."""
    graph = inputs.graph(spark, sf_dir)
    vectors = inputs.vectors(spark, sf_dir, graph.index)
    return detection.detect_with_validation(
        graph, vectors, inputs.new_output_path(spark)
    )
