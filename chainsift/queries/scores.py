"""Queries over stored reconstruction errors: anomaly flags, distributions and model comparisons."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.jobs import review
from chainsift.operators import evaluation, scoring
from chainsift.operators.identity import get_addresses_with_label
from chainsift.queries import inputs
from chainsift.sources.tables import read_table


def anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise each model's errors and flag anomalies by percentile and by z-score."""
    return review.score_errors(
        read_table(spark, sf_dir, "model_errors"), inputs.new_output_path(spark)
    )


def error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each model's error distribution and count flagged wallets at four thresholds."""
    return review.summarise_errors(
        read_table(spark, sf_dir, "model_errors"), inputs.new_output_path(spark)
    )


def error_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of each model's errors with 100 equal-width bins."""
    return scoring.build_error_histogram(inputs.errors(spark, sf_dir))


def top_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's top 20 wallets beyond three standard deviations, with their tags."""
    scores = scoring.compute_z_scores(inputs.errors(spark, sf_dir))
    return scoring.get_top_anomalies(scores, read_table(spark, sf_dir, "wallet_tags"))


def approx_error_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's top 5% and top 1% error thresholds without sorting."""
    return scoring.compute_approx_thresholds(inputs.errors(spark, sf_dir))


def compare_anomaly_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wallets flagged by the attention model, the mean-aggregation model or both."""
    model_names = (scoring.ATTENTION_MODEL, scoring.MEAN_MODEL)
    scores = scoring.compute_anomaly_scores(inputs.errors(spark, sf_dir, *model_names))
    return review.compare_models(scores, *model_names, inputs.new_output_path(spark))


def model_overlap_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the overlap in flagged wallets for each pair of models."""
    return evaluation.overlap_matrix(
        scoring.compute_anomaly_scores(inputs.errors(spark, sf_dir))
    )


def precision_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision@k, using wallets tagged as suspect as the ground truth."""
    suspects = get_addresses_with_label(
        read_table(spark, sf_dir, "wallet_tags"), "suspect"
    )
    return evaluation.precision_at_k(inputs.errors(spark, sf_dir), suspects)
