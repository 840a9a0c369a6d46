"""Anomaly flags and summary statistics derived from reconstruction errors.

All statistics are per ``model_name``. One model holds a large share of all rows, so nothing here
partitions a window by model or calls the exact ``percentile`` aggregate, which would collect a
model's values in one task. Exact thresholds come from range-partitioned ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from chainsift.functions.numeric import (
    exceeds_z_threshold,
    stable_stddev,
    floor_div,
    is_finite,
    safe_divide,
)
from chainsift.functions.parsing import normalise
from chainsift.operators.identity import with_tags
from chainsift.plans.joins import lookup
from chainsift.plans.lineage import materialise
from chainsift.plans.ranking import number_rows, top_k
from chainsift.sources.schemas import require_columns

ERROR_COLUMNS = ("model_name", "address", "recon_mse")
SCORE_COLUMNS = (
    *ERROR_COLUMNS,
    "z_score",
    "z_population",
    "is_anomaly_top5pct",
    "anomaly_z2",
    "anomaly_z3",
)

# The stored models that reports use by default.
ATTENTION_MODEL = "gat_ae"
MEAN_MODEL = "sage_ae"

_QUANTILE_ACCURACY = 10_000


def order_by_error_desc() -> list[Column]:
    """Return the sort order for all rankings: error descending, then address ascending."""
    return [desc("recon_mse"), asc("address")]


def clean_errors(errors: DataFrame, *models: str) -> DataFrame:
    """Keep the largest finite error per model and normalised address, for ``models`` if given."""
    require_columns(errors, ERROR_COLUMNS, "model errors")
    model_errors = errors.filter(col("model_name").isin(*models)) if models else errors
    return (
        model_errors.withColumn("address", normalise("address"))
        .filter(col("address").isNotNull() & is_finite(col("recon_mse")))
        .groupBy("model_name", "address")
        .agg(F.max("recon_mse").alias("recon_mse"))
    )


def _with_z_scores(errors: DataFrame, *extra_aggregates: Column) -> DataFrame:
    model_stats = errors.groupBy("model_name").agg(
        avg("recon_mse").alias("mean"),
        stable_stddev("recon_mse", sample=True).alias("sample_std"),
        stable_stddev("recon_mse").alias("std"),
        *extra_aggregates,
    )
    centred_error = col("recon_mse") - col("mean")
    stddev = col("std")
    scores = {
        "z_score": safe_divide(centred_error, col("sample_std")),
        "z_population": safe_divide(centred_error, stddev),
        "anomaly_z2": exceeds_z_threshold(centred_error, stddev, 2),
        "anomaly_z3": exceeds_z_threshold(centred_error, stddev, 3),
    }
    scored = lookup(errors, model_stats, "model_name", salt_by=["address"]).withColumns(
        scores
    )
    return scored.drop("mean", "sample_std", "std")


def compute_z_scores(errors: DataFrame) -> DataFrame:
    """Add sample and population z-scores, and flag population z-scores above 2 and 3."""
    return _with_z_scores(materialise(errors))


def rank_errors(errors: DataFrame) -> DataFrame:
    """Add each error's 1-based ``rank`` within its model, and the model's ``scored_count``."""
    return number_rows(
        errors,
        order_by_error_desc(),
        "rank",
        ["model_name"],
        start=1,
        size="scored_count",
    )


def compute_anomaly_scores(errors: DataFrame) -> DataFrame:
    """Extend :func:`compute_z_scores` with flags strictly above the exact p95 and p99 errors."""

    def percentile_threshold(percentile: int) -> Column:
        # No error lies strictly between the two values that a percentile interpolates, so the
        # lower value is an equivalent threshold.
        rank = col("scored_count") - floor_div(
            (col("scored_count") - 1) * percentile, 100
        )
        return F.max(when(col("rank") == rank, col("recon_mse"))).alias(
            f"cut_{percentile}"
        )

    flags = {
        "is_anomaly_top5pct": (col("recon_mse") > col("cut_95")).cast("int"),
        "is_anomaly_top1pct": (col("recon_mse") > col("cut_99")).cast("int"),
    }
    scored = _with_z_scores(
        rank_errors(errors), percentile_threshold(95), percentile_threshold(99)
    ).withColumns(flags)
    return scored.select(*SCORE_COLUMNS, "is_anomaly_top1pct")


def find_risky_wallets(errors: DataFrame, model: str = ATTENTION_MODEL) -> DataFrame:
    """Return addresses and errors more than two standard deviations above a stored model's mean."""
    scores = compute_z_scores(clean_errors(errors, model))
    return scores.filter("anomaly_z2").select("address", "recon_mse")


def error_summary(scores: DataFrame) -> DataFrame:
    """Summarise each model's error distribution and count the wallets each threshold flags."""
    return scores.groupBy("model_name").agg(
        count(lit(1)).alias("scored_count"),
        avg("recon_mse").alias("mean_mse"),
        stable_stddev("recon_mse").alias("std_mse"),
        F.max("recon_mse").alias("max_mse"),
        count_if("anomaly_z2").alias("z2_count"),
        count_if("anomaly_z3").alias("z3_count"),
        F.sum("is_anomaly_top5pct").alias("top5_count"),
        F.sum("is_anomaly_top1pct").alias("top1_count"),
        (count_if("anomaly_z2") / count(lit(1))).alias("z2_share"),
    )


def build_error_histogram(errors: DataFrame, bins: int = 100) -> DataFrame:
    """Count each model's errors in equal-width bins, including empty bins."""
    errors = materialise(errors)
    min_error = F.min("recon_mse")
    max_error = F.max("recon_mse")
    padding = when(min_error == max_error, 0.5).otherwise(0.0)
    error_ranges = materialise(
        errors.groupBy("model_name").agg(
            (min_error - padding).alias("low"),
            ((max_error + padding) - (min_error - padding)).alias("span"),
        )
    )
    bin_index = floor(safe_divide(bins * (col("recon_mse") - col("low")), col("span")))
    counts = (
        lookup(errors, error_ranges, "model_name")
        .groupBy(
            "model_name", least(bin_index, lit(bins - 1)).cast("int").alias("bin_no")
        )
        .agg(count(lit(1)).alias("wallet_count"))
    )

    def bin_edge(index: Column) -> Column:
        return col("low") + index * col("span") / bins

    return (
        error_ranges.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .join(counts, ["model_name", "bin_no"], "left")
        .select(
            "model_name",
            "bin_no",
            bin_edge(col("bin_no")).alias("bin_low"),
            bin_edge(col("bin_no") + 1).alias("bin_high"),
            coalesce("wallet_count", lit(0)).alias("wallet_count"),
        )
    )


def compute_approx_thresholds(
    errors: DataFrame, percentiles: Sequence[int] = (95, 99)
) -> DataFrame:
    """Estimate percentile thresholds (rank error up to 1/10,000), with exact counts above them."""
    errors = materialise(errors)
    quantiles = percentile_approx(
        "recon_mse", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    thresholds = (
        errors.groupBy("model_name")
        .agg(lit(list(percentiles)).alias("percent"), quantiles.alias("cut_mse"))
        .select("model_name", inline(arrays_zip("percent", "cut_mse")))
    )
    return (
        lookup(errors, thresholds, "model_name")
        .groupBy("model_name", "percent")
        .agg(
            count(lit(1)).alias("scored_count"),
            F.max("cut_mse").alias("cut_mse"),
            count_if(col("recon_mse") > col("cut_mse")).alias("flagged_count"),
        )
    )


def get_top_anomalies(scores: DataFrame, tags: DataFrame, k: int = 20) -> DataFrame:
    """Return each model's top ``k`` wallets with a population z-score above 3, and their tags."""
    top_anomalies = top_k(
        scores.filter("anomaly_z3"),
        order_by_error_desc(),
        "anomaly_rank",
        ["model_name"],
        k,
    )
    return with_tags(
        top_anomalies.select(
            "model_name", "anomaly_rank", "address", "recon_mse", "z_population"
        ),
        tags,
    )
