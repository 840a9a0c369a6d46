"""Review jobs for model results: scoring, comparison, case files, tracing and reconciliation."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit

from chainsift.functions.parsing import normalise
from chainsift.graph import paths
from chainsift.operators import evaluation, identity, investigation, scoring
from chainsift.operators.edges import (
    directed_edges,
    build_netted_edges,
    aggregate_pair_flows,
)
from chainsift.operators.labels import find_deposit_wallets, assign_pattern_labels
from chainsift.operators.wallets import build_counterparty_profiles
from chainsift.plans.lineage import materialise, temporary_pins
from chainsift.plans.parallel import run_concurrently
from chainsift.sources.filesystem import require_paths
from chainsift.sources.schemas import require_columns
from chainsift.sources.tables import read_csv, read_parquet, write_csv, write_parquet

log = logging.getLogger(__name__)


def score_errors(errors: DataFrame, output: str) -> DataFrame:
    """Standardise and flag errors; write ``scores`` as one CSV per model, by descending z-score."""
    scores = scoring.compute_anomaly_scores(scoring.clean_errors(errors)).select(
        *scoring.SCORE_COLUMNS
    )
    write_csv(scores, output, "scores", [desc("z_score"), "address"], ["model_name"])
    return scores


def summarise_errors(errors: DataFrame, output: str) -> DataFrame:
    """Write each model's error distribution and anomaly counts to ``error_summary`` (CSV)."""
    summary = materialise(
        scoring.error_summary(
            scoring.compute_anomaly_scores(scoring.clean_errors(errors))
        )
    )
    write_csv(summary, output, "error_summary", ["model_name"])
    return summary


def read_result_file(
    spark: SparkSession, path: str, model: str, *extra_columns: str
) -> DataFrame:
    """Read ``address``, ``recon_mse`` and numeric ``extra_columns`` from a model's result CSV."""
    raw_results = read_csv(spark, path)
    numeric_columns = ["recon_mse", *extra_columns]
    require_columns(raw_results, ["address", *numeric_columns], path)
    return raw_results.select(
        lit(model).alias("model_name"),
        normalise("address").alias("address"),
        *[col(name).try_cast("double") for name in numeric_columns],
    ).filter(col("address").isNotNull())


def compare_models(
    scores: DataFrame, model_a: str, model_b: str, output: str
) -> DataFrame:
    """Compare two models' flagged wallets and return those flagged by either model.

    Writes the address lists ``both``, ``only_a`` and ``only_b``, and ``overlap`` metrics, as CSV.
    """
    comparison = materialise(evaluation.compare_flagged(scores, model_a, model_b))
    membership = col("membership")

    def write_addresses(name: str) -> None:
        write_csv(
            comparison.filter(membership == name).select("address"),
            output,
            name,
            ["address"],
        )

    def write_overlap() -> None:
        sizes = comparison.agg(
            lit(model_a).alias("model_a"),
            lit(model_b).alias("model_b"),
            count_if(membership != "only_b").alias("size_a"),
            count_if(membership != "only_a").alias("size_b"),
            count_if(membership == "both").alias("common_count"),
        )
        overlap = evaluation.with_overlap_figures(sizes)
        write_csv(overlap, output, "overlap")
        log.info("overlap: %s", overlap.first().asDict())

    address_writers = [
        partial(write_addresses, name) for name in ("both", "only_a", "only_b")
    ]
    run_concurrently(scores.sparkSession, write_overlap, *address_writers)
    return comparison


def read_flag_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Union result CSVs, keyed by model name, and aggregate to one row per model and address."""
    require_paths(spark, *files.values())
    flag = "is_anomaly_top5pct"
    results = [
        read_result_file(spark, path, model, flag) for model, path in files.items()
    ]
    return (
        reduce(DataFrame.union, results)
        .groupBy("model_name", "address")
        .agg(
            F.max("recon_mse").alias("recon_mse"),
            F.max(col(flag) == 1).cast("int").alias(flag),
        )
        .fillna(0, [flag])
    )


def compare_result_files(
    spark: SparkSession, path_a: str, path_b: str, output: str
) -> DataFrame:
    """Run :func:`compare_models` on two result CSVs, using their existing anomaly flags."""
    return compare_models(
        read_flag_files(spark, {"a": path_a, "b": path_b}), "a", "b", output
    )


@temporary_pins()
def write_overlap_matrix(
    spark: SparkSession, files: Mapping[str, str], output: str
) -> None:
    """Write the pairwise overlap between result CSVs to ``overlap_matrix`` (CSV)."""
    matrix = evaluation.overlap_matrix(materialise(read_flag_files(spark, files)))
    write_csv(matrix, output, "overlap_matrix", ["model_a", "model_b"])


@temporary_pins()
def investigate(
    spark: SparkSession, errors_path: str, transfers_path: str, output: str
) -> DataFrame:
    """Profile the most anomalous wallets in a model's result CSV using cleaned transfers.

    Writes ``profiles`` and six detail tables, and returns ``profiles``.
    """
    require_paths(spark, errors_path, transfers_path)
    errors = scoring.clean_errors(read_result_file(spark, errors_path, "investigated"))
    transfers = read_parquet(spark, transfers_path)
    targets = investigation.select_targets(scoring.compute_z_scores(errors))
    history = materialise(investigation.get_target_history(transfers, targets))
    detail_tables = {
        "multisends": investigation.find_multisends(history),
        "counterparties": investigation.get_top_counterparties(history),
        "spike_days": investigation.get_top_volume_days(history),
        "calls": investigation.profile_calls(history),
        "latest_transfers": investigation.get_latest_transfers(history),
        "ego_networks": paths.extract_ego_networks(directed_edges(transfers), targets),
    }
    for name, table in detail_tables.items():
        write_parquet(table, output, name)
    return write_parquet(
        investigation.profile_targets(targets, history), output, "profiles"
    )


@temporary_pins()
def trace_exchanges(
    transfers: DataFrame,
    tags: DataFrame,
    owners: DataFrame,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Write the exchange-to-deposit ``paths``, their totals as ``routes``, and their ``wallets``.

    ``start`` and ``end`` restrict the search to one exchange wallet or one deposit wallet.
    """
    pairs = materialise(aggregate_pair_flows(transfers))
    profiles = materialise(build_counterparty_profiles(pairs))
    routes = paths.ExchangeRoutes.of(
        build_netted_edges(pairs), find_deposit_wallets(profiles), start, end
    )
    write_parquet(routes.paths(), output, "paths")
    write_parquet(routes.totals(tags, owners), output, "routes")
    write_parquet(
        routes.wallets(assign_pattern_labels(pairs, profiles), tags, owners),
        output,
        "wallets",
    )


@temporary_pins()
def reconcile(
    transfers: DataFrame, statements: DataFrame, owners: DataFrame, output: str
) -> DataFrame:
    """Reconcile on-chain deposits against tax declarations and write ``reconciliation``."""
    profiles = materialise(build_counterparty_profiles(aggregate_pair_flows(transfers)))
    reconciled = identity.reconcile_deposits(
        profiles, find_deposit_wallets(profiles), statements, owners
    )
    return write_parquet(reconciled, output, "reconciliation")


@temporary_pins()
def write_case_files(
    transfers: DataFrame,
    errors: DataFrame,
    owners: DataFrame,
    statements: DataFrame,
    output: str,
) -> DataFrame:
    """Write ``case_files`` with each owner's risky links, undeclared deposits and paying owners."""
    spark = transfers.sparkSession
    pairs = materialise(aggregate_pair_flows(transfers))
    profiles = materialise(build_counterparty_profiles(pairs))
    netted_edges = build_netted_edges(pairs)
    deposit_wallets, risky_wallets, owned_wallets = run_concurrently(
        spark,
        lambda: materialise(find_deposit_wallets(profiles)),
        lambda: materialise(scoring.find_risky_wallets(errors)),
        lambda: materialise(
            identity.get_owner_ids(owners).join(profiles, "address", "semi")
        ),
    )
    risky_paths, route_tails = run_concurrently(
        spark,
        lambda: paths.find_risky_deposit_paths(
            netted_edges, deposit_wallets, risky_wallets
        ),
        lambda: paths.ExchangeRoutes.of(netted_edges, deposit_wallets).tails(),
    )
    reconciled = identity.reconcile_deposits(
        profiles, deposit_wallets, statements, owners
    )
    cases = identity.build_case_files(
        owned_wallets, risky_wallets, risky_paths, route_tails, reconciled
    )
    return write_parquet(cases, output, "case_files")
