"""Profile all of the most anomalous wallets in a single pass over the transfers.

``history`` is the output of :func:`get_target_history`. A target may be a high-degree wallet, so
its rows are aggregated or pruned before any shuffle by address to limit skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
)

from chainsift.functions import exact
from chainsift.functions.numeric import safe_divide
from chainsift.operators.cleaning import CALL_COLUMNS, CHAIN_ORDER
from chainsift.operators.edges import explode_pair_sides
from chainsift.operators.identity import get_owner_ids
from chainsift.operators.scoring import order_by_error_desc
from chainsift.operators.wallets import (
    leg_direction,
    explode_transfer_legs,
    when_received,
    when_sent,
)
from chainsift.plans.joins import left_join_all, lookup
from chainsift.plans.lineage import materialise, row_count
from chainsift.plans.ranking import number_rows, top_k

REPORT_ROWS = 10
CONCENTRATION_THRESHOLD = 0.6


def select_targets(scores: DataFrame, fallback_count: int = 5) -> DataFrame:
    """Select one model's three-sigma anomalies, falling back to its highest-error wallets."""
    outliers = materialise(scores.filter("anomaly_z3").select("address", "recon_mse"))
    if row_count(outliers):
        return outliers
    return materialise(
        scores.orderBy(*order_by_error_desc())
        .limit(fallback_count)
        .select("address", "recon_mse")
    )


def get_target_history(transfers: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the incoming and outgoing transfer legs of each target."""
    return lookup(
        explode_transfer_legs(transfers),
        targets,
        "address",
        "semi",
        salt_by=["load_seq"],
    )


def profile_targets(targets: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each target's totals, active period and counterparty concentration."""
    per_counterparty = history.groupBy("address", "counterparty").agg(
        count_if(~col("is_out")).alias("in_count"),
        count_if("is_out").alias("out_count"),
        exact.total(when_received("amount")).alias("received"),
        exact.total(when_sent("amount")).alias("sent"),
        F.min("ts").alias("first_tx_time"),
        F.max("ts").alias("last_tx_time"),
    )
    transfer_count = col("in_count") + col("out_count")
    profiles = per_counterparty.groupBy("address").agg(
        F.sum("in_count").alias("in_count"),
        F.sum("out_count").alias("out_count"),
        exact.to_double(exact.sum_amounts(col("received"))).alias("in_amount"),
        exact.to_double(exact.sum_amounts(col("sent"))).alias("out_amount"),
        F.min("first_tx_time").alias("first_tx_time"),
        F.max("last_tx_time").alias("last_tx_time"),
        min_by("counterparty", struct(-transfer_count, "counterparty")).alias(
            "top_counterparty"
        ),
        (F.max(transfer_count) / F.sum(transfer_count)).alias("top_share"),
    )
    return (
        left_join_all(targets, profiles)
        .fillna(0, ["in_count", "out_count", "in_amount", "out_amount", "top_share"])
        .withColumn("is_concentrated", col("top_share") > CONCENTRATION_THRESHOLD)
    )


def _aggregate_totals_by(history: DataFrame, key: str) -> DataFrame:
    total = exact.total(col("amount"))
    return history.groupBy("address", key).agg(
        count(lit(1)).alias("transfer_count"),
        exact.to_double(total).alias("total_amount"),
        total.alias("total"),
    )


def find_multisends(history: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """Return each target's top ``k`` transactions by transfer count.

    Transactions with more than one of the target's transfers are flagged as multisends.
    """
    tx_totals = materialise(
        _aggregate_totals_by(history.filter(col("tx_hash").isNotNull()), "tx_hash")
        .withColumn("is_multisend", col("transfer_count") > 1)
        .drop("total")
    )
    multisend_counts = tx_totals.groupBy("address").agg(
        count_if("is_multisend").alias("multisend_hashes")
    )
    top_transactions = top_k(
        tx_totals, [desc("transfer_count"), "tx_hash"], "hash_rank", ["address"], k
    )
    return top_transactions.select(
        "address",
        "tx_hash",
        "hash_rank",
        "transfer_count",
        "total_amount",
        "is_multisend",
    ).join(multisend_counts, "address")


def get_top_counterparties(history: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """Return each target's top ``k`` counterparties by transfer count or amount, with both ranks."""
    ranked = _aggregate_totals_by(history, "counterparty")
    for metric, rank_col in (
        ("transfer_count", "count_rank"),
        ("total", "amount_rank"),
    ):
        ranked = number_rows(
            ranked, [desc(metric), "counterparty"], rank_col, ["address"], start=1
        )
    return ranked.filter(least("count_rank", "amount_rank") <= k).drop("total")


def get_top_volume_days(history: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """Return each target's top ``k`` days by volume, with their share of its total volume."""
    total_volume = F.sum("total_amount").over(Window.partitionBy("address"))
    daily_totals = _aggregate_totals_by(history, "tx_day").withColumn(
        "amount_share", safe_divide(col("total_amount"), total_volume)
    )
    return top_k(
        daily_totals, [desc("total"), "tx_day"], "day_rank", ["address"], k
    ).select(
        "address",
        "tx_day",
        "day_rank",
        "transfer_count",
        "total_amount",
        "amount_share",
    )


def profile_calls(
    history: DataFrame, k: int = REPORT_ROWS, call_data_k: int = 5
) -> DataFrame:
    """Return each target's most frequent method IDs, function names and call data.

    Call columns missing from ``history`` are skipped.
    """
    available_columns = [name for name in CALL_COLUMNS if name in history.columns]
    field_map = create_map(
        *[expr for name in available_columns for expr in (lit(name), col(name))]
    )
    field_entries = explode(field_map.cast("map<string,string>")).alias(
        "field_name", "field_value"
    )
    counts = (
        history.select("address", field_entries)
        .filter(col("field_value") != "")
        .groupBy("address", "field_name", "field_value")
        .agg(count(lit(1)).alias("transfer_count"))
    )
    sort_order = [desc("transfer_count"), "field_value"]
    max_rank = when(col("field_name") == "input_data", call_data_k).otherwise(k)
    return (
        top_k(
            counts,
            sort_order,
            "value_rank",
            ["address", "field_name"],
            max(k, call_data_k),
        )
        .filter(col("value_rank") <= max_rank)
        .select("address", "field_name", "value_rank", "field_value", "transfer_count")
    )


def get_latest_transfers(history: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """Return each target's ``k`` most recent transfers by chain order."""
    latest = top_k(
        history, [desc(name) for name in CHAIN_ORDER], "recency", ["address"], k
    )
    return latest.select(
        "address", "recency", leg_direction(), "counterparty", "ts", "tx_hash", "amount"
    )


def rank_wallets_by_risk(
    profiles: DataFrame, labels: DataFrame, scores: DataFrame, owners: DataFrame
) -> DataFrame:
    """Rank all wallets for review by one model's error, including flows, labels and owner."""
    scored = scores.join(profiles, "address", "semi").select(
        "address", "recon_mse", "anomaly_z2"
    )
    ranked = number_rows(scored, order_by_error_desc(), "risk_rank", start=1)
    return left_join_all(profiles, ranked, labels, get_owner_ids(owners)).select(
        "address",
        "risk_rank",
        "recon_mse",
        coalesce("anomaly_z2", lit(False)).alias("is_anomaly"),
        exact.to_double(col("received")).alias("total_in_amount"),
        exact.to_double(col("sent")).alias("total_out_amount"),
        col("senders").alias("in_neighbor_count"),
        col("receivers").alias("out_neighbor_count"),
        "labels",
        "owner_id",
    )


def classify_risky_wallets(
    risky_wallets: DataFrame, pairs: DataFrame, deposits: DataFrame, bursts: DataFrame
) -> DataFrame:
    """Classify risky wallets that have transfers into the most common investigation case types.

    ``case_type`` is the first match: 'batch_sender' for a wallet with a day in ``bursts``,
    'deposit_wallet' for one in ``deposits``, 'exchange_funded' for one that received over half of
    its inflow from exchange wallets, and 'other' otherwise.
    """
    exchanges = deposits.select(
        col("exchange_address").alias("counterparty")
    ).distinct()
    exchange_flags = exchanges.withColumn("is_exchange", lit(True))
    risky_flows = lookup(
        explode_pair_sides(pairs), risky_wallets, "address", salt_by=["counterparty"]
    )
    funding = (
        lookup(risky_flows, exchange_flags, "counterparty", "left")
        .groupBy("address", "recon_mse")
        .agg(
            exact.sum_amounts(col("received")).alias("received"),
            exact.sum_amounts(when(col("is_exchange"), col("received"))).alias(
                "withdrawn"
            ),
        )
    )
    burst_days = bursts.groupBy("address").agg(count(lit(1)).alias("burst_days"))
    total_inflow = col("received")
    exchange_inflow = col("withdrawn")
    case_type = (
        when(col("burst_days").isNotNull(), "batch_sender")
        .when(col("exchange_address").isNotNull(), "deposit_wallet")
        .when(exact.multiply(exchange_inflow, lit(2)) > total_inflow, "exchange_funded")
        .otherwise("other")
    )
    return left_join_all(
        funding, burst_days, deposits.select("address", "exchange_address")
    ).select(
        "address",
        "recon_mse",
        case_type.alias("case_type"),
        coalesce("burst_days", lit(0)).alias("burst_days"),
        "exchange_address",
        safe_divide(
            exact.to_double(exchange_inflow), exact.to_double(total_inflow)
        ).alias("exchange_share"),
    )
