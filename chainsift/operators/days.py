"""Detect outliers, spikes, payouts and bursts in wallet activity per UTC day.

Windows partitioned by wallet run over daily totals, so partition size is bounded by the number of
days rather than the number of transfers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lit,
    stddev_pop,
)

from chainsift.functions import exact
from chainsift.functions.numeric import exceeds_z_threshold, stable_stddev, safe_divide
from chainsift.operators.wallets import explode_transfer_legs, when_received, when_sent
from chainsift.plans.lineage import materialise

OUTLIER_Z_THRESHOLD = 3


def aggregate_sender_days(transfers: DataFrame) -> DataFrame:
    """Compute the count, exact ``total`` and max amount per sender and day. Supports streaming."""
    return transfers.groupBy("src", "tx_day").agg(
        count(lit(1)).alias("transfer_count"),
        exact.total(col("amount")).alias("total"),
        F.max("amount").alias("max_amount"),
    )


def _with_baseline_offsets(daily_totals: DataFrame) -> DataFrame:
    """Add ``day_amount`` (the total as a double) and its ``offset`` from the sender's first day.

    Subtracting exactly before converting to double preserves tiny differences between totals.
    """
    first_total = first("total").over(Window.partitionBy("src").orderBy("tx_day"))
    return daily_totals.withColumn("first_total", first_total).withColumns(
        {
            "day_amount": exact.to_double(col("total")),
            "offset": exact.to_double(exact.subtract(col("total"), col("first_total"))),
        }
    )


def find_sender_day_outliers(daily_totals: DataFrame) -> DataFrame:
    """Count each sender's days with a total over three standard deviations from its daily mean."""
    sender_window = Window.partitionBy("src")
    deviations = _with_baseline_offsets(daily_totals).withColumns(
        {
            "distance": F.abs(col("offset") - avg("offset").over(sender_window)),
            "deviation": stddev_pop("offset").over(sender_window),
        }
    )
    is_outlier = exceeds_z_threshold(
        col("distance"), col("deviation"), OUTLIER_Z_THRESHOLD
    )
    return deviations.groupBy(col("src").alias("address")).agg(
        count(lit(1)).alias("send_days"),
        avg("day_amount").alias("mean_amount"),
        F.max("deviation").alias("std_amount"),
        count_if(is_outlier).alias("outlier_days"),
        bool_or(is_outlier).alias("day_value_outlier"),
    )


def compare_with_history(daily_totals: DataFrame) -> DataFrame:
    """Compare each daily total with the sender's earlier days; ``is_spike`` flags high z-scores."""
    history_window = (
        Window.partitionBy("src")
        .orderBy("tx_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stddev = stddev_pop("offset").over(history_window)
    diff_from_mean = col("offset") - avg("offset").over(history_window)
    return _with_baseline_offsets(daily_totals).select(
        "src",
        "tx_day",
        "day_amount",
        count(lit(1)).over(history_window).alias("history_days"),
        avg("day_amount").over(history_window).alias("history_mean"),
        stddev.alias("history_std"),
        exceeds_z_threshold(diff_from_mean, stddev, OUTLIER_Z_THRESHOLD).alias(
            "is_spike"
        ),
    )


def count_outlier_days(transfers: DataFrame) -> DataFrame:
    """Count each wallet's days with an unusually high transfer count, amount or total gas limit.

    Z-scores are computed against the daily totals of all wallets.
    """
    metrics = {
        "count": count(lit(1)),
        "amount": exact.sum_as_double(col("amount")),
        "gas": F.sum("gas_limit"),
    }
    daily_totals = materialise(
        explode_transfer_legs(transfers)
        .groupBy("address", "tx_day")
        .agg(*[agg_expr.alias(name) for name, agg_expr in metrics.items()])
    )
    global_stats = daily_totals.agg(
        *[array(avg(name), stable_stddev(name)).alias(name) for name in metrics]
    ).first()

    def count_outliers(name: str) -> Column:
        mean, stddev = (lit(value).cast("double") for value in global_stats[name])
        is_outlier = exceeds_z_threshold(col(name) - mean, stddev, OUTLIER_Z_THRESHOLD)
        return count_if(is_outlier).alias(f"{name}_outlier_days")

    return daily_totals.groupBy("address").agg(
        count(lit(1)).alias("active_days"), *map(count_outliers, metrics)
    )


def find_equal_amount_payouts(
    transfers: DataFrame, min_receivers: int = 2
) -> DataFrame:
    """Find senders paying several wallets the same amount in a day (airdrops, scripted payouts)."""
    return (
        transfers.filter(col("amount") > 0)
        .groupBy("src", "tx_day", "amount")
        .agg(
            count_distinct("dst").alias("receiver_count"),
            count(lit(1)).alias("transfer_count"),
            count_distinct("tx_hash").alias("hash_count"),
            F.min("ts").alias("first_tx_time"),
            F.max("ts").alias("last_tx_time"),
        )
        .filter(col("receiver_count") >= min_receivers)
    )


def find_burst_distributors(
    transfers: DataFrame, receiver_threshold: int = 10
) -> DataFrame:
    """Find days on which a wallet received a few large amounts and sent many small ones."""
    daily_totals = (
        explode_transfer_legs(transfers)
        .groupBy("address", "tx_day")
        .agg(
            count_if(~col("is_out")).alias("in_count"),
            count_if("is_out").alias("out_count"),
            exact.total(when_received("amount")).alias("received"),
            exact.total(when_sent("amount")).alias("sent"),
            count_distinct(when_sent("counterparty")).alias("receiver_count"),
            avg(when_sent("gas_limit")).alias("avg_out_gas_limit"),
        )
    )
    # Cross-multiply instead of dividing so the two means are compared exactly.
    is_mean_sent_lower = exact.multiply(col("sent"), col("in_count")) < exact.multiply(
        col("received"), col("out_count")
    )
    in_amount = exact.to_double(col("received"))
    out_amount = exact.to_double(col("sent"))
    return daily_totals.filter(
        (col("receiver_count") > receiver_threshold) & is_mean_sent_lower
    ).select(
        "address",
        "tx_day",
        "in_count",
        "out_count",
        in_amount.alias("in_amount"),
        out_amount.alias("out_amount"),
        "receiver_count",
        safe_divide(out_amount, in_amount).alias("pass_ratio"),
        "avg_out_gas_limit",
    )
