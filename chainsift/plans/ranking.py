"""Exact ranks, running totals and order statistics that scale to large or skewed groups."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
)

from chainsift.plans.joins import lookup
from chainsift.plans.lineage import materialise, row_count

Ordering = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SKETCH_ACCURACY = 10_000


def _range_partition(df: DataFrame, order_by: Ordering, by: Sequence[str]) -> DataFrame:
    """Sort rows into range partitions of similar size; a large group spans several partitions."""
    partitioned_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    position_columns = {
        "_table": lit(0),
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return materialise(partitioned_df.withColumns(position_columns))


def _with_range_totals(
    partitioned_df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's total ``weight`` over preceding partitions and over all partitions."""
    partition_stats = partitioned_df.groupBy("_table", *by, "_range").agg(
        F.sum(weight).alias("_weight"), F.min("_row").alias("_first_row")
    )
    # These windows process one row per range partition, regardless of group size.
    window = Window.partitionBy("_table", *by)
    totals = partition_stats.select(
        *by,
        "_range",
        "_first_row",
        (F.sum("_weight").over(window.orderBy("_range")) - col("_weight")).alias(
            "_before"
        ),
        F.sum("_weight").over(window).alias("_total"),
    )
    return lookup(partitioned_df, totals, [*by, "_range"])


def number_rows(
    df: DataFrame,
    order_by: Ordering,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Add a bigint row number as ``output_col``, counting from ``start`` within each ``by`` group.

    ``order_by`` must break all ties, and the ``by`` columns must not contain nulls. If given,
    ``size`` names an additional column holding the group's row count.
    """
    partitioned_df = _with_range_totals(_range_partition(df, order_by, by), by, lit(1))
    row_number = col("_before") + col("_row") - col("_first_row") + start
    group_size = [col("_total").alias(size)] if size else []
    return partitioned_df.select(*df.columns, row_number.alias(output_col), *group_size)


def with_running_total(
    df: DataFrame, order_by: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``; ``order_by`` must break all ties."""
    partitioned_df = _with_range_totals(
        _range_partition(df, order_by, ()), (), col(value_col)
    )
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy("_row"))
    return partitioned_df.select(
        *df.columns, (col("_before") + local_sum).alias(output_col)
    )


def get_nth_smallest(
    materialised_df: DataFrame,
    column: str,
    index: int,
    to_numeric: Callable[[Column], Column] = lit,
) -> Any:
    """Return the value at the zero-based ``index`` of a non-null column in ascending order.

    A quantile sketch bounds the value and only rows within those bounds are ranked, so the result
    is exact without shuffling or writing the full table. Returns ``None`` if ``index`` is out of
    range. ``to_numeric`` must be a non-decreasing mapping from values to numbers.
    """
    count = row_count(materialised_df)
    if not 0 <= index < count:
        return None
    values = materialised_df.select(col(column).alias("value"))
    numeric_value = to_numeric(col("value")).cast("double")
    if count > _SKETCH_ACCURACY:
        error_margin = 3 / _SKETCH_ACCURACY
        quantiles = [
            max(index / count - error_margin, 0.0),
            min(index / count + error_margin, 1.0),
        ]
        low, high = values.agg(
            percentile_approx(numeric_value, quantiles, _SKETCH_ACCURACY)
        ).first()[0]
        in_bounds = numeric_value.between(low, high)
        count_below, count = values.agg(
            count_if(numeric_value < low), count_if(in_bounds)
        ).first()
        values = values.filter(in_bounds)
        index = index - count_below
    if count <= _SKETCH_ACCURACY:
        return values.orderBy("value").offset(index).first()[0]
    cumulative_counts = with_running_total(
        values.groupBy("value").count(), ["value"], "count", "so_far"
    )
    return (
        cumulative_counts.filter(col("so_far") > index).agg(F.min("value")).first()[0]
    )


def top_k(
    df: DataFrame, order_by: Ordering, rank_col: str, by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a one-based int ``rank_col``.

    Spark's window group limit keeps at most ``k`` rows per group in each task before the shuffle,
    which mitigates skew. If ``k`` exceeds the session's threshold for that optimisation, fall back
    to range-partitioned row numbering.
    """
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    ranked_df = number_rows(
        df.withColumn("_group", struct(*by)), order_by, rank_col, ["_group"], 1
    )
    return (
        ranked_df.filter(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("int"))
        .drop("_group")
    )


def first_per_group(df: DataFrame, order_by: Ordering, by: Sequence[str]) -> DataFrame:
    """Return the first row per group by ``order_by``, treating null keys as equal."""
    return top_k(df, order_by, "_rank", by, 1).drop("_rank")
