"""Replay a stored raw table through the streaming jobs in bounded batches, in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from chainsift.sources.schemas import conform_to_raw_schema
from chainsift.streaming.intake import TransferIntake
from chainsift.streaming.views import IncrementalView


def split_into_batches(raw_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into at most ``num_batches`` consecutive ``load_seq`` ranges of similar size."""
    quantiles = [i / num_batches for i in range(num_batches)]
    bounds = raw_df.agg(percentile_approx("load_seq", quantiles)).first()[0] or []
    seq = col("load_seq")
    below_bounds = [
        lit(False),
        *[seq < bound for bound in sorted(set(bounds))[1:]],
        lit(True),
    ]
    return [
        raw_df.filter(~below_start & below_end)
        for below_start, below_end in pairwise(below_bounds)
    ]


def backfill(
    raw_df: DataFrame,
    intake: TransferIntake,
    *views: IncrementalView,
    num_batches: int = 2
) -> None:
    """Write ``raw_df`` to the inbox in batches, updating the intake and views after each one."""
    for batch_df in split_into_batches(conform_to_raw_schema(raw_df), num_batches):
        batch_df.write.mode("append").parquet(intake.inbox)
        intake.catch_up()
        for view in views:
            view.catch_up()
