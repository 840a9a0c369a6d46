"""Plan and audit the collection of transfers by block range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from chainsift.functions.numeric import floor_div
from chainsift.functions.parsing import parse_number
from chainsift.operators.cleaning import deduplicate_transfers
from chainsift.plans.joins import lookup
from chainsift.plans.lineage import release_materialised, materialise, pin_measured
from chainsift.plans.ranking import number_rows, with_running_total
from chainsift.sources.pages import Period, parse_entry_time, parse_pages
from chainsift.sources.schemas import conform_to_raw_schema

CHUNK_BLOCKS = 200_000
MAX_TRANSFERS_PER_RANGE = 10_000

_CHUNKS_PER_SEGMENT = 10_000


def _filter_valid_requests(pages: DataFrame) -> DataFrame:
    return pages.filter(col("end_block") >= col("start_block"))


def plan_chunks(runs: DataFrame, chunk_blocks: int = CHUNK_BLOCKS) -> DataFrame:
    """Split each run, ``run_start`` to ``run_end``, into block chunks; the last may be shorter."""
    # Split into segments first to keep the generated arrays small, even for very long runs.
    segment_blocks = chunk_blocks * _CHUNKS_PER_SEGMENT
    segment_starts = sequence("run_start", "run_end", lit(segment_blocks))
    segment_end = least(col("stretch") + (segment_blocks - 1), col("run_end"))
    chunk_starts = sequence("stretch", segment_end, lit(chunk_blocks))
    chunk_end = least(col("chunk_start") + (chunk_blocks - 1), col("run_end"))
    return (
        runs.withColumn("stretch", explode(segment_starts))
        .withColumn("chunk_start", explode(chunk_starts))
        .select("run_id", "chunk_start", chunk_end.alias("chunk_end"))
    )


def build_chunk_log(
    pages: DataFrame, period: Period, chunk_blocks: int = CHUNK_BLOCKS
) -> DataFrame:
    """Return page, entry and in-period entry counts and a status per run and planned chunk.

    The status is 'missing' if there are no pages, 'ok' if there are entries, 'empty' if the
    explorer reported no results, and 'failed' otherwise.
    """
    requests = _filter_valid_requests(pages)
    runs = materialise(
        requests.groupBy("run_id").agg(
            F.min("start_block").alias("run_start"), F.max("end_block").alias("run_end")
        )
    )
    chunk_start = (
        col("start_block") - (col("start_block") - col("run_start")) % chunk_blocks
    )
    entries_in_period = F.filter(
        "entries", lambda entry: period.holds(parse_entry_time(entry))
    )
    chunk_stats = (
        lookup(
            parse_pages(requests).select(
                "run_id",
                "start_block",
                "outcome",
                size("entries").alias("entry_count"),
                size(entries_in_period).alias("kept_count"),
            ),
            runs,
            "run_id",
        )
        .groupBy("run_id", chunk_start.alias("chunk_start"))
        .agg(
            count(lit(1)).alias("page_count"),
            F.sum("entry_count").alias("entry_count"),
            F.sum("kept_count").alias("kept_count"),
            bool_or(col("outcome") == "empty").alias("said_empty"),
        )
    )
    status = (
        when(col("page_count") == 0, "missing")
        .when(col("entry_count") > 0, "ok")
        .when(col("said_empty"), "empty")
        .otherwise("failed")
    )
    count_columns = ["page_count", "entry_count", "kept_count"]
    return (
        plan_chunks(runs, chunk_blocks)
        .join(chunk_stats, ["run_id", "chunk_start"], "left")
        .fillna(0, count_columns)
        .select(
            "run_id", "chunk_start", "chunk_end", *count_columns, status.alias("status")
        )
    )


def find_coverage_gaps(pages: DataFrame) -> DataFrame:
    """Find the block ranges within each run that none of its requests cover.

    When a run's starts and ends are sorted independently, no request covers the blocks between the
    n-th end and the (n+1)-th start, regardless of overlap. Two rankings can therefore replace a
    sequential scan of the run.
    """
    bounds = (
        _filter_valid_requests(pages)
        .groupBy("run_id", col("start_block").alias("request"))
        .agg(F.min("start_block").alias("start"), F.max("end_block").alias("end"))
        .unpivot(["run_id", "request"], ["start", "end"], "side", "block")
    )
    is_start = col("side") == "start"
    return (
        number_rows(bounds, ["block", "request"], "place", by=["run_id", "side"])
        .groupBy(
            "run_id", (col("place") - is_start.cast("bigint")).alias("closed_requests")
        )
        .agg(
            F.max(when(~is_start, col("block"))).alias("covered_to"),
            F.max(when(is_start, col("block") - 1)).alias("gap_end"),
        )
        .filter(col("gap_end") > col("covered_to"))
        .select(
            "run_id",
            (col("covered_to") + 1).alias("gap_start"),
            "gap_end",
            (col("gap_end") - col("covered_to")).alias("block_count"),
        )
    )


def count_transfers_per_block(raw: DataFrame) -> DataFrame:
    """Count deduplicated transfers per ``block``, skipping unparseable block numbers."""
    return (
        deduplicate_transfers(conform_to_raw_schema(raw))
        .groupBy(parse_number(col("block_number")).alias("block"))
        .agg(count(lit(1)).alias("transfers"))
        .filter(col("block").isNotNull())
    )


def _build_candidate_ranges(block_counts: DataFrame, capacity: int) -> DataFrame:
    """Build the candidate range starting at each block.

    ``opens`` and ``closes`` are the cumulative transfer counts before the range and at its end. A
    range ends at the last block that fits entirely within ``capacity``. That block is found with an
    as-of join, bucketed by running total so each bucket holds at most ``3 * capacity`` rows.
    """
    running_totals = materialise(
        with_running_total(block_counts, ["block"], "transfers", "through")
    )
    start_offset = col("through") - col("transfers")
    range_end = struct(col("through").alias("closes"), col("block").alias("last_block"))
    bucket = floor_div(col("through"), capacity)
    range_ends = running_totals.select(
        explode(array(bucket - 1, bucket)).alias("bucket"),
        col("through").alias("at"),
        range_end.alias("end"),
    )
    probes = running_totals.select(
        floor_div(start_offset, capacity).alias("bucket"),
        (start_offset + capacity).alias("at"),
        start_offset.alias("opens"),
        range_end.alias("alone"),
    )
    cumulative_window = Window.partitionBy("bucket").orderBy("at")
    return (
        range_ends.unionByName(probes, allowMissingColumns=True)
        .withColumn("end", greatest(F.max("end").over(cumulative_window), col("alone")))
        .filter(col("opens").isNotNull())
        .select("opens", col("alone.last_block").alias("first_block"), "end.*")
    )


def _select_consecutive_ranges(candidates: DataFrame) -> DataFrame:
    """Select and number consecutive ranges from the first candidate, using pointer doubling."""
    state, metrics = pin_measured(
        candidates.select(
            "opens",
            col("closes").alias("jump"),
            when(col("opens") == 0, lit(1).cast("bigint")).alias("range_no"),
        ),
        ranges=count("range_no"),
    )
    stride = 1
    while metrics["ranges"] == stride:
        successors = state.select(
            col("opens").alias("jump"), col("jump").alias("double_jump")
        )
        reached = state.filter(col("range_no").isNotNull()).select(
            col("jump").alias("opens"), (col("range_no") + stride).alias("reached_no")
        )
        # Give each pointer past the last range a unique negative join key to avoid skew.
        next_state = (
            state.join(successors, "jump", "left")
            .join(reached, "opens", "left")
            .select(
                "opens",
                coalesce("double_jump", -1 - col("opens")).alias("jump"),
                coalesce("range_no", "reached_no").alias("range_no"),
            )
        )
        previous_state = state
        state, metrics = pin_measured(next_state, ranges=count("range_no"))
        release_materialised(previous_state)
        stride *= 2
    return state.filter(col("range_no").isNotNull()).select("opens", "range_no")


def split_block_ranges(
    block_counts: DataFrame, capacity: int = MAX_TRANSFERS_PER_RANGE
) -> DataFrame:
    """Pack blocks, in order, into ranges of at most ``capacity`` transfers.

    Blocks are never split; a block that exceeds the capacity gets its own range. The result matches
    a sequential greedy scan, but the number of iterations is logarithmic in the number of ranges.
    """
    candidates = materialise(_build_candidate_ranges(block_counts, capacity))
    return candidates.join(_select_consecutive_ranges(candidates), "opens").select(
        "range_no",
        "first_block",
        "last_block",
        (col("closes") - col("opens")).alias("transfer_count"),
    )
