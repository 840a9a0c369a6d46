"""Tests for checkpointing, salted joins, ranking, aggregation and the resulting query plans."""

import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    desc,
    lit,
    raise_error,
    spark_partition_id,
    struct,
)

from chainsift.operators.cleaning import clean_transfers
from chainsift.operators.edges import directed_edges
from chainsift.plans import lineage
from chainsift.plans.joins import (
    Adjacency,
    HotKeys,
    fits_broadcast,
    grid_join,
    lookup,
    sift,
)
from chainsift.plans.parallel import run_concurrently
from chainsift.plans.ranking import (
    number_rows,
    with_running_total,
    top_k,
    get_nth_smallest,
)
from chainsift.plans.sums import PARTIAL_SCHEMA, tree_sum
from chainsift.sources.tables import read_table, create_small_table
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return 200 identical rows with key 0, 50 with a null key, and 50 with unique keys."""
    rows = (
        [(0, 0)] * 200 + [(None, i) for i in range(50)] + [(i, i) for i in range(1, 51)]
    )
    return create_small_table(spark, rows, "key bigint, value bigint")


def test_checkpoints_are_written_to_configured_directory(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {lineage.CHECKPOINT_SETTING: str(tmp_path)}):
            checkpointed_df, metrics = lineage.pin_measured(
                spark.range(10), top=F.max("id")
            )
    files = [Path(urlparse(uri).path) for uri in checkpointed_df.inputFiles()]
    assert files and all(tmp_path in path.parents for path in files)
    assert (lineage.row_count(checkpointed_df), metrics) == (10, {"top": 9})
    assert lineage.materialise(checkpointed_df) is checkpointed_df
    lineage.release_materialised(checkpointed_df)
    assert tmp_path.exists() and not any(path.exists() for path in files)


def test_pinned_result_releases_intermediate_checkpoints_from_worker_threads(spark):
    input_df = lineage.materialise(spark.range(3))
    intermediate_dfs = []

    @lineage.pinned_result
    def build_union():
        intermediate_dfs.extend(
            run_concurrently(
                spark, lambda: lineage.materialise(input_df.filter("id > 0"))
            )
        )
        return lineage.materialise(input_df).union(intermediate_dfs[0])

    def checkpoint_exists(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    with lineage.temporary_pins():
        result_df = build_union()
        assert (result_df.count(), checkpoint_exists(intermediate_dfs[0])) == (5, False)
    assert checkpoint_exists(input_df) and not checkpoint_exists(result_df)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=lineage.CHECKPOINT_SETTING):
        lineage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("salt_by", [(), ("value",)])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, skewed, how, salt_by):
    tags = [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    lookup_df = create_small_table(spark, tags, "key bigint, tag string")
    joined_df = lookup(skewed, lookup_df, "key", how, salt_by)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_lookup_with_known_hot_keys_does_not_evaluate_large_side(spark, skewed):
    failing_df = skewed.filter(raise_error(col("value").cast("string")).isNull())
    with settings(spark, LARGE_DATA_CONF):
        hot_keys = HotKeys.of(skewed, "key")
        lookup(failing_df, spark.range(60).toDF("key"), "key", hot=hot_keys)
        renamed_df = lookup(
            skewed.toDF("id", "value"), spark.range(60), "id", hot=hot_keys
        )
        assert hot_keys.exist() and renamed_df.count() == 250


def test_fits_broadcast_uses_in_memory_size_for_compressible_data(spark):
    zeros = array_repeat(struct(lit("0" * 100), array(lit(0.0))), 100)
    assert not fits_broadcast(
        lineage.materialise(spark.range(2_000).select(zeros.alias("zeros")))
    )
    assert fits_broadcast(
        lineage.materialise(spark.range(200).select(zeros.alias("zeros")))
    )


def test_sift_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = sift(spark.range(100_000), spark.range(0, 100_000, 50), "id")
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(0, 100_000, 50)) and len(retained_ids) < 2_020


def test_joins_spread_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF | NO_COALESCE_CONF):
        joined_df = lookup(skewed, spark.range(60).toDF("key"), "key")
        partition_counts = (
            joined_df.groupBy("key", spark_partition_id()).count().collect()
        )
        with Adjacency(skewed, "key") as adjacency:
            adjacency_joined_df = adjacency.join(spark.range(60).toDF("key"))
            partition_counts += (
                adjacency_joined_df.groupBy("key", spark_partition_id())
                .count()
                .collect()
            )
    assert sum(row["count"] for row in partition_counts) == 2 * 250
    assert max(row["count"] for row in partition_counts) < 100


@pytest.mark.usefixtures("any_size")
def test_grid_join_spreads_two_sided_skew_across_partitions(spark):
    left_df = spark.range(40).selectExpr("if(id < 30, 0, id) AS key", "id AS before")
    right_df = spark.range(50).selectExpr("if(id < 20, 0, id) AS key", "id AS after")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = grid_join(left_df, right_df, "key").select("key", "before", "after")
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert max(row["count"] for row in partition_counts) < 300


@pytest.mark.usefixtures("any_size")
def test_row_numbers_and_running_totals_continue_across_range_partitions(spark):
    rows = [(min(i % 5, 1), i * 37 % 11, i) for i in range(200)]
    scores_df = create_small_table(spark, rows, "team int, score int, id int")
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = number_rows(
            scores_df, [desc("score"), "id"], "rank", ["team"], start=1, size="n"
        )
        totals = (
            with_running_total(scores_df, ["id"], "score", "so_far")
            .orderBy("id")
            .collect()
        )
    teams = [
        sorted((r for r in rows if r[0] == team), key=lambda r: -r[1])
        for team in (0, 1)
    ]
    expected = [
        (*row, rank, len(team)) for team in teams for rank, row in enumerate(team, 1)
    ]
    assert_same_rows(ranked_df.collect(), expected)
    assert [row.so_far for row in totals] == list(
        itertools.accumulate(row[1] for row in rows)
    )


def test_get_nth_smallest_is_exact_without_checkpointing(spark, monkeypatch):
    values_df = lineage.materialise(
        spark.range(90_000).selectExpr("if(id % 3 = 0, 50000, id) AS value")
    )
    expected = sorted(50_000 if i % 3 == 0 else i for i in range(90_000))
    assert get_nth_smallest(values_df, "value", 60_000) == expected[60_000]
    monkeypatch.delattr(lineage, "pin_measured")
    for position in (0, 9_999, 20_001, 89_999):
        assert get_nth_smallest(values_df, "value", position) == expected[position]
    assert (
        get_nth_smallest(values_df, "value", -1)
        is get_nth_smallest(values_df, "value", 90_000)
        is None
    )


def test_top_k_is_unchanged_with_window_group_limit_disabled(spark, skewed):
    distinct_df = skewed.distinct()
    expected = top_k(distinct_df, ["value"], "rank", ["key"], 3).collect()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}):
        assert_same_rows(
            top_k(distinct_df, ["value"], "rank", ["key"], 3).collect(), expected
        )


def test_tree_sum_handles_more_partials_than_fan_in(spark):
    rows = [(i, np.array([1.0, i]).tobytes()) for i in range(150)]
    assert tree_sum(create_small_table(spark, rows, PARTIAL_SCHEMA), 5000).tolist() == [
        150,
        11_175,
    ]


def test_cleaning_partially_deduplicates_before_shuffle_and_prunes_columns(
    spark, small_tables, capsys
):
    edges_df = directed_edges(
        clean_transfers(read_table(spark, small_tables, "token_transfers"))
    )
    plan = get_query_plan(edges_df, capsys)
    assert plan.count("Exchange") == 2
    assert "Partial" in plan[plan.rindex("Exchange") :]
    assert "Python" not in plan
    assert "input_data" not in get_query_plan(edges_df, capsys, "formatted")
