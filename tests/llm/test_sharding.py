"""Test that the Feistel shuffle is an invertible permutation independent of input order and partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, shiftright

from chainsift.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    stored,
)
from tests.support import collect_records


def assert_shards_balanced(rows, num_shards):
    assert sorted(row["slot"] * num_shards + row["shard"] for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row["shard"] < num_shards for row in rows)


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = sharding.FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(col("id")))
    rows = permuted_df.withColumn(
        "back", permutation.apply(col("to"), inverse=True)
    ).collect()
    assert (
        sorted(row.to for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_positions_round_trip_for_a_trillion_rows(spark):
    position = sharding.FeistelPermutation(10**12 + 7).apply(col("id"))
    recovered_id = sharding.row_at_slot(
        position % 8, shiftright(position, 3), 10**12 + 7, 8
    )
    assert spark.range(10**12, 10**12 + 7).filter(recovered_id != col("id")).isEmpty()


def test_documents_are_shuffled_into_balanced_shards(spark, tables):
    rows = collect_records(queries.shard_slots(spark, tables))
    texts = stored(tables, "documents", "text")
    assert_shards_balanced(rows, 8)
    digests = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == digests
    slots = [row["slot"] for row in sorted(rows, key=lambda row: row["doc_id"])]
    assert abs(np.corrcoef(slots, range(len(slots)))[0, 1]) < 0.1
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.1


def test_edge_case_sharding_is_independent_of_order_and_partitioning(spark, tmp_path):
    sharded_df = sharding.assign_shards(make_documents_df(spark, EDGE_CASE_ROWS), 3)
    rows = collect_records(sharded_df)
    repartitioned_rows = collect_records(
        sharding.assign_shards(
            make_documents_df(spark, EDGE_CASE_ROWS[::-1]).repartition(3), 3
        )
    )
    assert_shards_balanced(rows, 3)
    assert_extra_columns_preserved(rows)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {row["row_no"]: row for row in rows} == {
        row["row_no"]: row for row in repartitioned_rows
    }
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    assert pq.read_table(tmp_path / "shards/shard=0")["slot"].to_pylist() == [
        0,
        1,
        2,
        3,
    ]


def test_empty_input_produces_no_shards(spark):
    assert sharding.assign_shards(make_documents_df(spark, []), 8).isEmpty()
