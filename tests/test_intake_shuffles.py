"""Test that ingestion shuffles only rows that have duplicates."""

from pyspark.sql.functions import col, explode, lit

from chainsift.jobs.intake import RawTransferStore
from chainsift.operators.cleaning import validate_transfers
from tests.support import LARGE_DATA_CONF, make_payment, make_raw_transfers_df, settings

# Disable AQE so the executed plan can be traversed as a plain tree.
LARGE_DATA_NO_AQE_CONF = {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
PAYMENTS = [make_payment("a", f"b{i}", 1) for i in range(300)]


def count_shuffled_rows(executed_df):
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(executed_df._jdf.queryExecution().executedPlan())


def test_validation_joins_only_candidate_duplicates(spark):
    raw_df = make_raw_transfers_df(spark, PAYMENTS)
    duplicates_df = raw_df.filter("load_seq <= 3").withColumn(
        "load_seq", col("load_seq") + 1000
    )
    with settings(spark, LARGE_DATA_NO_AQE_CONF):
        validated_df = validate_transfers(raw_df.union(duplicates_df)).select(
            "load_seq", "reason", "first_load_seq"
        )
        actual = sorted(validated_df.collect())
    first_occurrences = [(seq, None, None) for seq in range(1, 301)]
    assert actual == first_occurrences + [
        (1000 + seq, "repeat", seq) for seq in (1, 2, 3)
    ]
    assert count_shuffled_rows(validated_df) < 30


def test_reading_merged_store_shuffles_only_changed_rows(spark, tmp_path):
    raw_df = make_raw_transfers_df(spark, PAYMENTS)
    store = RawTransferStore(spark, str(tmp_path))
    pagination_columns = {"page_id": explode(lit([1, 2])), "position": col("load_seq")}
    with settings(spark, LARGE_DATA_NO_AQE_CONF):
        store.create(raw_df.filter("load_seq <= 298"))
        store.merge(
            raw_df.filter("load_seq > 296")
            .withColumns(pagination_columns)
            .drop("load_seq")
        )
        merged_df = store.read().select("load_seq", "origin")
        actual = sorted(merged_df.collect())
    assert actual == list(enumerate(["stored"] * 296 + ["both"] * 2 + ["new"] * 2, 1))
    assert count_shuffled_rows(merged_df) < 30
