"""Tests for late duplicates, late-arriving transfers and restarts in the streams and the monitor."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException
from chainsift.sources.batches import AppendTable
from chainsift.sources.tables import read_table
from chainsift.streaming import views
from chainsift.streaming.intake import TransferIntake
from tests.support import (
    SECONDS_PER_DAY,
    START_TIMESTAMP,
    collect_column_by_key,
    make_payment,
    make_raw_transfers_df,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that ingests payments and refreshes a view, using new instances to simulate a restart."""
    start_load_seqs = itertools.count(1, 100)

    def ingest_and_refresh(view_class, *payments):
        intake = TransferIntake(spark, f"{tmp_path}/inbox", str(tmp_path))
        if payments:
            make_raw_transfers_df(spark, payments, next(start_load_seqs)).write.mode(
                "append"
            ).parquet(intake.inbox)
        view = view_class(intake)
        intake.catch_up()
        view.catch_up()
        return view.read()

    return ingest_and_refresh


def inject_failure_after_write(patch, table_name):
    """Make the job fail immediately after it writes a batch to the given table."""
    original_write = AppendTable.write

    def write_then_fail(table, rows, batch):
        original_write(table, rows, batch)
        if table.path.endswith(table_name):
            raise RuntimeError("stopped for the test")

    patch.setattr(AppendTable, "write", write_then_fail)


def test_deduplication_uses_first_occurrence_across_batches(spark, tmp_path, arrive):
    accepted_key = {"tx_hash": "good", "log_index": None}
    rejected_key = {"tx_hash": None, "log_index": None}
    arrive(
        views.DailyAmounts,
        make_payment("a", "b", 1, **accepted_key),
        make_payment("a", "a", 2, **rejected_key),
    )
    daily_amounts_df = arrive(
        views.DailyAmounts,
        make_payment("a", "b", 4, **accepted_key),
        make_payment("a", "b", 8, **rejected_key),
        make_payment("a", "c", 16),
    )
    assert daily_amounts_df.drop("tx_day").collect() == [("a", 2, 17, 16)]
    quarantine_df = AppendTable(spark, f"{tmp_path}/quarantine").read()
    assert collect_column_by_key(quarantine_df, "first_load_seq", "load_seq") == {
        2: None,
        101: 1,
        102: 2,
    }


def test_netted_edge_direction_follows_net_balance(arrive):
    assert arrive(views.NettedEdges, make_payment("a", "b", 5, day=9)).collect() == [
        ("a", "b", 5, 1, START_TIMESTAMP + 9 * SECONDS_PER_DAY)
    ]
    assert arrive(views.NettedEdges, make_payment("b", "a", 5)).collect() == [
        ("b", "a", 0, 0, START_TIMESTAMP)
    ]


def test_late_transfer_retracts_alert(arrive):
    history = [
        make_payment("a", "b", "0.1", day=1),
        make_payment("a", "b", "0.2", day=2),
    ]
    payment_at_threshold = make_payment("a", "b", "0.3", day=3)
    assert arrive(views.SpikeAlerts, *history, payment_at_threshold).isEmpty()
    (alert,) = arrive(views.SpikeAlerts, make_payment("a", "b", "0.2", day=3)).collect()
    assert alert[2:] == pytest.approx((0.5, 2, 0.15, 0.05))
    assert arrive(views.SpikeAlerts, make_payment("a", "b", 1, day=0)).isEmpty()


@pytest.mark.parametrize("table_name", ["identities", "wallet_totals"])
def test_stream_processes_transfers_exactly_once_after_failure(
    arrive, monkeypatch, table_name
):
    arrive(views.WalletTotals, make_payment("a", "b", 1))
    expect_failure = pytest.raises(StreamingQueryException, match="for the test")
    with monkeypatch.context() as patch, expect_failure:
        inject_failure_after_write(patch, table_name)
        arrive(views.WalletTotals, make_payment("a", "b", 2))
    totals_df = arrive(views.WalletTotals, make_payment("a", "b", 4))
    assert collect_column_by_key(totals_df, "total_out_amount") == {"a": 7, "b": 0}
