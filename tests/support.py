"""Shared test helpers for building synthetic data, running DuckDB queries and comparing results."""

import math
import tracemalloc
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Context, Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from chainsift.graph.model import WalletGraph
from chainsift.operators.cleaning import clean_transfers
from chainsift.plans.joins import HOT_KEY_SETTING
from chainsift.queries.sql import build_statement
from chainsift.sources.schemas import RAW_SCHEMA, STANDARD_FIELDS
from chainsift.sources.tables import create_small_table

START_TIMESTAMP = 1_602_547_200
SECONDS_PER_DAY = 86_400

# Force small test tables through the code paths used for large data.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "5"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_stages(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list that is populated on exit with the stage IDs of each job started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    jobs = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs += [
        list(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(group_id)
    ]


def make_payment(
    src: str | None, dst: str | None, amount: int | str = 1, day: int = 0, **overrides
) -> dict:
    """Build a synthetic raw transfer of ``amount`` tokens; ``overrides`` can set any raw column."""
    base_units = Decimal(amount).scaleb(18, Context(prec=100))
    row = {"from_address": src, "to_address": dst, "raw_value": f"{base_units:f}"}
    return (
        row | {"time_stamp": str(START_TIMESTAMP + day * SECONDS_PER_DAY)} | overrides
    )


def make_raw_transfers_df(
    spark: SparkSession, payments: Iterable[dict], first_seq: int = 1
) -> DataFrame:
    """Build raw transfers in the given load order, each in its own transaction by default."""
    rows = []
    for seq, payment in enumerate(payments, first_seq):
        defaults = {"load_seq": seq, "tx_hash": f"h{seq}", "log_index": str(seq)}
        row = (
            defaults | {"token_decimal": "18", "gas": "100", "gas_used": "50"} | payment
        )
        rows.append([row.get(name) for name in RAW_SCHEMA.names])
    return create_small_table(spark, rows, RAW_SCHEMA.toDDL())


def make_transfer_csv(*tx_hashes: str) -> str:
    """Return block explorer CSV text with one synthetic transfer per transaction hash."""
    fields = dict.fromkeys(STANDARD_FIELDS, "1") | {
        "timeStamp": str(START_TIMESTAMP),
        "from": "a",
    }
    rows = [
        (fields | {"hash": tx_hash, "to": tx_hash}).values() for tx_hash in tx_hashes
    ]
    return "\n".join(map(",".join, [fields, *rows]))


def make_clean_transfers_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of cleaned transfers from synthetic payments."""
    return clean_transfers(make_raw_transfers_df(spark, payments))


def make_graph(spark: SparkSession, edges: Iterable[Sequence]) -> WalletGraph:
    """Build a wallet graph from ``(src, dst)`` or ``(src, dst, amount)`` tuples."""
    return WalletGraph.from_transfers(
        make_clean_transfers_df(spark, [make_payment(*edge) for edge in edges])
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_rows_by_key(df: DataFrame, key: str = "address") -> dict:
    """Collect rows into a dictionary indexed by the ``key`` column, which must be unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_column_by_key(df: DataFrame, column: str, key: str = "address") -> dict:
    """Collect one column into a dictionary indexed by the ``key`` column, which must be unique."""
    return {
        row_key: row[column] for row_key, row in collect_rows_by_key(df, key).items()
    }


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by address."""
    return [value for _, value in sorted(collect_column_by_key(df, column).items())]


def make_embeddings_df(
    spark: SparkSession, addresses: Iterable[str], embeddings: np.ndarray
) -> DataFrame:
    """Build a DataFrame that pairs each address with its row of the embedding matrix."""
    pairs = list(zip(addresses, embeddings.tolist(), strict=True))
    return create_small_table(spark, pairs, "address string, embedding array<float>")


def run_sql(tables_dir: str, query_name: str) -> pa.Table:
    """Run the named DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(build_statement(query_name)).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""

    def sort_key(row: Sequence) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [str(value) for value in row if not isinstance(value, float)], floats

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, tables_dir: str, query_name: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the named DuckDB query."""
    expected = run_sql(tables_dir, query_name)
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema} != {expected_schema}"
    assert_same_rows(
        [tuple(row.values()) for row in collect_records(df)],
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
