"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainsift.sources.tables import create_small_table

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "line",
    "strength",
    "copies",
    "position",
    "entries",
    "redacted",
    "a.b",
)


def generate_text(num_words: int, seed: object) -> str:
    """Generate sentences of random words, using letters that cannot spell a PII cue word."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("aioulnktvzgw", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


# Null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (9004, generate_text(30_000, "long")),
    (9005, "x" * 20_000),
    (9006, generate_text(60, "twice")),
    (9006, generate_text(60, "twice")),
    (9007, generate_text(60, "one")),
    (9007, "Ünï côde 漢字 🙂\x0bend"),
    (None, generate_text(60, "nameless")),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with each of ``CONFLICTING_COLUMNS`` set to its name."""
    df = create_small_table(spark, list(rows), "doc_id bigint, text string")
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the extra columns added by :func:`make_documents_df` are unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def stored(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a test table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
