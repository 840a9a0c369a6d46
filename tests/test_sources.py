"""Tests for block explorer API pages, CSV exports and incrementally written tables."""

import csv
import io
import json
from decimal import Decimal

from chainsift.jobs import intake
from chainsift.sources import exports, pages
from chainsift.sources.batches import AppendTable, UpsertTable
from chainsift.sources.deliveries import ingest_new_csv_files
from chainsift.sources.schemas import STANDARD_FIELDS
from chainsift.sources.tables import (
    read_csv,
    read_table,
    read_transfer_csv,
    create_small_table,
)
from tests.support import (
    START_TIMESTAMP,
    collect_column_by_key,
    collect_rows_by_key,
    make_payment,
    make_raw_transfers_df,
    collect_records,
    settings,
    make_transfer_csv,
)

EXPORT_SCHEMA = "file_id bigint, file_name string, csv_text string"


def make_api_entry(tx_hash, offset_seconds=0, **fields):
    return {
        "hash": tx_hash,
        "timeStamp": str(START_TIMESTAMP + offset_seconds),
        "value": "25",
    } | fields


def make_response_body(*entries):
    return json.dumps({"status": "1", "message": "OK", "result": entries})


def make_pages_df(spark, bodies, first_id=1):
    return create_small_table(
        spark, list(enumerate(bodies, first_id)), "page_id bigint, body string"
    )


def make_exports_df(spark, *csv_texts):
    return create_small_table(
        spark,
        [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(csv_texts)],
        EXPORT_SCHEMA,
    )


def test_only_well_formed_successful_pages_have_entries(spark):
    valid_body = make_response_body(make_api_entry("a"))
    # Synthetic responses, most of them deliberately invalid.
    cases = {
        valid_body: "ok",
        f" {valid_body}\n": "ok",
        make_response_body(): "empty",
        '{"status": "0", "result": []}': "empty",
        '{"status": "1", "result": "slow down"}': "failed",
        '{"result": "slow down", "status": "0"}': "failed",
        valid_body.replace('"1"', '"0"', 1): "failed",
        valid_body.replace('"1"', "1", 1): "failed",
        "{}": "failed",
        valid_body[:-1]: "malformed",
        valid_body[:-9]: "malformed",
        valid_body + "}": "malformed",
        valid_body + " trailing": "malformed",
        valid_body + valid_body: "malformed",
        valid_body.replace('"', "'"): "malformed",
        f"[{valid_body}]": "malformed",
        "<html>": "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
    }
    parsed_pages = collect_records(
        pages.parse_pages(make_pages_df(spark, cases)).orderBy("page_id")
    )
    assert [page["outcome"] for page in parsed_pages] == list(cases.values())
    assert [len(page["entries"]) for page in parsed_pages] == [
        int(outcome == "ok") for outcome in cases.values()
    ]


def test_collect_keeps_first_occurrence_within_period(spark, tmp_path):
    end_offset = 1_722_988_800 - START_TIMESTAMP
    bodies = [
        make_response_body(
            make_api_entry("a", -1),
            make_api_entry("b", end_offset),
            make_api_entry("c", end_offset + 1),
            5,
            None,
            make_api_entry(None, to=" X "),
        ),
        make_response_body(
            make_api_entry("a", tokenDecimal="1"),
            make_api_entry("b"),
            make_api_entry(None),
            make_api_entry("big", value="9" * 21),
        ),
        "<html>",
    ]
    for _ in range(2):
        transfers_df = intake.collect(
            make_pages_df(spark, bodies), pages.STUDY_PERIOD, str(tmp_path)
        )
    assert collect_column_by_key(transfers_df, "page_id", "tx_hash") == {
        "a": 2,
        "b": 1,
        None: 1,
        "big": 2,
    }
    assert collect_column_by_key(transfers_df, "amount", "tx_hash") == {
        "a": Decimal("2.5"),
        "b": 25,
        None: 25,
        "big": None,
    }
    written_rows = collect_records(
        read_transfer_csv(spark, f"{tmp_path}/transfers").orderBy("load_seq")
    )
    assert [row["tx_hash"] for row in written_rows] == ["b", None, "a", "big"]
    assert written_rows[1]["to_address"] == " X "
    unusable_pages_df = spark.read.parquet(f"{tmp_path}/unusable_pages")
    assert [row.page_id for row in unusable_pages_df.collect()] == [3]


def test_incremental_and_repeated_upserts_give_same_result(spark, tmp_path):
    raw_df = make_raw_transfers_df(
        spark,
        [
            make_payment("a", "b", tx_hash=tx_hash, log_index=None)
            for tx_hash in ("x", "x", "y")
        ],
    )
    bodies = [
        make_response_body(
            make_api_entry("x", to="other"), make_api_entry("z", to="first")
        ),
        make_response_body(make_api_entry("z"), make_api_entry(None)),
    ]
    incremental_batches = [
        make_pages_df(spark, bodies[:1]),
        make_pages_df(spark, bodies[1:], 2),
    ]
    for scenario, batches in {
        "twice": [make_pages_df(spark, bodies)] * 2,
        "steps": incremental_batches,
    }.items():
        # Simulate the partial output of an interrupted upsert.
        (tmp_path / scenario / "raw_transfers/batch=1").mkdir(parents=True)
        (tmp_path / scenario / "raw_transfers/batch=1/part-0.parquet").write_text(
            "cut off"
        )
        for batch_df in batches:
            merged_df = intake.upsert_collected(
                raw_df, batch_df, pages.STUDY_PERIOD, f"{tmp_path}/{scenario}"
            )
        stored_df = merged_df.select("load_seq", "tx_hash", "to_address", "origin")
        assert stored_df.sort("load_seq").collect() == [
            (1, "x", "b", "both"),
            (3, "y", "b", "stored"),
            (4, "z", "first", "new"),
            (5, None, None, "new"),
        ]


def test_export_parsing_matches_csv_module(spark, tables):
    # Synthetic files covering CSV edge cases, appended after the real exports.
    edge_cases = [
        '\ufeffa,"b,c"\r\n\r\n"x ""y""","line\r\n\r\nbreak"\r\n,\r\n',
        'a,b\n1,"cut off',
        'a,b\n5" disk,2\n"",\n \n1,2,3\n\n',
        'a\n"' + 'long "" text, ' * 8_000 + '"',
        "a,b",
        "\n\n",
        "",
        None,
    ]
    csv_texts = [
        row.csv_text for row in read_table(spark, tables, "transfer_exports").collect()
    ] + edge_cases
    parsed_files = collect_records(
        exports.parse_exports(make_exports_df(spark, *csv_texts)).orderBy("file_id")
    )
    for text, parsed_file in zip(csv_texts, parsed_files, strict=True):
        stream = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        header, *rows = [row for row in csv.reader(stream) if row] or [[]]
        assert (parsed_file["header"], parsed_file["records"]) == (header, rows)


def test_export_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.csv").write_text(
        "hash,from,value,gas,note\nh1, AB ,7,9,x\nshort\n"
    )
    (tmp_path / "in/two.csv").write_text(
        "timeStamp,Hash,tokenDecimal,value,hash\nn/a,no,1,15,h2\n"
    )
    (tmp_path / "in/readme.txt").write_text("hash\nignored\n")
    rows_by_hash = collect_rows_by_key(
        intake.load_export_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out"), "tx_hash"
    )
    sorted_rows = [row for _, row in sorted(rows_by_hash.items())]
    assert [
        (row["src"], row["ts"], row["amount"], row["gas_used"]) for row in sorted_rows
    ] == [
        ("ab", None, 7, 9),
        (None, None, Decimal("1.5"), 0),
    ]
    malformed_df = spark.read.parquet(f"{tmp_path}/out/malformed_records").drop(
        "file_id"
    )
    assert malformed_df.collect() == [("one.csv", 2, ["short"])]


def test_schema_report(spark):
    standard_fields = list(STANDARD_FIELDS)
    exports_df = make_exports_df(
        spark,
        ",".join(reversed(standard_fields)),
        "logIndex, to,hash\n1,2,3\n4\n",
        None,
    )
    assert exports.build_schema_report(exports.parse_exports(exports_df)).orderBy(
        "file_id"
    ).collect() == [
        (0, [], [], 0, 0, True),
        (
            1,
            [name for name in standard_fields if name != "hash"],
            ["logIndex", " to"],
            1,
            1,
            False,
        ),
        (2, standard_fields, [], 0, 0, False),
    ]


def test_committed_batch_is_not_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id, num_rows in ((0, 2), (1, 3), (1, 50)):
        table.write(spark.range(num_rows), batch_id)
    assert (table.read().count(), table.read(before=1).count(), table.next_batch()) == (
        5,
        2,
        2,
    )


def test_upserts_replace_rows_across_compacted_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, keys in enumerate([["a", None], ["b"], ["a"], [None]]):
        table.write(
            create_small_table(
                spark, [(key, batch_id) for key in keys], "key string, seen int"
            ),
            batch_id,
        )
    assert collect_column_by_key(table.read(), "seen", "key") == {
        "a": 2,
        "b": 1,
        None: 3,
    }
    assert collect_column_by_key(table.read(before=2), "seen", "key") == {
        "a": 0,
        "b": 1,
        None: 0,
    }
    assert not any("batch=1" in uri for uri in table.read().inputFiles())
    assert table.fetch(create_small_table(spark, [["b"]], "key string")).collect() == [
        ("b", 1)
    ]
    assert table.superseded() == [f"{tmp_path}/batch=1"]


def test_fetching_few_keys_avoids_full_table_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.write(
        spark.range(1_000_000, numPartitions=1).selectExpr("id AS key", "id AS seen"), 0
    )
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_read_before = storage_stats.getLong("bytesRead")
    fetched_rows = table.fetch(
        create_small_table(spark, [[5], [777_777], [-1]], "key bigint")
    ).collect()
    assert sorted(fetched_rows) == [(5, 5), (777_777, 777_777)]
    table_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert storage_stats.getLong("bytesRead") - bytes_read_before < table_bytes / 4


def test_csv_is_split_into_partitions_unless_values_are_multiline(spark, tmp_path):
    lines = ["hash,input", *[f'h{i},"a,""b"' for i in range(300)]]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    (tmp_path / "broken.csv").write_text("\n".join([*lines, 'last,"two\nlines"']))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_csv(spark, f"{tmp_path}/plain.csv").rdd.getNumPartitions() > 3
        plain_rows = collect_records(
            read_transfer_csv(spark, f"{tmp_path}/plain.csv").orderBy("load_seq")
        )
        multiline_rows = collect_records(
            read_transfer_csv(spark, f"{tmp_path}/broken.csv").orderBy("load_seq")
        )
    assert [row["tx_hash"] for row in plain_rows] == [f"h{i}" for i in range(300)]
    assert (
        multiline_rows[:-1] == plain_rows
        and multiline_rows[-1]["input_data"] == "two\nlines"
    )


def test_csv_ingestion_continues_load_seq_and_loads_each_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest():
        return collect_column_by_key(
            ingest_new_csv_files(spark, str(inbox), f"{tmp_path}/store"),
            "tx_hash",
            "load_seq",
        )

    assert ingest() == {}
    (inbox / "b.csv").write_text(make_transfer_csv("b0", "b1"))
    assert ingest() == {0: "b0", 1: "b1"}
    (inbox / "a.csv").write_text(make_transfer_csv("a0"))
    assert ingest() == ingest() == {0: "b0", 1: "b1", 2: "a0"}
