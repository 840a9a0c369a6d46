"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from chainsift.llm import queries
from chainsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from chainsift.llm.sketches import EMPTY_HASH, ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_records, settings


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def brute_force_near_duplicates(rows, shingle_size):
    def build_shingles(text):
        words = split_words(text.encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, left in shingles.items():
        for right_id, right in shingles.items():
            if left and 100 * len(left & right) >= 80 * len(left | right):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(size):
    starts = [
        pair * 2 * size + side * size // 9 for pair in range(20) for side in (0, 1)
    ]
    texts = pa.array(
        [*[make_numbered_words(start, start + size) for start in starts], "one", ""]
    )
    *paired, single, empty = ShingleSets.of(texts, 1).sketches(160)
    assert (
        (empty == EMPTY_HASH).all()
        and EMPTY_HASH not in single
        and EMPTY_HASH not in np.array(paired)
    )
    similarities = np.equal(paired[::2], paired[1::2]).mean(axis=1)
    assert (
        similarities.mean() == pytest.approx(0.8, abs=0.02)
        and np.ptp(similarities) < 0.16
    )


def test_groups_match_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert sum(not row[3] for row in expected) > 50
    assert_same_rows(queries.near_copy_groups(spark, tables).collect(), expected)


def test_groups_match_brute_force_when_buckets_span_multiple_blocks(spark):
    rng = random.Random(1)
    base_words = split_words(generate_text(120, "base"))

    def replace_random_words(count):
        positions = rng.sample(range(len(base_words)), count)
        return " ".join(
            str(rng.random()) if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [replace_random_words(i % 4 + 1) for i in range(40)]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 120, 8)]
    texts += [
        f"{make_numbered_words(500, 590)} {generate_text(14, i // 2)} {i}"
        for i in range(20)
    ]
    texts += [
        make_numbered_words(900, 912),
        make_numbered_words(900, 914),
        "A b",
        "a B",
        "É b",
        "é b",
        "a b a",
        " ",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts + texts[:1] * 30))
    with settings(spark, LARGE_DATA_CONF):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(block_nodes=4)
        )
        assert_same_rows(groups_df.collect(), brute_force_near_duplicates(rows, 5))


def test_deduplicates_edge_case_rows(spark):
    near_duplicate_rows = [
        (9100, EDGE_CASE_ROWS[3][1] + " more"),
        (9101, EDGE_CASE_ROWS[9][1].upper()),
    ]
    rows = collect_records(
        drop_near_duplicates(
            make_documents_df(spark, EDGE_CASE_ROWS + near_duplicate_rows)
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        set(EDGE_CASE_ROWS)
    )
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
