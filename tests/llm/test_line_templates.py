"""Test that boilerplate is removed, with or without variable fields, and other lines are kept."""

from collections import defaultdict

import pytest

from chainsift.llm import queries
from chainsift.llm.line_templates import describe_templates, drop_recurring_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    stored,
    split_words,
)
from tests.support import collect_records

POSTS = [("ada", "news"), ("bo", "sport"), ("cy", "art"), ("di", "food")]
PAGE_BODIES = [
    f"{generate_text(9, 'opening')} {generate_text(9, i)}\nThe end.\n{i} {i} {i} {i}"
    for i in range(4)
]
PAGES = [
    (
        i,
        f"Posted by {user} in the {topic} section today\n{PAGE_BODIES[i]}\nPage {i} of 4",
    )
    for i, (user, topic) in enumerate(POSTS)
]
DUPLICATE_ROWS = [(i, generate_text(20, "copied")) for i in range(10, 20)]
LOG_ROWS = [
    (30, "\n".join(f"worker took job number {i} from the queue" for i in range(9)))
]
UNCHANGED_ROWS = DUPLICATE_ROWS + LOG_ROWS + EDGE_CASE_ROWS


@pytest.mark.usefixtures("any_size")
def test_drops_only_templates_shared_by_distinct_texts(spark):
    rows = collect_records(
        drop_recurring_lines(
            make_documents_df(spark, PAGES + UNCHANGED_ROWS), report="dropped"
        )
    )
    expected = [(i, PAGE_BODIES[i], [0, 4]) for i in range(4)] + [
        (*row, []) for row in UNCHANGED_ROWS
    ]
    actual = [(row["doc_id"], row["text"], row["dropped"]) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_extra_columns_preserved(rows)


def test_keep_first_preserves_first_text_and_its_duplicates(spark):
    rows = [*PAGES, (7, PAGES[0][1]), (8, "Page 9 of 9")]
    documents_df = make_documents_df(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    )
    cleaned_df = drop_recurring_lines(documents_df, keep_first=True)
    assert cleaned_df.dtypes == documents_df.dtypes
    expected = [PAGES[0][1], *PAGE_BODIES[1:], PAGES[0][1], ""]
    actual = cleaned_df.orderBy("doc_id").select("text", "n_chars").collect()
    assert actual == [(text, len(text)) for text in expected]


def test_variable_fields_become_wildcards(spark):
    assert sorted(
        describe_templates(make_documents_df(spark, PAGES + LOG_ROWS)).collect()
    ) == [
        ("Page <*> of <*>", 4),
        ("Posted by <*> in the <*> section today", 4),
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_short_lines_shared_by_ten_distinct_texts(spark, keep_first):
    bodies = [
        f"{generate_text(12, i)}\n\n{i}" + "\nThe end." * (i < 9) for i in range(10)
    ]
    texts = [f"Home\n{text}\nRead more\nPage {i}" for i, text in enumerate(bodies)]
    documents_df = make_documents_df(spark, enumerate([*texts, texts[1]]))
    cleaned_df = drop_recurring_lines(documents_df, keep_first=keep_first).orderBy(
        "doc_id"
    )
    expected = [texts[0] if keep_first else bodies[0], *bodies[1:], bodies[1]]
    assert [row.text for row in cleaned_df.collect()] == expected


def test_drops_all_recurring_lines_with_few_false_positives(spark, tables):
    texts = stored(tables, "documents", "text")
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    recurring = {
        line
        for line, docs in texts_by_line.items()
        if min(len(docs), len(split_words(line))) >= 3
    }
    recurring |= {
        line
        for line, docs in texts_by_line.items()
        if split_words(line) and len(docs) >= 10
    }
    dropped_lines = set()
    for row in collect_records(queries.boilerplate_free_texts(spark, tables)):
        lines = texts[row["doc_id"]].split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if i not in row["dropped_lines"]
        ]
        assert row["text"] == "\n".join(retained_lines) and recurring.isdisjoint(
            retained_lines
        )
        dropped_lines.update(lines[i] for i in row["dropped_lines"])
    assert recurring and len(dropped_lines - recurring) < 0.005 * len(texts_by_line)


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).isEmpty()
