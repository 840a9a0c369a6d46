"""Test the quality classifier on held-out labels and the rule metrics against a Python reference."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chainsift.llm import quality_ranker as ranker
from chainsift.llm import quality_rules as rules
from chainsift.llm import queries
from chainsift.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    stored,
    split_words,
)
from tests.support import collect_rows_by_key, collect_records

LABEL_SCHEMA = "doc_id bigint, quality int"
# Every fourth document is deliberately corrupted with symbols.
MIXED_QUALITY_ROWS = [
    (i, generate_text(80, i).replace(" ", " " if i % 4 else "### ")) for i in range(40)
]
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_classifier_predicts_held_out_labels(spark, tables):
    scores = collect_rows_by_key(queries.quality_scores(spark, tables), "doc_id")
    labels = stored(tables, "labels", "quality")
    assert scores.keys() == stored(tables, "documents", "text").keys()
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = {doc_id for doc_id in labels if scores[doc_id]["held_out"]}
    is_correct = [scores[doc_id]["predicted"] == labels[doc_id] for doc_id in held_out]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
    assert held_out.isdisjoint(
        label.doc_id for label in queries.training_labels(spark, tables).collect()
    )


def test_threshold_is_quantile_of_all_rows_including_edge_cases(spark):
    documents_df = make_documents_df(spark, MIXED_QUALITY_ROWS + EDGE_CASE_ROWS)
    labels = [(i, int(i % 4 > 0)) for i in range(20)] + [
        (1, 0),
        (30, None),
        (None, 1),
        (777, 0),
    ]
    classifier, scores_df = ranker.fit_classifier(
        documents_df, create_small_table(spark, labels, LABEL_SCHEMA), 0.2
    )
    rows = collect_records(scores_df)
    assert len(rows) == 51
    assert sorted(row["doc_id"] for row in rows if not row["predicted"]) == list(
        range(0, 40, 4)
    )
    assert len({row["score"] for row in rows if row["doc_id"] in (9001, 9002)}) == 1
    accepted_rows = collect_records(ranker.filter_accepted(documents_df, classifier))
    assert len(accepted_rows) == 41
    assert_extra_columns_preserved(accepted_rows)


@pytest.mark.parametrize("rows", [[], MIXED_QUALITY_ROWS])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, rows):
    labels_df = create_small_table(spark, [(1, 0)], LABEL_SCHEMA)
    _, scores_df = ranker.fit_classifier(make_documents_df(spark, rows), labels_df)
    assert [row.predicted for row in scores_df.collect()] == [1] * len(rows)


def test_preference_pairs_are_capped_and_put_positive_label_first(spark):
    labels_df = create_small_table(
        spark, [(i, i % 2) for i in range(500)], LABEL_SCHEMA
    )
    pairs = ranker.sample_preference_pairs(labels_df, max_pairs=100).collect()
    assert len(pairs) == 100 and {(a % 2, b % 2) for a, b in pairs} == {(1, 0)}


def test_rule_verdicts_match_reference_metrics_and_labels(spark, tables):
    verdicts = collect_rows_by_key(queries.rule_verdicts(spark, tables), "doc_id")
    labels = stored(tables, "labels", "quality")
    for doc_id, text in stored(tables, "documents", "text").items():
        row, expected = verdicts[doc_id], compute_expected_metrics(text)
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])
        if doc_id in labels:
            assert row["kept"] == (labels[doc_id] == 1 and not row["base_failed"])


def test_rule_evaluation_handles_edge_cases_without_python_udfs_or_shuffles(
    spark, capsys
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a"),
        (2, "a a a a"),
        (3, "a b c x a b c\n \n \nq\nq\nq \n"),
    ]
    rule_results_df = rules.evaluate_rules(make_documents_df(spark, rows))
    assert rule_results_df.select(*METRIC_COLUMNS).collect() == [
        compute_expected_metrics(text) for _, text in rows
    ]
    rule_results_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    assert rules.compute_rule_ablations(
        rules.evaluate_rules(make_documents_df(spark, []))
    ).isEmpty()


def test_policies_and_ablations_require_only_rule_results(spark):
    failures = [[], ["shouting"], ["shouting", "too_short"], ["repeated_lines"]]
    failures.append(["repeated_lines", "bullet_list"])
    rows = [(rules.rules_to_bitmask(names), 10**i) for i, names in enumerate(failures)]
    rule_results_df = create_small_table(
        spark, rows, "failed_rules bigint, n_words bigint"
    )
    verdicts = rules.apply_policy(rule_results_df).collect()
    assert [row.kept for row in verdicts] == [True, False, False, True, False]
    assert (verdicts[2].reasons, verdicts[2].policy) == ("too_short,shouting", "web/2")
    ablations = {
        row.rule: row[1:]
        for row in rules.compute_rule_ablations(rule_results_df).collect()
    }
    assert ablations["shouting"] == (2, 1, 10, 0)
    assert ablations["too_short"] == (1, 0, 0, rules.rules_to_bitmask(["shouting"]))
    assert ablations["repeated_lines"] == (2, 1, 10_000, 0)
    changes = rules.compare_policies(
        rule_results_df, rules.STRICT_WEB_POLICY, rules.WEB_POLICY
    ).collect()
    assert set(changes) == {
        (False, False, 3, 10_110),
        (False, True, 1, 1000),
        (True, True, 1, 1),
    }
