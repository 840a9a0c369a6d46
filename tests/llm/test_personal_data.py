"""Test PII patterns against reference regexes, and the tagger against enumeration and held-out data.

All names, numbers and credentials here are fictional.
"""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from chainsift.llm import personal_data, queries
from chainsift.llm.identifier_patterns import find_pattern_spans
from chainsift.llm.mentions import MentionGraph
from chainsift.llm.planted_examples import generate_examples
from chainsift.llm.portions import EncodedWords
from chainsift.llm.skip_chain import LABELS, Messages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    stored,
)
from tests.support import collect_rows_by_key, collect_records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@. -+(_é",
    "a",
    "b.c",
    "0",
    "25",
    "256",
    "1.2.3",
    "4111111111111111",
    "+4 555 0100",
]
LETTER_TEXT = f"We met Dr. Ada Okafor in Lagos. {generate_text(200, 1)} Then Okafor said that Lagos is warm."


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn = sum(
            int(part) for i, digit in enumerate(digits) for part in str(digit << i % 2)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    documents_df = make_documents_df(
        spark, [(i, generate_text(90, i)) for i in range(99)]
    )
    return personal_data.train_tagger(documents_df)


def detect_pii(text, tagger):
    (spans,) = personal_data.find_spans(pa.array([text]), tagger)
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(deadline=None, derandomize=True, database=None, max_examples=1000)
@given(strategies.lists(strategies.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_runs_take_linear_time(tagger):
    runs = " ".join(
        ["a" * 200_000 + "@", "7" * 200_000 + ".1.1.1", "a." * 100_000 + "@"]
    )
    assert detect_pii(f"{runs} and at last 10.0.0.1", tagger) == [("ip", "10.0.0.1")]


def test_skip_edges_propagate_name_label_to_distant_mention(tagger):
    assert detect_pii(LETTER_TEXT, tagger) == [
        ("name", "Ada Okafor"),
        ("name", "Okafor"),
    ]
    assert not detect_pii(LETTER_TEXT.replace("Dr. ", ""), tagger)
    non_pii_text = LETTER_TEXT.replace("Dr. Ada", "the author of")
    assert not detect_pii(non_pii_text, tagger)
    chain_only = replace(tagger, edges=tagger.edges * [[[1]], [[0]]])
    mention = ("name", "Okafor")
    assert (mention in detect_pii(LETTER_TEXT, chain_only)) == (
        mention in detect_pii(non_pii_text, chain_only)
    )
    email_text = "Write to jan.novak@example.org about what Novak said."
    assert detect_pii(email_text, tagger) == [
        ("email", "jan.novak@example.org"),
        ("name", "Novak"),
    ]


@pytest.mark.parametrize("repeats", [1, 100, 700])
@pytest.mark.parametrize(
    "sentence", ["Later on Okafor left.", "Then Okafor left.", "Okafor left."]
)
def test_single_mention_determines_label_of_all_repeats(tagger, sentence, repeats):
    repeated_text = " ".join([sentence] * repeats)
    name = ("name", "Okafor")
    pii_text = "We met Dr. Okafor there."
    non_pii_text = "We met the author of Okafor there."
    assert detect_pii(f"{pii_text} {repeated_text}", tagger) == [name] * (repeats + 1)
    assert detect_pii(f"{repeated_text} {pii_text}", tagger) == [name] * (repeats + 1)
    assert not detect_pii(f"{non_pii_text} {repeated_text}", tagger)
    assert (
        detect_pii(f"{non_pii_text} {repeated_text} {pii_text}", tagger).count(name)
        > repeats
    )


@pytest.mark.parametrize(
    "name", ["Ada Grace Okafor", "Ada G. Okafor", "Ada Grace Nneka Chioma Ife Okafor"]
)
def test_detects_all_parts_of_long_names(tagger, name):
    text = LETTER_TEXT.replace("Ada Okafor", name)
    assert detect_pii(text, tagger) == [("name", name), ("name", "Okafor")]
    assert detect_pii(f"We met Dr. {name}. Lagos was warm.", tagger) == [("name", name)]


# Dummy passwords.
@pytest.mark.parametrize("secret", ["swordfish", "hunter2", "Swordfish", "x7", "p@ss"])
@pytest.mark.parametrize("phrase", ["password: {}", "the password is {}", 'pwd = "{}"'])
def test_detects_short_and_simple_passwords(tagger, phrase, secret):
    text = phrase.format(secret)
    assert detect_pii(text, tagger) == [("secret", secret)]
    assert (
        detect_pii(f"Use {text} and then type {secret} again.", tagger)
        == [("secret", secret)] * 2
    )


def test_ignores_secret_keywords_in_ordinary_prose(tagger):
    prose = (
        "The password is required. Reset your password today or use a password manager. "
        "The secret is patience, and the token is not the point."
    )
    assert not detect_pii(prose, tagger)
    assert detect_pii("We saw Dr. Baker at the baker.", tagger) == [("name", "Baker")]


def test_belief_propagation_converges_independently_per_text(tagger):
    examples = generate_examples(
        [generate_text(90, f"settling {i}") for i in range(40)], 40, seed=3
    )
    texts = [[word for word, _ in example] for example in examples]

    def compute_beliefs(word_lists, inference_fn):
        graph = MentionGraph.of(EncodedWords.of_lists(pa.array(word_lists)))
        return inference_fn(Messages(graph, tagger))[:, ~graph.fixed]

    converged = compute_beliefs(texts, Messages.settle)
    np.testing.assert_allclose(
        converged,
        compute_beliefs(texts, lambda messages: messages.sweep(500, 0.5)),
        atol=1e-3,
    )
    unbatched = np.hstack([compute_beliefs([text], Messages.settle) for text in texts])
    np.testing.assert_allclose(converged, unbatched, atol=1e-5)


def test_loopy_beliefs_approximate_exact_marginals(tagger):
    graph = MentionGraph.of(EncodedWords.split(pa.array(["name of Ada Bo Ada"])))
    evidence = Messages(graph, tagger).beliefs()
    exact = np.zeros(evidence.shape)
    allowed_labels = [[0] if fixed else range(len(LABELS)) for fixed in graph.fixed]
    for assignment in itertools.product(*allowed_labels):
        labels = np.array(assignment)
        nodes = np.arange(len(assignment))
        chain_score = tagger.edges[0][labels[:-1], labels[1:]].sum()
        skip_score = tagger.edges[1][labels[graph.earlier], labels[graph.later]].sum()
        exact[labels, nodes] += evidence[labels, nodes].prod() * np.exp(
            chain_score + skip_score
        )
    assert len(graph.earlier) == 1
    beliefs = Messages(graph, tagger).sweep(20)
    np.testing.assert_allclose(beliefs, exact / exact.sum(axis=0), atol=0.01)


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_examples(
        [generate_text(90, f"held out {i}") for i in range(200)], 200, seed=7
    )
    graph = MentionGraph.of(
        EncodedWords.of_lists(
            pa.array([[w for w, _ in example] for example in examples])
        )
    )
    expected = np.array(
        [LABELS.index(label) for example in examples for _, label in example]
    )
    predicted = np.zeros_like(expected)
    beliefs = Messages(graph, tagger).sweep(40)
    predicted[graph.words[~graph.fixed]] = beliefs.argmax(axis=0)[~graph.fixed]
    for label in range(1, len(LABELS)):
        true_positives = ((predicted == label) & (expected == label)).sum()
        assert true_positives >= 0.85 * max(
            (predicted == label).sum(), (expected == label).sum()
        )


def test_detects_base_spans_and_secrets_in_corpus_without_false_positives(
    spark, tables
):
    rows_by_id = collect_rows_by_key(
        queries.personal_data_spans(spark, tables), "doc_id"
    )
    for doc_id, text in stored(tables, "documents", "text").items():
        row, base_spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(base_spans))
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_PATTERNS) == len(base_spans)
        assert row["spans"].count("secret") == len(
            re.findall('AKIA|password=|token = "', text)
        )
        assert not row["spans"] or re.search("[0-9@]|AKIA", text)


def test_redaction_changes_only_detected_spans(spark, tagger):
    text = "🙂 Mr. Tanaka, t@10.1.2.3.example, (414) 555-0100; the password is hunter22x. In 2020."
    documents_df = make_documents_df(spark, [(1, text), *EDGE_CASE_ROWS])
    rows = collect_records(personal_data.redact_personal_data(documents_df, tagger))
    expected = "🙂 Mr. [NAME], [EMAIL], [NUMBER]; the password is [SECRET]. In 2020."
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (1, expected),
        *EDGE_CASE_ROWS,
    ]
    assert_extra_columns_preserved(rows)


def test_trains_tagger_on_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    tagger = personal_data.train_tagger(empty_df)
    assert personal_data.find_personal_data(empty_df, tagger).isEmpty()
    assert detect_pii("Dear Ms. Okafor", tagger) == [("name", "Okafor")]
