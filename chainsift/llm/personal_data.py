"""Detect and redact personal data (PII) using regex patterns and a skip-chain tagger.

The patterns match fixed formats. The tagger adds names, secrets, and any numbers and email
addresses that the patterns miss. Each text is processed entirely within one task, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, length, split

from chainsift.functions.draws import SEED, random_int, random_sort_key
from chainsift.llm import identifier_patterns
from chainsift.llm.documents import WHITESPACE, unique_column_name, with_text
from chainsift.llm.identifier_patterns import (
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from chainsift.llm.mentions import PUNCTUATION, MentionGraph
from chainsift.llm.planted_examples import Example, generate_examples
from chainsift.llm.portions import EncodedWords, map_texts
from chainsift.llm.skip_chain import LABELS, Tagger, fit, infer

# The order in which spans are listed.
KINDS = (*identifier_patterns.KINDS, *LABELS[1:])

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_WORD = re.compile(f"[^{WHITESPACE}]+")
_INITIAL = re.compile(r"\b[^\W\d_]\. ")
_PASSAGE_CHARACTERS = (200, 2000)
_DOCUMENTS_PER_PASSAGE = 2


def train_tagger(
    documents: DataFrame, annotated: Sequence[Example] = (), max_passages: int = 600
) -> Tagger:
    """Train a tagger on up to ``max_passages`` hash-sampled lines with synthetic PII injected.

    ``annotated`` adds manually labelled passages. Lines that may already contain identifiers are
    excluded from the sample. If the corpus is empty, filler text is used instead.
    """
    line = col("line")
    num_buckets = max(documents.count() // (_DOCUMENTS_PER_PASSAGE * max_passages), 1)
    sampled_df = documents.filter(random_int(num_buckets, SEED, "doc_id", "text") == 0)
    lines_df = sampled_df.select("doc_id", explode(split("text", "\n")).alias("line"))
    eligible_df = lines_df.filter(
        length(line).between(*_PASSAGE_CHARACTERS) & ~line.rlike(PREFILTER_PATTERN)
    )
    keyed_df = eligible_df.select(
        random_sort_key(SEED, "doc_id", line).alias("draw"), line
    )
    passages = [
        row.line for row in keyed_df.orderBy("draw").limit(max_passages).collect()
    ]
    examples = [*annotated, *generate_examples(passages, max_passages, SEED)]
    words = EncodedWords.of_lists(
        pa.array([[word for word, _ in example] for example in examples])
    )
    labels = [
        LABELS.index(label) for example in examples for word, label in example if word
    ]
    return fit(MentionGraph.of(words), np.array(labels))


def _tag_words(texts: pa.Array, tagger: Tagger) -> dict[int, dict[int, str]]:
    """Return predicted labels keyed by text index and then word index, excluding ``other``."""
    words = EncodedWords.split(texts)
    graph = MentionGraph.of(words)
    labels = infer(graph, tagger).argmax(axis=0)
    positions = graph.words[labels > 0]
    labels_by_text = defaultdict(dict)
    for position, text_index, label in zip(
        positions, words.owners[positions], labels[labels > 0], strict=True
    ):
        labels_by_text[text_index][position - words.bounds[text_index]] = LABELS[label]
    return labels_by_text


def _labels_to_spans(
    text: str, labels: dict[int, str], pattern_spans: list[Span]
) -> list[Span]:
    """Merge tagged words into spans, trimming punctuation and skipping overlaps with patterns."""
    covered, spans = bytearray(len(text)), []
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    for word_index, word in enumerate(_WORD.finditer(text) if labels else ()):
        if word_index not in labels or any(covered[slice(*word.span())]):
            continue
        start = word.end() - len(word[0].lstrip(PUNCTUATION))
        end = word.start() + len(word[0].rstrip(PUNCTUATION))
        if spans and spans[-1][0] == labels[word_index] == labels.get(word_index - 1):
            _, prev_start, prev_end = spans[-1]
            if text[prev_end:start] in (" ", " (", ") ") or _INITIAL.fullmatch(
                text, prev_end - 1, start
            ):
                start = spans.pop()[1] - (
                    text[prev_start - 1 : prev_start] + text[prev_end] == "()"
                )
        if start < end:
            spans.append((labels[word_index], start, end))
    return spans


def find_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Return the PII spans of each text in a batch, ordered by kind and then by start offset."""
    labels = _tag_words(texts, tagger)
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    spans = [[] for _ in range(len(texts))]
    for text_index in {*candidate_indices, *labels}:
        text = texts[text_index].as_py()
        pattern_spans = find_pattern_spans(text)
        tagger_spans = _labels_to_spans(text, labels.get(text_index, {}), pattern_spans)
        spans[text_index] = pattern_spans + sorted(
            tagger_spans, key=lambda span: KINDS.index(span[0])
        )
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of ``kind``, ``start`` and exclusive ``end``, measured in code points.

    Spans from different patterns may overlap, but tagger spans never overlap another span. A null
    or empty text has no spans, and each row's spans depend only on its own text.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts, tagger), pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind string, start long, end long>>"
    return documents.withColumn(
        "spans", map_texts(documents.sparkSession, detect_batch, return_type)
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span, or group of overlapping spans, with a placeholder such as ``[EMAIL]``.

    All other content is unchanged, and null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, find_spans(texts, tagger), strict=True)
        results = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in pairs
        ]
        return pa.array(results, pa.string())

    redacted_col = unique_column_name(documents, "redacted")
    redacted_df = documents.withColumn(
        redacted_col, map_texts(documents.sparkSession, redact_batch, "string")
    )
    return with_text(redacted_df, coalesce(redacted_col, "text")).drop(redacted_col)
