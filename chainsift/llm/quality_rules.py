"""Heuristic quality rules, evaluated once into a table of text metrics and failure bitmasks.

Texts are read only to build that table. Applying policies, comparing them and ablating rules are
then bitwise operations on it. The rules follow Rae et al. (2021) and Raffel et al. (2020), limited
to those that apply to any language with whitespace-separated words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from chainsift.functions.binding import bind_once
from chainsift.llm.documents import WHITESPACE, split_words

# Failure condition per rule. A rule's index is its bit in stored results, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "broken_encoding": "1000 * n_replacements > word_chars",
    "too_long": "n_words > 100000",
}

_NGRAM_SIZE = 3


def rules_to_bitmask(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rule names, raising ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keep a document that fails no ``hard`` rule and at most ``tolerance`` ``soft`` rules."""

    name: str
    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    @property
    def label(self) -> str:
        """The ``name/version`` identifier recorded in results."""
        return f"{self.name}/{self.version}"

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        soft_failure_count = bit_count(
            failed_rules.bitwiseAND(rules_to_bitmask(self.soft))
        )
        return (failed_rules.bitwiseAND(rules_to_bitmask(self.hard)) == 0) & (
            soft_failure_count <= self.tolerance
        )


BASE_POLICY = QualityPolicy("base", 1, ("too_short", "repeated_phrases"))
STRICT_WEB_POLICY = QualityPolicy("web", 1, tuple(RULES))
# Unlike version 1, keep an otherwise good document with one layout issue, e.g. a repeated footer.
WEB_POLICY = QualityPolicy(
    "web",
    2,
    (
        *BASE_POLICY.hard,
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "broken_encoding",
    ),
    ("repeated_lines", "bullet_list", "cut_off_lines", "unfinished_lines", "too_long"),
    tolerance=1,
)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting the n-grams."""
    num_ngrams = size(words) - (_NGRAM_SIZE - 1)

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *[words[start + offset] for offset in range(_NGRAM_SIZE)]
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            starts = ngrams[index - 1]["start"], ngrams[index]["start"]
            return array(
                *[start + offset for start in starts for offset in range(_NGRAM_SIZE)]
            )

        def is_duplicate(index: Column) -> Column:
            return ngrams[index]["phrase"] == ngrams[index - 1]["phrase"]

        duplicate_indices = F.filter(sequence(lit(1), num_ngrams - 1), is_duplicate)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    ngrams = sort_array(transform(sequence(lit(0), num_ngrams - 1), build_ngram))
    return when(num_ngrams > 1, bind_once(ngrams, count_covered_words)).otherwise(0)


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_matching_lines(side: str, pattern: str) -> Column:
        def matches_pattern(line: Column) -> Column:
            affix = call_function(side, trim(line, lit(" \t\r")), lit(3))
            return affix.rlike(pattern)

        return size(F.filter(lines, matches_pattern))

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_non_letters": count_matches(rf"[^a-z\p{{L}}\p{{M}}{WHITESPACE}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines("left", "^[-*•‣◦▪]"),
        "n_ellipsis_lines": count_matching_lines("right", r"(\.\.\.|…)$"),
        "n_finished_lines": count_matching_lines("right", "[.!?\"'”»。！？؟।]$"),
        "n_replacements": count_matches("�"),
    }
    return struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text metrics and the ``failed_rules`` bitmask for each row.

    Requires no shuffle and takes O(n log n) for a text of n words. A null text is treated as
    empty: all counts are 0 and it fails ``too_short``. Input rows are not deduplicated.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    tokenised = array(struct(split_words(text).alias("words"), lines.alias("lines")))
    metrics = transform(
        tokenised, lambda doc: _compute_text_metrics(text, doc["words"], doc["lines"])
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {rules_to_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    metrics_df = documents.select("doc_id", inline_outer(metrics))
    return metrics_df.withColumn("failed_rules", expr(bitmask_sql))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Add the ``policy`` label, the ``kept`` flag and the failed rule names as ``reasons``."""
    failed_rules = col("failed_rules")
    failed_rule_names = [
        when(failed_rules.bitwiseAND(rules_to_bitmask([rule])) != 0, rule)
        for rule in RULES
    ]
    policy_columns = {
        "policy": lit(policy.label),
        "kept": policy.keeps(failed_rules),
        "reasons": concat_ws(",", *failed_rule_names),
    }
    return rule_results.withColumns(policy_columns)


def _aggregate_by_failed_rules(rule_results: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask, which is all that the reports need."""
    return rule_results.groupBy("failed_rules").agg(
        count(lit(1)).alias("documents"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Count each rule's failures and the documents and words ``policy`` would recover without it.

    ``implied_rules`` is the bitmask of the other rules that every failing document also fails.
    """
    failed_rules = col("failed_rules")
    rule_bit = col("bit")
    rule_to_bit = create_map(
        *[lit(item) for rule in RULES for item in (rule, rules_to_bitmask([rule]))]
    )
    fails_rule = failed_rules.bitwiseAND(rule_bit) != 0
    other_failures = failed_rules.bitwiseAND(bitwise_not(rule_bit))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failed_rules)

    def sum_if(condition: Column, column_name: str) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    return (
        _aggregate_by_failed_rules(rule_results)
        .select("*", explode(rule_to_bit).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            sum_if(fails_rule, "documents").alias("failing_documents"),
            sum_if(is_recovered, "documents").alias("regained_documents"),
            sum_if(is_recovered, "words").alias("regained_words"),
            bit_and(when(fails_rule, other_failures)).alias("implied_rules"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count documents and words by the outcomes of two policies, to review a new version."""
    failed_rules = col("failed_rules")
    outcomes = old_policy.keeps(failed_rules).alias("kept_before"), new_policy.keeps(
        failed_rules
    ).alias("kept_after")
    totals = F.sum("documents").alias("documents"), F.sum("words").alias("words")
    return _aggregate_by_failed_rules(rule_results).groupBy(*outcomes).agg(*totals)
