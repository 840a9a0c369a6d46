"""Remove boilerplate lines by mining templates that recur across documents.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He et al., 2017): tokens that
contain a digit become wildcards, and the token count and leading tokens select a leaf. Within a
leaf, lines that match in about half of the remaining positions form a template, and the positions
where they differ are its variable fields.

A sequential parser compares each line with its leaf's existing templates, which is order-dependent
and needs the whole leaf in one partition. Instead, the remaining positions are assigned round-robin
to four *token groups*, and each line gets one template per pair of groups. Any two fields can
therefore vary, in addition to those with digits, while lines that differ in three or more
consecutive tokens never share a template.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chainsift.functions.binding import bind_once
from chainsift.llm.documents import (
    WHITESPACE,
    join_on_row_key,
    row_key,
    unique_column_name,
    with_text,
    split_words,
)
from chainsift.plans.joins import HotKeys, lookup, sift
from chainsift.plans.lineage import materialise, pinned_result

WILDCARD = "<*>"

_STRANDS = 4
_DIGIT_TOKEN_PATTERN = f"(?<![^{WHITESPACE}])[^{WHITESPACE}0-9]*+[0-9][^{WHITESPACE}]*+"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and classifying templates as boilerplate.

    The first ``depth`` tokens select the leaf. Constant tokens must make up at least the fraction
    ``similarity`` of a template, and number at least ``min_constants`` if a field without digits
    varies. A template is recurring if it appears in at least ``min_documents`` distinct texts, so
    duplicating a document does not make its lines boilerplate. Lines shorter than ``min_tokens``
    are more likely to match by chance, so they must also reach ``min_short_documents``. Blank lines
    are kept to preserve layout.
    """

    depth: int = 2
    min_tokens: int = 3
    similarity: float = 0.4
    min_constants: int = 4
    min_documents: int = 3
    min_short_documents: int = 10

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a template needs at least two documents to recur")


def _tokenize_line(line: Column) -> Column:
    masked = when(
        line.rlike("[0-9]"), regexp_replace(line, _DIGIT_TOKEN_PATTERN, WILDCARD)
    )
    return split_words(coalesce(masked, line))


def _summarise_tokens(tokens: Column) -> Column:
    constants = when(array_contains(tokens, WILDCARD), array_remove(tokens, WILDCARD))
    constant_count = size(coalesce(constants, tokens))
    return struct(xxhash64(tokens).alias("hash"), constant_count.alias("constants"))


def _parse_line(line: Column, tokens: Column, tree: TemplateTree) -> Column:
    """Parse a line into its ``leaf``, its ``is_short`` flag and the ids of its ``templates``."""
    token_count = size(tokens)

    def select_token_group(start: int) -> Column:
        positions = sequence(lit(start), token_count - 1, lit(_STRANDS))
        group_tokens = when(
            token_count > start, transform(positions, lambda pos: tokens[pos])
        )
        return group_tokens.otherwise(array())

    def build_templates(summaries: Column) -> Column:
        leaf = xxhash64(token_count, summaries[0]["hash"])

        def hash_template(groups: tuple[int, ...], min_constants: int) -> Column:
            constant_count = sum(summaries[i]["constants"] for i in (0, *groups))
            template_id = xxhash64(
                leaf, lit(list(groups)), *[summaries[i]["hash"] for i in groups]
            )
            return when(
                constant_count
                >= greatest(lit(min_constants), token_count * tree.similarity),
                template_id,
            )

        group_ids = range(1, _STRANDS + 1)
        loose_ids = [
            hash_template(pair, tree.min_constants)
            for pair in combinations(group_ids, 2)
        ]
        strict_id = coalesce(
            hash_template(tuple(group_ids), 1), xxhash64(split_words(line))
        )
        # The strict template is only a fallback: whenever it recurs, the loose templates do too.
        template_ids = bind_once(
            array_compact(array(*loose_ids)),
            lambda ids: when(size(ids) > 0, ids).otherwise(array(strict_id)),
        )
        is_short = (token_count < tree.min_tokens).alias("is_short")
        return struct(leaf.alias("leaf"), is_short, template_ids.alias("templates"))

    parts = [
        F.slice(tokens, 1, tree.depth),
        *[select_token_group(tree.depth + i) for i in range(_STRANDS)],
    ]
    parsed = bind_once(transform(array(*parts), _summarise_tokens), build_templates)
    return when(token_count > 0, array(parsed))


def _meets_min_support(count_col: str, tree: TemplateTree) -> Column:
    short_line_threshold = max(tree.min_short_documents, tree.min_documents)
    return col(count_col) >= when(col("is_short"), short_line_threshold).otherwise(
        tree.min_documents
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    keyed = documents.select(row_key(), "text")
    return keyed.select("key", posexplode(split("text", "\n")).alias("line_no", "line"))


@pinned_result
def recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return one row per line (``key``, ``line_no``) and recurring ``template`` that it matches.

    ``documents`` is the number of distinct texts containing the template, and ``is_first`` flags
    the text with the smallest ``doc_id``. Only hashes are shuffled, counts are aggregated map-side,
    and the join splits hot templates to mitigate skew.
    """
    line = col("line")
    text_hash = col("key.text_hash")
    row_count = count(lit(1)).alias("rows")
    parsed = bind_once(
        _tokenize_line(line), lambda tokens: _parse_line(line, tokens, tree)
    )
    lines = materialise(
        _explode_lines(documents).select("key", "line_no", inline(parsed))
    )
    is_shared = (F.min(text_hash) < F.max(text_hash)).alias("shared")
    leaf_stats = lines.groupBy("leaf", "is_short").agg(row_count, is_shared)
    frequent_leaves = materialise(
        leaf_stats.filter(col("shared") & _meets_min_support("rows", tree))
    )
    # False positives from the pre-filter are harmless: they only yield non-recurring templates.
    candidates = materialise(sift(lines, frequent_leaves, "leaf"))
    template = explode("templates").alias("template")
    occurrences = candidates.select("key", "line_no", "is_short", template)
    recurring = materialise(
        occurrences.groupBy("template", "is_short", text_hash)
        .agg(F.min("key.doc_id").alias("doc_id"), row_count)
        .groupBy("template", "is_short")
        .agg(
            F.sum("rows").alias("rows"),
            count(lit(1)).alias("documents"),
            F.min(struct("doc_id", "text_hash"))["text_hash"].alias("first_text"),
        )
        .filter(_meets_min_support("documents", tree))
        .drop("is_short")
    )
    hot_keys = HotKeys(recurring.select("template", "rows"))
    is_first = (text_hash == col("first_text")).alias("is_first")
    matched = lookup(occurrences.drop("is_short"), recurring, "template", hot=hot_keys)
    return matched.select("key", "line_no", "template", "documents", is_first)


def describe_templates(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` as text with wildcards, with its distinct text count."""
    occurrences = _explode_lines(documents).join(
        recurring_lines(documents, tree), ["key", "line_no"]
    )
    tokens = occurrences.select(
        "*", posexplode(_tokenize_line(col("line"))).alias("place", "token")
    )
    field = when(F.min("token") == F.max("token"), F.min("token")).otherwise(WILDCARD)
    fields = array_sort(collect_list(struct("place", "field")))["field"]
    return (
        tokens.groupBy("template", "documents", "place")
        .agg(field.alias("field"))
        .groupBy("template", "documents")
        .agg(array_join(fields, " ").alias("text"))
        .groupBy(col("text").alias("template"))
        .agg(F.max("documents").alias("documents"))
    )


@pinned_result
def _find_lines_to_drop(
    documents: DataFrame, tree: TemplateTree, keep_first: bool, name: str
) -> DataFrame:
    matches = recurring_lines(documents, tree)
    matches = matches.filter(~col("is_first")) if keep_first else matches
    return matches.groupBy("key").agg(array_sort(collect_set("line_no")).alias(name))


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template, leaving all other lines unchanged.

    With ``keep_first``, each template's lines are kept in the text with the smallest ``doc_id``, so
    no content is lost from the corpus entirely. ``report`` names an output column for the
    zero-based numbers of the removed lines. Rows are never dropped: a text may become empty, null
    texts stay null, and identical texts get the same result regardless of their ids.
    """
    report_col = report or unique_column_name(documents, "dropped_lines")
    annotated = join_on_row_key(
        documents, _find_lines_to_drop(documents, tree, keep_first, report_col)
    )
    dropped_indices = col(report_col)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    text = when(dropped_indices.isNull(), col("text")).otherwise(
        bind_once(split("text", "\n"), rebuild_text)
    )
    cleaned = with_text(annotated, text)
    if not report:
        return cleaned.drop(report_col)
    return cleaned.withColumn(report_col, coalesce(dropped_indices, array()))
