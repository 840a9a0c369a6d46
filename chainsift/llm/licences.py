"""Detect licences by matching digests of normalised text.

Following the SPDX matching guidelines, normalisation ignores case, whitespace, punctuation, list
markers, copyright lines and spelling variants. Any other change, even a single word as in "not
licensed under", produces a different digest. Each paragraph and line is looked up in addition to
the full text, because notices in longer documents appear as a paragraph or line of their own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from chainsift.functions.binding import bind_once
from chainsift.llm.documents import join_on_row_key, row_key
from chainsift.llm.known_licences import DIGESTS, LICENCES, known_texts
from chainsift.plans.lineage import materialise, pinned_result, row_count
from chainsift.sources.tables import create_small_table

# Licence categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted")

# Substring replacements for spellings that the SPDX guidelines treat as equivalent.
_SPELLINGS = {
    "&": "and",
    "©": "c",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}
# Both patterns start at a newline and allow leading comment markers.
_COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n(©]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright))[^\n]*+"
)
_LIST_MARKER = r"\n[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z])[.)][ \t]"
_MAX_BROADCAST_DIGESTS = 500_000


def normalise_lines(text: Column) -> Column:
    """Normalise text for licence matching, keeping only significant letters, digits and newlines."""
    normalised = concat(lit("\n"), lower(text))
    for pattern in (_COPYRIGHT_LINE, _LIST_MARKER):
        normalised = regexp_replace(normalised, pattern, "\n")
    for variant, canonical in _SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return regexp_replace(replace(normalised, lit(" ")), r"[^a-z\p{L}\p{N}\n]+", "")


def _digest(normalised: Column) -> Column:
    return sha2(replace(normalised, lit("\n")), 256)


def build_digest_catalogue(texts: DataFrame) -> DataFrame:
    """Build a digest catalogue from rows of ``licence``, ``terms`` and ``text``."""
    normalised = normalise_lines(col("text"))
    non_empty = texts.filter(normalised.rlike("[^\n]"))
    return non_empty.select("licence", "terms", _digest(normalised).alias("digest"))


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the digest catalogue of common licence texts, headers and one-line notices."""
    texts = [(spdx_id, LICENCES[spdx_id][0], text) for spdx_id, text in known_texts()]
    digests = [
        (spdx_id, LICENCES[spdx_id][0], digest) for spdx_id, digest in DIGESTS.items()
    ]
    catalogue = build_digest_catalogue(
        create_small_table(spark, texts, "licence string, terms string, text string")
    )
    return catalogue.union(create_small_table(spark, digests, catalogue.schema.toDDL()))


@pinned_result
def _match_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    def hash_all_scopes(normalised: Column) -> Column:
        def hash_segments(scope: str, segments: Column) -> Column:
            def hash_segment(segment: Column) -> Column:
                return struct(
                    lit(scope).alias("scope"), _digest(segment).alias("digest")
                )

            return transform(array_remove(segments, ""), hash_segment)

        paragraphs = F.filter(
            split(normalised, "\n\n+"), lambda segment: segment.contains("\n")
        )
        return concat(
            hash_segments("text", array(normalised)),
            hash_segments("paragraph", array_remove(paragraphs, normalised)),
            hash_segments("line", array_remove(split(normalised, "\n"), normalised)),
        )

    catalogue = materialise(catalogue.select("digest", "licence", "terms").distinct())
    if row_count(catalogue) <= _MAX_BROADCAST_DIGESTS:
        catalogue = broadcast(catalogue)
    normalised = trim(normalise_lines(col("text")), lit("\n"))
    keyed = documents.select(row_key(), "text")
    matches = keyed.select(
        "key", inline_outer(bind_once(normalised, hash_all_scopes))
    ).join(catalogue, "digest")
    all_matches = array_sort(collect_set(struct("licence", "terms", "scope")))
    full_text_matches = F.filter(all_matches, lambda match: match["scope"] == "text")
    licences = when(size(full_text_matches) > 0, full_text_matches).otherwise(
        all_matches
    )
    return matches.groupBy("key").agg(licences.alias("licences"))


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Add the matched ``licences``, each with its terms and scope, and the strictest ``terms``.

    A full-text match overrides paragraph and line matches, and a licence matched on several lines
    is listed once. Unmatched texts, including null and empty ones, get an empty array and null
    terms. Duplicate rows get the same result. The catalogue is broadcast if its row count is small
    enough, so that only matches are shuffled; otherwise a regular join on the digest is used.
    """
    catalogue = (
        default_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    scanned = join_on_row_key(documents, _match_licences(documents, catalogue))
    matched_terms = array_intersect(lit(list(TERMS)), col("licences")["terms"])
    strictest = try_element_at(matched_terms, lit(-1))
    return scanned.withColumns(
        {"licences": coalesce("licences", array()), "terms": strictest}
    )
