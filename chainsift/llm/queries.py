"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``)
and ``embeddings`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from chainsift.llm import (
    identifier_patterns,
    licences,
    line_templates,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    piece_lattice,
    quality_ranker,
    quality_rules,
    sharding,
)
from chainsift.sources.tables import read_table

NUM_SHARDS = 8

# DuckDB reference implementation of near_copy_groups. Not designed to scale.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1:i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b
        USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""

_NUM_FOLDS = 5


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% of documents held out for evaluation."""
    return read_table(spark, sf_dir, "labels").filter(~_is_held_out())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    labels = training_labels(spark, sf_dir)
    _, scores = quality_ranker.fit_classifier(_read_documents(spark, sf_dir), labels)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def build_chunk_manifest(packed_chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each packed chunk's position and a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return packed_chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        *extra_columns,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    return build_chunk_manifest(
        packing.pack(packing.tokenize(_read_documents(spark, sf_dir)))
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter(col("vec_id") % 100 == 0))


def shard_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in shuffled shards of equal row count.

    ``grown_shard`` is null because changing the shard count reassigns all rows.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(_read_documents(spark, sf_dir), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines from each text and report the dropped line numbers."""
    return line_templates.drop_recurring_lines(
        _read_documents(spark, sf_dir), report="dropped_lines"
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules and outcome under the current policy."""
    rule_results = quality_rules.evaluate_rules(_read_documents(spark, sf_dir))
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failed_rules"))
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        "reasons",
        "policy",
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates using four-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=4)
    return near_duplicates.find_near_duplicate_groups(
        _read_documents(spark, sf_dir), config
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, their strictest terms and whether it is a licence text."""
    matches = col("licences")
    return licences.scan_licences(_read_documents(spark, sf_dir)).select(
        "doc_id",
        array_join(array_distinct(matches["licence"]), ",").alias("licences"),
        "terms",
        array_contains(matches["scope"], "text").alias("is_licence_text"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    documents = _read_documents(spark, sf_dir)
    spans_df = personal_data.find_personal_data(
        documents, personal_data.train_tagger(documents)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = transform(
            spans, lambda span: concat_ws(":", *[span[name] for name in fields])
        )
        return array_join(span_strings, ",")

    kinds = identifier_patterns.KINDS
    return spans_df.select(
        "doc_id",
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(serialise_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    round_trips = piece_lattice.decode(col("ids")).eqNullSafe(col("text"))
    return piece_lattice.encode(_read_documents(spark, sf_dir)).select(
        "doc_id",
        array_size("ids").alias("n_pieces"),
        round_trips.alias("round_trip"),
        "ids",
    )
