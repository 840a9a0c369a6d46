"""Convert raw documents to packed training sequences in five stages, each written to Parquet.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from chainsift.llm import (
    line_templates,
    near_duplicates,
    packing,
    personal_data,
    quality_ranker,
)
from chainsift.llm.queries import build_chunk_manifest, training_labels
from chainsift.plans.lineage import (
    release_materialised,
    is_materialised,
    pinned_result,
    temporary_pins,
)
from chainsift.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier; null text is treated as empty."""
    with temporary_pins():
        classifier, _ = quality_ranker.fit_classifier(
            docs, training_labels(spark, sf_dir)
        )
    return quality_ranker.filter_accepted(docs, classifier)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates. All rows are kept, and null text stays null.

    Each template is kept in its first document so articles with many near-duplicates are not lost.
    """
    return line_templates.drop_recurring_lines(docs, keep_first=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate group, and all documents with no words."""
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null text stays null."""
    return personal_data.redact_personal_data(docs, personal_data.train_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with token IDs and sequence position; null text counts as empty."""
    return build_chunk_manifest(packing.pack(packing.tokenize(docs)), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("pii", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, releasing each intermediate once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = pinned_result(stage)(spark, docs, sf_dir)
        if is_materialised(previous_docs):
            release_materialised(previous_docs)
    return docs
