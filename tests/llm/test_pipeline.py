"""End-to-end tests for the five-stage corpus pipeline."""

import numpy as np
from pyspark.sql.functions import lit

import corpus_pipeline
from chainsift.llm.byte_pairs import ID_TYPE
from chainsift.plans.lineage import materialise
from chainsift.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_packing import TOKENIZER, count_packed_sequences
from tests.support import collect_records

FOOTER = "Subscribe to our letter for more like this."


def write_labels(spark, data_dir, rows):
    labels_df = create_small_table(spark, rows, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_pipeline_applies_all_stages(spark, tmp_path):
    # Deliberately corrupted texts, a shared footer, a near-duplicate and a fictional email address.
    clean = {i: generate_text(90, i) for i in range(30)}
    corrupted = {i: generate_text(90, i).replace(" ", "$$$ ") for i in range(30, 45)}
    texts = clean | corrupted | {i: f"{clean[i]}\n{FOOTER}" for i in (1, 2, 3)}
    texts |= {4: f"{clean[4]} Ask ab@example.org", 50: f"{clean[5]} Indeed."}
    make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_labels(spark, tmp_path, [(i, int(i in clean)) for i in range(42)])
    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert count_packed_sequences(pieces, 1024) < len(pieces)
    decoded_texts = {
        piece["doc_id"]: TOKENIZER.decode(
            np.frombuffer(piece["ids"], ID_TYPE)[:-1].tolist()
        )
        for piece in pieces
        if piece["doc_id"] in texts
    }
    assert decoded_texts == clean | {1: texts[1], 4: f"{clean[4]} Ask [EMAIL]"}
    assert [piece["doc_id"] for piece in pieces].count(9006) == 1


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    documents_df = empty_df = make_documents_df(spark, []).withColumn(
        "n_chars", lit(0).cast("bigint")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == empty_df.dtypes
        documents_df = materialise(stage(spark, documents_df, str(tmp_path)))
    assert documents_df.isEmpty()
