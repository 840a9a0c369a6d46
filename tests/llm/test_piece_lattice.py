"""Test that lattice encoding matches SentencePiece and that decoding restores the text."""

import itertools
import random
import struct

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from chainsift.llm import piece_lattice, queries
from chainsift.llm.piece_model import PieceModel
from chainsift.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    stored,
)
from tests.support import LARGE_DATA_CONF, collect_records, settings

MODEL = piece_lattice.read_model()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)


def build_unigram_model(keeps_spaces=True):
    """Build the serialized protobuf of a small synthetic unigram model, field by field."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(2)
    stems = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product("abc", repeat=size)
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *[encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
    ]
    texts = ["▁", *stems, *[f"▁{stem}" for stem in stems[:9]]]
    pieces += [encode_piece(text, -rng.uniform(1, 9), 1) for text in texts]
    unigram_byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    return (
        b"".join(pieces)
        + unigram_byte_fallback_spec
        + encode_field(3, bytes([0x20, not keeps_spaces]))
    )


def assert_matches_sentencepiece(spark, rows, model, **options):
    encoded_df = piece_lattice.encode(make_documents_df(spark, rows), model, **options)
    actual = collect_records(
        encoded_df.withColumn("decoded", piece_lattice.decode(col("ids"), model))
    )
    reference = SentencePieceProcessor(model_proto=model)
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row["ids"] == (
            None if row["text"] is None else reference.encode(row["text"])
        )
        assert row["decoded"] == (row["text"] and row["text"].replace("▁", " "))


def test_corpus_encoding_matches_sentencepiece(spark, small_tables):
    texts = stored(small_tables, "documents", "text")
    rows = collect_records(queries.piece_encodings(spark, small_tables))
    expected = {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: row["ids"] for row in rows} == expected
    assert all(row["round_trip"] and row["n_pieces"] == len(row["ids"]) for row in rows)


@pytest.mark.parametrize("resident_words", [0, 50, piece_lattice.MAX_RESIDENT_WORDS])
def test_edge_cases_match_sentencepiece_for_any_resident_word_limit(
    spark, resident_words
):
    rng = random.Random(3)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(i)
        for i in range(259, REFERENCE_TOKENIZER.vocab_size())
    ]
    texts = [
        "".join(rng.choices(pieces, k=40)).replace("▁", sep) for sep in ("", " ") * 20
    ]
    runs = itertools.product((" ", "a", "ab", "-", "="), (3, 15, 17, 40, 200))
    texts += [unit * count + "x" for unit, count in runs]
    rows = [
        *enumerate([*texts, " a▁b\r\n<s>\x00"]),
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[4:],
    ]
    assert_matches_sentencepiece(spark, rows, MODEL, resident_words=resident_words)


def test_joined_words_are_encoded_in_every_chunk_of_a_batch(spark):
    rows = [
        (doc_id, f"rare{doc_id} " + "common words " * 12_000) for doc_id in range(40)
    ]
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "1"}):
        encoded_df = piece_lattice.encode(
            make_documents_df(spark, rows), MODEL, resident_words=2
        )
        actual = dict(encoded_df.select("doc_id", "ids").collect())
    assert actual == {doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in rows}


def test_unigram_model_selects_most_likely_path(spark):
    rng = random.Random(4)
    fragments = ["a", "bc", "cab", "ba", " ", "é"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(40)]
    assert not PieceModel(build_unigram_model()).is_bpe
    assert_matches_sentencepiece(spark, rows, build_unigram_model())
    with pytest.raises(ValueError, match="lose no byte"):
        PieceModel(build_unigram_model(keeps_spaces=False))


def test_decode_handles_invalid_and_control_ids(spark):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    rows = [
        [[1, *word_ids, None, -1, 99_999, 2]],
        [[REFERENCE_TOKENIZER.piece_to_id("<0xC3>"), *word_ids]],
        [None],
    ]
    decoded_df = create_small_table(spark, rows, "ids array<int>").select(
        piece_lattice.decode(col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == ["word", "� word", None]


def test_empty_input_returns_no_rows(spark):
    assert piece_lattice.encode(make_documents_df(spark, [])).isEmpty()
