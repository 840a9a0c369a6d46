"""Test token ids against the reference tokenizer and sequence packing against its bounds."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from tokenizers import Tokenizer

from chainsift.llm import configurations, packing, queries
from chainsift.llm.byte_pairs import ID_TYPE, Encoder, shared_encoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, stored
from tests.support import collect_records

TOKENIZER_JSON = Path(tokenizer_file(packing.TOKENIZER)).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
FRAGMENTS = [*" \n\t\xa0\u2003a7.é漢", "  ", "'s", "the", "<|endoftext|>"]
FRAGMENT_STRATEGY = strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=2)
TEXT_STRATEGY = strategies.lists(FRAGMENT_STRATEGY).map("".join)


def encode_with_eos(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def count_packed_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(strategies.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@example(["a\n\n", "b", "", "\n\n"])
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoded = shared_encoder(TOKENIZER_JSON)(pa.array(texts)).to_pylist()
    for ids, text in zip(encoded, texts, strict=True):
        assert np.frombuffer(ids, ID_TYPE).tolist() == encode_with_eos(text)[:-1]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(tokenizer_file("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    (encoded,) = Encoder(tokenizer_json)(pa.array(["Two  Words"])).to_pylist()
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(encoded, ID_TYPE).tolist() == expected


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).integers(200, 520, 100_000),
        np.random.default_rng(0).integers(1, 1024, 50_000),
        # First-fit decreasing needs 11/9 of the optimal number of sequences on this input.
        np.repeat([520, 270, 265, 239], [6000, 6000, 6000, 12_000]),
        np.full(1_000_000, 1),
    ],
)
def test_rounded_lp_solution_packs_all_pieces_near_lower_bound(lengths):
    counts = np.bincount(lengths, minlength=1025)
    solution = configurations.solve(counts)
    sequence_counts = configurations.round_solution(solution, counts)
    packed_counts = Counter()
    for configuration, num_sequences in sequence_counts.items():
        assert sum(length * count for length, count in configuration) <= 1024
        packed_counts.update(
            {length: count * num_sequences for length, count in configuration}
        )
    assert packed_counts == Counter(lengths.tolist())
    assert lengths.sum() / 1024 <= solution.lower_bound <= sequence_counts.total()
    assert sequence_counts.total() <= 1.01 * solution.lower_bound


def test_all_documents_are_packed_tightly(spark, tables):
    pieces = collect_records(queries.packed_pieces(spark, tables))
    ids_by_doc = {
        doc_id: encode_with_eos(text)
        for doc_id, text in stored(tables, "documents", "text").items()
    }
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        assert piece["start"] == token_counts[piece["doc_id"]]
        assert piece["piece"] == 0 or piece["length"] == 1024
        token_counts[piece["doc_id"]] += piece["length"]
        token_ids = ids_by_doc[piece["doc_id"]][
            piece["start"] : token_counts[piece["doc_id"]]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(token_ids, ID_TYPE).tobytes())
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert count_packed_sequences(pieces, 1024) <= 1.01 * token_counts.total() / 1024


def test_packing_preserves_tokens_of_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, " a" * 31), (2, " a" * 32)]
    packed_df = packing.pack(
        packing.tokenize(make_documents_df(spark, rows)), capacity=32
    )
    pieces = collect_records(packed_df)
    sequences = collect_records(packing.assemble_sequences(packed_df))
    assert count_packed_sequences(pieces, 32) == len(sequences)
    boundary_pieces = [
        (p["doc_id"], p["length"]) for p in pieces if p["doc_id"] in (1, 2)
    ]
    assert sorted(boundary_pieces) == [(1, 32), (2, 1), (2, 32)]
    ids_by_sequence = {row["sequence_id"]: row["ids"] for row in sequences}
    assert all(
        ids_by_sequence[p["sequence_id"]][4 * p["offset"] :].startswith(p["ids"])
        for p in pieces
    )
    actual_ids = np.frombuffer(b"".join(ids_by_sequence.values()), ID_TYPE).tolist()
    assert Counter(actual_ids) == Counter(
        token for _, text in rows for token in encode_with_eos(text)
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(packing.tokenize(make_documents_df(spark, []))).isEmpty()
