"""SentencePiece encoding as a relational lattice, and decoding as a column expression.

Each distinct word of the corpus is segmented once: its substrings are exploded and joined to the
piece table, the matching edges are grouped by word, and Viterbi runs as a higher-order aggregate.

In a unigram model, a path's score is the sum of its piece scores. In a BPE model, the score is the
list of all merges within its pieces, earliest first, and lists are compared lexicographically. The
best path then contains exactly the merges that BPE applies, so both model types produce the same
ids as the ``sentencepiece`` library.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from chainsift.functions.binding import bind_once
from chainsift.llm.byte_pairs import tokenizer_file
from chainsift.llm.documents import join_on_row_key, row_key, unique_column_name
from chainsift.llm.piece_model import MAX_WORD_BYTES, PieceModel, shared_model
from chainsift.llm.portions import (
    EncodedWords,
    as_bytes,
    map_texts,
    batch_slices,
    to_byte_buffer,
)
from chainsift.plans.joins import HotKeys, lookup
from chainsift.plans.lineage import (
    materialise,
    pinned_result,
    row_count,
    temporary_pins,
)
from chainsift.plans.parallel import get_shuffle_partitions
from chainsift.plans.ranking import get_nth_smallest
from chainsift.plans.shipping import ship_package
from chainsift.sources.tables import create_small_table

MODEL = "piece_bpe_32k.model"
# Each word takes about 20 bytes per Python worker, and at most 12 plus twice the longest word.
MAX_RESIDENT_WORDS = 1 << 22

_WORDS_PER_TASK = 25_000
_COUNT_BATCH_SIZE = 8 << 20
# Must match the seed of Spark's xxhash64, because tasks look words up by that hash.
_HASH_SEED = 42


def read_model(path: str | None = None) -> bytes:
    """Read a model file from the driver's local filesystem."""
    with open(path or tokenizer_file(MODEL), "rb") as file:
        return file.read()


def _to_hex_array(entries: list[bytes]) -> Column:
    return split(lit(",".join(entry.hex() for entry in entries)), ",")


def _edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return an edge per substring that matches a piece, with byte fallback for unknown characters."""
    rows = list(model.pieces())
    pieces_df = create_small_table(
        words.sparkSession, rows, "piece string, ids binary, gains array<double>"
    )
    word, start, end, piece = map(col, ("word", "start", "end", "piece"))
    max_length = max(len(row[0]) for row in rows)

    def get_byte_id(position: Column) -> Column:
        byte = conv(F.hex(substring(piece.cast("binary"), position, 1)), 16, 10)
        return _to_hex_array([model.pack([piece_id]) for piece_id in model.byte_ids])[
            byte.cast("int")
        ]

    fallback_hex = array_join(
        transform(sequence(lit(1), octet_length(piece)), get_byte_id), ""
    )
    # As in sentencepiece, a unigram model scores an unknown character below every piece.
    fallback_gains = [] if model.is_bpe else [min(row[2][0] for row in rows) - 10]
    return (
        words.withColumn("end", explode(sequence(lit(1), length(word))))
        .withColumn(
            "start", explode(sequence(greatest(end - max_length, lit(0)), end - 1))
        )
        .withColumn("piece", substring(word, start + 1, end - start))
        .join(broadcast(pieces_df), "piece", "left")
        .filter(col("ids").isNotNull() | (end - start == 1))
        .withColumn("ids", coalesce("ids", unhex(fallback_hex)))
        .withColumn(
            "gains", coalesce("gains", lit(fallback_gains).cast("array<double>"))
        )
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the packed ``ids`` of the best path. Each ``word`` must be unique and non-empty."""

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        prefix = best_paths[edge["start"]]
        gains = edge["gains"]
        if model.is_bpe:
            shifted = transform(
                gains, lambda gain: gain - edge["start"] / MAX_WORD_BYTES
            )
            score = sort_array(concat(prefix["score"], shifted), asc=False)
            score = when(size(gains) == 0, prefix["score"]).otherwise(score)
        else:
            score = array(prefix["score"][0] + gains[0])
        path = struct(
            score.alias("score"), concat(prefix["ids"], edge["ids"]).alias("ids")
        )
        best_path = greatest(path, get(best_paths, edge["end"]))
        return concat(F.slice(best_paths, 1, edge["end"]), array(best_path))

    # The accumulator holds the best path so far to each position. Edges are sorted by end position.
    initial_paths = array(struct(array(lit(0.0)).alias("score"), lit(b"").alias("ids")))
    edges = sort_array(collect_list(struct("end", "start", "gains", "ids")))
    ids = aggregate(
        edges, initial_paths, relax_edge, lambda acc: element_at(acc, -1)["ids"]
    )
    return _edges(words, model).groupBy(*words.columns).agg(ids.alias("ids"))


def _is_short(words: EncodedWords) -> np.ndarray:
    return pc.binary_length(words.vocabulary).to_numpy() <= MAX_WORD_BYTES


def _hash_words(words: EncodedWords) -> np.ndarray:
    hashes = [
        xxhash.xxh64_intdigest(word, _HASH_SEED) for word in as_bytes(words.vocabulary)
    ]
    return np.array(hashes, np.uint64).view(np.int64)


@pinned_result
def _build_lexicon(documents: DataFrame, content: Broadcast) -> DataFrame:
    """Return the 64-bit ``hash``, ``count`` and ``ids`` of each distinct word up to ``MAX_WORD_BYTES``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"], _COUNT_BATCH_SIZE):
                words = shared_model(content.value).words(
                    batch["text"][rows].cast(pa.string())
                )
                counts = {"word": words.vocabulary, "count": np.bincount(words.codes)}
                yield pa.record_batch(counts).filter(_is_short(words))

    counts_df = (
        documents.select("text")
        .dropna()
        .mapInArrow(count_words, "word binary, count long")
    )
    word = col("word").cast("string").alias("word")
    words_df = materialise(counts_df.groupBy(word).agg(F.sum("count").alias("count")))
    # Repartition by word first to avoid shuffling the much larger edge table.
    num_partitions = max(
        math.ceil(row_count(words_df) / _WORDS_PER_TASK),
        get_shuffle_partitions(words_df.sparkSession),
    )
    segmented_df = segment_words(
        words_df.repartition(num_partitions, "word"), shared_model(content.value)
    )
    return segmented_df.select(xxhash64("word").alias("hash"), "count", "ids")


@dataclass(frozen=True)
class _LexiconLookup:
    """In-memory lookup table from sorted word ``hashes`` to packed ``ids``, used inside tasks."""

    hashes: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        table = table.sort_by("hash")
        return cls(
            table["hash"].to_numpy(), table["ids"].combine_chunks().cast(pa.binary())
        )

    def find(self, hashes: np.ndarray) -> pa.Array:
        if not len(self.hashes):
            return pa.nulls(len(hashes), pa.binary())
        order = hashes.argsort()
        positions = np.empty(len(hashes), np.int64)
        positions[order] = np.searchsorted(self.hashes[:-1], hashes[order])
        return self.ids.take(pa.array(positions, mask=self.hashes[positions] != hashes))


def _lookup_rare_entries(
    documents: DataFrame,
    rare_words: DataFrame,
    content: Broadcast,
    lexicon_bc: Broadcast,
) -> DataFrame:
    """Return, per document key, the ``entries`` for words missing from the broadcast lexicon."""

    def get_rare_hashes(texts: pa.Array) -> pa.Array:
        words = shared_model(content.value).words(texts)
        hashes = _hash_words(words)
        is_rare = np.array(lexicon_bc.value.find(hashes).is_null()) & _is_short(words)
        codes_by_text = np.split(words.codes, words.bounds[1:-1])
        return pa.array(
            [hashes[np.unique(codes[is_rare[codes]])] for codes in codes_by_text]
        )

    rare_hashes = map_texts(
        documents.sparkSession, get_rare_hashes, "array<long>"
    ).alias("hashes")
    hashes_df = documents.select(row_key(), rare_hashes).select(
        "key", explode("hashes").alias("hash")
    )
    joined_df = lookup(
        hashes_df, rare_words, "hash", hot=HotKeys(rare_words.select("hash", "count"))
    )
    return joined_df.groupBy("key").agg(
        collect_list(struct("hash", "ids")).alias("entries")
    )


def encode(
    documents: DataFrame,
    model: bytes | None = None,
    resident_words: int = MAX_RESIDENT_WORDS,
) -> DataFrame:
    """Add the piece ``ids`` of each full text: null for a null text, and empty for an empty one.

    The ids of up to ``resident_words`` of the most frequent words are broadcast and concatenated
    inside tasks. Rarer words are looked up with a join. The few words longer than
    ``MAX_WORD_BYTES`` are encoded inline, with exact results. Identical texts get identical ids.
    """
    spark = documents.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(model or read_model())
    entries_col = unique_column_name(documents, "entries")
    with temporary_pins() as keep:
        lexicon_df = _build_lexicon(documents, content)
        count_threshold = (
            get_nth_smallest(
                lexicon_df, "count", row_count(lexicon_df) - resident_words - 1
            )
            or 0
        )
        frequent_df = lexicon_df.filter(col("count") > count_threshold).drop("count")
        lexicon_bc = spark.sparkContext.broadcast(
            _LexiconLookup.of(frequent_df.toArrow())
        )
        if count_threshold:
            rare_df = lexicon_df.filter(col("count") <= count_threshold)
            entries_df = _lookup_rare_entries(
                documents, rare_df, content, lexicon_bc
            ).toDF("key", entries_col)
            documents = join_on_row_key(documents, keep(materialise(entries_df)))

    def encode_batch(texts: pa.Array, rare_entries: pa.Array | None = None) -> pa.Array:
        piece_model = shared_model(content.value)
        words = piece_model.words(texts)
        hashes = _hash_words(words)
        is_long = ~_is_short(words)
        ids = lexicon_bc.value.find(hashes)
        if rare_entries is not None:
            rare_lookup = _LexiconLookup.of(
                pa.Table.from_struct_array(rare_entries.flatten())
            )
            ids = pc.coalesce(ids, rare_lookup.find(hashes))
        long_ids = map(
            piece_model.encode_long_word, as_bytes(words.vocabulary.filter(is_long))
        )
        ids = pc.replace_with_mask(ids, is_long, pa.array(list(long_ids), pa.binary()))
        data, offsets = to_byte_buffer(words.translate(ids))
        flat_ids = data.view(piece_model.id_type).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets // piece_model.id_type.itemsize, flat_ids
        )

    ids = map_texts(
        spark, encode_batch, "array<int>", *([entries_col] if count_threshold else [])
    )
    return documents.withColumn("ids", when(col("text").isNotNull(), ids)).drop(
        entries_col
    )


def decode(ids: Column, model: bytes | None = None) -> Column:
    """Decode a column of ids to text, inverting :func:`encode` except that ``▁`` becomes a space.

    Null input returns null. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes decode to the replacement character.
    """
    hex_pieces = _to_hex_array(shared_model(model or read_model()).spellings)

    def strip_leading_space(data: Column) -> Column:
        start = when(substring(data, 1, 1) == b" ", 2).otherwise(1)
        return make_valid_utf8(substr(data, start).cast("string"))

    hex_text = array_join(
        transform(ids, lambda piece_id: get(hex_pieces, piece_id)), ""
    )
    return bind_once(unhex(hex_text), strip_leading_space)
