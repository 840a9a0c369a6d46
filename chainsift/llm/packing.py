"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from chainsift.functions.numeric import floor_div
from chainsift.llm import configurations
from chainsift.llm.byte_pairs import ID_TYPE, shared_encoder, tokenizer_file
from chainsift.llm.portions import map_texts
from chainsift.plans.joins import fits_broadcast
from chainsift.plans.lineage import materialise, pinned_result
from chainsift.plans.ranking import number_rows
from chainsift.sources.tables import create_small_table

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"

_RUNS_SCHEMA = "length long, first_rank long, end_rank long, times long, first_sequence long, place long"
_PACKED_COLUMNS = ("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")


def tokenize(
    documents: DataFrame, tokenizer: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids`` (little-endian uint32, ending in ``end_id``).

    ``tokenizer`` is the path to a ``tokenizers`` file on the driver. A null or empty text produces
    only the end id.
    """
    spark = documents.sparkSession
    with open(tokenizer or tokenizer_file(TOKENIZER), encoding="utf-8") as file:
        tokenizer_bc = spark.sparkContext.broadcast(file.read())
    ids = map_texts(
        spark, lambda texts: shared_encoder(tokenizer_bc.value)(texts), "binary"
    )
    end_token = lit(np.array(end_id, ID_TYPE).tobytes())
    return documents.select("doc_id", concat(ids, end_token).alias("ids"))


def _chunk_documents(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split documents into chunks of ``capacity`` tokens, with any remainder in the first chunk."""
    num_tokens = floor_div(octet_length("ids"), ID_TYPE.itemsize)
    last_index = floor_div(num_tokens - 1, capacity)
    first_length = (num_tokens - 1) % capacity + 1

    def build_chunk(index: Column) -> Column:
        start = greatest(first_length + (index - 1) * capacity, lit(0))
        length = first_length + index * capacity - start
        ids = substring("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize)
        fields = {
            "piece": index.cast("int"),
            "start": start,
            "length": length,
            "ids": ids,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    chunks = when(num_tokens > 0, transform(sequence(lit(0), last_index), build_chunk))
    return tokenized.select("doc_id", inline(chunks))


def _runs(
    spark: SparkSession, configuration_counts: configurations.ConfigurationCounts
) -> DataFrame:
    """Map ranges of chunk ranks to sequences and offsets, with one row per configuration and length.

    The row count is bounded by the capacity and the solver's steps, regardless of corpus size.
    """
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, count in sorted(configuration_counts.items()):
        offset = 0
        for length, multiplicity in configuration:
            end_rank = next_rank[length] + count * multiplicity
            rows.append(
                (length, next_rank[length], end_rank, multiplicity, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + length * multiplicity
        sequence_id += count
    return create_small_table(spark, rows, _RUNS_SCHEMA)


@pinned_result
def _assign_positions(short: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk below capacity, keyed by ``serial``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in short.groupBy("length").count().collect():
        counts[length] = count
    runs_df = _runs(
        short.sparkSession,
        configurations.round_solution(configurations.solve(counts), counts),
    )
    ranked_df = number_rows(
        short, [xxhash64("doc_id"), "serial"], "rank", by=["length"]
    )
    rank = col("rank")
    rank_in_run = rank - col("first_rank")
    return (
        ranked_df.join(broadcast(runs_df), "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            "serial",
            (col("first_sequence") + floor_div(rank_in_run, col("times"))).alias(
                "sequence_id"
            ),
            (col("place") + rank_in_run % col("times") * col("length")).alias("offset"),
        )
    )


def pack(tokenized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Chunk the output of :func:`tokenize` and assign each chunk a ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are split. Each row also has ``doc_id``, the chunk index
    ``piece``, its ``start`` and ``length`` in tokens, and its ``ids``. Full chunks form their own
    sequences, have negative sequence ids and are never shuffled. For shorter chunks, only the
    length histogram is collected to the driver: the configuration solver decides which lengths
    share a sequence, and each chunk's position follows from its rank among chunks of the same
    length, however many there are.

    Duplicate rows and rows with a null ``doc_id`` are packed normally. Rows with null or empty
    ``ids`` are dropped.
    """
    chunks_df = materialise(
        _chunk_documents(tokenized, capacity).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    short_df = chunks_df.filter(col("length") < capacity)
    positions_df = _assign_positions(
        short_df.select("serial", "doc_id", "length"), capacity
    )
    positions_df = (
        broadcast(positions_df)
        if fits_broadcast(positions_df)
        else positions_df.hint("shuffle_hash")
    )
    full_chunk_columns = {
        "sequence_id": -1 - col("serial"),
        "offset": lit(0).cast("bigint"),
    }
    full_df = chunks_df.filter(col("length") == capacity).withColumns(
        full_chunk_columns
    )
    return (
        short_df.join(positions_df, "serial")
        .select(*_PACKED_COLUMNS)
        .union(full_df.select(*_PACKED_COLUMNS))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack` output into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
