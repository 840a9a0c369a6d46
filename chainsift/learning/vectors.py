"""Validate saved wallet embeddings against the current set of wallets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, count_if, forall, lit, when

from chainsift.functions.numeric import is_finite
from chainsift.functions.vectors import VECTOR_WIDTH, zero_vector
from chainsift.plans.lineage import pin_measured


@dataclass(frozen=True)
class Alignment:
    """An embedding for each wallet, plus the mismatches between saved and current wallets.

    In ``vectors``, ``status`` is 'ok', 'bad' or 'missing', and ``embedding`` is all zeros unless
    the status is 'ok'. ``stale`` holds the saved addresses that match no current wallet.
    """

    vectors: DataFrame
    stale: DataFrame
    counts: dict[str, int]

    @property
    def matches_in_full(self) -> bool:
        """Whether every wallet has a valid saved vector and no saved address is stale."""
        return not any(count for status, count in self.counts.items() if status != "ok")


def is_valid_vector(vector: Column, width: int = VECTOR_WIDTH) -> Column:
    """Check that a vector has exactly ``width`` elements, all finite."""
    return (array_size(vector) == width) & forall(vector, is_finite)


def align_vectors(
    wallets: DataFrame, saved_vectors: DataFrame, width: int = VECTOR_WIDTH
) -> Alignment:
    """Match ``saved_vectors`` to ``wallets`` by exact address."""
    current = wallets.select("address", lit(True).alias("is_wallet"))
    stored = saved_vectors.select("address", "embedding", lit(True).alias("is_saved"))
    status = (
        when(col("is_wallet").isNull(), "stale")
        .when(col("is_saved").isNull(), "missing")
        .when(is_valid_vector(col("embedding"), width), "ok")
        .otherwise("bad")
    )
    embedding = when(col("status") == "ok", col("embedding")).otherwise(
        zero_vector(width)
    )
    aligned, counts = pin_measured(
        current.join(stored, "address", "full")
        .withColumn("status", status)
        .select("address", "status", embedding.alias("embedding")),
        **{
            name: count_if(col("status") == name)
            for name in ("ok", "bad", "missing", "stale")
        },
    )
    is_stale = col("status") == "stale"
    return Alignment(
        aligned.filter(~is_stale), aligned.filter(is_stale).select("address"), counts
    )
