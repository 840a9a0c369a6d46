"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A text's raw score (the ``strength`` column) is linear in its features. The probability that one
text is preferred to another is the sigmoid of their raw score difference. Preferences only define
a ranking, so the decision threshold is set at a quantile of the raw scores of the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, when

from chainsift.functions.draws import SEED, random_sort_key
from chainsift.llm.documents import unique_column_name
from chainsift.llm.portions import from_byte_buffer, map_texts, to_byte_buffer
from chainsift.llm.text_features import text_features
from chainsift.plans.lineage import materialise, row_count, temporary_pins
from chainsift.plans.ranking import first_per_group, get_nth_smallest
from chainsift.sources.tables import create_small_table

# The score assigned to a text exactly on the decision boundary.
SCORE_THRESHOLD = 0.3
MAX_PAIRS = 16_384

_PAIRS_PER_DOCUMENT = 4
_STEPS, _PENALTY = 300, 1e-3


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with feature ``weights`` and a minimum raw score for acceptance."""

    weights: np.ndarray
    threshold: float

    def verdicts(self, raw_score: Column) -> dict[str, Column]:
        """Return the ``score`` and ``predicted`` columns for a raw score.

        ``score`` is the probability of being preferred to a fixed reference text.
        """
        scaled_odds = (1 - SCORE_THRESHOLD) * exp(self.threshold - raw_score)
        score = SCORE_THRESHOLD / (SCORE_THRESHOLD + scaled_odds)
        return {"score": score, "predicted": (score >= SCORE_THRESHOLD).cast("int")}


def _raw_score_column(spark: SparkSession, weights: np.ndarray) -> Column:
    # Sum row by row so that a text's raw score does not depend on the other rows in its batch.
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(texts) * weights).sum(axis=1))

    return map_texts(spark, score_batch, "double")


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    unanimous_label = when(
        F.min("quality") == F.max("quality"), F.min("quality")
    ).alias("quality")
    return valid_labels.groupBy("doc_id").agg(unanimous_label).dropna()


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = SEED
) -> DataFrame:
    """Sample up to ``max_pairs`` id pairs of a ``winner`` (``quality`` 1) and a ``loser`` (0).

    Both classes are sampled by hash from all ``labels``. Each document is paired with only a few
    others rather than cross joined.
    """
    shuffled_labels = _filter_valid_labels(labels).orderBy(
        random_sort_key(seed, "doc_id"), "doc_id"
    )
    max_per_class = max_pairs // _PAIRS_PER_DOCUMENT
    class_samples = [
        shuffled_labels.filter(col("quality") == label).limit(max_per_class).collect()
        for label in (1, 0)
    ]
    num_pairs = (
        _PAIRS_PER_DOCUMENT * max(map(len, class_samples)) if all(class_samples) else 0
    )
    rng = np.random.default_rng(seed)
    ids = [
        [sample[i % len(sample)].doc_id for i in rng.permutation(num_pairs)]
        for sample in class_samples
    ]
    id_type = labels.schema["doc_id"].dataType.simpleString()
    pairs = list(zip(*ids, strict=True))
    return create_small_table(
        labels.sparkSession, pairs, f"winner {id_type}, loser {id_type}"
    )


def _minimise_loss(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised mean pairwise logistic loss by accelerated gradient descent."""
    centred = features - features.mean(axis=0)
    num_documents = len(features)
    norms = np.linalg.norm(centred, axis=1)
    lipschitz_bound = np.mean((norms[winners] + norms[losers]) ** 2) / 4 + _PENALTY
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    for step in range(_STEPS):
        raw_scores = centred @ lookahead
        pair_residuals = (
            1 - np.tanh((raw_scores[winners] - raw_scores[losers]) / 2)
        ) / (2 * len(winners))
        doc_residuals = np.bincount(
            winners, pair_residuals, num_documents
        ) - np.bincount(losers, pair_residuals, num_documents)
        new_weights = (
            lookahead
            + (doc_residuals.astype(np.float32) @ centred - _PENALTY * lookahead)
            / lipschitz_bound
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights.astype(float)


def fit_weights(
    documents: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit feature weights on ``winner`` and ``loser`` ids, sampling up to ``max_pairs`` by hash.

    The sampled documents' features are collected to the driver, but their texts are not. Pairs
    with an unknown id are ignored. If no pairs remain, all weights are 0.
    """
    spark = documents.sparkSession
    non_null_pairs = pairs.select("winner", "loser").dropna()
    sample = (
        non_null_pairs.orderBy(random_sort_key(SEED, "winner", "loser"))
        .limit(max_pairs)
        .toArrow()
    )
    ids = pc.unique(
        pa.chunked_array(sample[0].chunks + sample[1].chunks, sample[0].type)
    )
    ids_df = broadcast(spark.createDataFrame(pa.table({"doc_id": ids})))

    def serialise_features(texts: pa.Array) -> pa.Array:
        vectors = text_features(texts)
        return from_byte_buffer(
            vectors, np.arange(len(vectors) + 1) * vectors.strides[0]
        )

    sampled_documents = documents.select("doc_id", "text").join(
        ids_df, "doc_id", "semi"
    )
    features_df = sampled_documents.select(
        "doc_id", map_texts(spark, serialise_features, "binary").alias("features")
    )
    feature_table = (
        first_per_group(features_df, ["features"], ["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    indices = {
        side: pc.index_in(sample[side], feature_table["doc_id"])
        for side in ("winner", "loser")
    }
    winners, losers = [column.to_numpy() for column in pa.table(indices).drop_null()]
    if not len(winners):
        return np.zeros(text_features(pa.array([""])).shape[1])
    features = to_byte_buffer(feature_table["features"].combine_chunks())[0].view(
        np.float32
    )
    return _minimise_loss(features.reshape(len(feature_table), -1), winners, losers)


def _find_threshold(raw_scores: DataFrame, reject_count: int) -> float:
    """Return the midpoint between the lowest ``reject_count`` raw scores and the rest.

    ``raw_scores`` must already be materialised.
    """
    lower, upper = [
        get_nth_smallest(raw_scores, "strength", rank)
        for rank in (reject_count - 1, reject_count)
    ]
    if lower is None or upper is None:
        return lower + 1 if lower is not None else (upper or 0.0) - 1
    return (lower + upper) / 2


def _estimate_reject_count(raw_scores: DataFrame, labels: DataFrame) -> int:
    """Count the texts below the labelled-score quantile set by the fraction of negative labels."""
    with temporary_pins():
        labelled_scores = materialise(
            raw_scores.join(_filter_valid_labels(labels), "doc_id")
        )
        negative_count = labelled_scores.filter("quality = 0").count()
        if negative_count in (0, row_count(labelled_scores)):
            return 0
        return raw_scores.filter(
            col("strength") < _find_threshold(labelled_scores, negative_count)
        ).count()


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> tuple[Classifier, DataFrame]:
    """Train on ``labels`` (``doc_id``, ``quality``) and score the full text of every document.

    Return the classifier and a DataFrame of ``doc_id``, ``strength``, ``score`` and ``predicted``.
    The threshold is the exact ``reject_fraction`` quantile of all raw scores, and ties are kept.
    By default the fraction is estimated as the part of the corpus that ranks with the negative
    labels. ``max_pairs`` limits training only.

    Null texts are treated as empty, and identical texts get identical scores. Null and conflicting
    labels are ignored. Unless both classes are present, all texts tie and are kept.
    """
    weights = fit_weights(
        documents, sample_preference_pairs(labels, max_pairs), max_pairs
    )
    raw_score = _raw_score_column(documents.sparkSession, weights).alias("strength")
    raw_scores = materialise(documents.select("doc_id", raw_score))
    if reject_fraction is None:
        reject_count = _estimate_reject_count(raw_scores, labels)
    else:
        reject_count = math.floor(reject_fraction * row_count(raw_scores))
    classifier = Classifier(weights, _find_threshold(raw_scores, reject_count))
    return classifier, raw_scores.withColumns(classifier.verdicts(col("strength")))


def filter_accepted(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the rows that the classifier accepts, without a shuffle."""
    score_col = unique_column_name(documents, "strength")
    scored_documents = documents.withColumn(
        score_col, _raw_score_column(documents.sparkSession, classifier.weights)
    )
    return scored_documents.filter(
        classifier.verdicts(col(score_col))["predicted"] == 1
    ).drop(score_col)
