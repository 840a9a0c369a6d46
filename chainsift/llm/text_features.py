"""Text feature extraction for the quality ranker."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainsift.learning.noise import mix64
from chainsift.llm.portions import EncodedWords, hash_strings, to_byte_buffer

_WORD_BUCKETS = 1024
_CHAR_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>=_~^\\{}[]",
    b"\n",
)
# Knots for piecewise-linear encoding of ratios, so a linear model can fit non-linear effects.
_KNOTS = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0])
# Smoothing terms added to each denominator, since ratios from very short texts are noisy.
_PRIOR_WORDS = 10
_PRIOR_BYTES = 60
_PRIOR_LINES = 2


def _count_repeated_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int, num_texts: int
) -> np.ndarray:
    """Count the n-grams in each text that duplicate an earlier n-gram in that text."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = sum(
        hashes[offset : offset + num_ngrams] * np.uint64(2 * offset + 1)
        for offset in range(ngram_size)
    )
    in_same_text = text_indices[:num_ngrams] == text_indices[ngram_size - 1 :]
    keys = text_indices[:num_ngrams].astype(np.uint64) << np.uint64(48) | mix64(
        ngram_hashes
    ) >> np.uint64(16)
    keys = np.sort(keys[in_same_text])
    duplicate_text_indices = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)
    return np.bincount(duplicate_text_indices.astype(int), minlength=num_texts)


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = [
        byte_counts[:, list(char_class)].sum(axis=1) for char_class in _CHAR_CLASSES
    ]
    return np.array(class_counts) / (np.diff(offsets) + _PRIOR_BYTES)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return character, repetition, length and hashed bag-of-words features, one row per text."""
    words = EncodedWords.split(texts)
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    hashes = hash_strings(words.vocabulary)[words.codes]
    text_indices = words.owners
    smoothed_word_counts = words.counts + _PRIOR_WORDS
    num_texts = len(texts)
    duplicate_line_counts = _count_repeated_ngrams(
        mix64(lines.codes), lines.owners, 1, num_texts
    )
    ratios = np.column_stack(
        [
            *_char_class_ratios(texts),
            *[
                _count_repeated_ngrams(hashes, text_indices, ngram_size, num_texts)
                / smoothed_word_counts
                for ngram_size in (1, 2, 4)
            ],
            duplicate_line_counts / (lines.counts + _PRIOR_LINES),
            smoothed_word_counts / (pc.binary_length(texts).to_numpy() + _PRIOR_BYTES),
            _PRIOR_WORDS / smoothed_word_counts,
        ]
    )
    encoded_ratios = np.clip((ratios[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    flat_indices = text_indices * _WORD_BUCKETS + (
        hashes % np.uint64(_WORD_BUCKETS)
    ).astype(int)
    bucket_counts = np.bincount(
        flat_indices, minlength=num_texts * _WORD_BUCKETS
    ).reshape(num_texts, _WORD_BUCKETS)
    return np.hstack(
        [
            encoded_ratios.reshape(num_texts, -1),
            np.sqrt(bucket_counts / smoothed_word_counts[:, None]),
        ],
        dtype=np.float32,
    )
