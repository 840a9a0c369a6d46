"""Shingle sets, similarity sketches and exact intersection sizes for the texts in one task."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chainsift.learning.noise import mix64
from chainsift.llm.portions import EncodedWords, hash_strings

EMPTY_HASH = np.iinfo(np.uint64).max

_SHINGLE_BATCH_SIZE = 4096


def _hash_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(count)) | np.uint64(1)


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit ``hashes``, with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build sets of ``shingle_size``-word shingles from ASCII-lowercased texts.

        A shorter text with at least one word produces a single shingle.
        """
        words = EncodedWords.split(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        hash_terms = [
            word_hashes * multiplier for multiplier in _hash_multipliers(shingle_size)
        ]
        shingle_hashes = sum(
            np.roll(term, -offset) for offset, term in enumerate(hash_terms)
        )
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= shingle_size:
                sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                text_hash = (
                    word_hashes[start:stop] * _hash_multipliers(stop - start)
                ).sum(keepdims=True)
                sets.append(text_hash[: stop - start])
        return cls(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.bounds)
        ]

    def sketches(self, num_bins: int) -> np.ndarray:
        """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

        Each round hashes every shingle to a bin, which keeps its minimum value. Earlier rounds take
        precedence. A set is done once all its bins are filled, typically after one round if it is
        large. The last ``num_bins`` rounds target one bin each, so every non-empty set fills its
        sketch. Two sketches match in a bin with probability equal to the sets' Jaccard similarity.
        """
        signatures = np.full((len(self.sizes), num_bins), EMPTY_HASH)
        hashes = self.hashes
        set_indices = self.owners
        is_active = self.sizes > 0
        for round_index, seed in enumerate(_hash_multipliers(2 * num_bins)):
            round_hashes = mix64(hashes ^ seed)
            bins = (
                round_hashes.astype(np.uint32) % num_bins
                if round_index < num_bins
                else round_index - num_bins
            )
            values = np.uint64(round_index << 48) | round_hashes >> np.uint64(16)
            np.minimum.at(signatures.reshape(-1), set_indices * num_bins + bins, values)
            is_active[is_active] = signatures[is_active].max(axis=1) == EMPTY_HASH
            hashes = hashes[is_active[set_indices]]
            set_indices = set_indices[is_active[set_indices]]
            if not len(hashes):
                break
        return signatures

    def band_keys(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return each set's LSH bucket keys, one per band of ``rows_per_band`` sketch values."""
        weighted_hashes = mix64(
            self.sketches(num_bands * rows_per_band)
        ) * _hash_multipliers(num_bands * rows_per_band)
        return (
            weighted_hashes.reshape(-1, num_bands, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def overlaps(self) -> np.ndarray:
        """Compute the matrix of exact pairwise intersection sizes from the shared shingles."""
        order = self.hashes.argsort()
        is_first = np.append(True, np.diff(self.hashes[order]) != 0)
        is_shared = ~(is_first & np.append(is_first[1:], True))
        set_indices = self.owners[order][is_shared]
        columns = np.cumsum(is_first[is_shared]) - 1
        overlaps = np.zeros((len(self.sizes),) * 2)
        num_shared = is_first[is_shared].sum()
        for start in range(0, num_shared, _SHINGLE_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
            )
            incidence = np.zeros(
                (len(overlaps), min(_SHINGLE_BATCH_SIZE, num_shared - start)),
                np.float32,
            )
            incidence[set_indices[batch], columns[batch] - start] = 1
            overlaps += incidence @ incidence.T
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def components(self, threshold_percent: int) -> np.ndarray:
        """Label each non-empty set with the lowest index in its connected component.

        Two sets are adjacent if their Jaccard similarity is at least ``threshold_percent``.
        """
        overlaps = self.overlaps()
        adjacency = 100 * overlaps >= threshold_percent * (
            self.sizes[:, None] + self.sizes - overlaps
        )
        labels = np.arange(len(adjacency))
        while (
            (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
            < labels
        ).any():
            labels = min_labels[min_labels]
        return labels
