"""Deterministic random numbers for tasks, derived from a seed and a key so all shards agree."""

import numpy as np

# The increment and the shift-multiply steps of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# The seed of Spark's xxhash64.
_HASH_SEED = 42
_SAMPLE_BATCH_SIZE = 1 << 16


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash integer keys to 64 bits with SplitMix64."""
    bits = keys.astype(np.uint64) + _GAMMA
    for shift, factor in _MIX_STEPS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits


def _stream_seeds(seed: tuple[int, ...], width: int) -> np.ndarray:
    return np.random.SeedSequence(seed).generate_state(-(-width // 4), np.uint64)


def _draws(stream_seeds: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    return mix64(mix64(keys)[:, None] ^ stream_seeds).view(np.uint16)[:, :width]


def uniform_rows(seed: tuple[int, ...], keys: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` uniform values in [0, 1) per key, with 16-bit precision."""
    return _draws(_stream_seeds(seed, width), keys, width) * np.float32(2**-16)


def dropout_mask(
    seed: tuple[int, ...], keys: np.ndarray, width: int, rate: float
) -> np.ndarray:
    """Return the mask where :func:`uniform_rows` is at least ``rate``, batched to limit memory."""
    stream_seeds = _stream_seeds(seed, width)
    keep_mask = np.empty((len(keys), width), bool)
    batch_size = max(_SAMPLE_BATCH_SIZE // width, 1)
    threshold = int(np.ceil(np.float32(rate) * 2**16))
    for start in range(0, len(keys), batch_size):
        batch = slice(start, start + batch_size)
        keep_mask[batch] = _draws(stream_seeds, keys[batch], width) >= threshold
    return keep_mask


def update_xxhash64(hashes: np.ndarray, *keys: np.ndarray | bytes) -> np.ndarray:
    """Update hashes with additional keys, matching Spark's ``xxhash64`` over columns.

    Each key must be int32, int64 or a string of at most three bytes.
    """
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    for key in map(np.atleast_1d, keys):
        bits = hashes + (prime5 + key.itemsize)
        if key.dtype.kind == "S":
            for term in key.view(np.uint8) * prime5:
                bits = _rotate_left(bits ^ term, 11) * prime1
        elif key.dtype == np.int32:
            bits = (
                _rotate_left(bits ^ key.view(np.uint32) * prime1, 23) * prime2 + prime3
            )
        else:
            mixed = _rotate_left(key.view(np.uint64) * prime2, 31) * prime1
            bits = _rotate_left(bits ^ mixed, 27) * prime1 + prime4
        for shift, factor in ((33, prime2), (29, prime3)):
            bits ^= bits >> shift
            bits *= factor
        hashes = bits ^ bits >> 32
    return hashes


def _rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
    return bits << shift | bits >> (64 - shift)


def random_sort_keys(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Compute :func:`chainsift.functions.draws.random_sort_key` for arrays, as uint64."""
    typed_seed = np.int32(seed) if -(2**31) <= seed < 2**31 else np.int64(seed)
    return update_xxhash64(np.array([_HASH_SEED], np.uint64), typed_seed, *keys)


def to_bounded_ints(bound: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
    """Map hashes to ``[0, bound)``, matching :func:`chainsift.functions.draws.random_int`."""
    return hashes.view(np.int64) % bound
