"""Encode text with a ``tokenizers`` file, caching token ids per word to avoid repeated merges."""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from chainsift.llm.portions import (
    EncodedWords,
    as_bytes,
    from_byte_buffer,
    to_byte_buffer,
)

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 18
# The byte-level pre-tokenizer regex, and the bytes that map to themselves in tokenizer files.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str) -> str:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token-to-id map for plain byte-level BPE with ids in merge order, or ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or not required.items() <= pre_tokenizer.items()
    ):
        return None
    if any(
        re.search(r"\s", token["content"]) or token["rstrip"]
        for token in config["added_tokens"]
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))
    merge_id_set = set(merge_ids)
    tokens = [
        (token, rank)
        for token, rank in model["vocab"].items()
        if len(token) == 1 or rank in merge_id_set
    ]
    return {
        token.translate(byte_decoder).encode("latin-1"): rank for token, rank in tokens
    }


class Encoder:
    """Produces the same ids as ``tokenizers`` for a JSON ``definition``, adding no special tokens.

    Plain byte-level BPE never merges across the whitespace before a word, so texts are split there
    and each word's ids can be kept in a bounded cache. Uncached words in the lowest Unicode blocks
    use the faster ``tiktoken`` merge loop. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        config = json.loads(definition)
        ranks = _extract_byte_ranks(config)
        self._fast = ranks and tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        if ranks:
            added_lead_bytes = [
                token["content"].encode()[0] for token in config["added_tokens"]
            ]
            self._begins_word = ~np.isin(
                np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
            )
            self._is_delicate = np.isin(
                np.arange(256), [*range(0xE0, 256), *added_lead_bytes]
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(int)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines that precede a word in the same text."""
        starts = (data == ord(" ")) | (data == ord("\n"))
        starts[:-1] &= self._begins_word[data[1:]]
        starts[offsets[offsets > 0] - 1] = False
        return starts

    def _encode(self, texts: pa.Array) -> pa.Array:
        strings = [text.decode(errors="replace") for text in as_bytes(texts)]
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in token_ids], pa.binary()
        )

    def _encode_fast(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        ids = np.array(self._fast.encode_ordinary(data.tobytes().decode()), ID_TYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return from_byte_buffer(ids, token_offsets * ID_TYPE.itemsize)

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(words)
        use_fast_path = self._word_starts(data, offsets)[offsets[:-1]]
        use_fast_path &= ~np.logical_or.reduceat(self._is_delicate[data], offsets[:-1])
        ids = np.empty(len(words), object)
        ids[use_fast_path] = as_bytes(self._encode_fast(words.filter(use_fast_path)))
        ids[~use_fast_path] = as_bytes(self._encode(words.filter(~use_fast_path)))
        return ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text, returning its token ids as the raw bytes of an ``ID_TYPE`` array."""
        if not self._fast:
            return self._encode(texts)
        words = EncodedWords.cut(texts, self._word_starts)
        unique_words = as_bytes(words.vocabulary)
        ids = np.fromiter(map(self._known.get, unique_words), object, len(unique_words))
        cache_misses = np.flatnonzero(~ids.astype(bool))
        if len(cache_misses):
            ids[cache_misses] = self._encode_words(words.vocabulary.take(cache_misses))
        if len(self._known) < _WORD_CACHE_SIZE:
            repeated = cache_misses[np.bincount(words.codes)[cache_misses] > 1]
            self._known.update(zip(unique_words[repeated], ids[repeated], strict=True))
        return words.translate(pa.array(ids, pa.binary()))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
