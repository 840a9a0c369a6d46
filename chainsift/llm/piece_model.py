"""Load a SentencePiece model as a table of pieces and a rule for splitting texts into words."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from chainsift.llm.portions import EncodedWords

# The symbol SentencePiece uses to represent a space.
SPACE = "▁"
# Longer words bypass the lattice, because its aggregation is quadratic in word length.
MAX_WORD_BYTES = 128

# Detects lossy models: normalisation alters this text, and its last character needs byte fallback.
_PROBE_TEXT = "A  ﬁ\t\U0010fffd"


class PieceModel:
    """A unigram or BPE model with byte fallback and no text normalisation."""

    def __init__(self, content: bytes) -> None:
        self._library = model = SentencePieceProcessor(model_proto=content)
        ids = range(model.vocab_size())
        self.id_type = np.min_scalar_type(len(ids) - 1).newbyteorder("<")
        self.spellings = [self._spelling(piece_id) for piece_id in ids]
        if (
            b"".join(self.spellings[piece_id] for piece_id in model.encode(_PROBE_TEXT))
            != f" {_PROBE_TEXT}".encode()
        ):
            raise ValueError(
                "the model must add a leading space, and otherwise lose no byte"
            )
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        regular_ids = [
            piece_id
            for piece_id in ids
            if self.spellings[piece_id] and not model.is_byte(piece_id)
        ]
        self._ids = {
            self.spellings[piece_id].decode(): piece_id for piece_id in regular_ids
        }
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        self.is_bpe = all(score.is_integer() for score in self._scores.values())
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._may_cut[left, right] = False

    def _spelling(self, piece_id: int) -> bytes:
        model = self._library
        piece = self._library.id_to_piece(piece_id)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            return b""
        if model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE, " ").encode()

    def pack(self, ids: list[int]) -> bytes:
        """Serialise ids to the compact binary format stored in word tables."""
        return np.array(ids, self.id_type).tobytes()

    def _merges(self, piece: str) -> list[float] | None:
        """Return a piece's BPE merge scores minus a positional tie-breaker, or None if unreachable."""
        parts, merges = list(piece), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            if max(scores) == -np.inf:
                return None
            best = scores.index(max(scores))
            start = [0, *accumulate(map(len, parts))][best]
            merges.append(scores[best] - start / MAX_WORD_BYTES)
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return merges

    def pieces(self) -> Iterator[tuple[str, bytes, list[float]]]:
        """Yield the text, packed id and path score contributions of each reachable piece."""
        for piece, piece_id in self._ids.items():
            gains = self._merges(piece) if self.is_bpe else [self._scores[piece]]
            if gains is not None:
                yield piece, self.pack([piece_id]), gains

    def words(self, texts: pa.Array) -> EncodedWords:
        """Prefix each non-empty text with a space and split at byte pairs that no piece contains."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE, " "), " "
        )

        def mark_starts(data: np.ndarray, _: np.ndarray) -> np.ndarray:
            return self._may_cut.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]

        return EncodedWords.cut(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), mark_starts
        )

    def encode_long_word(self, word: bytes) -> bytes:
        """Encode a word longer than ``MAX_WORD_BYTES`` to packed ids using ``sentencepiece``."""
        sentinel = "\U0010fffd"
        ids = self._library.encode(sentinel + word.decode(errors="replace"))
        return self.pack(ids[len(self._library.encode(sentinel)) :])


@lru_cache(maxsize=1)
def shared_model(content: bytes) -> PieceModel:
    """Return the parsed model, cached per process."""
    return PieceModel(content)
