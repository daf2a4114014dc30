"""A SentencePiece BPE model as arrays, and the pre-tokens that its vocabulary implies."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallymart.llm.buffers import from_bytes, to_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# How SentencePiece spells a space inside its pieces.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """What tasks need of a model; its size is bounded by the vocabulary.

    ``pieces`` maps the spelling of each ordinary piece to its id, ``surfaces`` has the bytes that
    each id decodes to, and ``joinable`` says which pairs of bytes may stand inside one piece.
    """

    serialized: bytes
    pieces: dict[str, int]
    scores: np.ndarray
    surfaces: pa.BinaryArray
    byte_ids: np.ndarray
    joinable: np.ndarray

    def pre_tokenize(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of texts after their leading space, their offsets, and where pre-tokens begin.

        A text is cut between any two characters that no piece could span. No merge crosses such a
        cut, so the pieces of a text are those of its pre-tokens, one after the other.
        """
        spaced = pc.binary_replace_slice(texts, 0, 0, " ")
        data, offsets = to_bytes(pc.if_else(pc.equal(texts, ""), texts, spaced))
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self.joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_cut[offsets] = True
        return data, offsets, is_cut

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """The pre-tokens as the library sees them, and each text's offsets among them."""
        data, offsets, is_cut = self.pre_tokenize(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        cuts = np.flatnonzero(is_cut)
        return from_bytes(data, cuts), np.searchsorted(cuts, offsets)

    def piece_counter(self) -> Callable[[pa.Array], np.ndarray]:
        """A function that gives the number of pieces of each pre-token."""
        tokenizer = SentencePieceProcessor(model_proto=self.serialized)
        # A character outside the vocabulary keeps the model's leading space apart from a pre-token.
        fence = "\U0010ffff"
        fence_pieces = len(tokenizer.encode(fence))

        def count(pre_tokens: pa.Array) -> np.ndarray:
            fenced = pc.binary_replace_slice(pre_tokens, 0, 0, fence).to_pylist()
            counts = np.fromiter(
                map(len, tokenizer.encode(fenced, num_threads=1)), np.int64
            )
            return counts - fence_pieces

        return count


def load_model(path: str | None = None) -> SentencePieceModel:
    """Read a ``.model`` file where the application starts; by default one in ``TOKENIZER_DIR``.

    It must be a BPE model with byte fallback that only puts a space before a text and otherwise
    leaves it as it is. A model that rewrites text or lacks the bytes raises ``ValueError``.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = SentencePieceProcessor(model_proto=serialized)
    ids = list(range(len(model)))
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    probe = " A  \t\nﬁＡé "
    if model.unk_id() in byte_ids or model.normalize(probe) != f" {probe}".replace(
        " ", SPACE_MARKER
    ):
        raise ValueError("need a model with byte fallback that does not normalise text")

    pieces = {
        model.id_to_piece(i).replace(SPACE_MARKER, " "): i
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    surfaces = {i: piece.encode() for piece, i in pieces.items()}
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for surface in surfaces.values() for pair in pairwise(surface)}:
        joinable[pair] = True
    surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())}
    return SentencePieceModel(
        serialized,
        pieces,
        np.array(model.get_score(ids)),
        pa.array([surfaces.get(i, b"") for i in ids]),
        byte_ids,
        joinable.ravel(),
    )
