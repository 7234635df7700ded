"""A common interface to byte-level BPE and SentencePiece tokenizers: text to ids, and id to bytes.

Both prepend a space to the text, so that the first word is tokenized like any other. Neither adds
special tokens, and special token strings in the input are treated as plain text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gridsnap.llm.tokens import Encode, TokenizerSpec

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class ByteTokenizer:
    """Token bytes by id (`pieces`) and a per-task `encoder` factory. Tasks need no file access."""

    pieces: pa.Array
    encoder: Callable[[], Encode]

    @classmethod
    def read(cls, path: str) -> ByteTokenizer:
        """Load a byte-level BPE in `tokenizers` format (`.json`) or a SentencePiece model."""
        pieces, encoder = (
            _read_byte_bpe(path)
            if path.endswith(".json")
            else _read_sentencepiece(path)
        )
        return cls(pa.array(pieces, pa.large_binary()), encoder)


def _read_byte_bpe(path: str) -> tuple[list[bytes], Callable[[], Encode]]:
    spec = TokenizerSpec.read(path)
    if spec.ranks is None:
        raise ValueError(
            f"{path} is no plain byte-level BPE, so its tokens are no byte ranges"
        )
    id_to_piece = {token_id: piece for piece, token_id in spec.ranks.items()}
    source = json.dumps({**json.loads(spec.source), "added_tokens": []})
    pieces = [
        id_to_piece.get(token_id, b"") for token_id in range(max(id_to_piece) + 1)
    ]
    return pieces, partial(_byte_bpe_encoder, TokenizerSpec(source, spec.ranks, {}))


def _byte_bpe_encoder(spec: TokenizerSpec) -> Encode:
    encode = spec.encoder()
    return lambda text: encode(" " + text)


def _read_sentencepiece(path: str) -> tuple[list[bytes], Callable[[], Encode]]:
    content = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=content)

    def token_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    return list(map(token_to_bytes, range(len(model)))), partial(
        _sentencepiece_encoder, content
    )


def _sentencepiece_encoder(content: bytes) -> Encode:
    """Build an encoder from a serialised model. SentencePiece adds the leading space itself."""
    return SentencePieceProcessor(model_proto=content).encode_as_numpy
