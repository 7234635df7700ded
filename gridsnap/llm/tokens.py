"""Encode text as token ids using a tokenizer file from the `tokenizers` library.

A plain byte-level BPE is run through `tiktoken`, which gives the same ids several times faster.
All other tokenizers use `tokenizers` directly.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The regex a ByteLevel pre-tokenizer uses to split text.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encode = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class TokenizerSpec:
    """The contents of a tokenizer file, in a form that can be sent to executors."""

    source: str
    ranks: dict[bytes, int] | None
    added: dict[str, int]

    @classmethod
    def read(cls, path: str) -> TokenizerSpec:
        """Read a local tokenizer file; executors do not need access to the path."""
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = (
            _decode_byte_ranks(config["model"]["vocab"], added_tokens)
            if _is_plain_bpe(config)
            else None
        )
        return cls(source, ranks, added_tokens)

    def encoder(self) -> Encode:
        """Return a function that encodes a full text as token ids without adding special tokens."""
        if self.ranks is None:
            return self.general_encoder()
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.added,
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(
                    text, allowed_special="all", disallowed_special=()
                )
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive whitespace characters.
                return self.general_encoder()(text)

        return encode

    def general_encoder(self) -> Encode:
        """Like `encoder`, but always use the `tokenizers` library."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "u4"
        )


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE with no options and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
        len(config["added_tokens"]) > 1,
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merge_ids == sorted(set(merge_ids)) and len(regular_tokens) == 256 + len(
        merge_ids
    )


def _decode_byte_ranks(
    vocabulary: dict[str, int], added_tokens: dict[str, int]
) -> dict[bytes, int]:
    """Decode tokens to bytes. Visible bytes map to themselves; the rest use code points above 255."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    return {
        piece.translate(codepoint_to_byte).encode("latin-1"): rank
        for piece, rank in vocabulary.items()
        if piece not in added_tokens
    }
