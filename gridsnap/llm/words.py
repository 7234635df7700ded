"""Vectorised word tokenization for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridsnap.llm.arrays import binary_array, byte_view, get_parent_indices

SPACE = ord(" ")


def _build_translation_table(allowed_chars: str) -> bytes:
    """Build a byte table that lower-cases A-Z and maps ASCII outside `allowed_chars` to spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else SPACE for byte in lowered
    )


LETTERS = _build_translation_table(string.ascii_lowercase)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_lowercase + string.digits)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in a single buffer, each prefixed with one space.

    Word `w` is `data[bounds[w]:bounds[w + 1]]`, so consecutive words form a contiguous byte range.
    Text `t` has the words from `firsts[t]` up to but excluding `firsts[t + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @property
    def array(self) -> pa.Array:
        """All words in order, with their leading spaces."""
        return binary_array(self.data, self.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return get_parent_indices(self.counts)


def split_words(
    texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Split each text into maximal runs of the bytes kept by `translation_table`, lower-casing A-Z."""
    data, offsets = byte_view(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        offsets,
        SPACE,
    )
    in_word = data != SPACE
    is_word_start = ~in_word[:-1] & in_word[1:]
    first_word_indices = np.searchsorted(
        np.flatnonzero(is_word_start), offsets + np.arange(len(offsets))
    )
    data = data[:-1][is_word_start | in_word[:-1]]
    return TokenizedTexts(
        data, np.append(np.flatnonzero(data == SPACE), len(data)), first_word_indices
    )


def normalise_unicode(texts: pa.Array) -> pa.Array:
    """Lower-case all scripts and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
