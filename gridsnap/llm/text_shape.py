"""Heuristic text quality metrics: counts of words, symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gridsnap.llm.arrays import struct_array
from gridsnap.llm.key_sums import make_sliced_udf
from gridsnap.llm.words import TokenizedTexts, split_words

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
# Dropping these from UTF-8 text leaves exactly one byte per code point.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_PHRASE_WORDS = 3


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `TEXT_METRICS` for non-null text, splitting words on ASCII whitespace.

    - `word_chars`: number of code points in words;
    - `n_symbols`: number of characters from the set `#*$%&|<>`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words covered by a word trigram that repeats within the text.
    """
    return make_sliced_udf(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS)
    )(text)


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, _WHITESPACE_TO_SPACE)
    contents = texts.cast(pa.large_binary()).to_pylist()
    counts = (
        words.counts,
        [
            len(text.translate(None, _WHITESPACE + _UTF8_CONTINUATION_BYTES))
            for text in contents
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in contents],
        map(_count_duplicate_lines, contents),
        _count_repeated_words(words),
    )
    return struct_array(
        **{name: pa.array(n, pa.int64()) for name, n in zip(TEXT_METRICS, counts)}
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-gram ids are collision-free: they start from the text's row index and are extended and
    dictionary-encoded one word at a time.
    """
    rows = words.owners
    word_ids = words.array.dictionary_encode().indices.to_numpy()
    end_rows = rows[_PHRASE_WORDS - 1 :]
    starts = np.flatnonzero(rows[: len(end_rows)] == end_rows)
    ngram_ids = rows[starts]
    for offset in range(_PHRASE_WORDS):
        packed_keys = pa.array(
            ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        )
        ngram_ids = packed_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(rows), bool)
    for offset in range(_PHRASE_WORDS):
        is_covered[repeated_starts + offset] = True
    return np.bincount(rows[is_covered], minlength=len(words.counts))
