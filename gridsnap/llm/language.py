"""Language identification using unigram models marginalised over segmentations.

All languages share a fixed, public vocabulary of subword pieces and differ only in their piece
probabilities. A text's likelihood is summed over all its segmentations (see `lattice`). Pieces never
cross word boundaries, so the likelihood factorises over words and each distinct word in a batch is
scored only once.

Training counts the words in all labelled documents, then runs expectation maximisation (EM) on the
counts as Spark jobs. Only the piece-by-language matrix is collected and distributed to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.arrays import bounded_slices, byte_view, struct_array
from gridsnap.llm.corpus import iter_text_batches, make_text_udf, sanitize_text
from gridsnap.llm.lattice import (
    Lattice,
    LongLattice,
    PieceFinder,
    PieceTrie,
    read_tiktoken_vocabulary,
)
from gridsnap.llm.words import (
    LETTERS,
    SPACE,
    TokenizedTexts,
    normalise_unicode,
    split_words,
)
from gridsnap.session import checkpoint

UNDETERMINED = "und"

# Uniform smoothing keeps the probability of a word of up to this many bytes from underflowing a
# double. Longer words are scored in log space.
_SHORT_BYTES = 32
_UNIFORM_WEIGHT = 0.01
_SLICE_BYTES = 4 << 20
_BATCH_CELLS = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Language priors and `probabilities` for the pieces in `trie`, with one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    trie: PieceTrie
    probabilities: np.ndarray

    def prediction(self, text: Column) -> Column:
        """Return a struct of the most likely language (`lang_pred`) and its posterior (`score`)."""
        # Each distinct word needs one score per language, so use smaller slices for more languages.
        slice_bytes = _SLICE_BYTES // (len(self.languages) // 16 + 1)
        return make_text_udf(
            lambda: partial(self._predict, PieceFinder(self.trie)),
            "struct<lang_pred: string, score: double>",
            slice_bytes,
        )(text)

    def log_likelihoods(self, finder: PieceFinder, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language."""
        words = _words(texts)
        encoded = words.array.dictionary_encode()
        scores = np.empty((len(self.languages), len(encoded.dictionary)))
        for batch_indices, lattice in _build_lattices(
            finder, encoded.dictionary, len(self.languages)
        ):
            scores[:, batch_indices] = lattice.log_likelihoods(self.probabilities).T
        text_indices = words.owners
        word_indices = encoded.indices.to_numpy()
        return np.column_stack(
            [np.bincount(text_indices, row[word_indices], len(texts)) for row in scores]
        )

    def _predict(self, finder: PieceFinder, texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = (
                self.log_likelihoods(finder, texts)[has_letters] + self.log_priors
            )
            label_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(lang_pred=labels.take(label_ids), score=scores)


def fit_languages(
    docs_df: DataFrame, vocabulary_path: str, rounds: int = 3, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`, including duplicates.

    `vocabulary_path` must be a tiktoken rank file readable from the driver. To bound the model
    size, more than `max_languages` distinct labels raise a `ValueError`. If there are no labelled
    rows, the model predicts `und` (undetermined) for every text.
    """
    labelled_df = docs_df.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = tuple(doc_counts)
    trie = PieceTrie(_load_usable_pieces(vocabulary_path))

    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_words, languages), "lang int, word binary, n long"
    )
    word_counts_df = checkpoint(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    probabilities = np.full((trie.n_pieces, len(languages)), 1 / trie.n_pieces)
    for _ in range(rounds):
        probabilities = _run_em_iteration(word_counts_df, trie, probabilities)
    return LanguageModel(
        languages, np.log(list(doc_counts.values())), trie, probabilities
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language (`lang_pred`) and its posterior (`score`).

    Predictions depend only on the text, with no limit on text or word length. Ties go to the
    language that sorts first. Null texts and texts without letters get `und` with score 0. Every
    input row produces one output row, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output.
    """
    prediction = model.prediction(sanitize_text()).alias("prediction")
    return docs_df.select("doc_id", prediction).select("doc_id", "prediction.*")


def _load_usable_pieces(path: str) -> list[bytes]:
    """Load the pieces that can occur in a word, adding single bytes so any word can be segmented."""
    word_bytes = set(LETTERS) - {SPACE}
    usable = {
        p
        for p in read_tiktoken_vocabulary(path)
        if p and word_bytes.issuperset(p.removeprefix(b" "))
    }
    return sorted(usable | {bytes([byte]) for byte in LETTERS})


def _run_em_iteration(
    word_counts_df: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration on the word counts and return the updated piece probabilities."""
    expected_counts_df = word_counts_df.mapInArrow(
        partial(_compute_expected_piece_counts, trie, probabilities),
        "piece long, lang long, uses double",
    )
    totals = (
        expected_counts_df.groupBy("piece", "lang")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.full_like(probabilities, 1 / trie.n_pieces)
    counts[totals["piece"].to_numpy(), totals["lang"].to_numpy()] += totals[
        "uses"
    ].to_numpy()
    return (1 - _UNIFORM_WEIGHT) * counts / counts.sum(
        axis=0
    ) + _UNIFORM_WEIGHT / trie.n_pieces


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(normalise_unicode(texts), LETTERS)


def _build_lattices(
    finder: PieceFinder, words: pa.Array, n_languages: int
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Split `words` into size-bounded batches and yield (word indices, lattice) for each."""
    lengths = np.diff(byte_view(words)[1])
    max_bytes = _SHORT_BYTES * _BATCH_CELLS // n_languages
    for lattice_cls, mask in (
        (Lattice, lengths <= _SHORT_BYTES),
        (LongLattice, lengths > _SHORT_BYTES),
    ):
        indices = np.flatnonzero(mask)
        for batch_slice in bounded_slices(
            np.maximum(lengths[indices], _SHORT_BYTES), max_bytes
        ):
            yield indices[batch_slice], lattice_cls(
                finder, words.take(indices[batch_slice])
            )


def _count_words(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _SLICE_BYTES):
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, counts = _words(texts).array.value_counts().flatten()
            lang_ids = np.full(len(words), languages.index(language), np.int32)
            yield pa.record_batch(
                {"lang": lang_ids, "word": words.cast(pa.binary()), "n": counts}
            )


def _compute_expected_piece_counts(
    trie: PieceTrie, probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    finder = PieceFinder(trie)
    counts = np.zeros_like(probabilities)
    for batch in batches:
        for lang_id in batch["lang"].unique().to_pylist():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang_id))
            for word_indices, lattice in _build_lattices(finder, lang_batch["word"], 1):
                word_counts = lang_batch["n"].to_numpy()[word_indices]
                counts[:, lang_id] += lattice.expected_counts(
                    probabilities[:, lang_id], word_counts
                )
    piece_ids, lang_ids = counts.nonzero()
    yield pa.record_batch(
        {"piece": piece_ids, "lang": lang_ids, "uses": counts[piece_ids, lang_ids]}
    )
