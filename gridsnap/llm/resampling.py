"""Importance resampling to select documents that resemble a target corpus.

Each text is represented as a bag of hashed word n-grams. Its weight measures how much more likely
its features are in the target than in the source corpus. Taking the top weights after adding Gumbel
noise yields a sample without replacement (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

N-grams are never materialised as strings. One byte translation table lowercases the text and maps
separators to spaces, `bytes.split` extracts the words, and each n-gram's CRC-32 seeds that of the
next longer one. Each task aggregates its texts into one `Counter`, so its output is bounded by the
number of buckets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import mod
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.corpus import (
    document_key,
    iter_text_batches,
    make_text_udf,
    sanitize_text,
    semi_join_keys,
)
from gridsnap.llm.numbering import assign_row_numbers
from gridsnap.llm.words import LETTERS_AND_DIGITS
from gridsnap.session import stored

# Gains, weights and scores are integers in thousandths of a nat, so sums are order-independent.
SCALE = 1000

_BLOCK_BYTES = 1 << 20
_WEIGHT_FIELDS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to `max_words` words, hashed into `buckets` buckets.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def checksums(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield the CRC-32 of every n-gram, as `(n, checksums)` batches of bounded size."""
        overlap = []
        for block in _blocks(text.translate(LETTERS_AND_DIGITS)):
            words = overlap + block.split()
            hashes = list(map(crc32, words))
            for length in range(1, self.max_words + 1):
                if length > 1:
                    hashes = list(
                        map(
                            crc32, words[length - 1 :], map(crc32, repeat(b" "), hashes)
                        )
                    )
                yield length, hashes[max(len(overlap) - length + 1, 0) :]
            overlap = words[max(len(words) - self.max_words + 1, 0) :]

    def count(self, texts: DataFrame) -> Counter:
        """Count features per bucket across all texts."""
        counts = texts.select(sanitize_text()).mapInArrow(
            self._count, "bucket long, features long"
        )
        return Counter(dict(counts.groupBy("bucket").sum("features").collect()))

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in iter_text_batches(batches):
            for text in _as_bytes(batch["text"]):
                for _, checksums in self.checksums(text):
                    counts.update(map(mod, checksums, repeat(self.buckets)))
        columns = [
            pa.array(column, pa.int64()) for column in (counts.keys(), counts.values())
        ]
        yield pa.record_batch(columns, ["bucket", "features"])


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to corpus probability (`gains`) for each bucket of `features`."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def weigh(self, text: Column) -> Column:
        """Compute `n_words`, `n_features` and `weight` (floored mean gain, 0 without features)."""
        result_type = ", ".join(f"{name} long" for name in _WEIGHT_FIELDS)
        return make_text_udf(lambda: self._weigh_texts, result_type)(text)

    def _weigh_texts(self, texts: pa.Array) -> pa.Array:
        result_type = pa.struct(dict.fromkeys(_WEIGHT_FIELDS, pa.int64()))
        return pa.array(map(self._weigh_text, _as_bytes(texts)), result_type)

    def _weigh_text(self, text: bytes) -> tuple[int, int, int]:
        ngram_counts, total_gain = Counter(), 0
        for length, checksums in self.features.checksums(text):
            ngram_counts[length] += len(checksums)
            total_gain += int(
                self.gains[np.array(checksums, np.int64) % len(self.gains)].sum()
            )
        return (
            ngram_counts[1],
            ngram_counts.total(),
            total_gain // max(ngram_counts.total(), 1),
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample `percent` (rounded down) of documents with at least `min_words` words."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("the share to draw must be from 0 to 100 percent")

    def noise(self) -> Column:
        """Derive Gumbel noise from only the seed and `doc_id`; a null id is treated as empty."""
        doc_id_str = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), doc_id_str), 256)
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return F.floor(-SCALE * F.log(-F.log(uniform)))


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit the model on the full `text` of every row in both tables, with add-one smoothing."""
    source_counts = features.count(docs)
    target_counts = features.count(target)
    n_source, n_target = (
        float(c.total() + features.buckets) for c in (source_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * n_source
        / ((source_counts[bucket] + 1) * n_target)
        for bucket in range(features.buckets)
    )
    return ImportanceModel(
        features, np.array([math.floor(SCALE * math.log(r)) for r in ratios])
    )


def rank_by_importance(
    docs: DataFrame, model: ImportanceModel, draw: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `n_words`, `n_features`, `weight`, `score` and `rank`.

    The score is the weight plus Gumbel noise from `draw`. Sampled rows are ranked from 1 by
    descending score, with ties broken by ascending id, nulls last. All other rows have a null rank.

    Null or empty text has no features and weight 0. Long texts are hashed in blocks, without
    truncation. Duplicate rows are counted and ranked separately. Other columns are ignored, and
    empty input produces empty output.
    """
    weighted = docs.select(
        "doc_id", document_key(), model.weigh(sanitize_text()).alias("weighed")
    )
    weighted = weighted.select("doc_id", "key", "weighed.*")
    scored = stored(
        weighted.withColumn("score", F.col("weight") + draw.noise()), "importance"
    )
    eligible = F.col("n_words") >= draw.min_words
    sort_keys = [-F.col("score"), F.isnull("doc_id"), "doc_id", "key.digest"]
    numbered, n_eligible = assign_row_numbers(scored.where(eligible), sort_keys)
    rank = F.when(
        F.col("number") < n_eligible * draw.percent // 100, F.col("number") + 1
    )
    ranked = numbered.select("row.*", rank.alias("rank"))
    return ranked.unionByName(scored.where(~eligible), allowMissingColumns=True)


def resample(
    docs: DataFrame, model: ImportanceModel, draw: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the sampled rows with all columns, including duplicates with the same id and text."""
    return semi_join_keys(
        docs, rank_by_importance(docs, model, draw).dropna(subset="rank")
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _blocks(text: bytes) -> Iterator[bytes]:
    """Split text into blocks at spaces, so a long text's words are never all in memory at once."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _BLOCK_BYTES) + 1 or len(text)
        yield text[start:end]
        start = end
