"""Detect benchmark passages in a corpus using a set similarity join with prefix filtering.

A benchmark window is a set of shingles with their offsets. If a document span contains
`min_overlap` of a window's `n` shingles, it must contain at least one of any `n - min_overlap + 1`
of them, so only that many, the rarest in the corpus, need to be joined (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Length and position filters prune more
candidates, and the rest are verified word by word.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled. The benchmark
is never broadcast: tasks receive a size-limited Bloom filter of its shingles instead.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.llm.arrays import concat_ranges, list_array, hash_ranges, struct_array
from gridsnap.llm.corpus import (
    document_key,
    merge_spans,
    spans_or_empty,
    iter_text_batches,
    make_text_udf,
    sanitize_text,
    anti_join_keys,
)
from gridsnap.llm.words import TokenizedTexts, split_words
from gridsnap.operators.joins import lookup
from gridsnap.session import checkpoint, stored

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MAX_BITMAP_WORDS = 1 << 21
_SLICE_BYTES = 256 << 10
_BATCH_WORDS = 1 << 16
_SCAN_TYPE = (
    "struct<n_words: bigint, probes: array<struct<"
    "token: bigint, position: bigint, context_start: bigint, context: array<string>>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark passage.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of the same length that contains at least a `containment` fraction of
    its shingles at the same offsets. A value of 1 requires an exact match; lower values tolerate
    word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "lengths must be positive, and containment above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched word ranges (`hit`) and matching `item_ids`.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
    Item ids are distinct strings in sorted order.

    Null texts have no words, and items without words have no windows. Each input row produces one
    output row, including duplicates and rows with a null id. Items that share an id are listed
    once; items with a null id contribute to `hit` but are not listed. Other columns are ignored.
    An empty benchmark matches nothing, and an empty corpus produces empty output. Very long texts
    and items are searched without truncation.
    """
    windows = checkpoint(_extract_item_windows(benchmark, matching.window_words))
    scanned, occurrences = _find_occurrences(docs, windows, matching)
    # Duplicate rows share a key, so deduplicate their occurrences before grouping by it.
    occurrences = checkpoint(occurrences.distinct())
    matched_windows = occurrences.select("key", "window").distinct()
    items = lookup(matched_windows, windows, ["window"]).groupBy("key")
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    findings = merge_spans(occurrences).join(items, "key")
    return lookup(scanned.select("key", "n_words"), findings, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        spans_or_empty("spans").alias("hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns."""
    _, occurrences = _find_occurrences(
        docs, _extract_item_windows(benchmark, matching.window_words), matching
    )
    return anti_join_keys(
        docs, stored(occurrences.select("key").distinct(), "contaminated")
    )


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the benchmark's distinct (`item_id`, `window`) pairs."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).where(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.select("*", F.explode(starts).alias("first"))
    window = F.slice("words", F.col("first"), window_words).alias("window")
    return exploded.select("item_id", window).distinct()


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned rows (`key`, `n_words`) and each `window` match at [`start`, `end`)."""
    window_size = F.size("window")
    shingle_size = F.least(window_size, F.lit(matching.shingle_words))
    offsets = F.sequence(F.lit(0), window_size - shingle_size)
    min_overlap = F.greatest(
        F.ceil(F.size(offsets) * matching.containment - 1e-9), F.lit(1)
    )

    exploded = (
        windows.select("window")
        .distinct()
        .select("*", F.explode(offsets).alias("offset"))
    )
    shingle = F.array_join(F.slice("window", F.col("offset") + 1, shingle_size), " ")
    token = make_text_udf(lambda: _hash_shingles, "long")(shingle)
    shingles = checkpoint(
        exploded.select("*", shingle_size.alias("size"), token.alias("token"))
    )

    rarest_first = Window.partitionBy("window").orderBy("frequency", "token", "offset")
    with_frequency = lookup(
        shingles, _count_token_frequencies(docs, shingles), ["token"], "left"
    )
    ranked = with_frequency.withColumn("rank", F.row_number().over(rarest_first))
    prefixes = ranked.where(F.col("rank") <= F.size(offsets) - min_overlap + 1)
    prefixes = stored(prefixes.where(F.col("frequency").isNotNull()), "prefixes")

    probe_fn = partial(
        _extract_probes, _ShinglePrefilter.of(prefixes), matching.window_words
    )
    scan = make_text_udf(lambda: probe_fn, _SCAN_TYPE, _SLICE_BYTES)(sanitize_text())
    scanned = docs.select(document_key(), scan.alias("scan")).select("key", "scan.*")
    scanned = stored(scanned, "probes")

    start = F.col("position") - F.col("offset")
    in_bounds = (window_size <= F.col("n_words")) & start.between(
        0, F.col("n_words") - window_size
    )
    probes = scanned.select("key", "n_words", F.inline("probes"))
    candidates = lookup(probes, prefixes, ["token"], where=in_bounds)

    def shingle_matches(offset: Column) -> Column:
        context_pos = (start - F.col("context_start") + offset + 1).cast("int")
        return F.slice("context", context_pos, shingle_size) == F.slice(
            "window", offset + 1, shingle_size
        )

    verified = candidates.where(
        F.when(in_bounds, F.size(F.filter(offsets, shingle_matches)) >= min_overlap)
    )
    return scanned, verified.select(
        "key", "window", start.alias("start"), (start + window_size).alias("end")
    )


def _count_token_frequencies(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Count each benchmark `token` across the corpus, omitting those that never occur."""
    count_fn = partial(_count_tokens, _ShinglePrefilter.of(shingles))
    counts = docs.select(sanitize_text()).mapInArrow(
        count_fn, "token long, frequency long"
    )
    return counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


@dataclass(frozen=True)
class _ShinglePrefilter:
    """A shingle Bloom filter of at most 16 MB, with no false negatives and few false positives."""

    bitmap: np.ndarray
    sizes: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShinglePrefilter:
        count, sizes = shingles.agg(F.count("*"), F.collect_set("size")).first()
        bitmap = np.zeros(min(4 << count.bit_length(), _MAX_BITMAP_WORDS), np.int64)
        slot = F.shiftright("token", 12).bitwiseAND(len(bitmap) - 1).alias("slot")
        bits = F.expr(
            "shiftleft(1L, int(token & 63)) | shiftleft(1L, int(token >> 6 & 63))"
        )
        slot_masks = shingles.groupBy(slot).agg(F.bit_or(bits).alias("bits")).toArrow()
        bitmap[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(bitmap, tuple(sizes))

    def sift(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the text index, word offset, size and token of each shingle passing the filter.

        Results are in text order.
        """
        chunks = [np.zeros((4, 0), np.int64)]
        for batch_start, size in product(
            range(0, len(words.bounds), _BATCH_WORDS), self.sizes
        ):
            bounds = words.bounds[batch_start : batch_start + _BATCH_WORDS + size]
            data = words.data[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            tokens = hash_ranges(data, bounds[:-size], bounds[size:])
            bits = self.bitmap[tokens >> 12 & (len(self.bitmap) - 1)]
            hit_indices = np.flatnonzero(
                bits >> (tokens & 63) & bits >> (tokens >> 6 & 63) & 1
            )
            starts = hit_indices + batch_start
            tokens = tokens[hit_indices]
            text_indices = np.searchsorted(words.firsts, starts, "right") - 1
            candidates = np.stack(
                [text_indices, starts, np.full(len(starts), size), tokens]
            )
            chunks.append(
                candidates[:, starts + size <= words.firsts[text_indices + 1]]
            )
        candidates = np.hstack(chunks)
        return tuple(candidates[:, np.argsort(candidates[1], kind="stable")].copy())


def _hash_shingles(shingles: pa.Array) -> pa.Array:
    words = split_words(shingles)
    byte_offsets = words.bounds[words.firsts]
    return pa.array(hash_ranges(words.data, byte_offsets[:-1], byte_offsets[1:]))


def _count_tokens(
    sieve: _ShinglePrefilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _SLICE_BYTES):
        *_, tokens = sieve.sift(split_words(batch["text"]))
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "frequency"]
        )


def _extract_probes(
    sieve: _ShinglePrefilter, window_words: int, texts: pa.Array
) -> pa.Array:
    """Return each text's candidate prefix tokens, with the context needed to verify a match."""
    words = split_words(texts)
    text_indices, starts, sizes, tokens = sieve.sift(words)
    text_starts = words.firsts[text_indices]
    context_starts = np.maximum(starts + sizes - window_words, text_starts)
    lengths = (
        np.minimum(starts + window_words, words.firsts[text_indices + 1])
        - context_starts
    )
    context_words = pc.ascii_ltrim(
        words.array.take(concat_ranges(context_starts, lengths)).cast("string"), " "
    )
    probes = struct_array(
        token=tokens,
        position=starts - text_starts,
        context_start=context_starts - text_starts,
        context=list_array(lengths, context_words),
    )
    probe_counts = np.bincount(text_indices, minlength=len(texts))
    return struct_array(n_words=words.counts, probes=list_array(probe_counts, probes))
