"""Train and query byte-level interpolated modified Kneser-Ney language models with Spark.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998): lower orders use continuation counts (the number of distinct preceding bytes), and
each order has three discounts. Byte-level models need no vocabulary or word boundaries, so all
scripts are handled the same way, and an n-gram and its model id fit in a single integer.

N-grams are not pruned, so a model grows with its corpus and is never collected to the driver. It is
stored as shards of sorted hashes and their weights. The shard key is the two bytes before the
predicted byte, which co-locates all orders needed for a prediction (Brants et al., "Large Language
Models in Machine Translation", 2007). The two lowest orders are small and replicated to every shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.llm.arrays import byte_view, mix64
from gridsnap.llm.key_sums import (
    MAX_BROADCAST_KEYS,
    KeyBags,
    count_keys,
    find_sorted,
    sum_values,
)
from gridsnap.operators.joins import union_all
from gridsnap.session import checkpoint, stored

ORDERS = range(3, 7)
MAX_MODELS = 1 << 15

# Surprisals are fixed-point integers (millionths of a nat), so sums are order-independent.
UNITS_PER_NAT = 1_000_000

# N-grams are packed little-endian into the low bits of a key, with the model id in the bits above.
_GRAM_BITS = 8 * ORDERS[-1]
# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
_START, _END = 0xFF, 0xFE
# Lowercase ASCII letters and map every digit to 0.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789", b"0" * 9))
)
# Fallback discounts for counts of 1, 2 and 3+, used when a corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for `texts`, as a materialized table of `key` and `uses` (its frequency)."""

    texts: DataFrame
    order: int
    table: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, order: int) -> NgramCounts:
        """Count all n-grams in each row's full `text`, grouped by its zero-based `model` id."""
        if order not in ORDERS:
            raise ValueError(f"the order must be from {ORDERS[0]} to {ORDERS[-1]}")
        counts_df = count_keys(
            texts.select("text", "model"), partial(_extract_ngrams, order)
        )
        return cls(texts, order, stored(counts_df, "ngrams"))

    def unpacked(self) -> DataFrame:
        """Return the counts table with each key unpacked into `model` and `gram` columns."""
        model = F.shiftright("key", _GRAM_BITS)
        gram = F.col("key") % (1 << _GRAM_BITS)
        return self.table.withColumns({"model": model, "gram": gram})


@dataclass(frozen=True)
class KneserNey:
    """A set of models of the same `order`, each partitioned into the same number of `shards`.

    `arrays` has one row per `model` and `shard`, with sorted `hashes` and their `weights`. An
    n-gram's weight is its discounted probability given its context. A context's weight is its
    backoff weight, the probability mass reserved for the next lower order.
    """

    order: int
    shards: int
    arrays: DataFrame

    @classmethod
    def estimate(
        cls, counts: NgramCounts, ngrams_per_shard: int = 500_000
    ) -> KneserNey:
        """Estimate one model per model id. `ngrams_per_shard` does not affect probabilities."""
        adjusted_df = stored(_compute_adjusted_counts(counts), "adjusted-counts")
        n_shards = counts.table.count() // ngrams_per_shard + 1
        assigned_shard = F.when(
            F.col("n") > 2, F.array(_shard_id(F.col("n"), n_shards))
        )
        all_shards = F.sequence(F.lit(0), F.lit(n_shards - 1))
        entries_df = _weights(adjusted_df).withColumn(
            "shard", F.explode(assigned_shard.otherwise(all_shards))
        )
        arrays_df = entries_df.groupBy("model", "shard").applyInArrow(
            lambda group: _build_sorted_arrays(group),
            "model long, shard int, hashes binary, weights binary",
        )
        # Checkpoints are read row by row, which suits these large binary values better than Parquet.
        return cls(counts.order, n_shards, checkpoint(arrays_df))

    def score(
        self,
        counts: NgramCounts,
        scoring_model: Column,
        max_broadcast_ngrams: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Score the rows of `counts.texts`, replacing `text` and `model` with `surprisal`.

        Surprisal is the negative log probability of all bytes of the text and its end sentinel.
        `scoring_model` maps a row's `model` to the id of the model that scores it. A model with no
        training data is uniform over all 256 bytes. Each distinct n-gram is looked up only once.
        """
        if counts.order != self.order:
            raise ValueError(
                f"a model of order {self.order} needs n-grams of that order"
            )
        shard = _shard_id(F.lit(self.order), self.shards)
        queries_df = counts.unpacked().withColumns(
            {"model": scoring_model.cast("long"), "shard": shard}
        )
        cogrouped = queries_df.groupBy("model", "shard").cogroup(
            self.arrays.groupBy("model", "shard")
        )
        score_shard = partial(_compute_surprisals, self.order)
        surprisals_df = cogrouped.applyInArrow(
            lambda grams, arrays: score_shard(grams, arrays),
            "key long, uses long, surprisal long",
        )
        surprisals_df = stored(surprisals_df, "surprisals")
        key_reader = partial(_extract_ngrams, self.order)
        return sum_values(
            counts.texts,
            ["text", "model"],
            key_reader,
            surprisals_df,
            max_broadcast_ngrams,
        )


def _extract_ngrams(order: int, texts: pa.Array, models: pa.Array) -> KeyBags:
    """Return the key of the n-gram ending at each byte of each text, including the end sentinel."""
    prefix, suffix, separator = (
        pa.scalar(bytes(sentinels), pa.large_binary())
        for sentinels in ([_START] * (order - 1), [_END], [])
    )
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    data, offsets = byte_view(padded)
    normalized = data.tobytes().translate(_NORMALIZATION_TABLE) + bytes(8)
    n_windows = len(data) - order + 1
    windows = np.ndarray(n_windows, "<i8", normalized, strides=(1,))
    keys = windows[data[order - 1 :] != _START]
    sizes = np.diff(offsets) - order + 1
    keys &= (1 << 8 * order) - 1
    keys |= np.repeat(models.to_numpy().astype(np.int64) << _GRAM_BITS, sizes)
    return KeyBags(keys, sizes)


def _compute_adjusted_counts(counts: NgramCounts) -> DataFrame:
    """Return raw counts for the highest order `n` and continuation counts for all lower orders."""
    levels = [counts.unpacked().select("model", "gram", F.col("uses").alias("count"))]
    while len(levels) < counts.order:
        levels.append(
            levels[-1].groupBy("model", F.shiftright("gram", 8).alias("gram")).count()
        )
    return union_all(
        level_df.withColumn("n", F.lit(n)) for n, level_df in enumerate(levels[::-1], 1)
    )


def _estimate_discounts(adjusted_df: DataFrame) -> DataFrame:
    """Estimate the three `discounts` for each model and order from its counts of counts."""
    count_freqs = {count: F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)}
    base = F.try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = F.array(
        [
            k - (k + 1) * base * F.try_divide(count_freqs[k + 1], count_freqs[k])
            for k in (1, 2, 3)
        ]
    )
    is_valid = (F.least(*count_freqs.values()) > 0) & (F.array_min(estimates) > 0)
    discounts = F.when(is_valid, estimates).otherwise(F.lit(list(_DEFAULT_DISCOUNTS)))
    return adjusted_df.groupBy("model", "n").agg(discounts.alias("discounts"))


def _weights(adjusted_df: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and context backoff weight (`rest`).

    A context has at most 256 n-grams, so window partitions stay small.
    """
    context_window = Window.partitionBy(
        "model", "n", F.expr("gram % shiftleft(1L, 8 * (n - 1))")
    )
    discount_index = (F.least("count", F.lit(3)) - 1).cast("int")
    total = F.sum("count").over(context_window)
    discount_sum = sum(
        F.count_if(discount_index == k).over(context_window) * F.col("discounts")[k]
        for k in range(3)
    )
    discounted_prob = (F.col("count") - F.get("discounts", discount_index)) / total
    # Safe to broadcast: the discounts table has at most `MAX_MODELS` * order rows.
    joined_df = adjusted_df.join(
        F.broadcast(_estimate_discounts(adjusted_df)), ["model", "n"]
    )
    weights = (discounted_prob.alias("share"), (discount_sum / total).alias("rest"))
    return joined_df.select("model", "n", "gram", *weights)


def _shard_id(length: Column, n_shards: int) -> Column:
    context_suffix = F.call_function("shiftright", F.col("gram"), 8 * (length - 3)) % (
        1 << 16
    )
    return F.pmod(F.hash(context_suffix), F.lit(n_shards))


def _hash_ngrams(
    lengths: np.ndarray | int, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams and their contexts. The hash is injective, so there are no collisions."""
    contexts = grams & ((1 << 8 * (lengths - 1)) - 1)
    codes = (
        grams | (2 * lengths) << _GRAM_BITS,
        contexts | (2 * lengths + 1) << _GRAM_BITS,
    )
    return tuple(mix64(code.view(np.uint64)) for code in codes)


def _build_sorted_arrays(entries: pa.Table) -> pa.Table:
    lengths, grams = (
        entries[name].to_numpy().astype(np.int64) for name in ("n", "gram")
    )
    hashes, first_indices = np.unique(
        np.concatenate(_hash_ngrams(lengths, grams)), return_index=True
    )
    weights = np.concatenate([entries["share"], entries["rest"]])[first_indices]
    group_key = {name: entries[name][:1] for name in ("model", "shard")}
    return pa.table(
        {**group_key, "hashes": [hashes.tobytes()], "weights": [weights.tobytes()]}
    )


def _compute_surprisals(order: int, asked: pa.Table, shard: pa.Table) -> pa.Table:
    shard_hashes = np.frombuffer(b"".join(shard["hashes"].to_pylist()), np.uint64)
    weights = np.frombuffer(b"".join(shard["weights"].to_pylist()))
    grams = asked["gram"].to_numpy()
    probabilities = np.full(len(asked), 1 / 256)
    for length in range(1, order + 1):
        gram_hashes, context_hashes = _hash_ngrams(
            length, grams >> 8 * (order - length)
        )
        positions, found = find_sorted(shard_hashes, context_hashes)
        probabilities[found] *= weights[positions]
        positions, found = find_sorted(shard_hashes, gram_hashes)
        probabilities[found] += weights[positions]
    surprisals = np.rint(-UNITS_PER_NAT * np.log(probabilities)).astype(np.int64)
    return asked.select(["key", "uses"]).append_column(
        "surprisal", pa.array(surprisals)
    )
