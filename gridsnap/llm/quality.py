"""Quality filtering with heuristic rules and per-language perplexity bounds.

Gibberish, markup and mislabelled languages have unusually high perplexity under an n-gram model,
and boilerplate unusually low. No clean training corpus is needed. Each language's texts are split
into two folds by hash, a Kneser-Ney model is trained on each fold (see `kneser_ney`), and each text
is scored by the other fold's model. All texts are therefore used for training, but none is scored
by a model that has seen it or its exact duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.llm.corpus import document_key, sanitize_text, anti_join_keys
from gridsnap.llm.kneser_ney import MAX_MODELS, UNITS_PER_NAT, KneserNey, NgramCounts
from gridsnap.llm.text_shape import TEXT_METRICS, compute_text_metrics
from gridsnap.operators.joins import lookup
from gridsnap.session import stored

# Entropy is quantised to this many bins per nat to bound the median's aggregation state.
_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Heuristic thresholds, the n-gram `order`, and the width of the accepted perplexity range.

    The range is centred on the median log perplexity. It extends `deviations` times the median
    absolute deviation on either side, and at least a factor of `min_ratio` in perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    deviations: float = 8.0
    min_ratio: float = 1.1


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Score each row's full `text` against the other texts with the same `lang`.

    Returns `doc_id`, `key`, `lang`, the metrics from `compute_text_metrics`, `base_failed` (failed
    the heuristic rules), `kept`, the rejection `reason`, the per-byte `perplexity`, and its
    inclusive `lower` and `upper` bounds. Bounds are computed from the distinct texts that pass the
    heuristic rules, and are null if there are none. A language's only text is therefore never out
    of bounds.

    Null text is treated as empty and fails the heuristic rules; long texts are not truncated. Rows
    with a null language, or all rows if `lang` is missing, are treated as a separate language. More
    than 16,384 languages raise a ValueError. Returns one row per input row, including duplicates
    and rows with null ids. Other columns are ignored, and empty input produces empty output.
    """
    counts = NgramCounts.of(_assign_model_folds(docs), rules.order)
    scored = KneserNey.estimate(counts).score(counts, F.col("model").bitwiseXOR(1))
    entropy = F.col("surprisal") / UNITS_PER_NAT / (F.col("n_bytes") + 1)
    metrics = scored.select(
        "doc_id", "key", "lang", "half", "shape.*", entropy.alias("entropy")
    )
    metrics = stored(metrics, "perplexities")

    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(F.col("entropy") < F.col("lower"), "low_perplexity")
        .when(F.col("entropy") > F.col("upper"), "high_perplexity")
    )
    bounds = _compute_entropy_bounds(metrics.where(~(too_short | repetitive)), rules)
    # Safe to broadcast: the bounds table has at most `MAX_MODELS` rows.
    return metrics.join(F.broadcast(bounds), "half", "left").select(
        "doc_id",
        "key",
        "lang",
        *TEXT_METRICS,
        (too_short | repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        F.exp("entropy").alias("perplexity"),
        *(F.exp(bound).alias(bound) for bound in ("lower", "upper")),
    )


def drop_junk(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Drop rows whose id and text match any row `assess_quality` rejects, keeping all columns."""
    return anti_join_keys(docs, assess_quality(docs, rules).where(~F.col("kept")))


def _assign_model_folds(docs: DataFrame) -> DataFrame:
    """Add text metrics and a per-language fold id, `half`, which is also the `model` id."""
    lang = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    keyed_docs = docs.select("doc_id", document_key(), lang, sanitize_text())
    lang_rows = (
        keyed_docs.select("lang").distinct().orderBy("lang").take(MAX_MODELS // 2 + 1)
    )
    if len(lang_rows) > MAX_MODELS // 2:
        raise ValueError(f"lang has more than {MAX_MODELS // 2} values")
    lang_ids = [(name, lang_id) for lang_id, (name,) in enumerate(lang_rows)]
    languages = docs.sparkSession.createDataFrame(lang_ids, "lang string, number long")
    fold_id = 2 * F.col("number") + F.pmod(F.xxhash64("text"), F.lit(2))
    metrics = {
        "shape": compute_text_metrics(F.col("text")),
        "n_bytes": F.octet_length("text"),
    }
    indexed_docs = lookup(keyed_docs, F.broadcast(languages), ["lang"])
    return indexed_docs.withColumns({"half": fold_id, "model": fold_id, **metrics})


def _compute_entropy_bounds(valid_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `lower` and `upper` entropy bounds per fold, as each model has its own scale."""
    distinct = valid_docs.select("half", "key.digest", "entropy").distinct()
    bins = distinct.groupBy(
        "half", F.round(_STEPS * F.col("entropy")).alias("step")
    ).count()
    medians = bins.groupBy("half").agg(
        F.percentile("step", 0.5, F.col("count")).alias("centre")
    )
    mad = F.percentile(F.abs(F.col("step") - F.col("centre")), 0.5, F.col("count"))
    margin = F.greatest(
        rules.deviations * mad / _STEPS, F.lit(math.log(rules.min_ratio))
    )
    median = F.col("centre") / _STEPS
    by_fold = bins.join(medians, "half").groupBy("half", "centre")
    return by_fold.agg(
        (median - margin).alias("lower"), (median + margin).alias("upper")
    )
