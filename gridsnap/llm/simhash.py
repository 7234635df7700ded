"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Fingerprints are deduplicated first, so any number of exact duplicates costs a single row. Distinct
fingerprints are self-joined on fuzzy keys (see `golay`), and candidate pairs are verified by
Hamming distance. Hot keys are excluded from the self-join: their fingerprints are linked through
midpoints instead, which is equally exact and takes linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.llm.corpus import (
    document_key,
    make_text_udf,
    unique_column_name,
    sanitize_text,
    semi_join_keys,
    anti_join_keys,
)
from gridsnap.llm.golay import GolayCode, bit_masks, generate_fuzzy_keys
from gridsnap.operators.components import connected_components
from gridsnap.operators.joins import lookup
from gridsnap.session import checkpoint, stored

SHINGLE_SEED = 42
MAX_DISTANCE = 4
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowded_key: int = 64,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Fingerprints are linked if they differ in at most `max_distance` bits, and each connected
    component is labelled with its smallest id. `crowded_key` is the hot-key threshold; it affects
    only the execution plan, never the result.

    Null texts and texts without words have fingerprint zero and are linked as usual. Returns one
    row per input row, including duplicates. Rows with null ids can connect other rows but never
    supply the label; a component with only null ids has a null `component_id`. Other columns are
    ignored, and empty input produces empty output. Long texts are fingerprinted in batches of
    shingles, without truncation.
    """
    fingerprints, components = _cluster_fingerprints(
        docs, shingle_words, max_distance, crowded_key
    )
    labels = components.groupBy("component").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    labelled = lookup(components, labels, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, labelled, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowded_key: int = 64,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Groups are defined as in `near_duplicate_groups`. A row with a null id is kept only if its group
    has no non-null id. Among rows with the same id and text, an arbitrary one is kept; only those
    rows go through `dropDuplicates`.
    """
    fingerprints, components = _cluster_fingerprints(
        docs, shingle_words, max_distance, crowded_key
    )
    canonical_keys = components.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    counts = fingerprints.groupBy("key").count()
    counts = counts.join(canonical_keys.withColumn("stays", F.lit(True)), "key", "left")
    # Most rows are kept as is. Duplicate keys are often few enough to avoid shuffling the texts.
    duplicate_keys = stored(
        counts.where(F.isnull("stays") | (F.col("count") > 1)), "duplicates"
    )
    unique_docs = anti_join_keys(docs, duplicate_keys)
    repeated_keys = duplicate_keys.where("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    key = unique_column_name(docs, "key")
    copies = semi_join_keys(docs, stored(repeated_keys, "repeated")).withColumn(
        key, document_key()
    )
    return unique_docs.union(copies.dropDuplicates([key]).drop(key))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. A bit is set if it is set in the XXH64 of more than half of the shingles.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [_compute_simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(hashes, pa.int64())

    return make_text_udf(lambda: hash_batch, "long")(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, crowded_key: int = 64
) -> DataFrame:
    """Return edges (`node`, `other`) between fingerprints at most `max_distance` bits apart.

    Some pairs may be omitted, but the connected components are the same as with all pairs.
    `fingerprints` must be unique on `fingerprint`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    keyed = fingerprints.select("fingerprint").mapInArrow(
        partial(_generate_golay_keys, GolayCode(), max_distance),
        "node long, golay_key long",
    )
    key_counts = keyed.groupBy("golay_key").count().where(F.col("count") > 1)
    candidates = checkpoint(lookup(keyed, key_counts, ["golay_key"]))
    is_hot_key = F.col("count") > crowded_key

    cold_nodes = candidates.where(~is_hot_key).select("golay_key", "node")
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    pairs = cold_nodes.join(cold_nodes.withColumnRenamed("node", "other"), "golay_key")
    verified = pairs.where(
        (F.col("node") > F.col("other")) & (distance <= max_distance)
    )
    hot_nodes = candidates.where(is_hot_key).select("node").distinct()
    return verified.select("node", "other").union(
        _find_midpoint_edges(hot_nodes, max_distance)
    )


def _find_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints without pairwise comparisons.

    Two fingerprints within `max_distance` share a midpoint at most `max_distance // 2` bits from
    one (the inner radius) and at most the remaining distance from the other. A midpoint's hub is
    the smallest fingerprint within its inner radius. Every fingerprint that generates the midpoint
    is within `max_distance` of the hub, so one edge each connects them. At distance 2, at most 65
    fingerprints share a midpoint.
    """
    inner_radius = max_distance // 2
    masks = np.array(bit_masks(64, max_distance - inner_radius), np.uint64).view(
        np.int64
    )
    exploded = nodes.select("node", F.explode(F.lit(masks)).alias("flip"))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, F.col("node")))
    midpoint_window = Window.partitionBy(F.col("node").bitwiseXOR(F.col("flip")))
    edges = exploded.select("node", hub.over(midpoint_window).alias("other"))
    return edges.where(F.col("node") != F.col("other"))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, crowded_key: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's `first` row and component."""
    fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    fingerprints = checkpoint(docs.select(document_key(), fingerprint_col))
    first = F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first")
    distinct = checkpoint(fingerprints.groupBy("fingerprint").agg(first))
    labels = connected_components(
        find_near_duplicate_edges(distinct, max_distance, crowded_key)
    )
    components = lookup(distinct, labels, {"node": F.col("fingerprint")}, "left")
    return fingerprints, components.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    votes, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * votes > n_shingles).view("<i8")[0])


def _generate_golay_keys(
    code: GolayCode, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, keys = generate_fuzzy_keys(
            code, batch["fingerprint"].to_numpy(), max_distance
        )
        yield pa.record_batch({"node": nodes, "golay_key": keys})
