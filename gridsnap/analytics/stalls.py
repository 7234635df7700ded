"""Cluster stores that repeatedly stall at the same time, which suggests a shared network line.

Two stores in a portal are linked if they share at least two stall timestamps. A self-join on the
timestamp is quadratic when an outage or clock reset affects a whole portal, so it is only used for
timestamps shared by few stores. Hot timestamps, those shared by many, are handled as follows:

1. Timestamps are ranked by store count, and each pair of stores is counted at its second shared
   timestamp, where the two have exactly one higher-ranked timestamp in common.
2. Within a timestamp, stores with the same higher-ranked timestamps form a cohort. A portal-wide
   timestamp has many stores but very few cohorts.
3. Tasks compare a timestamp's cohorts in blocks and return a link count and a spanning forest edge
   per cohort, so individual pairs are never shuffled or materialized.

The result is exact: hot keys are neither capped nor sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_store
from gridsnap.functions.cohort_blocks import compare_cohorts
from gridsnap.operators.components import connected_components
from gridsnap.operators.joins import lookup
from gridsnap.session import checkpoint


def find_stall_clusters(
    history: DataFrame, hot_key_threshold: int = 16, block_size: int = 1024
) -> DataFrame:
    """Return each linked store with its cluster's lowest store code, cluster size and link count.

    A timestamp is hot if at least `hot_key_threshold` stores share it, and each block holds about
    `block_size` cohorts. Neither parameter affects the result. Only direct links are counted.
    """
    stalls = checkpoint(_find_shared_stalls(history))
    is_hot_key = F.col("crowd") >= hot_key_threshold
    ranked_timestamps = F.sort_array(
        F.collect_list(F.struct(-F.col("crowd"), "instant"))
    )["instant"]
    outages = checkpoint(
        stalls.where(is_hot_key)
        .groupBy("store")
        .agg(ranked_timestamps.alias("outages"))
    )
    links = _build_pair_links(stalls.where(~is_hot_key), outages).union(
        _build_cohort_links(outages, block_size)
    )
    links = checkpoint(links)

    edges = links.select(
        F.col("store").alias("node"), F.explode("others").alias("other")
    )
    degrees = links.groupBy("store").agg(F.sum("links").alias("links"))
    components = checkpoint(connected_components(edges))
    cluster_sizes = components.groupBy("component").agg(
        F.count("*").alias("cluster_size")
    )
    clustered = lookup(
        lookup(degrees, components, {"node": F.col("store")}),
        cluster_sizes,
        ["component"],
    )
    store_parts = F.split("store", "/", 2)
    component_parts = F.split("component", "/", 2)
    return clustered.select(
        store_parts[0].cast("long").alias("portal_id"),
        store_parts[1].alias("store_code"),
        component_parts[1].alias("cluster_code"),
        "cluster_size",
        "links",
    )


def _find_shared_stalls(history: DataFrame) -> DataFrame:
    """Return distinct shared stalls: portal-prefixed `store` and `instant`, and the store count."""
    stalls = history.where(has_store() & F.col("trx_ts").isNotNull())
    stalls = stalls.select("portal_id", "trx_ts", "store_code").distinct()
    store_counts = stalls.groupBy("portal_id", "trx_ts").agg(
        F.count("*").alias("crowd")
    )
    return lookup(
        stalls, store_counts.where(F.col("crowd") > 1), ["portal_id", "trx_ts"]
    ).select(
        F.concat_ws("/", "portal_id", "store_code").alias("store"),
        F.concat_ws("/", "portal_id", "trx_ts").alias("instant"),
        "crowd",
    )


def _build_pair_links(stalls: DataFrame, outages: DataFrame) -> DataFrame:
    """Build the links that depend on a non-hot timestamp, where self-join fan-out is bounded."""
    store_stalls = stalls.select("instant", "store")
    pairs = store_stalls.join(store_stalls.toDF("instant", "other"), "instant").where(
        "store < other"
    )
    pairs = lookup(pairs.groupBy("store", "other").count(), outages, ["store"], "left")
    pairs = lookup(pairs, outages.toDF("other", "other_outages"), ["other"], "left")
    shared_outage_count = F.zeroifnull(
        F.array_size(F.array_intersect("outages", "other_outages"))
    )
    links = pairs.where(
        (shared_outage_count < 2) & (shared_outage_count + F.col("count") >= 2)
    )
    endpoints = F.array("store", "other")
    return links.select(
        F.explode(endpoints).alias("store"),
        F.lit(1).alias("links"),
        F.array("store").alias("others"),
    )


def _build_cohort_links(outages: DataFrame, block_size: int) -> DataFrame:
    """Return the count of new `links` and same-cluster `others` per store and hot timestamp."""
    stalls = outages.select(
        "*", F.posexplode("outages").alias("rank", "instant")
    ).where("rank > 0")
    stalls = stalls.select(
        "store", "instant", F.slice("outages", 1, F.col("rank")).alias("higher")
    )
    members = stalls.withColumn(
        "cohort", F.sha2(F.concat_ws(",", "higher", "instant"), 256)
    )
    cohorts = members.groupBy("cohort", "instant", "higher").agg(
        F.count("*").alias("size"), F.min("store").alias("leader")
    )
    block_counts = cohorts.groupBy("instant").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    replicated_cohorts = lookup(cohorts, block_counts, ["instant"]).select(
        "*",
        F.pmod(F.xxhash64("cohort"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing"),
    )
    block_pair_key = F.struct(
        "instant", F.least("block", "facing"), F.greatest("block", "facing")
    )
    # The input is small but compute-heavy, so set the partition count to prevent AQE coalescing.
    num_partitions = int(outages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cohort_links = (
        replicated_cohorts.withColumn("meeting", block_pair_key)
        .repartition(num_partitions, "meeting")
        .groupBy("meeting")
        .applyInArrow(compare_cohorts, "cohort string, links long, root string")
        .groupBy("cohort")
        .agg(F.sum("links").alias("links"), F.collect_set("root").alias("others"))
    )
    return lookup(members, cohort_links, ["cohort"]).select("store", "links", "others")
