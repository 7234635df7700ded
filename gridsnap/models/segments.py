"""Segments of stores by the hours of the day at which their data stops."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.choices import has_store
from gridsnap.session import checkpoint, run_together

_KMEANS_RUNS = 3
_DECIMALS = 9


def build_stop_profiles(history: DataFrame, min_stops: int = 10) -> DataFrame:
    """For each store with enough distinct `stops`, the share of them in each hour of the day."""
    stops = history.where(has_store() & F.col("trx_ts").isNotNull())
    shares = [F.count_if(F.col("hour") == hour) / F.count("*") for hour in range(24)]
    return (
        stops.select("store_code", "trx_ts")
        .distinct()
        .withColumn("hour", F.hour("trx_ts"))
        .groupBy("store_code")
        .agg(F.count("*").alias("stops"), F.array(shares).alias("profile"))
        .where(F.col("stops") >= min_stops)
    )


def segment_stores(
    profiles: DataFrame, segments: int = 4, partitions: int = 4
) -> DataFrame:
    """Put each store into the k-means `segment` whose `centre` is nearest to its profile.

    Segments are numbered by the hour at which their centre peaks. Fitting runs in `partitions`
    tasks, which suits up to about half a million stores each; the number is part of the seed.
    """
    profiles = checkpoint(profiles)
    centres = F.lit(_fit_centroids(profiles, segments, partitions)).cast(
        "array<array<double>>"
    )
    distances = F.transform(centres, partial(_squared_distance, F.col("profile")))
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return (
        profiles.withColumn("distances", distances)
        .select("store_code", "stops", nearest.cast("int").alias("segment"))
        .withColumn("centre", F.get(centres, "segment"))
    )


def _fit_centroids(
    profiles: DataFrame, segments: int, partitions: int
) -> list[list[float]]:
    """The best of a few k-means runs.

    Seeding depends on the order of the rows. They are therefore laid out by nothing but their own
    codes, which gives the same centres whatever the input order or the size of the cluster.
    """
    stores, least, greatest = profiles.agg(
        F.count("*"), F.min("profile"), F.max("profile")
    ).first()
    if least == greatest:
        return [least] if stores else []
    points = profiles.repartition(partitions, "store_code").sortWithinPartitions(
        "store_code"
    )
    points = checkpoint(
        points.select(array_to_vector(F.col("profile")).alias("features"))
    )
    learners = [
        KMeans(k=segments, seed=seed, maxIter=300, tol=1e-5)
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_together(
        points.sparkSession, [partial(each.fit, points) for each in learners]
    )
    best = min(models, key=lambda model: np.float32(model.summary.trainingCost))
    centres = np.around(best.clusterCenters(), _DECIMALS).tolist()
    return sorted(centres, key=lambda centre: (np.argmax(centre), centre))


def _squared_distance(profile: Column, centre: Column) -> Column:
    squares = F.zip_with(
        profile, centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
