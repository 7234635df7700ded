"""Predict whether a listed store will still be behind at the next run.

The outcome depends mostly on the store's current lag and on the time until the next run. The latter
is not known in advance, so the model has two parts: the typical wait by portal, feed and time of
day, and a regression tree over a few bucketed features.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsnap.analytics.snapshots import (
    SERIES_KEYS,
    SNAPSHOT_KEYS,
    filter_snapshot_rows,
    get_snapshot_intervals,
)
from gridsnap.functions.choices import has_store
from gridsnap.functions.times import local_time_literal, minute_of_day, seconds_between
from gridsnap.operators.joins import lookup
from gridsnap.session import cached, checkpoint, repartition_by_source_size, stored

_FEATURES = ["lag_class", "wait_class", "hour"]
_UNKNOWN = -1
_SLOT_MINUTES = 10
_MIN_LEAF_EXAMPLES = 60


@dataclass(frozen=True)
class PersistenceModel:
    """The typical waits between runs, and the regression tree that maps features to a probability."""

    waits: DataFrame
    tree: DecisionTreeRegressionModel

    @classmethod
    def train(cls, examples: DataFrame) -> PersistenceModel:
        """Fit the model on labelled examples.

        The tree is trained on one row per combination of features and label, weighted by its count.
        This bounds the input size and keeps all sums exact, so the fit is independent of row order.
        """
        log_wait = F.log2(1 + seconds_between("cut_off", "next_cut_off") / 60).cast(
            "decimal(9,6)"
        )
        waits = checkpoint(
            examples.groupBy(*SERIES_KEYS, _time_slot().alias("slot")).agg(
                F.floor(F.avg(log_wait) + 0.5).alias("usual_wait")
            )
        )
        weighted_examples = (
            _with_features(examples, waits)
            .groupBy(*_FEATURES, F.col("still_behind").cast("double").alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        # Add one neutral example so that the model can be fitted even without training data.
        prior = examples.sparkSession.range(1, numPartitions=1).select(
            *[F.lit(_UNKNOWN)] * len(_FEATURES), F.lit(0.5), F.lit(1)
        )
        with cached(
            weighted_examples.union(prior).withColumn("features", _feature_vector())
        ) as training_data:
            total_weight = training_data.agg(F.sum("weight")).first()[0]
            regressor = DecisionTreeRegressor(
                predictionCol="probability",
                weightCol="weight",
                maxDepth=6,
                maxBins=128,
                minWeightFractionPerNode=min(_MIN_LEAF_EXAMPLES / total_weight, 0.49),
                seed=0,
            )
            return cls(waits, regressor.fit(training_data))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PersistenceModel:
        """Load a saved model."""
        tree = DecisionTreeRegressionModel.load(f"{path}/tree")
        return cls(spark.read.parquet(f"{path}/waits"), tree)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.waits.write.parquet(f"{path}/waits")
        self.tree.save(f"{path}/tree")

    def score(self, listings: DataFrame) -> DataFrame:
        """Add `probability` to listings, using only information available at their cut-off."""
        features = _with_features(listings, self.waits).withColumn(
            "features", _feature_vector()
        )
        clipped = F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0))
        return self.tree.transform(features).select(
            *listings.columns, clipped.alias("probability")
        )


def build_labelled_examples(history: DataFrame) -> DataFrame:
    """Return listings that have a next snapshot, labelled by whether it lists the store again.

    The label is derived from the store's own listings on the feed, of which there is at most one per run.
    """
    store_keys = [*SERIES_KEYS, "store_code"]
    rows = repartition_by_source_size(
        filter_snapshot_rows(history).where(has_store()), store_keys, history
    )
    listings = rows.groupBy(*SNAPSHOT_KEYS, "store_code").agg(
        F.max("lag_minutes").alias("max_lag")
    )
    next_listed_at = F.lead("cut_off").over(
        Window.partitionBy(store_keys).orderBy("cut_off")
    )
    has_series_keys = F.isnotnull("portal_id") & F.isnotnull("feed")
    listings = listings.withColumn("again", F.when(has_series_keys, next_listed_at))
    examples = lookup(
        listings,
        get_snapshot_intervals(history).dropna(subset="next_cut_off"),
        SNAPSHOT_KEYS,
    )
    still_behind = F.col("again").eqNullSafe(F.col("next_cut_off"))
    return examples.withColumn("still_behind", still_behind).drop("again")


def backtest(history: DataFrame, split_time: datetime, model_path: str) -> DataFrame:
    """Train on outcomes known before `split_time`, save the model, and score later listings with it."""
    examples = stored(build_labelled_examples(history), "examples")
    split_literal = local_time_literal(split_time)
    PersistenceModel.train(examples.where(F.col("next_cut_off") < split_literal)).save(
        model_path
    )
    model = PersistenceModel.load(history.sparkSession, model_path)
    scored = model.score(examples.where(F.col("cut_off") >= split_literal))
    return scored.select(*SNAPSHOT_KEYS, "store_code", "still_behind", "probability")


def _time_slot() -> Column:
    return F.floor(minute_of_day("cut_off") / _SLOT_MINUTES)


def _with_features(listings: DataFrame, waits: DataFrame) -> DataFrame:
    join_keys = {
        "portal_id": F.col("portal_id"),
        "feed": F.col("feed"),
        "slot": _time_slot(),
    }
    return lookup(listings, waits, join_keys, "left").withColumns(
        {
            "lag_class": F.coalesce(F.floor(2 * F.log2("max_lag")), F.lit(_UNKNOWN)),
            "wait_class": F.coalesce("usual_wait", F.lit(_UNKNOWN)),
            "hour": F.hour("cut_off"),
        }
    )


def _feature_vector() -> Column:
    return array_to_vector(F.array(_FEATURES).cast("array<double>"))
