"""Classify the weather condition from the other measurements."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, ceil, coalesce, col, get, lit, signum

from skyledger.functions.weather import (
    CONDITION_CODES,
    UNKNOWN_CONDITION,
    condition_label,
)
from skyledger.learning.estimators import feature_vector, build_weighted_examples
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import materialize

_MEASURES = (
    "temperature_celsius",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "wind_speed_10m",
)

# Lower than any feature value, so the tree can split on missing values.
_MISSING_SENTINEL = -100_000


def _binned_features() -> list[Column]:
    """Bin measurements at a resolution relevant to the condition, so similar hours aggregate into one example."""
    scaled_features = [
        col("temperature_celsius"),
        col("relative_humidity_2m") * 0.5,
        col("wind_speed_10m") * 0.1,
        col("precipitation") * 10,
        signum("rain"),
        signum(col("precipitation") - col("rain")),
    ]
    return [coalesce(ceil(value), lit(_MISSING_SENTINEL)) for value in scaled_features]


def predicted_conditions(
    readings: DataFrame, cutoff: date, depth: int = 7
) -> DataFrame:
    """Return a ``predicted_label`` for every reading that is unlabelled or dated on or after ``cutoff``.

    A decision tree is trained on the labelled readings before the cutoff. The weather code is never used as a feature.
    """
    labels = lit(list(CONDITION_CODES))
    features = _binned_features()
    hourly_df = materialize(
        readings.select(
            *HOUR_KEY,
            "observation_date",
            *_MEASURES,
            condition_label("weather_code").alias("label"),
        )
    )
    is_train = (col("observation_date") < cutoff) & (col("label") != UNKNOWN_CONDITION)
    train_df = build_weighted_examples(
        hourly_df.filter(is_train), features, array_position(labels, col("label")) - 1
    )
    inference_df = hourly_df.filter(~is_train).withColumn(
        "features", feature_vector(features)
    )
    if train_df.isEmpty():
        scored_df = inference_df.withColumn("prediction", lit(0))
    else:
        tree = DecisionTreeClassifier(
            weightCol="weight", maxDepth=depth, maxBins=128, seed=0
        )
        scored_df = tree.fit(train_df).transform(inference_df)
    return scored_df.select(
        *HOUR_KEY,
        "label",
        get(labels, col("prediction").cast("int")).alias("predicted_label"),
    )
