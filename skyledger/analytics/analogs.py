"""Analog days: match each recent day to the past day, in any city, with the most similar hourly temperatures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct, when

from skyledger.functions.clock import is_on_the_hour
from skyledger.models.readings import filter_valid_temperatures
from skyledger.operators.similarity import approximate_nearest, nearest_in_pivot_tree
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import materialize


def build_daily_temperature_vectors(readings: DataFrame) -> DataFrame:
    """Build a ``vector`` of the 24 on-the-hour temperatures per city and date, dropping incomplete days."""
    hourly_readings = filter_valid_temperatures(readings).filter(
        is_on_the_hour("observation_time")
    )
    hourly_aggs = [
        F.max(when(col("hour") == hour, col("celsius"))) for hour in range(24)
    ]
    return (
        hourly_readings.withColumns(
            {
                "hour": F.hour("observation_time"),
                "celsius": col("temperature_celsius").cast("double"),
            }
        )
        .select(*DAY_KEY, "hour", "celsius")
        # Co-locate each day's rows, or partial aggregation would build a full vector in every task holding a few hours.
        .repartition(*DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("hours"), array(*hourly_aggs).alias("vector"))
        .filter(col("hours") == len(hourly_aggs))
        .drop("hours")
    )


def find_analog_days(
    readings: DataFrame, cutoff: date, tolerance: float | None = None
) -> DataFrame:
    """Match each daily vector on or after ``cutoff`` to its approximate nearest neighbor before ``cutoff``.

    By default, the match is almost always the nearest neighbor or close to it. Setting ``tolerance`` guarantees a
    distance within that factor of the true minimum, but scales far worse.
    """
    vectors = materialize(
        build_daily_temperature_vectors(readings).select(
            struct(*DAY_KEY).alias("id"), "vector"
        )
    )
    is_past = col("id.observation_date") < cutoff
    recent = vectors.filter(~is_past)
    past = vectors.filter(is_past)
    matches = (
        approximate_nearest(recent, past, tolerance)
        if tolerance
        else nearest_in_pivot_tree(recent, past)
    )
    return matches.select(
        "id.*",
        col("match.city_name").alias("analog_city"),
        col("match.observation_date").alias("analog_date"),
        "distance",
    )
