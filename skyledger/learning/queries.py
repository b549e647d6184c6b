"""Train and apply the models on the tables in a data directory. Pass ``cutoff`` to change the training end date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from skyledger.learning import (
    apparent,
    climates,
    conditions,
    effects,
    forecasts,
    unusual,
)
from skyledger.models.readings import read_readings
from skyledger.sources import inputs

READINGS_CUTOFF = date(2025, 4, 1)
REVISIONS_CUTOFF = date(2025, 4, 10)


def learn_next_day_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = READINGS_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next-day mean temperature for each city."""
    return forecasts.next_day_temperature(read_readings(spark, data_dir), cutoff)


def learn_precipitation_probability(
    spark: SparkSession, data_dir: str, cutoff: date = READINGS_CUTOFF
) -> DataFrame:
    """Return the one-hour-ahead precipitation probability and the observed outcome."""
    return forecasts.precipitation_probability(read_readings(spark, data_dir), cutoff)


def learn_missing_condition(
    spark: SparkSession, data_dir: str, cutoff: date = READINGS_CUTOFF
) -> DataFrame:
    """Predict condition labels for hours with a missing or unknown code, and recent hours held out for evaluation."""
    return conditions.predicted_conditions(read_readings(spark, data_dir), cutoff)


def learn_climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five groups by temperature, humidity, precipitation and wind."""
    return climates.cluster_cities_by_climate(read_readings(spark, data_dir))


def learn_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's days for review by their anomaly score across all measurements."""
    return unusual.score_daily_anomalies(read_readings(spark, data_dir))


def fit_apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the contributions of temperature, humidity and wind to apparent temperature in each country."""
    return apparent.fit_apparent_temperature_by_country(read_readings(spark, data_dir))


def city_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily means into a city-and-date fit and a residual, without biasing cities with short histories."""
    return effects.fit_city_and_day_effects(read_readings(spark, data_dir))
