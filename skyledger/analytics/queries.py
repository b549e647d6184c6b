"""Weather analytics queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    analogs,
    climate,
    daily,
    hourly,
    sketches,
    spells,
    verification,
)
from skyledger.models.readings import read_readings
from skyledger.sources import inputs
from skyledger.sources.warehouse import Warehouse


def monthly_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather by country and month, with subtotals for each and a grand total."""
    return climate.build_country_rollup(read_readings(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of wind direction and speed for each city."""
    return climate.wind_rose(read_readings(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical temperature range per city and hour of day."""
    return climate.diurnal_profile(read_readings(spark, data_dir))


def daily_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours of each weather condition per city and day."""
    return daily.count_hours_by_condition(read_readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days, the standard proxy for energy demand."""
    return daily.degree_days(read_readings(spark, data_dir))


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily mean temperature to the previous two weeks, and flag record highs."""
    return daily.compute_temperature_anomalies(read_readings(spark, data_dir))


def daily_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest, coldest, wettest and windiest cities per country and day."""
    return daily.rank_top_cities(read_readings(spark, data_dir))


def rolling_24h_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour metrics, for alerts that must not reset at midnight."""
    return hourly.with_rolling_24h_metrics(read_readings(spark, data_dir))


def utc_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to UTC so that cities in different time zones can be compared at the same instant."""
    return hourly.with_utc_time(read_readings(spark, data_dir))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to an hourly series, filling short gaps by linear interpolation."""
    return hourly.resample_hourly_temperatures(read_readings(spark, data_dir))


def precipitation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive wet hours into precipitation events."""
    return spells.precipitation_spells(read_readings(spark, data_dir))


def heat_and_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and frost periods lasting at least three days."""
    return spells.find_temperature_spells(read_readings(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, precipitation and wind speed percentiles for each country."""
    return sketches.estimate_measure_quantiles(read_readings(spark, data_dir))


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily sketches to ``analytics.coverage_sketches`` and merge them to estimate distinct counts per period."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.create()
    sketch_table = warehouse.table(
        "analytics.coverage_sketches", sketches.COVERAGE_SKETCH_COLUMNS
    )
    sketch_table.publish(
        sketches.coverage_sketches(inputs.observations.read(spark, data_dir))
    )
    return sketches.estimate_coverage(sketch_table.read())


def approx_most_reloaded_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that account for more than about 1% of the loader's input records."""
    return sketches.find_frequent_cities(inputs.records.read(spark, data_dir))


def approx_analog_days(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Match each city and day from ``cutoff`` on to an earlier day with similar temperatures, as a forecasting aid."""
    return analogs.find_analog_days(read_readings(spark, data_dir), cutoff)
