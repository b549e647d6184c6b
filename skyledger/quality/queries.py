"""Data quality reports and diagnostics over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.queries import stage_observations
from skyledger.models.readings import read_readings
from skyledger.quality import landing, names, series, suite
from skyledger.sources import inputs


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that fail a uniqueness check."""
    return suite.find_duplicate_keys(
        suite.materialize_layers(stage_observations(spark, data_dir))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and columns that fail a not-null check."""
    return suite.find_missing_values(
        suite.materialize_layers(stage_observations(spark, data_dir))
    )


def check_city_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose city is missing from the dimension or the registry."""
    layers = suite.materialize_layers(stage_observations(spark, data_dir))
    return suite.find_orphan_facts(layers, inputs.cities.read(spark, data_dir))


def check_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that fail the temperature range check."""
    return suite.find_implausible_facts(
        suite.derive_layers(stage_observations(spark, data_dir))
    )


def city_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate city keys in the dimension, with their cause and the resulting excess facts and precipitation."""
    return names.find_key_conflicts(stage_observations(spark, data_dir))


def merge_city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city name variant in the landing table to its canonical name."""
    return names.map_name_variants(inputs.observations.read(spark, data_dir))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps to backfill in each city's hourly time series."""
    return series.missing_hours(inputs.observations.read(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service requests needed to backfill the gaps, each with a location and date range."""
    return series.backfill_requests(
        hourly_gaps(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registered city is fresh, stale or has never been loaded."""
    return landing.compute_freshness(
        inputs.observations.read(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def check_physical_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physically impossible values across all measures, not just temperature."""
    return series.find_impossible_values(read_readings(spark, data_dir))


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of six or more hours with the same temperature, which suggest the feed has stopped updating."""
    return series.find_stuck_temperatures(read_readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-range temperature readings that differ sharply from both adjacent hours."""
    return series.find_temperature_spikes(read_readings(spark, data_dir))


def raw_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per country and measure to help detect source data issues."""
    return landing.profile_measures(inputs.observations.read(spark, data_dir))
