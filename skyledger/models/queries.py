"""Warehouse layers computed directly from the landing table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import marts, staging
from skyledger.models.readings import (
    attribute_history,
    read_readings,
    daily_summary_from_readings,
)
from skyledger.sources import inputs


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged layer: the latest record per city and hour, with an id, trimmed names and renamed measures."""
    return staging.stage(inputs.observations.read(spark, data_dir))


def enrich_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched layer: staged observations with the categories, flags and labels that reports group by."""
    return staging.enrich_observations(stage_observations(spark, data_dir))


def build_city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension: one row per distinct location, with its key and tracking period."""
    return marts.city_dimension(stage_observations(spark, data_dir))


def build_fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly fact table by joining enriched observations to the city dimension."""
    return marts.hourly_facts(
        enrich_hourly_metrics(spark, data_dir), build_city_dimension(spark, data_dir)
    )


def build_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary: minima, maxima, means and totals per city and local date."""
    return marts.daily_summary_from_staged(stage_observations(spark, data_dir))


def clean_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from one reading per trimmed name and hour, without fan-out or out-of-range values."""
    return daily_summary_from_readings(read_readings(spark, data_dir))


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension of each city's country, coordinates and time zone that joins without fan-out."""
    return attribute_history(read_readings(spark, data_dir))
