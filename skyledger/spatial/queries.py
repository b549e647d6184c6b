"""Spatial queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.readings import to_readings, read_readings
from skyledger.sources import inputs
from skyledger.sources.scratch import materialize
from skyledger.spatial import breaks, grid, neighbours, places, storms


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each city in the registry."""
    return places.nearest_cities(inputs.cities.read(spark, data_dir))


def cluster_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry entries within a kilometre of one another, which could share a single request."""
    return places.find_duplicate_locations(inputs.cities.read(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly temperatures that are in the valid range but are outliers relative to nearby cities."""
    return neighbours.find_spatial_outliers(
        read_readings(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def neighbour_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's temperatures with each neighbour's, to show how suitable it is for filling gaps."""
    return neighbours.agreement(
        read_readings(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def fill_gaps_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures from nearby cities, including gaps too long to interpolate."""
    return neighbours.impute_temperatures(
        read_readings(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def detect_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of temperature level shifts relative to a city's neighbours, with the correction to apply."""
    return breaks.find_series_breaks(
        read_readings(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def homogenize_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove level shifts from historical hourly temperatures, adjusting each series to its latest level."""
    readings = materialize(
        to_readings(inputs.history.read(spark, data_dir)).drop(
            "timezone", "temperature_2m"
        )
    )
    cities = inputs.cities.read(spark, data_dir)
    return breaks.homogenize_temperatures(
        readings, cities, breaks.find_series_breaks(readings, cities)
    )


def interpolate_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures onto a one-degree grid."""
    return grid.temperature_grid(
        read_readings(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def track_precipitation_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storms across cities and return each storm's origin, duration, extent and precipitation."""
    return storms.find_precipitation_systems(read_readings(spark, data_dir))
