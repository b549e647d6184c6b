"""Nearest-neighbour search and duplicate-location detection for the city registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyledger.functions.geo import is_valid_coordinate, position
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.proximity import cluster_by_distance

NUM_NEIGHBOURS = 5


def locate_cities(cities: DataFrame) -> DataFrame:
    """Filter to cities with valid coordinates and add a ``position`` column."""
    return cities.filter(is_valid_coordinate("latitude", "longitude")).withColumn(
        "position", position("latitude", "longitude")
    )


def _to_points(cities: DataFrame) -> DataFrame:
    return locate_cities(cities).select(col("city_id").alias("id"), "position")


def nearest_cities(cities: DataFrame, count: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return each city's ``count`` nearest neighbours at any distance, ignoring cities without valid coordinates."""
    return nearest_neighbours(_to_points(cities), count).withColumnsRenamed(
        {"id": "city_id", "rank": "position"}
    )


def find_duplicate_locations(
    cities: DataFrame, max_distance_m: int = 1000
) -> DataFrame:
    """Assign each city to a single-linkage cluster, linking cities at most ``max_distance_m`` apart.

    A city without valid coordinates forms a singleton cluster.
    """
    clusters = cluster_by_distance(
        _to_points(cities), max_distance_m
    ).withColumnRenamed("id", "city_id")
    return cities.join(clusters, "city_id", "left").select(
        "city_id",
        coalesce("cluster_id", "city_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
