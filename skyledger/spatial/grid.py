"""Interpolation of city temperatures onto a regular grid by inverse-distance weighting."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    transform,
    trim,
    when,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    position,
    wrapped_longitude,
)
from skyledger.models.readings import daily_means
from skyledger.spatial.places import locate_cities

_NODE_KEY = ["grid_latitude", "grid_longitude"]

# Distances are clamped to this minimum to cap the weight of cities very close to a node.
_MIN_DISTANCE_M = 1000


def _compute_node_weights(cities: DataFrame, radius_m: int) -> DataFrame:
    """Compute the city count and total weight for each trimmed city name and grid node within ``radius_m``.

    Each city is exploded to the nodes in its own bounding box, which avoids a cross join of nodes and cities.
    """
    angular_radius = (radius_m + 1) / EARTH_RADIUS_M
    latitude = col("latitude")
    longitude = col("longitude")
    grid_latitudes = sequence(
        floor(latitude - math.degrees(angular_radius)),
        floor(latitude + math.degrees(angular_radius)),
    )
    half_width = degrees(asin(math.sin(angular_radius) / cos(radians(latitude))))
    reaches_pole = F.abs(latitude) + math.degrees(angular_radius) >= 89.999
    grid_longitudes = when(reaches_pole, sequence(lit(-180), lit(179))).otherwise(
        sequence(floor(longitude - half_width), floor(longitude + half_width))
    )
    return (
        locate_cities(cities)
        .withColumn("grid_latitude", explode(grid_latitudes.cast("array<int>")))
        .filter(F.abs("grid_latitude") < 90)
        .withColumn(
            "grid_longitude", explode(transform(grid_longitudes, wrapped_longitude))
        )
        .withColumn("distance_m", distance_m("position", position(*_NODE_KEY)))
        .filter(col("distance_m") <= radius_m)
        .groupBy(trim("name").alias("city_name"), *_NODE_KEY)
        .agg(
            count("*").alias("cities"),
            F.sum(greatest("distance_m", lit(_MIN_DISTANCE_M)) ** -2).alias("weight"),
        )
    )


def temperature_grid(
    readings_df: DataFrame, cities: DataFrame, radius_m: int = 100_000
) -> DataFrame:
    """Return the weighted average of the daily means of cities within ``radius_m``, per whole-degree node and date."""
    contributions_df = daily_means(readings_df).join(
        _compute_node_weights(cities, radius_m), "city_name"
    )
    return contributions_df.groupBy(*_NODE_KEY, "observation_date").agg(
        F.sum("cities").alias("cities"),
        (F.sum(col("weight") * col("mean_celsius")) / F.sum("weight")).alias(
            "temperature_celsius"
        ),
    )
