"""Storm systems: heavy precipitation that is connected in space and time."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, floor, lit, struct

from skyledger.functions.clock import HOUR, period_index, period_start
from skyledger.functions.decimals import total
from skyledger.functions.geo import wrapped_longitude
from skyledger.functions.weather import is_heavy
from skyledger.operators.components import with_component
from skyledger.sources.scratch import materialize

_CELL_KEY = ("hour", "north", "east")

# Offsets to the 13 adjacent cells that sort after a cell. Edges are undirected, so the other 13 are redundant.
_NEIGHBOUR_OFFSETS = [
    list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _cell_id(hour: Column, latitude: Column, longitude: Column) -> Column:
    """Encode a cell as an integer ID ordered by hour, allowing for any latitude that the raw table can store."""
    return (hour * 2048 + latitude) * 360 + wrapped_longitude(longitude)


def find_precipitation_systems(readings: DataFrame) -> DataFrame:
    """Return one row per connected component of heavy-precipitation cells (1 hour x 1 degree x 1 degree)."""
    heavy_readings = materialize(
        readings.filter(is_heavy("precipitation"))
        .select(
            "city_name",
            "precipitation",
            period_index("observation_time", HOUR).alias("hour"),
            floor("latitude").cast("int").alias("north"),
            wrapped_longitude(floor("longitude")).alias("east"),
        )
        .withColumn("cell", _cell_id(*map(col, _CELL_KEY)))
    )
    cells = heavy_readings.select("cell", *_CELL_KEY).distinct()
    adjacent_cell_id = _cell_id(
        *(col(axis) + col("step")[index] for index, axis in enumerate(_CELL_KEY))
    )
    edges = (
        cells.withColumn("step", explode(lit(_NEIGHBOUR_OFFSETS)))
        .select(col("cell").alias("a"), adjacent_cell_id.alias("b"))
        .join(cells.select(col("cell").alias("b")), "b", "left_semi")
    )
    aggregations = {
        "end_hour": period_start(F.max("hour"), HOUR),
        "cells": count_distinct("cell"),
        "cities": count_distinct("city_name"),
        "total_mm": total("precipitation"),
        "peak_mm": F.max("precipitation"),
    }
    systems = (
        with_component(heavy_readings, "cell", edges)
        .groupBy("component")
        .agg(
            F.min(struct(*_CELL_KEY)).alias("start"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
    return systems.select(
        period_start("start.hour", HOUR).alias("start_hour"),
        col("start.north").alias("start_latitude"),
        col("start.east").alias("start_longitude"),
        *aggregations,
    )
