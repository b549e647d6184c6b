"""Exact k-nearest-neighbour search on the globe, without a cross join or a distance limit.

Points are indexed in a hierarchical grid of cubic cells whose size doubles at each level. The smallest cell that
contains a point and enough other points gives an upper bound on the distance to its neighbours. Only cells at that
level and within that radius are searched, so the search is fine-grained in dense regions and coarse in sparse ones.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_distance_m,
    cube,
    cubes_overlapping_box,
    distance_m,
)
from skyledger.operators.ranking import top_n_per_key
from skyledger.sources.scratch import materialize

# The cell size is 2^level metres. At the top level, a single cell contains the Earth.
_FINEST_LEVEL = 1
_TOP_LEVEL = math.ceil(math.log2(2 * EARTH_RADIUS_M))

# Distances are ranked in whole metres, so a point this much further away can still tie.
_ROUNDING_TOLERANCE_M = 1.001

_POINTS_PER_SHARD = 200_000
_INDEXED_ROWS_PER_TASK = 100_000


def _cell_size() -> Column:
    return F.pow(lit(2), "level")


def _in_cubes(points: DataFrame, levels: list[int]) -> DataFrame:
    """Explode materialized points into one row per level, with the grid cell at that level in ``cube``.

    Spark sizes scan tasks before the explode, so the points are first repartitioned based on the output row count.
    """
    num_partitions = math.ceil(points.count() * len(levels) / _INDEXED_ROWS_PER_TASK)
    partitioned_df = (
        points.repartition(num_partitions, "id") if num_partitions > 1 else points
    )
    exploded_df = partitioned_df.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    )
    return exploded_df.withColumn("cube", cube("position", _cell_size()))


def _compute_search_radii(points: DataFrame, min_points: int) -> DataFrame:
    """Return a ``radius`` containing ``min_points`` points and a search ``level`` for each distinct position."""
    indexed_df = _in_cubes(points, list(range(_FINEST_LEVEL, _TOP_LEVEL + 1)))
    samples_df = top_n_per_key(
        indexed_df, ["level", "cube"], ["id"], min_points, "_rank"
    )
    cells_df = materialize(
        samples_df.groupBy("level", "cube").agg(
            collect_list("position").alias("members")
        )
    )
    has_enough_points = (size("members") == min_points) | (col("level") == _TOP_LEVEL)

    # A cell with too few points lists all of them and has at most seven siblings, so this join has no hot key.
    parent_cell = struct(*(shiftright(f"cube.{axis}", 1).alias(axis) for axis in AXES))
    sparse_df = cells_df.filter(~has_enough_points).select(
        (col("level") + 1).alias("level"),
        parent_cell.alias("cube"),
        explode(array_distinct("members")).alias("position"),
    )
    max_distance = array_max(
        transform("members", lambda member: chord_distance_m("position", member))
    )
    bounding_cells_df = sparse_df.join(
        cells_df.filter(has_enough_points), ["level", "cube"]
    )
    radii_df = bounding_cells_df.select(
        "position", "level", max_distance.alias("radius")
    )
    finest_level_defaults = {
        "level": _FINEST_LEVEL,
        "radius": math.sqrt(3) * 2**_FINEST_LEVEL,
    }
    return (
        points.select("position")
        .distinct()
        .join(radii_df, "position", "left")
        .fillna(finest_level_defaults)
    )


def _shard_count_by_level(indexed_df: DataFrame) -> Column:
    """Return the number of shards used to salt the join at a row's level, so its densest cell is not a hot key.

    An isolated point is searched at a coarse level, where one cell may contain most other points. The number of such
    isolated points around any cell is bounded, so comparisons stay linear and only need to be spread across tasks.
    """
    max_counts_df = (
        indexed_df.groupBy("level", "cube").count().groupBy("level").max("count")
    )
    shard_counts = {
        level: math.ceil(max_count / _POINTS_PER_SHARD)
        for level, max_count in max_counts_df.collect()
    }
    return get(
        lit([shard_counts.get(level, 1) for level in range(_TOP_LEVEL + 1)]), "level"
    )


def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest other points per ``id``, with 1-based ``rank``, ``neighbour_id`` and ``distance_m``.

    ``points`` must have a unique ``id`` and a ``position`` from ``functions.geo``. Ties are broken by lowest id.
    """
    limit = count + 1
    # Points at the same position share one search, and only those with the lowest ids can be neighbours.
    eligible_df = materialize(
        top_n_per_key(points, ["position"], ["id"], limit, "_rank").select(
            "id", "position"
        )
    )
    queries_df = materialize(
        _compute_search_radii(eligible_df, limit).withColumnRenamed("position", "spot")
    )
    grid_df = _in_cubes(
        eligible_df,
        [level for (level,) in queries_df.select("level").distinct().collect()],
    )
    num_shards = _shard_count_by_level(grid_df)

    search_radius = col("radius") + _ROUNDING_TOLERANCE_M
    candidates_df = (
        queries_df.withColumn(
            "cube",
            explode(cubes_overlapping_box("spot", "spot", search_radius, _cell_size())),
        )
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
        # Force a sort-merge join: Spark would broadcast the exploded side based on its pre-explode size estimate.
        .join(
            grid_df.withColumn("shard", pmod(F.hash("id"), num_shards)).hint("merge"),
            ["level", "cube", "shard"],
        )
        .filter(chord_distance_m("spot", "position") <= search_radius)
        .select(
            "spot",
            distance_m("spot", "position").alias("distance_m"),
            col("id").alias("neighbour_id"),
        )
    )
    sort_cols = ["distance_m", "neighbour_id"]
    nearest_df = materialize(
        top_n_per_key(candidates_df, ["spot"], sort_cols, limit)
        .groupBy(col("spot").alias("position"))
        .agg(sort_array(collect_list(struct(*sort_cols))).alias("closest"))
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["neighbour_id"] != col("id")),
        1,
        count,
    )
    exploded_df = points.join(nearest_df, "position").select(
        "id", posexplode(neighbours).alias("index", "near")
    )
    return exploded_df.select(
        "id", (col("index") + 1).alias("rank"), "near.neighbour_id", "near.distance_m"
    )
