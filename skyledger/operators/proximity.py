"""Exact single-linkage clustering on the globe, without enumerating pairs of nearby points.

Points are assigned to cubic grid cells small enough that all points in a cell are linked. Two cells are linked if a
point in one is linked to a point in the other. Their bounding boxes and one sample point each usually determine this.
Otherwise, both cells are subdivided and only the unresolved pairs of subcells are checked again.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit, struct

from skyledger.functions.geo import (
    AXES,
    chord_distance_m,
    arc_to_chord,
    cube,
    cubes_overlapping_box,
    euclidean_norm,
)
from skyledger.operators.components import with_component
from skyledger.sources.scratch import materialize

# Below this size, positions differ only by floating-point noise.
_MIN_CELL_SIZE_M = 1e-7


def _compute_bounding_boxes(points: DataFrame, size: float) -> DataFrame:
    """Return a ``box`` for each non-empty cell, with its lowest id, a sample position and the bounds of its points."""

    def corner(agg_func) -> Column:
        return struct(*(agg_func(f"position.{axis}").alias(axis) for axis in AXES))

    cell_groups = points.withColumn("cube", cube("position", size)).groupBy("cube")
    fields = {
        "leader": F.min("id"),
        "sample": F.min("position"),
        "low": corner(F.min),
        "high": corner(F.max),
    }
    return cell_groups.agg(
        struct("cube", *(value.alias(name) for name, value in fields.items())).alias(
            "box"
        )
    )


def _classify_box_pairs(pairs_df: DataFrame, radius: float) -> DataFrame:
    """Keep box pairs (``one``, ``other``) that may contain linked points, flagging confirmed links as ``is_linked``."""
    left, right = col("one"), col("other")
    gaps = [
        greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    candidates_df = pairs_df.filter(euclidean_norm(*gaps) < radius).select(
        "a",
        "b",
        left["cube"].alias("one_cube"),
        right["cube"].alias("other_cube"),
        (chord_distance_m("one.sample", "other.sample") < radius).alias("is_linked"),
    )
    return materialize(candidates_df)


def _find_candidate_box_pairs(
    boxes: DataFrame, size: float, radius: float
) -> DataFrame:
    """Find candidate box pairs by joining on a coarse grid with a bounded number of boxes per cell."""
    area_size = 4 * size
    # A box is indexed by its minimum corner, which can be up to one cell size further away than its nearest point.
    lower = struct(*((col("box.low")[axis] - size).alias(axis) for axis in AXES))
    queries_df = boxes.select(
        col("box").alias("one"),
        explode(cubes_overlapping_box(lower, "box.high", radius, area_size)).alias(
            "area"
        ),
    )
    indexed_df = boxes.select(
        col("box").alias("other"), cube("box.low", area_size).alias("area")
    )
    edge_cols = {"a": col("one.leader"), "b": col("other.leader")}
    # Force a sort-merge join: Spark would broadcast the exploded side based on its pre-explode size estimate.
    return (
        queries_df.join(indexed_df.hint("merge"), "area")
        .withColumns(edge_cols)
        .filter("a < b")
    )


def _find_cell_edges(
    points: DataFrame, boxes: DataFrame, size: float, radius: float
) -> DataFrame:
    """Return an edge between the representative ids ``a`` and ``b`` of each pair of linked cells."""
    pairs_df = _classify_box_pairs(
        _find_candidate_box_pairs(boxes, size, radius), radius
    )
    edge_dfs = []
    while True:
        edge_dfs.append(pairs_df.filter("is_linked").select("a", "b"))
        unresolved_df = pairs_df.join(edge_dfs[-1], ["a", "b"], "left_anti")
        if size < _MIN_CELL_SIZE_M or unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        unresolved_cells_df = unresolved_df.select(
            explode(array("one_cube", "other_cube")).alias("cube")
        )
        points = materialize(
            points.join(
                unresolved_cells_df, cube("position", size) == col("cube"), "left_semi"
            )
        )
        subcells_df = _compute_bounding_boxes(points, size / 2).select(
            cube("box.sample", size), "box"
        )
        size /= 2
        expanded_df = unresolved_df.join(
            subcells_df.toDF("one_cube", "one"), "one_cube"
        )
        pairs_df = _classify_box_pairs(
            expanded_df.join(subcells_df.toDF("other_cube", "other"), "other_cube"),
            radius,
        )


def cluster_by_distance(points: DataFrame, max_distance_m: int) -> DataFrame:
    """Return each ``id`` with its ``cluster_id`` (the lowest id in the cluster) and ``cluster_size``.

    ``points`` must have a unique bigint ``id`` and a ``position`` from ``functions.geo``. Clusters are the connected
    components formed by linking points whose distance, rounded to whole metres, is at most ``max_distance_m``.
    """
    radius = arc_to_chord(max_distance_m + 0.5)
    size = 0.999 * radius / math.sqrt(3)
    boxes = materialize(_compute_bounding_boxes(points, size))
    cells = with_component(
        boxes.select("cube", "box.leader"),
        "leader",
        _find_cell_edges(points, boxes, size, radius),
    )
    indexed_df = points.withColumn("cube", cube("position", size))
    members = materialize(indexed_df.join(cells, "cube").select("id", "component"))
    clusters_df = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return members.join(materialize(clusters_df), "component").drop("component")
