"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    flatten,
    floor,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def wrapped_longitude(whole_degrees: Column) -> Column:
    """Wrap an integer longitude to the range [-180, 179]."""
    return pmod(whole_degrees.cast("int") + 180, lit(360)) - 180


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Return whether the latitude and longitude columns, in degrees, are within range."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding edge cases at the date line and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    cos_lat = when(F.abs(latitude) == 90, 0.0).otherwise(cos(lat_rad))
    unit_vec = (cos_lat * cos(lon_rad), cos_lat * sin(lon_rad), sin(lat_rad))
    # Adding zero normalizes -0.0 to 0.0, so each point has a single representation.
    return struct(
        *(
            (EARTH_RADIUS_M * coord + 0.0).alias(axis)
            for axis, coord in zip(AXES, unit_vec, strict=True)
        )
    )


def euclidean_norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def chord_distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the chord (straight-line) distance between two positions in metres."""
    return euclidean_norm(
        *(as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES)
    )


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the great-circle distance in whole metres. Numerically stable for nearby and antipodal points."""
    chord_to_antipode = euclidean_norm(
        *(as_column(point_a)[axis] + as_column(point_b)[axis] for axis in AXES)
    )
    return floor(
        2
        * EARTH_RADIUS_M
        * atan2(chord_distance_m(point_a, point_b), chord_to_antipode)
        + 0.5
    )


def _cube_index(coordinate: Column, side: Column | float) -> Column:
    return floor((coordinate + EARTH_RADIUS_M) / side)


def cube(point: ColumnOrName, side: Column | float) -> Column:
    """Return the point's cell in a 3D grid of ``side``-metre cubes whose origin lies outside the Earth."""
    return struct(
        *(_cube_index(as_column(point)[axis], side).alias(axis) for axis in AXES)
    )


def cubes_overlapping_box(
    low: ColumnOrName, high: ColumnOrName, margin: Column | float, side: Column | float
) -> Column:
    """Return every :func:`cube` intersecting the bounding box ``low`` to ``high``, padded by ``margin`` metres."""
    xs, ys, zs = (
        sequence(
            _cube_index(as_column(low)[axis] - margin, side),
            _cube_index(as_column(high)[axis] + margin, side),
        )
        for axis in AXES
    )

    def cubes_along_z(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(xs, lambda x: flatten(transform(ys, lambda y: cubes_along_z(x, y))))
    )
