"""Compare spatial queries with brute-force results on dense clusters, point chains, poles and sparse regions."""

import math
import random
from datetime import date, timedelta
from itertools import product

import pytest

from skyledger.operators import nearest
from skyledger.spatial import queries
from skyledger.statements import load_statement
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    connected_components,
    run_sql,
)
from tests.rows import at, city, make_observation, write_tables

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def generate_skewed_coordinates() -> list[tuple[float, float]]:
    rng = random.Random(0)

    def make_cluster(
        latitude: float, longitude: float, spread_m: float, size: int
    ) -> list[tuple[float, float]]:
        offsets = [
            (
                rng.uniform(0, spread_m) * DEGREES_PER_METRE,
                rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE,
            )
            for _ in range(size)
        ]
        return [
            (latitude - d_lat, (longitude + d_lon + 180) % 360 - 180)
            for d_lat, d_lon in offsets
        ]

    points = (
        [(48.0, 2.0)] * 150
        + make_cluster(48, 2, 1.5, 40)
        + make_cluster(48, 2, 300, 60)
        + make_cluster(-17, 180, 9000, 200)
    )
    points += (
        make_cluster(10, 10, 400, 50)
        + make_cluster(10 - 1380 * DEGREES_PER_METRE, 10, 400, 50)
        + make_cluster(10 - 2800 * DEGREES_PER_METRE, 10, 400, 50)
    )
    points += [
        (90 - rng.choice([0, 500, 3000]) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(30)
    ]
    points += [
        (step * spacing_m * DEGREES_PER_METRE, longitude)
        for step in range(30)
        for spacing_m, longitude in ((1000.4, 60), (1000.6, 61))
    ]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)] + [
        (0, 180),
        (0, -180),
    ]
    return rng.sample(points, len(points))


@pytest.mark.parametrize("name", ["nearest_cities", "cluster_duplicate_locations"])
@pytest.mark.parametrize(
    "places",
    [generate_skewed_coordinates(), [(0, 0), (0.1, 179), (0, 0)]],
    ids=["uneven", "too few"],
)
def test_spatial_grid_search_matches_brute_force(spark, tmp_path, name, places):
    data_dir = write_tables(
        tmp_path,
        city_registry=[city(latitude=lat, longitude=lon) for lat, lon in places],
    )
    assert_matches_statement(getattr(queries, name)(spark, data_dir), name, data_dir)


def test_sharding_dense_cells_preserves_nearest_neighbours(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(nearest, "_POINTS_PER_SHARD", 20)
    cities = [
        city(latitude=lat, longitude=lon) for lat, lon in generate_skewed_coordinates()
    ]
    data_dir = write_tables(tmp_path, city_registry=cities)
    assert_matches_statement(
        queries.nearest_cities(spark, data_dir), "nearest_cities", data_dir
    )


def test_precipitation_systems_match_connected_components(spark, any_dir):
    rows_by_cell = {}
    for row in run_sql(
        any_dir, f"FROM ({load_statement('readings')}) WHERE precipitation > 5"
    ).to_pylist():
        hour = row["observation_time"].replace(minute=0, second=0, microsecond=0)
        cell = (
            hour,
            math.floor(row["latitude"]),
            (math.floor(row["longitude"]) + 180) % 360 - 180,
        )
        rows_by_cell.setdefault(cell, []).append(row)
    candidate_edges = [
        (
            (hour, lat, lon),
            (
                hour + timedelta(hours=d_hour),
                lat + d_lat,
                (lon + d_lon + 180) % 360 - 180,
            ),
        )
        for (hour, lat, lon), d_hour, d_lat, d_lon in product(
            rows_by_cell, *[(-1, 0, 1)] * 3
        )
    ]
    expected = []
    for cells in connected_components(
        rows_by_cell, [edge for edge in candidate_edges if edge[1] in rows_by_cell]
    ):
        rows = [row for cell in cells for row in rows_by_cell[cell]]
        amounts = [row["precipitation"] for row in rows]
        city_names = {row["city_name"] for row in rows}
        expected.append(
            (
                *min(cells),
                max(cells)[0],
                len(cells),
                len(city_names),
                sum(amounts),
                max(amounts),
            )
        )
    assert_same_rows(queries.track_precipitation_systems(spark, any_dir), expected)


def test_series_breaks_report_date_magnitude_and_affected_city(spark, tmp_path):
    rng = random.Random(0)
    # All cities share a baseline, including a persistent drop. Only the first has two additional level shifts.
    baseline = [rng.gauss(10, 4) - 8 * (day >= 30) for day in range(60)]
    level_shifts = [3 * (day >= 20) - 5 * (day >= 42) for day in range(60)]
    observations = [
        make_observation(
            city_name=f"Town {city_id}",
            observation_time=at(24 * day + hour),
            temperature_2m=round(
                baseline[day]
                + city_id
                + level_shifts[day] * (city_id == 1)
                + rng.gauss(0, 1.5),
                2,
            ),
        )
        for city_id, day, hour in product(range(1, 6), range(60), range(24))
        if not (city_id == 5 and day < 25)
    ]
    cities = [
        city(name=f"Town {city_id}", latitude=50 + city_id / 10)
        for city_id in range(1, 6)
    ] + [city(name=None)]
    data_dir = write_tables(
        tmp_path, weather_observations=observations, city_registry=cities
    )
    first, second = (
        queries.detect_series_breaks(spark, data_dir).orderBy("break_date").collect()
    )
    assert (first.city_id, first.break_date) == (1, date(2025, 1, 21))
    assert (second.city_id, second.break_date) == (1, date(2025, 2, 12))
    estimates = [
        first.shift_celsius,
        second.shift_celsius,
        first.correction_celsius,
        second.correction_celsius,
    ]
    assert list(map(float, estimates)) == pytest.approx([3, -5, -2, -5], abs=0.4)


def test_homogenization_corrects_level_shift_and_preserves_transient_anomaly(
    spark, tmp_path, many_partitions
):
    # All cities share a baseline. The first is four degrees warmer from day 15 on; the second is warmer for only two days.
    offset_by_city = {
        1: lambda day: 4 * (day >= 15),
        2: lambda day: 5 * (day in (3, 4)),
    }
    observations = [
        make_observation(
            city_name=f"Town {city_id}",
            observation_time=at(24 * day + hour),
            temperature_2m=day * 7 % 11
            + (offset_by_city[city_id](day) if city_id in offset_by_city else 0),
        )
        for city_id, day, hour in product(range(1, 6), range(30), range(24))
    ]
    superseded = make_observation(
        city_name="Town 1 ", temperature_2m=30, ingested_at=at(-1)
    )
    edge_cases = [
        superseded,
        make_observation(city_name=None),
        make_observation(city_name="Unlisted", temperature_2m=999.99),
    ]
    cities = [
        city(name=f"Town {city_id}", latitude=50 + city_id / 10)
        for city_id in range(1, 6)
    ]
    same_name_city = city(name="Town 1", latitude=-30)
    data_dir = write_tables(
        tmp_path,
        temperature_history=observations + edge_cases,
        city_registry=[*cities, same_name_city],
    )

    result = (
        queries.homogenize_temperature_history(spark, data_dir).toArrow().to_pylist()
    )
    assert len(result) == len(observations) + 1
    corrected = [row for row in result if row["correction_celsius"]]
    assert {(row["city_name"], row["next_break_date"]) for row in corrected} == {
        ("Town 1", date(2025, 1, 16))
    }
    series = {
        (row["city_name"], row["observation_time"]): row["adjusted_celsius"]
        for row in result
    }
    assert {
        series["Town 1", at(hour)] - series["Town 3", at(hour)]
        for hour in range(30 * 24)
    } == {4}
    assert series["Unlisted", at(0)] is None
