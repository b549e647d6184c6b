"""Check queries against hand-computed results on small synthetic inputs, using multiple partitions for every shuffle."""

import math
from datetime import date
from decimal import Decimal

import pytest

from skyledger.cli import discover_queries
from tests.compare import assert_same_rows
from tests.rows import (
    make_forecast_body,
    at,
    city,
    make_observation,
    make_response,
    write_tables,
)

QUERIES = discover_queries()


@pytest.fixture
def run(spark, tmp_path, many_partitions):
    def run_query(name: str, observations=(), **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, weather_observations=observations, **tables)
        )

    return run_query


def date_at_offset(days: int) -> date:
    return at(days=days).date()


def hourly(
    measure: str, values, step: float = 1, start: float = 0, **fields
) -> list[dict]:
    timestamps = (at(start + index * step) for index in range(len(values)))
    return [
        make_observation(observation_time=timestamp, **{measure: value}, **fields)
        for timestamp, value in zip(timestamps, values)
    ]


def temperatures(**values_by_city) -> list[dict]:
    return [
        row
        for name, values in values_by_city.items()
        for row in hourly("temperature_2m", values, city_name=name)
    ]


def make_cities_along_meridian(names: str) -> list[dict]:
    return [
        city(name=name, latitude=50 + index / 100) for index, name in enumerate(names)
    ]


def test_rolling_window_excludes_reading_exactly_24_hours_earlier(run):
    rows = [
        make_observation(
            observation_time=at(hours),
            temperature_2m=celsius,
            precipitation=mm,
            surface_pressure=1000 + hours,
        )
        for hours, celsius, mm in [
            (6, -3, 1),
            (27, 99, None),
            (29.5, 4, None),
            (30, 5, None),
            (60, None, 2),
        ]
    ]
    expected = [
        (at(6), 1, -3, -3, -3, 1, None),
        (at(27), 2, -3, -3, -3, 1, None),
        (at(29.5), 3, -3, 4, Decimal("0.5"), 1, None),
        (at(30), 3, 4, 5, Decimal("4.5"), None, 3),
        (at(60), 1, None, None, None, 2, None),
    ]
    assert_same_rows(run("rolling_24h_metrics", rows).drop("city_name"), expected)


def test_cumulative_degree_days_reset_each_year(run):
    result_df = run(
        "degree_days", hourly("temperature_2m", [8, 15, None, 20], step=24, start=-24)
    )
    expected = [
        (date_at_offset(-1), 8, 10, 0, 10, 0),
        (date_at_offset(0), 15, 3, 0, 3, 0),
        (date_at_offset(2), 20, 0, 2, 3, 2),
    ]
    assert_same_rows(result_df.drop("city_name"), expected)


def test_wind_rose_wraps_at_north(run):
    result_df = run(
        "wind_rose",
        hourly("wind_direction_10m", [338, 360, 22, 23, 361, None], wind_speed_10m=25),
    )
    assert_same_rows(
        result_df, [("Avel", "N", "Brise", 3, 0.75), ("Avel", "NE", "Brise", 1, 0.25)]
    )


def test_precipitation_spell_spans_midnight_and_ends_at_null_reading(run):
    result_df = run(
        "precipitation_spells", hourly("precipitation", [5, 6, None, 0, 1], start=23)
    )
    expected = [(at(23), at(24), 2, 1, 11, 6, None), (at(27), at(27), 1, 0, 1, 1, 3)]
    assert_same_rows(result_df.drop("city_name"), expected)


def test_heat_wave_requires_three_consecutive_days_above_30_celsius(run):
    result_df = run(
        "heat_and_frost_spells",
        hourly("temperature_2m", [31, 31, 30, 31, 35, 35, 61, -1, -1], step=24),
    )
    assert_same_rows(
        result_df,
        [
            (
                "Avel",
                "heat",
                date_at_offset(3),
                date_at_offset(5),
                3,
                35,
                date_at_offset(4),
            )
        ],
    )


def test_interpolates_only_gaps_of_up_to_seven_hours(run):
    result_df = run(
        "fill_hourly_gaps", temperatures(a=[0, *[None] * 6, 7, *[None] * 7, 1, None])
    )
    expected = [
        (at(hour), hour, "observed" if hour in (0, 7) else "interpolated")
        for hour in range(8)
    ]
    expected += [
        (at(15), 1, "observed"),
        *((at(hour), None, "missing") for hour in (*range(8, 15), 16)),
    ]
    assert_same_rows(result_df.drop("city_name"), expected)


def test_tied_cities_are_ranked_by_code_point(run):
    result_df = run(
        "daily_top_cities", temperatures(a=[5], B=[5], c=[9, 1], d=[4])
    ).filter("metric = 'warmest'")
    assert_same_rows(
        result_df.select("position", "city_name", "value"),
        [(1, "c", 9), (2, "B", 5), (3, "a", 5)],
    )


def test_diurnal_profile_uses_discrete_percentiles(run):
    result_df = run(
        "diurnal_profile", hourly("temperature_2m", range(1, 12), step=24, start=7)
    )
    assert_same_rows(result_df, [("Avel", 7, 11, 6, 2, 6, 10)])


def test_anomaly_detection_requires_seven_baseline_days(run):
    result_df = run(
        "daily_temperature_anomalies",
        hourly("temperature_2m", [8, 12, 8, 12, 8, 12, 10, 16], step=24),
    )
    expected = [
        ("Avel", date_at_offset(6), 10, 6, None, None, None, False),
        ("Avel", date_at_offset(7), 16, 7, 10, 6, 3.0, True),
    ]
    assert_same_rows(result_df.filter("baseline_days >= 6"), expected)


def test_clean_summary_deduplicates_hours_and_excludes_out_of_range_values(run):
    rows = hourly("precipitation", [-99.9, 2, *[0] * 22]) + hourly(
        "precipitation", [7], start=1.5
    )
    rows += hourly(
        "wind_speed_10m",
        [-5],
        start=3,
        city_name=" Avel",
        relative_humidity_2m=999,
        temperature_2m=99,
    )
    columns = [
        "total_precipitation_mm",
        "total_hourly_records",
        "avg_wind_speed_kmh",
        "avg_humidity_percentage",
    ]
    result_df = run("clean_daily_summary", rows).select(
        *columns, "max_temperature_celsius"
    )
    assert_same_rows(result_df, [(2, 24, 12, 65, Decimal("14.5"))])


def test_backfills_cover_incomplete_days_and_skip_complete_ones(run):
    rows = [
        make_observation(observation_time=at(hour))
        for hour in range(96)
        if hour not in (5, 30, 31, 80)
    ]
    result_df = run("backfill_requests", rows, city_registry=[city()]).select(
        "start_date", "end_date", "missing_hours"
    )
    assert_same_rows(
        result_df,
        [
            (date_at_offset(0), date_at_offset(1), 3),
            (date_at_offset(3), date_at_offset(3), 1),
        ],
    )


def test_preview_counts_records_per_load(run):
    timestamps = ["2025-01-01T00:00", "2025-01-01T01:00"]
    bodies = [
        make_forecast_body(timestamps),
        make_forecast_body(timestamps, rain=[0, 1e9]),
        "{}",
        "<html>",
    ]
    responses = [
        make_response(load_id=load_id, body=body) for load_id, body in enumerate(bodies)
    ]
    result_df = run(
        "preview_poll_loads", forecast_responses=responses, city_registry=[city()]
    )
    assert_same_rows(
        result_df,
        [
            (0, 2, 0, None),
            (1, 2, 1, "invalid_record"),
            (2, 0, 0, None),
            (3, 0, 0, "fetch_failed"),
        ],
    )


def test_correlation_is_undefined_for_constant_temperature(run):
    sine_wave = [round(10 * math.sin(hour)) for hour in range(700)]
    rows = temperatures(
        a=sine_wave,
        b=[3 - 2 * celsius for celsius in sine_wave],
        c=[7.7] * 700,
        d=[12.34] * 700,
    )
    result_df = run(
        "neighbour_temperature_correlation",
        rows,
        city_registry=make_cities_along_meridian("abcd"),
    )
    assert result_df.filter("shared_hours = 700").count() == 12
    assert_same_rows(
        result_df.select("city_id", "neighbour_id", "correlation").dropna(),
        [(1, 2, -1.0), (2, 1, -1.0)],
    )


def test_outlier_flag_requires_three_neighbours_and_deviation_above_eight_degrees(run):
    rows = temperatures(
        a=[20, 19, 40], b=[10, 10, 10], c=[11, 11, 11], d=[14, 14, None]
    )
    result_df = run(
        "neighbour_temperature_check",
        rows,
        city_registry=make_cities_along_meridian("abcd"),
    )
    assert_same_rows(result_df, [(1, at(0), 20, 3, 11, 9)])


def test_imputes_gap_from_neighbour_temperature_plus_baseline_offset(run):
    rows = temperatures(
        a=[None if hour in (15, 29) else hour + 2 for hour in range(30)], b=range(30)
    )
    assert_same_rows(
        run(
            "fill_gaps_from_neighbours",
            rows,
            city_registry=make_cities_along_meridian("ab"),
        ),
        [(1, at(15), 17, 1)],
    )


def test_nearest_cities_finds_neighbours_across_antimeridian(run):
    cities = [city(latitude=0, longitude=lon) for lon in (179.5, -179.5, 177.5)]
    result_df = run("nearest_cities", city_registry=cities).filter("city_id = 1")
    assert_same_rows(result_df, [(1, 1, 2, 111_195), (1, 2, 3, 222_390)])
