"""Tests comparing scheduled run outcomes with manually computed results."""

from skyledger.cli import main
from skyledger.ingest.schedule import run_outcomes
from skyledger.schemas import CITIES_SCHEMA, RESPONSES_SCHEMA
from tests.compare import assert_same_rows, tuples
from tests.rows import (
    make_forecast_body,
    at,
    city,
    make_dataframe,
    make_response,
    write_tables,
)

DUPLICATE_HOUR_BODY = make_forecast_body(["2025-01-01T00:00"] * 2)

# Synthetic API responses, some of them deliberately malformed.
ANSWERS = [
    # A load that finishes in the next run's interval and includes a duplicate response.
    make_response(
        response_id=1,
        load_id=1,
        city_id=1,
        fetched_at=at(5, minutes=59),
        body=DUPLICATE_HOUR_BODY,
    ),
    make_response(
        response_id=1,
        load_id=1,
        city_id=1,
        fetched_at=at(5, minutes=59),
        body=DUPLICATE_HOUR_BODY,
    ),
    make_response(load_id=1, city_id=2, fetched_at=at(6, minutes=1), body="{}"),
    # A malformed body causes the whole load to be rejected, including the other city.
    make_response(load_id=2, city_id=1, fetched_at=at(6)),
    make_response(load_id=2, city_id=2, fetched_at=at(7), body="<html>"),
    # The 12:00 run is missed. In the next run, a retry recovers a rejected load and an unregistered city has no effect.
    make_response(load_id=3, city_id=2, fetched_at=at(18), http_status=500),
    make_response(load_id=4, city_id=2, fetched_at=at(19)),
    make_response(load_id=5, city_id=99, fetched_at=at(20)),
    # The last run polls only the unregistered city.
    make_response(load_id=6, city_id=99, fetched_at=at(24)),
]


def run_outcomes_command(warehouse, folder, responses) -> int:
    write_tables(
        folder, forecast_responses=responses, city_registry=[city(), city(name="Brim")]
    )
    input_args = [
        f"{folder}/forecast_responses.parquet",
        "--cities",
        f"{folder}/city_registry.parquet",
    ]
    return main(["outcomes", warehouse.root, *input_args, "--prefix", warehouse.prefix])


def test_all_run_outcomes_are_persisted_even_when_command_fails(
    spark, warehouse, tmp_path, many_partitions
):
    assert run_outcomes_command(warehouse, tmp_path, ANSWERS) == 1
    assert_same_rows(
        spark.table(f"{warehouse.prefix}analytics.run_outcomes"),
        [
            (at(0), 1, "loaded", 2, 0, False),
            (at(0), 2, "empty", 0, 1, False),
            (at(6), 1, "rejected", 0, 1, True),
            (at(6), 2, "rejected", 0, 2, True),
            (at(12), 1, "not_polled", 0, 2, True),
            (at(12), 2, "not_polled", 0, 3, True),
            (at(18), 1, "not_polled", 0, 3, False),
            (at(18), 2, "loaded", 1, 0, False),
            (at(24), 1, "not_polled", 0, 4, True),
            (at(24), 2, "not_polled", 0, 1, True),
        ],
    )
    assert tuples(
        spark.table(f"{warehouse.prefix}intermediate.run_log").select("status")
    ) == [("failed",)]


def test_command_succeeds_when_all_runs_succeed(warehouse, tmp_path):
    assert run_outcomes_command(warehouse, tmp_path, ANSWERS[:3]) == 0


def test_run_outcomes_are_empty_without_responses(spark):
    assert (
        run_outcomes(
            make_dataframe(spark, RESPONSES_SCHEMA, []),
            make_dataframe(spark, CITIES_SCHEMA, [city()]),
        ).collect()
        == []
    )
