"""Test the CLI against the test Spark session."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.cli import main
from tests.rows import make_observation, record, make_response, write_tables


def test_exit_codes_reflect_warehouse_state(warehouse, tmp_path):
    write_tables(
        tmp_path,
        forecast_responses=[make_response()],
        forecast_records=[record(temperature_2m=75)],
    )
    warehouse_args = [warehouse.root, "--prefix", warehouse.prefix]
    assert main(["dashboard", *warehouse_args]) == 1
    assert (
        main(
            [
                "refresh",
                *warehouse_args,
                "--responses",
                str(tmp_path / "forecast_responses.parquet"),
            ]
        )
        == 0
    )
    assert warehouse.dimension.read().first().city_name == "Paris"
    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--records",
                str(tmp_path / "forecast_records.parquet"),
                "--update-marts",
            ]
        )
        == 0
    )
    assert main(["check", *warehouse_args]) == 1


def test_failed_poll_and_empty_load_exit_nonzero(warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    assert (
        main(
            [
                "poll",
                landing_dir,
                "--url",
                "unsupported://forecast.invalid",
                "--attempts",
                "1",
            ]
        )
        == 1
    )
    assert pq.read_table(landing_dir)["http_status"].to_pylist() == [None] * 7
    assert (
        main(
            [
                "load",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
                "--responses",
                landing_dir,
            ]
        )
        == 1
    )


def test_query_writes_result_to_output_path(spark, tmp_path):
    data_dir = write_tables(tmp_path, weather_observations=[make_observation()])
    output_path = tmp_path / "names"
    assert (
        main(["query", "city_filter_names", data_dir, "--output", str(output_path)])
        == 0
    )
    assert pq.read_table(output_path).to_pylist() == [
        {"city_name": "Avel", "position": 1}
    ]
