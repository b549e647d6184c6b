"""Tests for the city registry, forecast service, tables and databases. No test opens a network connection."""

import io
import os
import urllib.error
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from skyledger.ingest.fetches import resolve_fetch_outcomes
from skyledger.plans.load import load_responses
from skyledger.plans.poll import FetchesFailed, poll_forecasts
from skyledger.plans.queries import fetch_live_forecasts
from skyledger.schemas import CITIES_SCHEMA, MEASURES, RAW_SCHEMA, RESPONSES_SCHEMA
from skyledger.sources import inputs, table
from skyledger.sources.cities import build_city_registry
from skyledger.sources.files import path_exists, rename
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.service import ForecastService, http_get
from skyledger.sources.table import UncommittedPartitionError
from skyledger.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, tuples
from tests.rows import (
    make_forecast_body,
    at,
    city,
    make_dataframe,
    make_observation,
    write_tables,
)


def test_city_registry_uses_defaults_for_missing_or_empty_input(spark):
    for empty_input in (None, [], make_dataframe(spark, CITIES_SCHEMA, [])):
        cities = build_city_registry(spark, empty_input).collect()
        assert (len(cities), cities[0].name) == (7, "Paris")
    assert tuples(build_city_registry(spark, [("Avel", "Nordia", 50.5, 4)])) == [
        (1, "Avel", "Nordia", 50.5, 4.0)
    ]


def test_request_url_includes_all_measures_for_three_local_days():
    assert dict(
        parse_qsl(urlsplit(ForecastService().request_url(50.5, -4.25)).query)
    ) == {
        "latitude": "50.5",
        "longitude": "-4.25",
        "hourly": ",".join(MEASURES),
        "timezone": "auto",
        "forecast_days": "3",
    }


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError(
                "https://forecast.invalid", 429, "", {}, io.BytesIO(b"Slow down")
            ),
            (429, "Slow down"),
        ),
        (urllib.error.URLError("No route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, expected):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert http_get("https://forecast.invalid", 15) == expected


def test_poll_retries_with_exponential_backoff_and_writes_loadable_files(
    spark, warehouse, tmp_path
):
    body = make_forecast_body()
    call_counts = Counter()
    backoff_log = tmp_path / "pauses"

    def flaky_transport(url, timeout_s):
        assert timeout_s == 15
        call_counts[url] += 1
        num_failures = float(dict(parse_qsl(urlsplit(url).query))["latitude"])
        return (
            [(None, None), (200, "<html>"), (503, "{}")][call_counts[url] - 1]
            if call_counts[url] <= num_failures
            else (200, body)
        )

    def record_backoff(seconds):
        with backoff_log.open("a") as log_file:
            log_file.write(f"{seconds} ")

    cities = [
        city(city_id=1, latitude=0),
        city(city_id=2, name="Borne", latitude=2),
        city(city_id=500, latitude=3),
    ]
    data_dir = write_tables(tmp_path, city_registry=cities)
    landing_dir = str(tmp_path / "landing")
    service = ForecastService(tasks=1, transport=flaky_transport, sleep=record_backoff)
    attempts_df = fetch_live_forecasts(spark, data_dir, service, landing_dir)

    landed_df = inputs.read_parquet(spark, landing_dir, RESPONSES_SCHEMA)
    assert_same_rows(landed_df, attempts_df)
    assert_same_rows(
        landed_df.select("city_id", "attempt", "http_status"),
        [
            (1, 1, 200),
            (2, 1, None),
            (2, 2, 200),
            (2, 3, 200),
            (500, 1, None),
            (500, 2, 200),
            (500, 3, 503),
        ],
    )
    assert backoff_log.read_text() == "2 4 "
    result = load_responses(warehouse, landed_df, inputs.cities.read(spark, data_dir))
    assert (result.loaded_records, result.rejected_loads) == (2, 1)


def test_invalid_cities_do_not_block_loading_valid_cities(spark, warehouse, tmp_path):
    body = make_forecast_body()
    invalid_cities = [
        city(latitude=None),
        city(latitude=91),
        city(name=None),
        city(country="x" * 101),
    ]
    cities_df = make_dataframe(
        spark, CITIES_SCHEMA, [city(), *invalid_cities, city(name="Borne")]
    )

    def latitude_validating_transport(url, timeout_s):
        return (
            (200, body)
            if float(dict(parse_qsl(urlsplit(url).query))["latitude"]) <= 90
            else (400, "{}")
        )

    service = ForecastService(transport=latitude_validating_transport, attempts=1)
    result = load_responses(
        warehouse,
        poll_forecasts(spark, str(tmp_path), service, cities_df, must_succeed=True),
        cities_df,
    )
    assert (result.loaded_records, result.rejected_loads) == (2, 4)


def test_failed_poll_writes_and_logs_all_attempts_before_raising(
    spark, tmp_path, caplog
):
    service = ForecastService(
        attempts=5,
        transport=lambda url, timeout_s: (None, None),
        sleep=lambda seconds: None,
    )
    with pytest.raises(
        FetchesFailed, match="7 cities got no usable answer in 5 attempts"
    ):
        poll_forecasts(spark, str(tmp_path), service, must_succeed=True)
    assert "Attempt 4 failed with no answer for 7 cities" in caplog.text
    outcomes_df = resolve_fetch_outcomes(
        inputs.read_parquet(spark, str(tmp_path), RESPONSES_SCHEMA), allowed=5
    )
    assert_same_rows(
        outcomes_df.select("attempts", "waited_seconds"), [(5, 2 + 4 + 8 + 16)] * 7
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlsplit(file_uri).path).is_relative_to(urlsplit(checkpoint_dir).path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(1))
    after_df = materialize(spark.range(1))
    assert [
        path_exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]


def test_failed_partition_overwrite_leaves_table_unchanged(spark, warehouse):
    original_df = make_dataframe(
        spark,
        RAW_SCHEMA,
        [make_observation(), make_observation(observation_time=at(24))],
    )
    warehouse.raw.replace(original_df)
    failing_df = warehouse.raw.read().filter(
        "id = 1 OR raise_error('made up for the test') IS NULL"
    )
    with pytest.raises(Exception, match="made up for the test"):
        warehouse.raw.replace_partitions(failing_df)
    assert_same_rows(warehouse.raw.read(), original_df)


def test_failed_replace_preserves_published_table(spark, warehouse):
    numbers_table = warehouse.table("analytics.numbers", {"id": "bigint"})
    for row_count in (1, 2, 3):
        numbers_table.replace(spark.range(row_count))
    with pytest.raises(Exception, match="made up for the test"):
        numbers_table.replace(
            numbers_table.read().filter(
                "id = 1 OR raise_error('made up for the test') IS NULL"
            )
        )
    assert numbers_table.is_published() and numbers_table.read().count() == 3


@pytest.mark.parametrize("renames_done", [1, 2])
def test_next_writer_completes_interrupted_swap(
    spark, warehouse, monkeypatch, renames_done
):
    numbers_table = warehouse.table("analytics.numbers", {"id": "bigint"})
    remaining_renames = [rename] * renames_done
    numbers_table.replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(table, "rename", lambda *args: remaining_renames.pop()(*args))
        numbers_table.replace(spark.range(2))
    numbers_table.finish_swap()
    numbers_table.replace(numbers_table.read().unionAll(spark.range(1)))
    assert numbers_table.read().count() == 3


def test_overwrite_raises_for_partition_left_uncommitted_by_crash(spark, warehouse):
    df = make_dataframe(spark, RAW_SCHEMA, [make_observation()])
    replace(warehouse.raw, path=f"{warehouse.raw.path}/.spark-staging-crashed").replace(
        df
    )
    with pytest.raises(UncommittedPartitionError, match="observation_date=2025-01-01"):
        warehouse.raw.replace_partitions(df)
    warehouse.raw.append(df)
    warehouse.raw.replace_partitions(df)


def test_catalog_resolves_relative_warehouse_root_to_same_directory(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "the city's warehouse"), "relative_"
    )
    warehouse.create()
    warehouse.raw.publish(make_dataframe(spark, RAW_SCHEMA, [make_observation()]))
    assert spark.table(warehouse.raw.name).count() == 1


def test_warehouse_rejects_sql_injection_in_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), "x; DROP")
