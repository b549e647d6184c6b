"""Tests for batch job outputs, incremental writes, idempotency and failure injection."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from skyledger.plans import build, load, quarantine, queries
from skyledger.plans.compact import compact
from skyledger.plans.drills import CrashPointNotReachedError, run_until
from skyledger.plans.load import load_records, load_reports, load_responses, seed_raw
from skyledger.schemas import (
    CITIES_SCHEMA,
    FIELDS,
    RAW_SCHEMA,
    RECORDS_SCHEMA,
    RESPONSES_SCHEMA,
)
from skyledger.sources import inputs
from skyledger.sources.table import Table
from skyledger.sources.warehouse import NAMESPACES, Warehouse
from skyledger.statements import load_statement
from tests.compare import assert_matches_statement, assert_same_rows, run_sql, tuples
from tests.rows import (
    make_forecast_body,
    at,
    city,
    make_dataframe,
    make_observation,
    record,
    make_response,
)


def stored(warehouse: Warehouse, table_name: str):
    return warehouse.spark.table(warehouse.prefix + table_name)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.upsert_raw_records, "raw_after_records"),
        (queries.extract_and_load_raw, "raw_after_responses"),
    ],
)
def test_load_matches_reference_sql_and_preserves_existing_ids_and_payloads(
    spark, awkward_dir, query, expected
):
    raw_df = query(spark, awkward_dir)
    assert_matches_statement(raw_df.drop("id", "raw_payload"), expected, awkward_dir)

    audit_columns = ["city_name", "observation_time", "id", "raw_payload"]
    rows = set(tuples(raw_df.select(*audit_columns)))
    existing_rows = set(
        tuples(
            run_sql(awkward_dir, load_statement("current_writes")).select(audit_columns)
        )
    )
    ((max_existing_id,),) = tuples(
        run_sql(awkward_dir, "SELECT max(id) FROM weather_observations")
    )
    assert existing_rows < rows and len({row[2] for row in rows}) == len(rows)
    for city_name, _, row_id, payload in rows - existing_rows:
        assert (
            row_id > max_existing_id
            and tuple(json.loads(payload)) == FIELDS
            and json.loads(payload)["city_name"] == city_name
        )


def test_upsert_keeps_first_attributes_and_payload_and_latest_measures(
    spark, warehouse
):
    duplicate_records = [
        record(record_id=2, country="Sudia", rain=None),
        record(record_id=1, rain=1.234),
    ]
    result = load_records(
        warehouse, make_dataframe(spark, RECORDS_SCHEMA, duplicate_records)
    )
    row = stored(warehouse, "raw.weather_observations").first()
    assert (row.country, row.rain, json.loads(row.raw_payload)["rain"]) == (
        "Nordia",
        None,
        1.234,
    )
    assert tuples(result.report) == [(1, "loaded", None, 2, 0, 2, 1, 1)]
    assert all(
        spark.catalog.databaseExists(warehouse.prefix + namespace)
        for namespace in NAMESPACES
    )


def test_incremental_and_repeated_loads_produce_same_table_with_unique_ids(
    spark, warehouse, awkward_dir
):
    seed_raw(warehouse, inputs.observations.read(spark, awkward_dir))
    pending_df = inputs.records.read(spark, awkward_dir)
    is_early = "loaded_at < '2025-03-29 23:41'"
    load_records(warehouse, pending_df.filter(is_early))
    load_records(warehouse, pending_df.filter(f"NOT {is_early}"))
    assert_matches_statement(
        warehouse.raw.read().drop("id", "raw_payload"), "raw_after_records", awkward_dir
    )
    rows_before_reload = tuples(warehouse.raw.read())
    assert len({row[0] for row in rows_before_reload}) == len(rows_before_reload)
    assert_same_rows(
        queries.upsert_raw_records(spark, awkward_dir, warehouse), rows_before_reload
    )


def test_rewrites_only_date_partitions_of_accepted_loads(spark, warehouse):
    seed_raw(
        warehouse,
        make_dataframe(
            spark,
            RAW_SCHEMA,
            [make_observation(), make_observation(observation_time=at(24))],
        ),
    )
    files_before = set(warehouse.raw.read().inputFiles())
    assert (
        load_records(
            warehouse, make_dataframe(spark, RECORDS_SCHEMA, [])
        ).loaded_records
        == 0
    )
    assert set(warehouse.raw.read().inputFiles()) == files_before

    invalid_batch = [
        record(load_id=2, observation_time="2025-01-02 00:00"),
        record(load_id=2, country=None),
    ]
    result = load_records(
        warehouse, make_dataframe(spark, RECORDS_SCHEMA, [record(), *invalid_batch])
    )
    (unchanged_file,) = files_before & set(warehouse.raw.read().inputFiles())
    assert "observation_date=2025-01-02" in unchanged_file
    assert (result.loaded_records, result.rejected_loads) == (1, 1)


def test_late_record_rewrites_only_its_bucket(spark, warehouse, monkeypatch):
    monkeypatch.setattr(load, "_ROWS_PER_FOLDER", 10)
    seed_raw(
        warehouse,
        make_dataframe(
            spark,
            RAW_SCHEMA,
            [make_observation(city_name=f"City {i}") for i in range(35)],
        ),
    )
    files_before = set(warehouse.raw.read().inputFiles())

    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    late_and_new_records = [
        record(city_name="City 7", rain=4),
        record(observation_time="2025-01-02 00:00", rain=5),
    ]
    load_records(
        reopened_warehouse, make_dataframe(spark, RECORDS_SCHEMA, late_and_new_records)
    )
    assert (
        len(files_before) == 4
        and len(files_before & set(reopened_warehouse.raw.read().inputFiles())) == 3
    )
    assert tuples(
        stored(warehouse, "raw.weather_observations").selectExpr(
            "count(*)", "sum(rain)"
        )
    ) == [(36, 9)]


def test_bucketing_does_not_change_load_result(spark, warehouse, awkward_dir):
    warehouse.split_raw(3)
    raw_df = queries.upsert_raw_records(spark, awkward_dir, warehouse)
    assert all("city_bucket=" in file for file in raw_df.inputFiles())
    assert_matches_statement(
        raw_df.drop("id", "raw_payload"), "raw_after_records", awkward_dir
    )


def test_each_rejected_poll_is_reported_with_its_reason(spark, warehouse):
    overrides_by_reason = {
        None: {"body": "{}"},
        "fetch_failed": {"http_status": 500},
        "unknown_city": {"city_id": 99},
        "bad_shape": {"body": make_forecast_body(rain=[])},
        "bad_value": {"body": make_forecast_body(rain=["wet"])},
        "invalid_record": {"body": make_forecast_body(timezone=None)},
    }
    responses = [
        make_response(load_id=load_id) for load_id in range(len(overrides_by_reason))
    ]
    responses += [
        make_response(load_id=load_id, city_id=2) | overrides
        for load_id, overrides in enumerate(overrides_by_reason.values())
    ]
    load_responses(
        warehouse,
        make_dataframe(spark, RESPONSES_SCHEMA, responses),
        make_dataframe(spark, CITIES_SCHEMA, [city(), city(name="Borne")]),
    )
    assert_same_rows(
        load_reports(warehouse).read().select("load_id", "reason"),
        enumerate(overrides_by_reason),
    )
    assert warehouse.raw.read().count() == 1


def test_incremental_mart_update_matches_rebuild_and_skips_unaffected_partitions(
    spark, warehouse, monkeypatch
):
    history = [
        make_observation(observation_time=at(-24)),
        make_observation(city_name="Borne", observation_time=at(-48)),
    ]
    seed_raw(
        warehouse,
        make_dataframe(
            spark, RAW_SCHEMA, [*history, make_observation(city_name="Cap")]
        ),
    )
    build.build_marts(warehouse)
    files_before = set(warehouse.facts.read().inputFiles())

    case_variant_and_new_date_df = make_dataframe(
        spark, RECORDS_SCHEMA, [record(city_name="AVEL"), record(city_name="Borne")]
    )
    written_keys = load_records(warehouse, case_variant_and_new_date_df).written_keys
    read_calls = []
    original_read = Table.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda table, dates=None: read_calls.append((table.name, dates))
            or original_read(table, dates),
        )
        build.update_marts(warehouse, written_keys)
    raw_dates = {
        date
        for name, dates in read_calls
        if name == warehouse.raw.name
        for date in dates or ["all"]
    }
    assert raw_dates == {"2024-12-31", "2025-01-01"}
    (unchanged_file,) = files_before & set(warehouse.facts.read().inputFiles())
    assert "observation_date=2024-12-30" in unchanged_file
    assert stored(warehouse, "analytics.fact_weather_observations").count() == 7

    updated_marts = [tuples(mart) for mart in warehouse.read_marts()]
    build.build_marts(warehouse)
    for updated_rows, rebuilt_df in zip(
        updated_marts, warehouse.read_marts(), strict=True
    ):
        assert_same_rows(updated_rows, rebuilt_df)


def test_run_until_raises_if_crash_point_is_not_reached():
    with pytest.raises(CrashPointNotReachedError, match="facts"):
        run_until("facts", lambda on_progress: on_progress("load"))


def test_compaction_puts_every_row_in_exactly_one_table(spark, warehouse, awkward_dir):
    landing_df = inputs.observations.read(spark, awkward_dir)
    totals_df = compact(warehouse, landing_df)
    compacted_df, *other_dfs = (
        stored(warehouse, f"raw.{kind}_writes")
        for kind in ("compacted", "superseded", "unkeyed")
    )
    assert_same_rows(
        [
            row
            for df in (compacted_df, *other_dfs)
            for row in tuples(df.select(*RAW_SCHEMA))
        ],
        landing_df,
    )
    partition_dirs = {
        Path(urlsplit(file).path).parent.name for file in compacted_df.inputFiles()
    }
    assert partition_dirs == {
        f"observation_date={row.observation_date}" for row in totals_df.collect()
    }


def test_quarantine_tables_preserve_input_rows(spark, warehouse):
    responses_df = make_dataframe(
        spark,
        RESPONSES_SCHEMA,
        [
            make_response(),
            make_response(http_status=500),
            make_response(body=" <html> "),
        ],
    )
    quarantine.quarantine_responses(warehouse, responses_df)
    assert tuples(stored(warehouse, "raw.malformed_responses")) == [
        (*tuples(responses_df)[2], "not_json")
    ]

    pending_df = make_dataframe(
        spark, RECORDS_SCHEMA, [record(rain=1.234), record(rain=1e9)]
    )
    quarantine.quarantine_records(warehouse, pending_df)
    valid_row, invalid_row = tuples(pending_df)
    assert tuples(stored(warehouse, "raw.valid_records")) == [valid_row]
    expected_error = {"column_name": "rain", "reason": "out_of_range"}
    assert tuples(stored(warehouse, "raw.invalid_records")) == [
        (*invalid_row, [expected_error])
    ]
