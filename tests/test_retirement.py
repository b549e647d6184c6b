"""Tests for city retirement: archival, retention, idempotency and crash recovery."""

from functools import partial
from hashlib import md5

import pytest

from skyledger.models import marts, staging
from skyledger.plans import build
from skyledger.plans.drills import run_until
from skyledger.plans.load import load_records, seed_raw
from skyledger.plans.retire import archive_table, retire_cities, retirement_report
from skyledger.schemas import CITIES_SCHEMA, RAW_SCHEMA, RECORDS_SCHEMA
from skyledger.sources.warehouse import MartMissing
from tests.compare import assert_same_rows, tuples
from tests.rows import at, city, make_dataframe, make_observation, record

LANDING_ROWS = [
    make_observation(id=1, city_name="Avel", rain=1),
    make_observation(id=2, city_name="Avel", rain=2, ingested_at=at(1)),
    make_observation(id=3, city_name="Avel", observation_time=None),
    make_observation(id=4, city_name=None),
    make_observation(id=5, city_name="Brim"),
    make_observation(id=6, city_name="Brim", ingested_at=None),
    make_observation(id=7, city_name=" BRIM", observation_time=at(24 * 40)),
    make_observation(id=8, city_name="Brim", observation_time=None),
    make_observation(id=9, city_name="", observation_time=None),
]


def key(city_name: str) -> str:
    return md5(city_name.encode()).hexdigest()


def ids(df) -> list[int]:
    return sorted(row.id for row in df.select("id").collect())


def files(warehouse) -> set[str]:
    tables = (warehouse.raw, archive_table(warehouse), *warehouse.mart_tables)
    return {path for table in tables for path in table.read().inputFiles()}


def publish(warehouse, landing_rows):
    seed_raw(
        warehouse,
        make_dataframe(warehouse.spark, RAW_SCHEMA, landing_rows),
        keep_history=True,
    )
    build.build_marts(warehouse)


def test_resumed_retirement_matches_rebuild_without_data_loss(spark, warehouse):
    publish(warehouse, LANDING_ROWS)
    registry_df = make_dataframe(
        spark,
        CITIES_SCHEMA,
        [city(name=" AVEL "), city(name=None), city(name="Never loaded")],
    )
    job = partial(retire_cities, warehouse, registry_df)
    for crash_point in ("archive", "raw", "facts"):
        run_until(crash_point, job)
    job()

    raw_df = spark.table(warehouse.raw.name).select(*RAW_SCHEMA)
    archive_df = archive_table(warehouse).read()
    assert ids(raw_df) == [1, 2, 3, 4]
    assert_same_rows(
        raw_df.union(archive_df), make_dataframe(spark, RAW_SCHEMA, LANDING_ROWS)
    )
    staged_df = staging.stage(raw_df)
    dimension_df = marts.city_dimension(staged_df)
    facts_df = marts.hourly_facts(staging.enrich_observations(staged_df), dimension_df)
    assert_same_rows(spark.table(warehouse.staged_view), staged_df)
    for stored_df, rebuilt_df in zip(
        warehouse.read_marts(),
        (dimension_df, facts_df, marts.daily_summary(facts_df)),
        strict=True,
    ):
        assert_same_rows(stored_df, rebuilt_df)
    assert_same_rows(
        retirement_report(warehouse, registry_df),
        [
            (key("avel"), False, 3, 0, 1, 1, 1),
            (key("brim"), True, 0, 4, 0, 0, 0),
            (key(""), True, 0, 1, 0, 0, 0),
        ],
    )

    files_before = files(warehouse)
    job()
    assert files(warehouse) == files_before


def test_registry_without_names_retires_nothing_and_unmatched_registry_retires_all_cities(
    spark, warehouse
):
    publish(warehouse, LANDING_ROWS)
    files_before = files(warehouse)
    for registry_rows in ([], [city(name=None)]):
        retire_cities(warehouse, make_dataframe(spark, CITIES_SCHEMA, registry_rows))
    assert files(warehouse) == files_before

    retire_cities(
        warehouse, make_dataframe(spark, CITIES_SCHEMA, [city(name="Elsewhere")])
    )
    assert ids(warehouse.raw.read()) == [4]
    assert [mart.count() for mart in warehouse.read_marts()] == [0, 0, 0]


def test_partitions_without_retired_rows_are_not_rewritten(spark, warehouse):
    publish(
        warehouse,
        [
            *LANDING_ROWS[:6],
            LANDING_ROWS[7],
            make_observation(id=10, observation_time=at(24)),
        ],
    )
    second_day_files = {path for path in files(warehouse) if "2025-01-02" in path}
    retire_cities(warehouse, make_dataframe(spark, CITIES_SCHEMA, [city()]))
    assert len(second_day_files) == 2 and second_day_files < files(warehouse)
    assert ids(warehouse.raw.read()) == [1, 2, 3, 4, 10]


def test_missing_mart_raises_before_rows_are_moved(spark, warehouse):
    seed_raw(
        warehouse, make_dataframe(spark, RAW_SCHEMA, LANDING_ROWS), keep_history=True
    )
    with pytest.raises(MartMissing):
        retire_cities(warehouse, make_dataframe(spark, CITIES_SCHEMA, [city()]))
    assert warehouse.raw.read().count() == len(LANDING_ROWS)


def test_load_updates_only_current_version_when_history_is_retained(spark, warehouse):
    publish(warehouse, LANDING_ROWS[:4])
    build.update_marts(
        warehouse,
        load_records(
            warehouse, make_dataframe(spark, RECORDS_SCHEMA, [record(rain=9)])
        ).written_keys,
    )
    assert_same_rows(
        warehouse.raw.read().select("id", "rain"), [(1, 1), (2, 9), (3, 0), (4, 0)]
    )
    assert tuples(warehouse.facts.read().select("rain_mm")) == [(9,)]
