"""Tests that jobs avoid unnecessary shuffles and file rewrites."""

import pytest

from skyledger.ingest.loads import unpack_polls
from skyledger.models.marts import daily_summary
from skyledger.operators import splits
from skyledger.operators.checks import Unique
from skyledger.plans import build, layout, load, queries, retire
from skyledger.plans.compact import compact
from skyledger.schemas import (
    CITIES_SCHEMA,
    RAW_SCHEMA,
    RECORDS_SCHEMA,
    RESPONSES_SCHEMA,
)
from skyledger.streaming.ingest import ResponseIngest
from tests.compare import assert_matches_statement, assert_same_rows
from tests.costs import (
    make_hourly_city_records,
    metric,
    rows_shuffled_into,
    shuffled_columns,
    shuffled_rows,
)
from tests.rows import at, city, make_dataframe, make_observation, record, make_response

HOURLY_RECORDS = make_hourly_city_records()


@pytest.fixture
def crowded(monkeypatch, many_partitions):
    """Lower thresholds so small tables exercise skewed keys, slot collisions and multiple write partitions."""
    monkeypatch.setattr(splits, "_ROWS_OF_A_BUSY_KEY", 2)
    monkeypatch.setattr(splits, "_MOST_BUSY_KEYS", 2)
    monkeypatch.setattr(splits, "_SLOTS", 64)
    monkeypatch.setattr(layout, "_ROWS_PER_LANE", 100)


def publish(warehouse, **options):
    load.seed_raw(
        warehouse,
        make_dataframe(warehouse.spark, RAW_SCHEMA, HOURLY_RECORDS),
        **options,
    )
    build.build_marts(warehouse)


def load_one_hour(warehouse) -> load.LoadResult:
    return load.load_records(
        warehouse,
        make_dataframe(
            warehouse.spark, RECORDS_SCHEMA, [record(city_name="City 7", rain=4)]
        ),
    )


def test_records_are_shuffled_once_from_landing_to_facts(warehouse):
    with rows_shuffled_into("weather_observations") as shuffle_counts:
        publish(warehouse)
    assert shuffle_counts == [len(HOURLY_RECORDS), 0]
    assert warehouse.facts.read().count() == len(HOURLY_RECORDS)


def test_repeated_load_does_not_rewrite_files(warehouse):
    load_one_hour(warehouse)
    files_before = warehouse.raw.read().inputFiles()
    assert load_one_hour(warehouse).loaded_records == 1
    assert warehouse.raw.read().inputFiles() == files_before


def test_mart_update_does_not_shuffle_unaffected_cities(warehouse):
    publish(warehouse)
    with rows_shuffled_into(warehouse.facts.path) as shuffle_counts:
        build.update_marts(warehouse, load_one_hour(warehouse).written_keys)
    assert 0 < sum(shuffle_counts) < len(HOURLY_RECORDS) / 4
    assert tuple(
        warehouse.facts.read().selectExpr("count(*)", "sum(rain_mm)").first()
    ) == (len(HOURLY_RECORDS), 4)


def test_load_does_not_shuffle_unaffected_cities(spark, warehouse):
    load.seed_raw(warehouse, make_dataframe(spark, RAW_SCHEMA, HOURLY_RECORDS))
    with rows_shuffled_into(warehouse.raw.path) as shuffle_counts:
        load_one_hour(warehouse)
    assert 0 < sum(shuffle_counts) < len(HOURLY_RECORDS) / 4
    assert tuple(warehouse.raw.read().selectExpr("count(*)", "sum(rain)").first()) == (
        len(HOURLY_RECORDS),
        4,
    )


def test_load_is_correct_with_skewed_keys_and_slot_collisions(
    spark, awkward_dir, crowded
):
    raw_df = queries.upsert_raw_records(spark, awkward_dir)
    assert_matches_statement(
        raw_df.drop("id", "raw_payload"), "raw_after_records", awkward_dir
    )


def test_build_from_history_and_city_retirement_avoid_full_fact_shuffle(
    spark, warehouse
):
    with rows_shuffled_into(warehouse.facts.path) as shuffle_counts:
        publish(warehouse, keep_history=True)
        retire.retire_cities(
            warehouse,
            make_dataframe(
                spark, CITIES_SCHEMA, [city(name=f"City {i}") for i in range(19)]
            ),
        )
    assert len(shuffle_counts) == 2 and sum(shuffle_counts) < len(HOURLY_RECORDS) / 4
    assert warehouse.facts.read().count() == 19 * 24


def test_read_current_deduplicates_skewed_keys_and_appended_rows(
    spark, warehouse, crowded
):
    initial_rows = [
        make_observation(city_name=name)
        for name in ("Avel", "Avel", "Avel", "Borne", "Borne", "Cap")
    ]
    load.seed_raw(
        warehouse, make_dataframe(spark, RAW_SCHEMA, initial_rows), keep_history=True
    )
    appended_rows = [
        make_observation(id=7, city_name="Cap"),
        make_observation(id=8, city_name="Borne", ingested_at=at(-1)),
    ]
    warehouse.raw.append(make_dataframe(spark, RAW_SCHEMA, appended_rows))
    assert_same_rows(
        layout.read_current(warehouse.raw).select("id"), [(3,), (5,), (7,)]
    )


def test_uniqueness_check_is_exact_without_shuffling_every_key(spark):
    edge_case_keys = ["ab" * 16, "ab" * 16, "AB" * 16, "", "", "Avel", None, None]
    keys_df = (
        spark.range(1000)
        .selectExpr("md5(string(id)) AS key")
        .union(spark.createDataFrame(zip(edge_case_keys), "key string"))
    )
    duplicates_df = Unique("keys", "key").violations({"keys": keys_df})
    assert_same_rows(duplicates_df, [("ab" * 16, 2), ("", 2)])
    assert sum(metric(duplicates_df, "Exchange", "dataSize")) < 1000 * 32


def test_compaction_shuffles_current_records_once(spark, warehouse):
    with rows_shuffled_into("/") as shuffle_counts:
        compact(warehouse, make_dataframe(spark, RAW_SCHEMA, HOURLY_RECORDS))
    assert sum(shuffle_counts) == len(HOURLY_RECORDS)


def test_compaction_is_correct_with_skewed_keys(spark, awkward_dir, crowded):
    assert_matches_statement(
        queries.compact_raw_table(spark, awkward_dir), "compact_raw_table", awkward_dir
    )


def test_streaming_ingest_does_not_shuffle_unaffected_cities(spark, warehouse):
    load.seed_raw(warehouse, make_dataframe(spark, RAW_SCHEMA, HOURLY_RECORDS))
    job = ResponseIngest(warehouse, make_dataframe(spark, CITIES_SCHEMA, [city()]))
    with rows_shuffled_into(warehouse.raw.path) as shuffle_counts:
        job.apply(make_dataframe(spark, RESPONSES_SCHEMA, [make_response()]), 0)
    assert 0 < sum(shuffle_counts) < len(HOURLY_RECORDS) / 4
    assert job.result().count() == len(HOURLY_RECORDS) + 1


def test_unpack_polls_uses_only_accepted_responses_without_shuffling(spark):
    responses = [
        make_response(http_status=500),
        make_response(attempt=2),
        make_response(attempt=3, fetched_at=at(7)),
    ]
    records_df, _ = unpack_polls(
        make_dataframe(spark, RESPONSES_SCHEMA, responses),
        make_dataframe(spark, CITIES_SCHEMA, [city()]),
    )
    assert_same_rows(
        records_df.select("response_id", "loaded_at", "city_name"), [(2, at(6), "Avel")]
    )
    assert shuffled_rows(records_df) == 0


def test_daily_rows_are_shuffled_without_hash_keys(warehouse):
    with rows_shuffled_into(warehouse.root, shuffled_columns) as columns_per_write:
        publish(warehouse)
    columns = set().union(*columns_per_write)
    assert "total_hourly_records" in columns and "daily_summary_key" not in columns
    with rows_shuffled_into("place_days", shuffled_columns) as columns_per_write:
        build.publish_dimension(warehouse)
    assert (
        "city_name" in columns_per_write[0] and "city_key" not in columns_per_write[0]
    )
    assert_same_rows(warehouse.daily.read(), daily_summary(warehouse.facts.read()))
