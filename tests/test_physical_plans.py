"""Tests for the physical plan properties that the library's scalability depends on."""

import re

import pytest

from skyledger.analytics.queries import degree_days, rolling_24h_metrics
from skyledger.ingest.queries import flatten_hourly_payloads
from skyledger.models.queries import build_daily_summary, stage_observations
from skyledger.reports.dashboard import get_latest_hours, select_cities
from skyledger.sources import inputs
from tests.compare import physical_plan


def test_staging_partially_deduplicates_before_its_only_shuffle(spark, data_dir):
    plan = physical_plan(stage_observations(spark, data_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(city_name), IsNotNull(observation_time)]" in plan


def test_degree_days_prunes_unused_columns(spark, data_dir):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)]", physical_plan(degree_days(spark, data_dir))
    )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "id",
        "city_name",
        "observation_time",
        "temperature_2m",
        "ingested_at",
    ]


@pytest.mark.parametrize("query", [build_daily_summary, rolling_24h_metrics])
def test_summaries_use_one_scan_and_no_joins(spark, data_dir, query):
    plan = physical_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_response_body_is_parsed_only_once(spark, data_dir):
    plan = physical_plan(flatten_hourly_payloads(spark, data_dir))
    assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)


def test_get_latest_hours_avoids_global_sort(spark, data_dir):
    plan = physical_plan(
        get_latest_hours(stage_observations(spark, data_dir), "observation_id")
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_city_filter_is_pushed_down_to_scan(spark, data_dir):
    filtered_df = select_cities(
        inputs.observations.read(spark, data_dir), ["Avel", "Borne"]
    )
    assert "PushedFilters: [In(city_name, [Avel,Borne])]" in physical_plan(filtered_df)
