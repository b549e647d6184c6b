"""Tests for staging, marts, data quality checks and the dashboard, using handwritten observations."""

from datetime import date
from decimal import Decimal

import pytest

from skyledger.models import marts, staging
from skyledger.operators.checks import (
    ChecksFailed,
    enforce_checks,
    failed_checks,
    run_checks,
)
from skyledger.quality import suite
from skyledger.reports import dashboard
from skyledger.schemas import RAW_SCHEMA
from skyledger.sources import inputs
from tests.compare import assert_same_rows, tuples
from tests.rows import at, make_dataframe, make_observation


def build_layers(spark, *rows):
    return suite.derive_layers(staging.stage(make_dataframe(spark, RAW_SCHEMA, rows)))


def test_valid_observation_gets_stable_keys_and_passes_all_checks(spark):
    layers = build_layers(spark, make_observation(city_name="Paris"))
    assert tuples(
        layers["fact"].select("fact_weather_key", "city_key", "temperature_fahrenheit")
    ) == [
        (
            "ec2d50992424f739fb792b95c84a7846",
            "ccbee73cd81c7f42405e1920409247ec",
            Decimal("58.10"),
        )
    ]
    assert (
        layers["daily"].first().daily_summary_key == "b5141f0ae029a337f88606c93e01b6d7"
    )
    assert [row.passed for row in run_checks(layers, suite.CHECKS).collect()] == [
        True
    ] * 18


def test_deduplication_prefers_null_ingest_time_and_breaks_ties_by_id(spark):
    rows = [
        make_observation(id=9, ingested_at=at(12), temperature_2m=1),
        make_observation(id=2, ingested_at=None, temperature_2m=2),
        make_observation(id=1, ingested_at=None, temperature_2m=3),
        make_observation(id=7, city_name=None),
        make_observation(id=8, observation_time=None),
    ]
    assert tuples(
        staging.stage(make_dataframe(spark, RAW_SCHEMA, rows)).select(
            "temperature_celsius"
        )
    ) == [(2,)]


def test_whitespace_variants_count_as_two_records_for_one_city(spark):
    layers = build_layers(
        spark, make_observation(), make_observation(city_name=" Avel")
    )
    assert layers["dimension"].count() == 1
    assert tuples(layers["daily"].select("city_name", "total_hourly_records")) == [
        ("Avel", 2)
    ]


def test_case_variants_fan_out_facts_and_fail_uniqueness_checks(spark):
    layers = build_layers(spark, make_observation(), make_observation(city_name="AVEL"))
    assert layers["fact"].count() == 4
    with pytest.raises(ChecksFailed) as exc_info:
        enforce_checks(run_checks(layers, suite.CHECKS))
    assert (
        str(exc_info.value)
        == "unique(dimension.city_key): 1; unique(fact.fact_weather_key): 2"
    )


def test_relationship_check_reports_orphaned_facts(spark):
    layers = build_layers(
        spark, make_observation(), make_observation(city_name="Borne")
    )
    partial_dimension_df = layers["dimension"].filter("city_name = 'Avel'")
    report_df = run_checks(
        {**layers, "dimension": partial_dimension_df}, [suite.CITY_RELATIONSHIP_CHECK]
    )
    assert failed_checks(report_df) == ["relationships(fact.city_key): 1"]
    unmatched_df = marts.hourly_facts(
        staging.enrich_observations(layers["staged"]), partial_dimension_df
    ).filter("city_key IS NULL")
    assert tuples(unmatched_df.select("city_name")) == [("Borne",)]


def test_daily_summary_from_staged_matches_summary_from_facts(spark, awkward_dir):
    layers = suite.derive_layers(
        staging.stage(inputs.observations.read(spark, awkward_dir))
    )
    assert_same_rows(
        marts.daily_summary_from_staged(layers["staged"]),
        marts.daily_summary(layers["fact"]),
    )


@pytest.mark.parametrize(
    ("names", "charted"),
    [(None, {"Avel", "Borne"}), ([], set()), (["Borne", "avel"], {"Borne"})],
)
def test_city_filter_applies_to_charts_but_not_kpi_cards(spark, names, charted):
    layers = build_layers(
        spark,
        make_observation(precipitation=0.25),
        make_observation(city_name="Borne", precipitation=None),
    )
    panel_rows = dashboard.build_panels(
        layers["dimension"], layers["daily"], names
    ).collect()
    assert {row.city_name for row in panel_rows} - {None} == charted
    assert {row.panel: row.value for row in panel_rows if row.city_name is None} == {
        "cities": 2,
        "observations": 2,
        "mean_temperature": Decimal("14.5"),
        "total_precipitation": Decimal("0.3"),
    }


def test_recent_facts_are_sorted_newest_first(spark):
    observations = [
        make_observation(city_name=name, observation_time=at(24 * day))
        for name in "BA"
        for day in range(3)
    ]
    layers = build_layers(spark, *observations)
    recent_df = dashboard.recent_facts(layers["fact"], count=3).select(
        "position", "city_name", "observation_date"
    )
    assert tuples(recent_df) == [
        (1, "A", date(2025, 1, 3)),
        (2, "B", date(2025, 1, 3)),
        (3, "A", date(2025, 1, 2)),
    ]


def test_kpis_return_one_row_for_empty_input(spark):
    layers = build_layers(spark)
    assert tuples(dashboard.build_kpis(layers["dimension"], layers["daily"])) == [
        (0, 0, 0, None, 0)
    ]
