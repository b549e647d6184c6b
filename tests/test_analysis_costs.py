"""Test that analytics queries keep shuffle volume and task size small."""

import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from skyledger.analytics.hourly import with_rolling_24h_metrics
from skyledger.models.readings import to_readings
from skyledger.operators.similarity import nearest_in_pivot_tree
from skyledger.quality.series import find_stuck_temperatures
from skyledger.schemas import CITIES_SCHEMA, RAW_SCHEMA
from skyledger.spatial import neighbours
from tests.compare import assert_same_rows
from tests.costs import (
    make_hourly_city_records,
    metric,
    rows_shuffled_into,
    shuffled_rows,
)
from tests.rows import at, city, make_dataframe

SIX_CITIES = [city(name=f"City {i}", latitude=50 + i / 100) for i in range(6)]


def test_pivot_tree_ranks_candidates_without_vector_column(spark, monkeypatch):
    has_vector_column = []
    original_apply = PandasCogroupedOps.applyInArrow

    def spy_apply_in_arrow(cogrouped, func, schema):
        has_vector_column.append("vector" in schema.names)
        return original_apply(cogrouped, func, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", spy_apply_in_arrow)
    corpus_df = spark.range(60).selectExpr("id", "array(double(id)) AS vector")
    queries_df = spark.range(5).selectExpr("id", "array(id * 10 + 0.25D) AS vector")
    matches_df = nearest_in_pivot_tree(queries_df, corpus_df, fan_out=8, beam=4)
    assert_same_rows(
        matches_df, [(query_id, 0.25, query_id * 10) for query_id in range(5)]
    )
    assert has_vector_column == [
        False,
        True,
        False,
    ], "only filing the corpus under its pivots needs them"


@pytest.mark.parametrize("stretch", [50, 1024])
def test_neighbour_agreement_avoids_shuffling_readings_per_neighbour(
    spark, monkeypatch, many_partitions, stretch
):
    monkeypatch.setattr(neighbours, "_VALUES_PER_STRETCH", stretch)
    records = make_hourly_city_records(6, 400)
    agreement_df = neighbours.agreement(
        to_readings(make_dataframe(spark, RAW_SCHEMA, records)),
        make_dataframe(spark, CITIES_SCHEMA, SIX_CITIES),
    )
    pairs = [
        (city_id, neighbour_id)
        for city_id in range(1, 7)
        for neighbour_id in range(1, 7)
        if city_id != neighbour_id
    ]
    assert_same_rows(
        agreement_df,
        [
            (city_id, neighbour_id, 400, city_id - neighbour_id, 1.0)
            for city_id, neighbour_id in pairs
        ],
    )
    assert shuffled_rows(agreement_df) < 3 * len(records)


def test_imputation_avoids_shuffling_readings_per_neighbour(spark, many_partitions):
    records = make_hourly_city_records(6, 400)
    del records[10]
    readings_df = to_readings(make_dataframe(spark, RAW_SCHEMA, records))
    with rows_shuffled_into("/") as shuffled_row_counts:
        imputed_df = neighbours.impute_temperatures(
            readings_df, make_dataframe(spark, CITIES_SCHEMA, SIX_CITIES)
        )
    assert_same_rows(imputed_df, [(1, at(10), 3, 5)])
    assert sum(shuffled_row_counts) < 3 * len(records)


def test_outlier_detection_avoids_shuffling_readings_per_neighbour(
    spark, many_partitions
):
    records = make_hourly_city_records(6, 400)
    records[10]["temperature_2m"] = 40
    outliers_df = neighbours.find_spatial_outliers(
        to_readings(make_dataframe(spark, RAW_SCHEMA, records)),
        make_dataframe(spark, CITIES_SCHEMA, SIX_CITIES),
    )
    assert_same_rows(outliers_df, [(1, at(10), 40, 5, 6, 34)])
    assert shuffled_rows(outliers_df) < 3 * len(records)


def test_rolling_metrics_use_two_sorts_and_span_day_and_week_boundaries(
    spark, many_partitions
):
    readings_df = spark.range(400).selectExpr(
        "string(id div 400) AS city_name",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, int(id)) AS observation_time",
        "CAST(1 AS decimal(5,2)) AS temperature_celsius",
        "CAST(0 AS decimal(5,2)) AS precipitation",
        "CAST(id AS decimal(7,2)) AS surface_pressure",
    )
    rolling_df = with_rolling_24h_metrics(readings_df)
    expected = [(min(hour + 1, 24), 3 if hour >= 3 else None) for hour in range(400)]
    assert_same_rows(rolling_df.select("readings_24h", "pressure_change_3h"), expected)
    assert shuffled_rows(rolling_df) < 500
    assert len(metric(rolling_df, "Sort", "peakMemory")) == 2


def test_stuck_temperature_detection_avoids_one_group_per_value_change(
    spark, many_partitions
):
    records = make_hourly_city_records(2, 400)
    for record in records[100:300]:
        record["temperature_2m"] = 40
    runs_df = find_stuck_temperatures(
        to_readings(make_dataframe(spark, RAW_SCHEMA, records))
    )
    assert_same_rows(runs_df, [("City 0", at(100), at(299), 200, 40)])
    assert max(metric(runs_df, "HashAggregate", "numOutputRows")) < len(records) / 10
