"""Test approximate queries against their error bounds, and time zone and name normalization against Python."""

import re
import unicodedata
import zoneinfo
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.analytics import queries, sketches
from skyledger.functions.zones import zone_names
from skyledger.quality.queries import merge_city_name_variants
from skyledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql, tuples
from tests.rows import make_observation, write_tables

READINGS_SUBQUERY = f"({load_statement('readings')})"


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_dir):
    measures = "temperature_2m, precipitation, wind_speed_10m"
    groups_sql = f"SELECT country, measure, list(v) FROM {READINGS_SUBQUERY} UNPIVOT (v FOR measure IN ({measures})) GROUP BY ALL"
    values = {
        (country, measure): group
        for country, measure, group in tuples(run_sql(any_dir, groups_sql))
    }
    estimates = tuples(queries.approx_measure_quantiles(spark, any_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, p) for key in values for p in (5, 50, 95, 99)],
    )
    for country, measure, percentile, sample_count, estimate in estimates:
        group = values[country, measure]
        assert sample_count == len(group) and estimate in group
        assert (
            sum(value < estimate for value in group)
            <= (percentile / 100 + 0.005) * sample_count + 1
        )
        assert (
            sum(value <= estimate for value in group)
            >= (percentile / 100 - 0.005) * sample_count - 1
        )


def test_approx_distinct_coverage_is_within_five_percent(spark, any_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT city_name), count(DISTINCT (city_name, t))
        FROM (SELECT city_name, observation_time AS t,
                     unnest([strftime(t, '%Y-%m-%d'), strftime(t, '%Y-%m'), 'all']) AS period
              FROM weather_observations WHERE city_name IS NOT NULL AND t IS NOT NULL)
        GROUP BY period
    """
    estimates = sorted(tuples(queries.approx_distinct_coverage(spark, any_dir)))
    for estimate, expected in zip(
        estimates, sorted(tuples(run_sql(any_dir, exact_sql))), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_heavy_hitters_found(result_df, counts: Counter):
    total = counts.total()
    reported = {
        name: (estimate, row_count) for name, estimate, row_count in tuples(result_df)
    }
    assert {name for name, count in counts.items() if count > 0.01 * total} <= set(
        reported
    )
    for name, (estimate, row_count) in reported.items():
        assert (
            row_count == total
            and counts[name] >= 0.005 * total
            and abs(estimate - counts[name]) <= 0.005 * total
        )


def test_finds_heavy_hitter_cities(spark, any_dir):
    counts = run_sql(
        any_dir,
        "SELECT city_name, count(*) FROM forecast_records WHERE city_name NOTNULL GROUP BY ALL",
    )
    assert_heavy_hitters_found(
        queries.approx_most_reloaded_cities(spark, any_dir),
        Counter(dict(tuples(counts))),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    bucket = col("id") % 1000
    repeated_name = (
        when(bucket < 333, "hot").when(bucket < 344, "").when(bucket < 348, "quiet")
    )
    name = repeated_name.otherwise(col("id").cast("string"))
    df = spark.range(200_000, numPartitions=16).select(name.alias("city_name"))
    assert_heavy_hitters_found(
        sketches.find_frequent_cities(df), Counter(name for (name,) in tuples(df))
    )
    assert (
        sketches.find_frequent_cities(df.filter("city_name = 'absent'")).collect() == []
    )


def test_finds_near_optimal_analog_for_every_recent_day(spark, any_dir):
    complete_days_sql = f"""
        SELECT city_name, observation_date, list(celsius::DOUBLE ORDER BY observation_time) FROM {READINGS_SUBQUERY}
        WHERE observation_time = date_trunc('hour', observation_time) GROUP BY ALL HAVING count(celsius) = 24
    """
    curves = {
        (name, day): np.array(curve)
        for name, day, curve in tuples(run_sql(any_dir, complete_days_sql))
    }
    historical_curves = {
        key: curve for key, curve in curves.items() if key[1] < date(2025, 4, 1)
    }
    analogs = tuples(queries.approx_analog_days(spark, any_dir))
    assert_same_rows(
        [row[:2] for row in analogs], curves.keys() - historical_curves.keys()
    )
    for name, day, analog_name, analog_day, distance in analogs:
        assert distance == pytest.approx(
            np.linalg.norm(
                curves[name, day] - historical_curves[analog_name, analog_day]
            )
        )
        assert (
            distance
            <= 1.25
            * np.linalg.norm(
                list(historical_curves.values()) - curves[name, day], axis=1
            ).min()
            + 1e-9
        )


def convert_to_utc(
    local_time: datetime, zone_name: str, known_zones: set[str]
) -> tuple:
    if zone_name not in known_zones:
        return "unknown_zone", None, None
    earlier, later = (
        local_time.replace(tzinfo=zoneinfo.ZoneInfo(zone_name), fold=fold)
        for fold in (0, 1)
    )
    if earlier.utcoffset() < later.utcoffset():
        return "skipped", None, None
    status = "ok" if earlier.utcoffset() == later.utcoffset() else "ambiguous"
    return (
        status,
        earlier.astimezone(UTC).replace(tzinfo=None),
        earlier.utcoffset() // timedelta(minutes=1),
    )


def assert_utc_times_agree_with_python(spark, data_dir: str):
    known_zones = zoneinfo.available_timezones() - {"Factory", "localtime"}
    readings = tuples(
        run_sql(
            data_dir,
            f"SELECT city_name, observation_time, timezone, temperature_2m FROM {READINGS_SUBQUERY}",
        )
    )
    expected = [
        (name, time, zone, *convert_to_utc(time, zone, known_zones), celsius)
        for name, time, zone, celsius in readings
    ]
    assert_same_rows(queries.utc_hourly_series(spark, data_dir), expected)


def test_utc_times_agree_with_python(spark, any_dir):
    assert_utc_times_agree_with_python(spark, any_dir)


def test_utc_conversion_handles_every_time_zone(spark, tmp_path):
    """Use the JVM's zone rules as the reference, since Python's tzdata version may differ from the JVM's."""
    java_time = spark._jvm.java.time
    dst_times = (datetime(2025, 3, 30, 2, 30), datetime(2025, 10, 26, 2, 30))
    known_zones = {name: name for name in zone_names()} | {"ROC": "Asia/Taipei"}

    def convert_with_jvm(local_time: datetime, zone: str) -> tuple:
        if zone not in known_zones:
            return "unknown_zone", None, None
        rules = java_time.ZoneId.of(
            known_zones[zone], java_time.ZoneId.SHORT_IDS
        ).getRules()
        offsets = rules.getValidOffsets(
            java_time.LocalDateTime.parse(local_time.isoformat())
        ).toArray()
        if not offsets:
            return "skipped", None, None
        offset_minutes = offsets[0].getTotalSeconds() // 60
        return (
            "ok" if len(offsets) == 1 else "ambiguous",
            local_time - timedelta(minutes=offset_minutes),
            offset_minutes,
        )

    zones = zoneinfo.available_timezones() | known_zones.keys()
    assert (
        len(zones - known_zones.keys()) < 10
        and len(zones - zoneinfo.available_timezones()) < 10
    )
    rows = [
        make_observation(city_name=zone, timezone=zone, observation_time=time)
        for zone in zones
        for time in dst_times
    ]
    result_df = queries.utc_hourly_series(
        spark, write_tables(tmp_path, weather_observations=rows)
    )
    expected = [
        (zone, time, zone, *convert_with_jvm(time, zone))
        for zone in zones
        for time in dst_times
    ]
    assert_same_rows((row[:-1] for row in tuples(result_df)), expected)


def test_city_name_variant_groups_match_python_reference(spark, any_dir):
    def normalize_name(name: str) -> str:
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFKD", name)
            if unicodedata.category(char) != "Mn"
        )
        return re.sub(r"\s+", " ", unaccented.lower()).strip()

    counts_sql = "SELECT city_name, count(*) FROM weather_observations WHERE city_name NOTNULL GROUP BY ALL"
    counts_by_name = dict(tuples(run_sql(any_dir, f"{counts_sql} ORDER BY 2 DESC, 1")))
    expected = []
    for name, row_count in counts_by_name.items():
        variants = [
            candidate
            for candidate in counts_by_name
            if normalize_name(candidate) == normalize_name(name)
        ]
        expected.append(
            (name, normalize_name(name), variants[0], len(variants), row_count)
        )
    assert_same_rows(merge_city_name_variants(spark, any_dir), expected)
