"""Test column functions on boundary values."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, split

from skyledger.functions import clock, geo, keys, weather, zones
from skyledger.functions.decimals import exact_mean
from skyledger.functions.text import match_name
from tests.compare import tuples

MEASURE_TYPE = "decimal(5,2)"


def evaluate(spark, function, values, data_type):
    input_table = pa.table(
        {
            "value": pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            )
        }
    )
    result_df = spark.createDataFrame(input_table).select(
        function(col("value").cast(data_type))
    )
    return [result for (result,) in tuples(result_df)]


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    [
        (
            weather.temperature_category,
            MEASURE_TYPE,
            {
                -0.01: "Gel",
                0: "Froid",
                10: "Froid",
                10.01: "Doux",
                20: "Doux",
                20.01: "Chaud",
                30: "Chaud",
            }
            | {30.01: "Très Chaud", None: "Très Chaud"},
        ),
        (
            weather.wind_category,
            MEASURE_TYPE,
            {9.99: "Calme", 10: "Brise", 25: "Brise", 25.01: "Venté", 45: "Venté"}
            | {45.01: "Fort Vent / Bourrasque", None: "Fort Vent / Bourrasque"},
        ),
        (weather.is_wet, MEASURE_TYPE, {0: False, 0.01: True, -1: False, None: False}),
        (weather.is_heavy, MEASURE_TYPE, {5: False, 5.01: True, None: False}),
        (weather.fahrenheit, MEASURE_TYPE, {-40: -40, 0: 32, None: None}),
        (
            weather.fahrenheit,
            MEASURE_TYPE,
            {12.51: Decimal("54.52"), 999.99: Decimal("1831.98")},
        ),
        (
            weather.plausible_temperature,
            MEASURE_TYPE,
            {-60.01: None, -60: -60, 60: 60, 60.01: None},
        ),
        (
            weather.condition_label,
            "int",
            {
                0: "Ciel Dégagé",
                48: "Brouillard",
                56: "Indéterminé",
                None: "Indéterminé",
            },
        ),
        (
            weather.compass_sector,
            "int",
            {0: "N", 22: "N", 23: "NE", 180: "S", 337: "NW", 338: "N", 360: "N"},
        ),
        (
            geo.wrapped_longitude,
            "int",
            {-181: 179, -180: -180, 179: 179, 180: -180, 725: 5},
        ),
        (
            keys.city_key,
            "string",
            dict.fromkeys(["Paris", " PARIS "], "ccbee73cd81c7f42405e1920409247ec"),
        ),
        (
            match_name,
            "string",
            {
                " ÉVRY\t Bas ": "evry bas",
                "Évry": "evry",
                "ﬁn ２": "fin 2",
                "\u3000": "",
            },
        ),
        (
            clock.is_on_the_hour,
            "timestamp_ntz",
            {"2025-03-30 02:00": True, "2025-03-30 02:00:00.000001": False},
        ),
        (
            clock.micros,
            "timestamp_ntz",
            {"1969-12-31 23:59:59.999999": -1, "1970-01-02": 86_400_000_000},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_function_maps_boundary_values(spark, function, data_type, expected):
    assert evaluate(spark, function, expected, data_type) == list(expected.values())


def test_floor_time_ignores_session_dst_and_handles_pre_epoch_timestamps(spark):
    times = ["2025-03-30 02:10", "1969-12-31 23:59:59"]
    floored = evaluate(
        spark, lambda time: clock.floor_time(time, clock.HOUR), times, "timestamp_ntz"
    )
    assert floored == [datetime(2025, 3, 30, 2), datetime(1969, 12, 31, 23)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["10.00", "10.01"], "10.01"),
        (["-0.01", "0", None], "-0.01"),
        ([None], None),
        (["50"] + ["0"] * 10_000, "0"),
    ],
    ids=["tie", "negative tie", "only nulls", "just under a tie"],
)
def test_exact_mean_rounds_once_with_ties_away_from_zero(spark, values, expected):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    assert df.select(exact_mean(col("value").cast(MEASURE_TYPE))).first()[0] == (
        expected and Decimal(expected)
    )


def test_classify_local_time_detects_offset_transitions_of_any_size(spark):
    expected = {
        "Europe/Paris|2025-03-30 01:59:59": "ok",
        "Europe/Paris|2025-03-30 02:00": "skipped",
        "Europe/Paris|2025-03-30 03:00": "ok",
        "Europe/Paris|2025-10-25 02:30": "ok",
        "Europe/Paris|2025-10-26 02:00": "ambiguous",
        "Europe/Paris|2025-10-26 03:00": "ok",
        "Australia/Lord_Howe|2025-04-06 01:29": "ok",
        "Australia/Lord_Howe|2025-04-06 01:30": "ambiguous",
        "Pacific/Apia|2011-12-30 12:00": "skipped",
        "UTC|2025-03-30 02:00": "ok",
        **{
            f"{zone}|2025-01-01": "unknown_zone"
            for zone in ("europe/paris", "+01:00", "PST", " UTC", "")
        },
    }

    def parse_and_classify(zone_and_time):
        parts = split(zone_and_time, r"\|")
        return zones.classify_local_time(
            parts[1].cast("timestamp_ntz"), zones.valid_zone_or_null(parts[0])
        )

    assert evaluate(spark, parse_and_classify, expected, "string") == list(
        expected.values()
    )
