"""Hourly time series diagnostics: gaps, out-of-range values, stuck values and spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, sequence, trim, when

from skyledger.functions.clock import (
    DAY,
    HOUR,
    to_local_date,
    floor_time,
    interval,
    count_whole_periods,
)
from skyledger.functions.weather import out_of_range_conditions
from skyledger.models.readings import filter_valid_temperatures
from skyledger.models.staging import has_key
from skyledger.operators.runs import Runs
from skyledger.operators.windows import value_at, with_window_aggregates
from skyledger.schemas import HOUR_KEY


def missing_hours(raw: DataFrame) -> DataFrame:
    """Return each range of missing wall-clock hours between two observed hours for a city."""
    observed_hours = raw.filter(has_key()).select(
        trim("city_name").alias("city_name"),
        floor_time("observation_time", HOUR).alias("hour"),
    )
    runs = Runs(["city_name"], "hour", step=lambda gap: gap == interval(HOUR)).find(
        observed_hours.distinct()
    )
    return runs.filter(col("previous_end").isNotNull()).select(
        "city_name",
        (col("previous_end") + interval(HOUR)).alias("gap_start"),
        (col("run_start") - interval(HOUR)).alias("gap_end"),
        (count_whole_periods("previous_end", "run_start", HOUR) - 1).alias(
            "missing_hours"
        ),
    )


def backfill_requests(gaps: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the fewest date ranges that cover each registered city's :func:`missing_hours`, excluding complete days."""
    first_date = to_local_date("gap_start")
    gap_dates = gaps.withColumn(
        "date", explode(sequence(first_date, to_local_date("gap_end")))
    ).withColumn("missing_hours", when(col("date") == first_date, col("missing_hours")))
    run_finder = Runs(
        ["city_name"],
        "date",
        step=lambda gap: gap <= interval(DAY),
        totals={"missing_hours": F.sum},
        tie_break=["gap_start"],
        block=365 * DAY,
    )
    return cities.join(
        run_finder.find(gap_dates), trim("name") == col("city_name")
    ).select(
        "city_id",
        "latitude",
        "longitude",
        col("run_start").alias("start_date"),
        col("run_end").alias("end_date"),
        "missing_hours",
    )


def find_impossible_values(readings: DataFrame) -> DataFrame:
    """Return one row per reading and measure whose value is outside the measure's physical limits or scale."""
    rules = out_of_range_conditions()
    invalid_values = [
        when(is_out_of_range, col(name).cast("decimal(12,2)")).alias(name)
        for name, is_out_of_range in rules.items()
    ]
    unpivoted = readings.select(*HOUR_KEY, *invalid_values).unpivot(
        list(HOUR_KEY), list(rules), "measure", "value"
    )
    return unpivoted.filter(col("value").isNotNull())


def find_stuck_temperatures(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return runs of at least ``min_hours`` consecutive hours with an identical temperature, even if out of range."""
    run_finder = Runs(
        ["city_name"],
        "observation_time",
        same=["temperature_2m"],
        step=lambda gap: gap == interval(HOUR),
    )
    runs = run_finder.find(readings, min_hours).filter(
        col("temperature_2m").isNotNull()
    )
    return runs.select(
        "city_name",
        "run_start",
        "run_end",
        col("run_rows").alias("hours"),
        col("temperature_2m").alias("temperature_celsius"),
    )


def find_temperature_spikes(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Return readings that are more than ``threshold`` degrees above both adjacent hours or below both."""
    adjacent = {
        "previous_celsius": value_at("temperature_celsius", -HOUR),
        "next_celsius": value_at("temperature_celsius", HOUR),
    }
    series = filter_valid_temperatures(readings).select(
        *HOUR_KEY, "temperature_celsius"
    )
    deltas = [col("temperature_celsius") - col(name) for name in adjacent]
    min_delta = least(*deltas)
    max_delta = greatest(*deltas)
    spike_delta = when(min_delta > threshold, min_delta).when(
        max_delta < -threshold, max_delta
    )
    return (
        with_window_aggregates(series, ["city_name"], "observation_time", adjacent)
        .withColumn("jump_celsius", spike_delta)
        .dropna()
    )
