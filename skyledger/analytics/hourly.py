"""Hourly time series transformations: rolling metrics, UTC conversion and gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    is_on_the_hour,
    period_index,
    period_start,
    count_whole_periods,
)
from skyledger.functions.decimals import TOTAL_TYPE, exact_ratio
from skyledger.functions.zones import classify_local_time, valid_zone_or_null, to_utc
from skyledger.models.readings import filter_valid_temperatures
from skyledger.operators.windows import (
    WindowAggregate,
    value_at,
    with_window_aggregates,
    with_trailing_aggregates,
)
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import materialize

_HOURS_PER_CHUNK = 1024


def with_rolling_24h_metrics(readings: DataFrame) -> DataFrame:
    """Compute metrics over the 24 hours ending at each reading, along with the three-hour pressure change."""
    rolling_aggs = {
        "readings_24h": (count, "observation_time"),
        "min_temperature_24h": (F.min, "temperature_celsius"),
        "max_temperature_24h": (F.max, "temperature_celsius"),
        "degrees": (F.sum, "temperature_celsius"),
        "temperatures": (count, "temperature_celsius"),
        "precipitation_24h": (F.sum, "precipitation"),
    }
    measures = readings.select(
        *HOUR_KEY, "temperature_celsius", "precipitation", "surface_pressure"
    )
    lag_aggs = {"earlier_pressure": value_at("surface_pressure", -3 * HOUR)}
    return with_trailing_aggregates(
        measures, ["city_name"], "observation_time", DAY, rolling_aggs, lag_aggs
    ).select(
        *HOUR_KEY,
        "readings_24h",
        "min_temperature_24h",
        "max_temperature_24h",
        exact_ratio("degrees", "temperatures").alias("avg_temperature_24h"),
        col("precipitation_24h").cast(TOTAL_TYPE),
        (col("surface_pressure") - col("earlier_pressure")).alias("pressure_change_3h"),
    )


def with_utc_time(readings: DataFrame) -> DataFrame:
    """Add each reading's UTC time and offset. Both are null for an unknown time zone or a nonexistent local time."""
    with_zone = readings.withColumn("zone", valid_zone_or_null("timezone"))
    is_valid_time = col("status").isin("ok", "ambiguous")
    return (
        with_zone.withColumn("status", classify_local_time("observation_time", "zone"))
        .withColumn("utc_time", when(is_valid_time, to_utc("observation_time", "zone")))
        .withColumn(
            "offset_minutes",
            count_whole_periods("utc_time", "observation_time", MINUTE).cast("int"),
        )
        .select(
            *HOUR_KEY,
            "timezone",
            "status",
            "utc_time",
            "offset_minutes",
            "temperature_2m",
        )
    )


def resample_hourly_temperatures(
    readings: DataFrame, max_gap_hours: int = 7
) -> DataFrame:
    """Return a temperature and its ``origin`` for every hour from a city's first on-the-hour reading to its last.

    Gaps between valid temperatures at most ``max_gap_hours`` apart are interpolated; others are marked ``missing``.
    """
    hourly_readings = materialize(
        readings.filter(is_on_the_hour("observation_time")).select(
            *HOUR_KEY,
            period_index("observation_time", HOUR).alias("hour"),
            "temperature_celsius",
        )
    )
    interpolated = _interpolate_short_gaps(
        filter_valid_temperatures(hourly_readings), max_gap_hours
    )
    return (
        _build_hourly_spine(hourly_readings)
        .join(interpolated, ["city_name", "hour"], "left")
        .select(
            "city_name",
            period_start("hour", HOUR).alias("observation_time"),
            "temperature_celsius",
            coalesce("origin", lit("missing")).alias("origin"),
        )
    )


def _build_hourly_spine(hourly_readings: DataFrame) -> DataFrame:
    """Generate every hour in each city's time range, in chunks so that long ranges are distributed across tasks."""
    bounds = hourly_readings.groupBy("city_name").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    chunks = bounds.withColumn(
        "start", explode(sequence("first", "last", lit(_HOURS_PER_CHUNK)))
    )
    chunk_hours = sequence(
        "start", least(col("start") + (_HOURS_PER_CHUNK - 1), "last")
    )
    # Chunks are tiny until exploded, so derive the partition count from the materialized readings instead.
    num_partitions = max(
        len(hourly_readings.inputFiles()),
        hourly_readings.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = chunks.repartition(num_partitions, "city_name", "start")
    return repartitioned.select("city_name", explode(chunk_hours).alias("hour"))


def _interpolate_short_gaps(valid_readings: DataFrame, max_gap_hours: int) -> DataFrame:
    next_reading = WindowAggregate(
        F.min(struct("hour", "temperature_celsius")), HOUR, max_gap_hours * HOUR
    )
    gap_hours = col("width")
    step = col("step")
    current_temp = col("temperature_celsius")
    interpolated = exact_ratio(
        current_temp * (gap_hours - step) + col("next.temperature_celsius") * step,
        gap_hours,
    )
    return (
        with_window_aggregates(
            valid_readings, ["city_name"], "observation_time", {"next": next_reading}
        )
        .withColumn(
            "width", coalesce(col("next.hour") - col("hour"), lit(1)).cast("int")
        )
        .withColumn("step", explode(sequence(lit(0), gap_hours - 1)))
        .select(
            "city_name",
            (col("hour") + step).alias("hour"),
            when(step == 0, current_temp)
            .otherwise(interpolated)
            .alias("temperature_celsius"),
            when(step == 0, "observed").otherwise("interpolated").alias("origin"),
        )
    )
