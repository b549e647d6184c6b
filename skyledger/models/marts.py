"""The star schema and the daily summary.

The dimension has one row per location, but its key is derived only from the normalized city name. Locations with the
same name therefore share a key, and the join fans out each of their observations into one fact row per location. This
is intentional: the uniqueness checks report it, and ``quality.names.find_key_conflicts`` identifies the cause.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, lit

from skyledger.functions.decimals import exact_ratio
from skyledger.functions.keys import city_key, daily_key, folded_name
from skyledger.functions.weather import is_wet
from skyledger.schemas import (
    DAILY_SCHEMA,
    DAY_KEY,
    DIMENSION_SCHEMA,
    FACTS_SCHEMA,
    PLACE_COLUMNS,
)

_AVERAGED_MEASURES = (
    "temperature_celsius",
    "apparent_temperature_celsius",
    "humidity_percentage",
    "pressure_hpa",
    "wind_speed_kmh",
)


def place_days(staged_df: DataFrame) -> DataFrame:
    """Return the first and latest observation time per location and date, as input to the city dimension."""
    return staged_df.groupBy(*PLACE_COLUMNS, "observation_date").agg(
        F.min("observation_time").alias("first_observation_at"),
        F.max("observation_time").alias("latest_observation_at"),
    )


def city_dimension_from_days(daily_df: DataFrame) -> DataFrame:
    """Build the :func:`city_dimension` from the output of :func:`place_days`."""
    locations_df = daily_df.groupBy(*PLACE_COLUMNS).agg(
        count("observation_date").alias("total_days_tracked"),
        F.min("first_observation_at").alias("first_observation_at"),
        F.max("latest_observation_at").alias("latest_observation_at"),
    )
    return locations_df.withColumn("city_key", city_key("city_name")).select(
        *DIMENSION_SCHEMA
    )


def city_dimension(staged_df: DataFrame) -> DataFrame:
    """Return one row per distinct name, country, coordinates and time zone, with its key and tracking period."""
    return city_dimension_from_days(place_days(staged_df))


def hourly_facts(enriched_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Join each observation to all dimension rows with its normalized name; ``city_key`` is null if none match."""
    city_keys_df = dimension_df.select(
        folded_name("city_name").alias("folded_name"), "city_key"
    )
    return (
        enriched_df.withColumn("folded_name", folded_name("city_name"))
        .join(city_keys_df, "folded_name", "left")
        .withColumnRenamed("observation_id", "fact_weather_key")
        .select(*FACTS_SCHEMA)
    )


def daily_summary(hourly_df: DataFrame) -> DataFrame:
    """Aggregate facts, or any hourly rows with the staged measures, by city name and local date."""
    daily_df = hourly_df.groupBy(*DAY_KEY).agg(*_partial_aggregates())
    return _merge_partial_aggregates(
        daily_df.withColumns({"city_key": city_key("city_name"), "copies": lit(1)})
    )


def daily_summary_from_staged(staged_df: DataFrame) -> DataFrame:
    """Compute the fact table's :func:`daily_summary` directly from staged rows, without building the fact table.

    Join fan-out multiplies a city's totals and counts but leaves its minima, maxima and means unchanged. Counting
    the locations per key on daily rows therefore avoids the hourly join.
    """
    city_window = Window.partitionBy("city_key")
    daily_df = (
        staged_df.groupBy(*PLACE_COLUMNS, "observation_date")
        .agg(*_partial_aggregates())
        .withColumn("city_key", city_key("city_name"))
        .withColumn(
            "place_number", dense_rank().over(city_window.orderBy(*PLACE_COLUMNS))
        )
    )
    return _merge_partial_aggregates(
        daily_df.withColumn("copies", F.max("place_number").over(city_window))
    )


def _partial_aggregates() -> list[Column]:
    return [
        F.min("temperature_celsius").alias("coldest"),
        F.max("temperature_celsius").alias("warmest"),
        F.max("wind_speed_kmh").alias("windiest"),
        F.sum("precipitation_mm").alias("precipitation"),
        count_if(is_wet("precipitation_mm")).alias("wet_hours"),
        count("*").alias("hours"),
        *(F.sum(name).alias(f"sum_{name}") for name in _AVERAGED_MEASURES),
        *(count(name).alias(f"count_{name}") for name in _AVERAGED_MEASURES),
    ]


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per city and day, scaling totals and counts by ``copies``."""
    fan_out = col("copies")
    metrics = {
        "min_temperature_celsius": F.min("coldest"),
        "max_temperature_celsius": F.max("warmest"),
        "thermal_amplitude_celsius": F.max("warmest") - F.min("coldest"),
        "max_wind_speed_kmh": F.max("windiest"),
        "total_precipitation_mm": F.sum("precipitation") * fan_out,
        "precip_hours_count": F.sum("wet_hours") * fan_out,
        "total_hourly_records": F.sum("hours") * fan_out,
    }
    for name in _AVERAGED_MEASURES:
        metrics[f"avg_{name}"] = exact_ratio(
            F.sum(f"sum_{name}"), F.sum(f"count_{name}"), DAILY_SCHEMA[f"avg_{name}"]
        )
    return (
        partials_df.groupBy("city_key", *DAY_KEY, "copies")
        .agg(
            *(
                metric.cast(DAILY_SCHEMA[name]).alias(name)
                for name, metric in metrics.items()
            )
        )
        .withColumn("daily_summary_key", daily_key(*DAY_KEY))
        .select(*DAILY_SCHEMA)
    )
