"""Long-term climate statistics by city and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    hour,
    lit,
    trunc,
    when,
)

from skyledger.functions.decimals import exact_ratio, total
from skyledger.functions.weather import compass_sector, is_wet, wind_category
from skyledger.models.readings import filter_valid_temperatures


def build_country_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate metrics by country and month, by country, by month and overall.

    Readings are pre-aggregated by city and month, so the cube and its exact distinct city counts expand fewer rows.
    """
    city_months = readings.groupBy(
        "country", trunc("observation_date", "month").alias("month_start"), "city_name"
    ).agg(
        count("*").alias("readings"),
        count_if(is_wet("precipitation")).alias("wet_hours"),
        F.sum("temperature_celsius").alias("degrees"),
        count("temperature_celsius").alias("temperatures"),
        F.sum("precipitation").alias("precipitation"),
        F.max("wind_speed_10m").alias("windiest"),
    )
    level = get(
        lit(["country_month", "country", "month", "total"]), grouping_id().cast("int")
    )
    metrics = {
        "cities": count_distinct("city_name"),
        "readings": F.sum("readings"),
        "wet_hours": F.sum("wet_hours"),
        "avg_temperature_celsius": exact_ratio(F.sum("degrees"), F.sum("temperatures")),
        "total_precipitation_mm": total("precipitation"),
        "max_wind_speed_kmh": F.max("windiest"),
    }
    cube_df = city_months.cube("country", "month_start").agg(
        level.alias("level"), *(metric.alias(name) for name, metric in metrics.items())
    )
    return cube_df.select("level", "country", "month_start", *metrics)


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute each city's count and share of hours by compass sector and wind category, excluding invalid readings."""
    valid_readings = readings.filter(
        (col("wind_speed_10m") >= 0) & col("wind_direction_10m").between(0, 360)
    )
    wind_counts = valid_readings.groupBy(
        "city_name",
        compass_sector("wind_direction_10m").alias("sector"),
        wind_category("wind_speed_10m").alias("wind_category"),
    ).agg(count("*").alias("hours"))
    return wind_counts.withColumn(
        "share", col("hours") / F.sum("hours").over(Window.partitionBy("city_name"))
    )


def diurnal_profile(
    readings: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Compute the mean and exact nearest-rank percentiles of temperature per city and hour of day.

    Ranks come from a histogram, which has at most one row per hundredth of a degree however long the history is.
    """
    group_keys = ["city_name", "observation_hour"]
    hour_window = Window.partitionBy(*group_keys)
    histogram = (
        filter_valid_temperatures(readings)
        .groupBy(
            "city_name",
            hour("observation_time").alias("observation_hour"),
            "temperature_celsius",
        )
        .agg(count("*").alias("hours"), F.sum("temperature_celsius").alias("degrees"))
        .withColumn(
            "rank", F.sum("hours").over(hour_window.orderBy("temperature_celsius"))
        )
        .withColumn("all_hours", F.sum("hours").over(hour_window))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("all_hours") * percent
        return F.min(when(reaches_percentile, col("temperature_celsius"))).alias(
            f"p{percent}_celsius"
        )

    return histogram.groupBy(*group_keys).agg(
        F.sum("hours").alias("samples"),
        exact_ratio(F.sum("degrees"), F.sum("hours")).alias("mean_celsius"),
        *map(percentile, percentiles),
    )
