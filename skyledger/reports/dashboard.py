"""Data for the dashboard's KPI cards, charts and tables. Formatting and rendering are left to the caller."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
)

from skyledger.functions.decimals import TOTAL_TYPE, sum_or_zero
from skyledger.operators.ranking import with_global_row_number
from skyledger.schemas import DAY_KEY, FACTS_SCHEMA, Columns

# The number of recent facts the dashboard loads, and how many of those appear in the preview.
RECENT_FACTS_LIMIT = 1000
PREVIEW_FACTS_LIMIT = 100

KPIS_SCHEMA: Columns = {
    "cities_tracked": "bigint",
    "total_facts": "bigint",
    "hourly_observations": "bigint",
    "mean_temperature_celsius": "double",
    "total_precipitation_mm": TOTAL_TYPE,
}
RECENT_FACTS_SCHEMA: Columns = {
    "position": "int",
    "in_preview": "boolean",
    **FACTS_SCHEMA,
}
PANELS_SCHEMA: Columns = {
    "panel": "string",
    "city_name": "string",
    "observation_date": "date",
    "value": TOTAL_TYPE,
}

_NUM_BUCKETS = 256


def select_cities(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Filter rows by exact city name. ``None`` keeps all rows and an empty list keeps none."""
    return df if names is None else df.filter(col("city_name").isin(list(names)))


def join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Like :func:`select_cities` for a table of selections: return each row once per matching ``selection_id``."""
    named_selections = selections.select(
        "selection_id", explode(array_distinct("city_names")).alias("pick")
    ).dropna()
    salt = explode(sequence(lit(1), lit(_NUM_BUCKETS))).alias("lane")
    wildcard_selections = selections.filter(col("city_names").isNull()).select(
        "selection_id", lit("").alias("pick"), salt
    )
    selection_keys = named_selections.withColumn("lane", lit(0)).unionByName(
        wildcard_selections
    )
    # Emit two join keys per row: its city name with salt (`lane`) 0, and an "all cities" key salted to avoid skew.
    join_keys = expr(
        f"stack(2, city_name, 0, '', pmod(hash(city_name), {_NUM_BUCKETS}) + 1) AS (pick, lane)"
    )
    return (
        df.select("*", join_keys)
        .join(selection_keys, ["pick", "lane"])
        .select("selection_id", *df.columns)
    )


def city_names(df: DataFrame) -> DataFrame:
    """Return the distinct city names with their ``position`` in code point order."""
    return with_global_row_number(df.select("city_name").distinct(), ["city_name"])


def temperature_series(daily: DataFrame) -> DataFrame:
    """Return the mean temperature per city and day."""
    return daily.select(*DAY_KEY, "avg_temperature_celsius")


def precipitation_by_city(daily: DataFrame) -> DataFrame:
    """Return the total precipitation per city, or zero if there are no measurements."""
    return daily.groupBy("city_name").agg(
        sum_or_zero("total_precipitation_mm").alias("total_precipitation_mm")
    )


def peak_wind_by_city(daily: DataFrame) -> DataFrame:
    """Return the maximum hourly wind speed per city, or null if there are no measurements."""
    return daily.groupBy("city_name").agg(
        F.max("max_wind_speed_kmh").alias("max_wind_speed_kmh")
    )


def daily_report(daily: DataFrame) -> DataFrame:
    """Return the daily summary with a ``position`` row number, ordered by date descending and then by city."""
    return with_global_row_number(
        daily, [desc("observation_date"), "city_name"]
    ).select("position", *daily.columns)


def _newest_first(key: str) -> list[Column]:
    return [desc("observation_time"), asc("city_name"), asc(key)]


def get_latest_hours(
    hourly_df: DataFrame, key: str, count: int = RECENT_FACTS_LIMIT
) -> DataFrame:
    """Return the latest ``count`` rows, breaking ties by city name and ``key``. Each task keeps only its local top N."""
    return hourly_df.orderBy(*_newest_first(key)).limit(count)


def recent_facts(facts: DataFrame, count: int = RECENT_FACTS_LIMIT) -> DataFrame:
    """Return the latest facts in order, with their ``position`` and an ``in_preview`` flag."""
    position = row_number().over(Window.orderBy(*_newest_first("fact_weather_key")))
    latest_facts = get_latest_hours(facts, "fact_weather_key", count).withColumn(
        "position", position
    )
    return latest_facts.select(
        "position",
        (col("position") <= PREVIEW_FACTS_LIMIT).alias("in_preview"),
        *facts.columns,
    )


def _aggregate_kpis(dimension: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row of KPIs with an exact mean. Fact counts come from the daily summary to avoid a fact table scan."""
    fact_count = coalesce(F.sum("total_hourly_records"), lit(0))
    mean = try_divide(
        F.sum("avg_temperature_celsius"), F.count("avg_temperature_celsius")
    )
    metrics = daily.agg(
        fact_count.alias("total_facts"),
        least(fact_count, lit(RECENT_FACTS_LIMIT)).alias("hourly_observations"),
        mean.alias("mean_temperature_celsius"),
        sum_or_zero("total_precipitation_mm").alias("total_precipitation_mm"),
    )
    return metrics.select(
        dimension.select(F.count("*")).scalar().alias("cities_tracked"),
        *metrics.columns,
    )


def build_kpis(dimension: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row of overall KPIs: city count, total and capped fact counts, mean daily temperature, precipitation."""
    mean = col("mean_temperature_celsius").cast("double")
    return _aggregate_kpis(dimension, daily).withColumn(
        "mean_temperature_celsius", mean
    )


def build_panels(
    dimension: DataFrame, daily: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return all card and chart data in long format. ``names`` filters the charts; the cards always cover all cities."""
    cards = _aggregate_kpis(dimension, daily).select(
        col("cities_tracked").alias("cities"),
        col("hourly_observations").alias("observations"),
        F.round("mean_temperature_celsius", 1).alias("mean_temperature"),
        F.round("total_precipitation_mm", 1).alias("total_precipitation"),
    )
    filtered_daily = select_cities(daily, names)
    charts = {
        "temperature": temperature_series(filtered_daily).withColumnRenamed(
            "avg_temperature_celsius", "value"
        ),
        "precipitation": precipitation_by_city(filtered_daily).withColumnRenamed(
            "total_precipitation_mm", "value"
        ),
        "wind": peak_wind_by_city(filtered_daily).withColumnRenamed(
            "max_wind_speed_kmh", "value"
        ),
    }
    panel_dfs = [cards.unpivot([], cards.columns, "panel", "value")]
    panel_dfs += [
        chart.withColumn("panel", lit(panel)) for panel, chart in charts.items()
    ]
    panels = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )
    return panels.withColumn("value", col("value").cast(TOTAL_TYPE)).select(
        *PANELS_SCHEMA
    )
