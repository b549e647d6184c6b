"""Deduplicate and clean raw records into one row per city and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions import ColumnOrName, weather
from skyledger.operators.ranking import latest_per_key
from skyledger.schemas import HOUR_KEY, HOURLY_METRICS, PLACE_COLUMNS

# Deduplication keeps the record with the greatest values in these columns. A null ingestion time counts as latest.
WRITE_ORDER = ("ingested_at", "id")

# Maps each staged measure name, which includes its unit, to the raw column name.
STAGED_MEASURES = {
    "temperature_celsius": "temperature_2m",
    "apparent_temperature_celsius": "apparent_temperature",
    "humidity_percentage": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "rain_mm": "rain",
    "weather_code": "weather_code",
    "pressure_hpa": "surface_pressure",
    "wind_speed_kmh": "wind_speed_10m",
    "wind_direction_degrees": "wind_direction_10m",
}

# Defined as SQL so the catalog view and the DataFrame can share the expressions. The id hashes the untrimmed name, so
# names that differ only in padding keep separate rows.
STAGED_COLUMNS = (
    "md5(city_name || '_' || string(observation_time)) AS observation_id",
    *(
        f"trim({name}) AS {name}" if name in ("city_name", "country") else name
        for name in PLACE_COLUMNS
    ),
    "observation_time",
    "date(observation_time) AS observation_date",
    "hour(observation_time) AS observation_hour",
    *(f"{raw} AS {staged}" for staged, raw in STAGED_MEASURES.items()),
    "ingested_at",
)


def has_key() -> Column:
    """Return a condition that is true when city name and observation time are non-null. An empty name is valid."""
    return col("city_name").isNotNull() & col("observation_time").isNotNull()


def current_writes(raw_df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per exact city name and hour, unchanged. Rows with a null key are dropped.

    Input already partitioned by ``partition_cols``, which must be derived from the key, is not shuffled again.
    """
    return latest_per_key(
        raw_df.filter(has_key()), [*partition_cols, *HOUR_KEY], WRITE_ORDER
    )


def current_writes_sql(table: str) -> str:
    """Return a SQL subquery equivalent to :func:`current_writes` on a catalog table, for use in views."""
    order_by = ", ".join(f"{name} DESC NULLS FIRST" for name in WRITE_ORDER)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(HOUR_KEY)} ORDER BY {order_by})"
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in HOUR_KEY)
    return f"(SELECT * FROM (SELECT *, {row_number} AS age FROM {table} WHERE {key_not_null}) WHERE age = 1)"


def clean_observations(latest_df: DataFrame) -> DataFrame:
    """Add an id, local date and hour, trim names, and rename measures to include their units.

    The warehouse's raw table needs no other staging, because its loader already deduplicates by key.
    """
    return latest_df.selectExpr(*STAGED_COLUMNS)


def with_staged_measures(df: DataFrame, *passthrough_cols: ColumnOrName) -> DataFrame:
    """Select ``passthrough_cols``, followed by the raw measures aliased to their staged names."""
    return df.select(
        *passthrough_cols,
        *(col(raw).alias(staged) for staged, raw in STAGED_MEASURES.items()),
    )


def stage(raw_df: DataFrame) -> DataFrame:
    """Build the staged layer from a raw table that may contain duplicate keys."""
    return clean_observations(current_writes(raw_df))


def enrich_observations(staged_df: DataFrame) -> DataFrame:
    """Add Fahrenheit temperature, temperature and wind categories, precipitation flags and a condition label."""
    derived_cols = {
        "temperature_fahrenheit": weather.fahrenheit("temperature_celsius"),
        "temperature_category": weather.temperature_category("temperature_celsius"),
        "is_precipitating": weather.is_wet("precipitation_mm"),
        "is_heavy_precipitation": weather.is_heavy("precipitation_mm"),
        "wind_category": weather.wind_category("wind_speed_kmh"),
        "weather_condition_label": weather.condition_label("weather_code"),
    }
    return staged_df.withColumns(derived_cols).select(
        "observation_id", *PLACE_COLUMNS, *HOURLY_METRICS
    )
