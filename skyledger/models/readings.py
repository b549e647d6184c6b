"""Readings: the hourly time series used by analyses.

Unlike the staged layer, readings trim city names before deduplication, so a city has exactly one row per timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, trim, when

from skyledger.functions.clock import to_local_date
from skyledger.functions.decimals import exact_mean
from skyledger.functions.weather import out_of_range_conditions, plausible_temperature
from skyledger.models.marts import daily_summary
from skyledger.models.staging import current_writes, with_staged_measures
from skyledger.operators.ranking import top_n_per_key
from skyledger.operators.runs import Runs
from skyledger.schemas import ATTRIBUTES, DAY_KEY, FIELDS
from skyledger.sources import inputs


def to_readings(raw_df: DataFrame) -> DataFrame:
    """Return the latest record per trimmed city name and timestamp, with the ``FIELDS`` present in the input.

    Also trims ``country`` and adds ``observation_date`` and ``temperature_celsius``, which is null if implausible.
    """
    fields = [name for name in FIELDS if name in raw_df.columns]
    trimmed_df = raw_df.withColumns(
        {name: trim(name) for name in ("city_name", "country") if name in fields}
    )
    return current_writes(trimmed_df).select(
        *fields,
        to_local_date("observation_time").alias("observation_date"),
        plausible_temperature("temperature_2m").alias("temperature_celsius"),
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from the landing table in ``data_dir``."""
    return to_readings(inputs.observations.read(spark, data_dir))


def filter_valid_temperatures(readings_df: DataFrame) -> DataFrame:
    """Return the readings that have a plausible temperature."""
    return readings_df.filter(col("temperature_celsius").isNotNull())


def daily_means(readings_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``mean_celsius`` by city, date and ``extra_keys``, omitting groups with no valid temperature."""
    daily_groups = filter_valid_temperatures(readings_df).groupBy(*extra_keys, *DAY_KEY)
    return daily_groups.agg(exact_mean("temperature_celsius").alias("mean_celsius"))


def daily_summary_from_readings(readings_df: DataFrame) -> DataFrame:
    """Build the daily summary from the earliest reading in each clock hour, treating out-of-range values as null."""
    hourly_df = top_n_per_key(
        readings_df, [*DAY_KEY, hour("observation_time")], ["observation_time"], 1
    )
    clean_cols = {
        name: when(cond, None).otherwise(col(name))
        for name, cond in out_of_range_conditions().items()
    }
    return daily_summary(
        with_staged_measures(hourly_df.withColumns(clean_cols), *DAY_KEY)
    )


def attribute_history(readings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 city dimension, with a new version whenever country, coordinates or time zone change.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive, so each reading joins to exactly one version.
    """
    versions_df = Runs(
        ["city_name"], "observation_time", same=ATTRIBUTES
    ).find_numbered(readings_df)
    return versions_df.select(
        "city_name",
        col("run_number").alias("version"),
        *ATTRIBUTES,
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("run_rows").alias("readings"),
    )
