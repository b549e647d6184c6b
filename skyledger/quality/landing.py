"""Landing table diagnostics: per-city freshness and measure profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, stddev_samp, trim, when

from skyledger.functions.clock import count_whole_periods
from skyledger.functions.decimals import exact_mean
from skyledger.functions.keys import folded_name
from skyledger.schemas import MEASURES
from skyledger.sources.service import POLL_INTERVAL

_COMMON_MEASURE_TYPE = "decimal(12,2)"


def compute_freshness(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return how many poll intervals each registered city lags behind the table's latest ingestion time.

    Using the latest ingestion time instead of the current time keeps the result independent of when the job runs.
    """
    latest_by_city = raw.groupBy(folded_name("city_name").alias("folded_name")).agg(
        F.max("ingested_at").alias("last_ingested_at"),
        F.max("observation_time").alias("latest_observation_at"),
    )
    max_ingested_at = raw.select(F.max("ingested_at")).scalar()
    missed_runs = col("missed_runs")
    return (
        cities.join(latest_by_city, folded_name("name") == col("folded_name"), "left")
        .select("city_id", "name", "last_ingested_at", "latest_observation_at")
        .withColumn(
            "missed_runs",
            count_whole_periods("last_ingested_at", max_ingested_at, POLL_INTERVAL),
        )
        .withColumn(
            "status",
            when(missed_runs.isNull(), "never")
            .when(missed_runs == 0, "fresh")
            .otherwise("stale"),
        )
    )


def profile_measures(raw: DataFrame) -> DataFrame:
    """Return null counts and summary statistics per country and measure over all raw rows, without deduplication."""
    values = raw.select(
        trim("country").alias("country"),
        *(col(name).cast(_COMMON_MEASURE_TYPE) for name in MEASURES)
    )
    return (
        values.unpivot("country", list(MEASURES), "measure", "value")
        .groupBy("country", "measure")
        .agg(
            count("*").alias("raw_rows"),
            (count("*") - count("value")).alias("null_values"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            exact_mean("value", _COMMON_MEASURE_TYPE).alias("mean_value"),
            stddev_samp("value").alias("std_dev"),
        )
    )
