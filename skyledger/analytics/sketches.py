"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from skyledger.functions.clock import to_local_date
from skyledger.models.staging import has_key
from skyledger.schemas import HOUR_KEY, Columns

COVERAGE_SKETCH_COLUMNS: Columns = {
    "observation_date": "date",
    "raw_rows": "bigint",
    "cities": "binary",
    "city_hours": "binary",
}

# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_MERGE_BUCKETS = 256


def estimate_measure_quantiles(
    readings: DataFrame,
    measures: tuple[str, ...] = ("temperature_2m", "precipitation", "wind_speed_10m"),
    percentiles: tuple[int, ...] = (5, 50, 95, 99),
) -> DataFrame:
    """Estimate percentiles per country and measure. Each estimate is an input value with at most 0.1% rank error."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        readings.unpivot("country", list(measures), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("country", "measure")
        .agg(
            count("*").alias("samples"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("country", "measure", "percentile", "samples", "estimate")
    )


def coverage_sketches(raw: DataFrame) -> DataFrame:
    """Count rows with a non-null key per date, and build HyperLogLog sketches of their city names and keys."""
    # Hash city names first because the sketch ignores empty strings.
    by_date = raw.filter(has_key()).groupBy(
        to_local_date("observation_time").alias("observation_date")
    )
    return by_date.agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg(xxhash64("city_name"), _HLL_LG_CONFIG_K).alias("cities"),
        hll_sketch_agg(xxhash64(*HOUR_KEY), _HLL_LG_CONFIG_K).alias("city_hours"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge :func:`coverage_sketches` into row counts and city and city-hour estimates per date, month and ``all``."""
    date = col("observation_date").cast("string")
    periods = sketches.withColumn(
        "period", explode(array(date, substring_index(date, "-", 2), lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("raw_rows").alias("raw_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("cities", "city_hours")
        ),
    )


def find_frequent_cities(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every city with more than ``min_share`` of the rows that have a city name, and none below half of that.

    Uses a single-pass frequent-items sketch, sized to keep the frequency error below a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        df.filter(col("city_name").isNotNull())
        # Merge the per-task sketches in two stages rather than sending them all to a single reducer.
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_BUCKETS))).agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(city_name, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_cities = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        # Without a grouping key, empty partitions would emit an empty sketch, which Spark cannot serialize.
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("rows").alias("total_rows"), top_cities.alias("leaders"))
        .select(inline("leaders").alias("city_name", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") > 0.75 * min_share * col("total_rows"))
    )
