"""Compare each city's temperatures with those of its nearest neighbours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    floor,
    get,
    inline,
    lit,
    posexplode,
    shiftright,
    sort_array,
    stddev_pop,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions.clock import to_local_date, is_on_the_hour
from skyledger.functions.decimals import exact_mean
from skyledger.models.readings import filter_valid_temperatures
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import materialize
from skyledger.spatial.places import NUM_NEIGHBOURS, nearest_cities

# Neighbours beyond this distance are assumed to have unrelated weather.
MAX_NEIGHBOUR_DISTANCE_M = 200_000

_DAYS_PER_BLOCK = 14
_VALUES_PER_STRETCH = 1024


def find_close_neighbours(cities: DataFrame) -> DataFrame:
    """Return each city's nearest neighbours that are within ``MAX_NEIGHBOUR_DISTANCE_M``."""
    return nearest_cities(cities).filter(col("distance_m") <= MAX_NEIGHBOUR_DISTANCE_M)


def _collect_series_blocks(series: DataFrame, time: str, value: str) -> DataFrame:
    """Collect each city's series into bounded-length ``times`` and ``values`` arrays per ``block`` of days."""
    block = floor(unix_date(to_local_date(time)) / _DAYS_PER_BLOCK)
    row_number = F.row_number().over(
        Window.partitionBy("city_name", "block").orderBy("time")
    )
    return (
        series.select(
            "city_name",
            block.alias("block"),
            col(time).alias("time"),
            col(value).alias("value"),
        )
        .withColumn("stretch", ceil(row_number / _VALUES_PER_STRETCH))
        .groupBy("city_name", "block", "stretch")
        .agg(collect_list(struct("time", "value")).alias("points"))
        .selectExpr(
            "city_name", "block", "points.time AS times", "points.value AS values"
        )
    )


def align_with_neighbours(
    series: DataFrame,
    time: str,
    value: str,
    cities: DataFrame,
    neighbour_pairs: DataFrame,
) -> DataFrame:
    """Return, per city and time, the city's ``own`` value and a ``nearby`` array ordered by neighbour position.

    Missing values are null. ``neighbour_pairs`` holds rows from ``nearest_cities``, and series are joined on the
    trimmed city name. Each city is treated as its own neighbour at position 0, so alignment takes one join and one
    fixed-width aggregation. Series are shuffled as array chunks and exploded only in the task that aligns them.
    """
    self_pairs = neighbour_pairs.filter("position = 1").select(
        "city_id", lit(0).alias("position"), "city_id"
    )
    names = cities.select(
        col("city_id").alias("neighbour_id"), trim("name").alias("city_name")
    )
    named_pairs = (
        neighbour_pairs.select("city_id", "position", "neighbour_id")
        .union(self_pairs)
        .join(names, "neighbour_id")
    )
    own, *nearby = (
        F.max(when(col("position") == position, col(value)))
        for position in range(NUM_NEIGHBOURS + 1)
    )
    return (
        _collect_series_blocks(series, time, value)
        .join(materialize(named_pairs), "city_name")
        .repartition("city_id", "block")
        .select(
            "city_id",
            "block",
            "position",
            inline(arrays_zip("times", "values")).alias(time, value),
        )
        .groupBy("city_id", "block", time)
        .agg(own.alias("own"), array(*nearby).alias("nearby"))
        .drop("block")
    )


def explode_neighbours(aligned: DataFrame) -> DataFrame:
    """Explode :func:`align_with_neighbours` output to one row per ``position`` with a non-null value (``theirs``)."""
    pairs = aligned.select("*", posexplode("nearby").alias("index", "theirs")).filter(
        col("theirs").isNotNull()
    )
    return pairs.withColumn("position", col("index") + 1).drop("nearby", "index")


def _align_hourly_temperatures(
    readings: DataFrame, cities: DataFrame, neighbour_pairs: DataFrame
) -> DataFrame:
    temperatures = filter_valid_temperatures(readings).select(
        *HOUR_KEY, "temperature_celsius"
    )
    return align_with_neighbours(
        temperatures, "observation_time", "temperature_celsius", cities, neighbour_pairs
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def find_spatial_outliers(
    readings: DataFrame,
    cities: DataFrame,
    min_neighbours: int = 3,
    tolerance_celsius: int = 8,
) -> DataFrame:
    """Return the hours when a city differs from its close neighbours' median by more than ``tolerance_celsius``.

    Hours with fewer than ``min_neighbours`` neighbour temperatures are skipped.
    """
    values = col("values")
    return (
        _align_hourly_temperatures(readings, cities, find_close_neighbours(cities))
        .withColumn("values", sort_array(array_compact("nearby")))
        .select(
            "city_id",
            "observation_time",
            col("own").alias("temperature_celsius"),
            F.size(values).alias("neighbours"),
            _median(values).cast("decimal(6,3)").alias("median_celsius"),
        )
        .withColumn(
            "difference_celsius", col("temperature_celsius") - col("median_celsius")
        )
        .filter(
            (col("neighbours") >= min_neighbours)
            & (F.abs("difference_celsius") > tolerance_celsius)
        )
    )


def agreement(readings: DataFrame, cities: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute shared hours, mean temperature difference and Pearson correlation for each city-neighbour pair.

    The correlation is null for pairs with fewer than ``min_hours`` shared hours.
    """
    neighbour_pairs = nearest_cities(cities)
    # ``corr`` raises on a constant series, and merging partial aggregates leaves its stddev slightly above zero.
    both_vary = (F.min("own") < F.max("own")) & (F.min("theirs") < F.max("theirs"))
    correlation = try_divide(
        covar_pop("own", "theirs"), stddev_pop("own") * stddev_pop("theirs")
    )
    pair_stats = (
        explode_neighbours(
            _align_hourly_temperatures(readings, cities, neighbour_pairs)
        )
        .filter(col("own").isNotNull())
        .groupBy("city_id", "position")
        .agg(
            count("*").alias("shared_hours"),
            exact_mean(col("own") - col("theirs"), "decimal(6,2)").alias(
                "mean_difference_celsius"
            ),
            when((count("*") >= min_hours) & both_vary, correlation).alias(
                "correlation"
            ),
        )
    )
    return (
        neighbour_pairs.join(pair_stats, ["city_id", "position"], "left")
        .fillna({"shared_hours": 0})
        .select(
            "city_id",
            "neighbour_id",
            "shared_hours",
            "mean_difference_celsius",
            "correlation",
        )
    )


def impute_temperatures(
    readings: DataFrame, cities: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Impute missing temperatures as the mean of close neighbours' values, each adjusted by its mean offset.

    A neighbour is used only if it shares at least ``min_hours`` hours with the city, with some on each side of the gap.
    """
    aligned = materialize(
        _align_hourly_temperatures(readings, cities, find_close_neighbours(cities))
    )
    time = col("observation_time")
    is_missing = col("own").isNull()
    offsets = (
        explode_neighbours(aligned.filter(~is_missing))
        .groupBy("city_id", "position")
        .agg(
            count("*").alias("shared_hours"),
            exact_mean(col("own") - col("theirs"), "decimal(6,2)").alias("offset"),
            F.min(time).alias("since"),
            F.max(time).alias("until"),
        )
    )
    return (
        explode_neighbours(aligned.filter(is_missing & is_on_the_hour(time)))
        .join(offsets, ["city_id", "position"])
        .filter(
            (col("shared_hours") >= min_hours)
            & time.between(col("since"), col("until"))
        )
        .groupBy("city_id", time)
        .agg(
            exact_mean(col("theirs") + col("offset")).alias("temperature_celsius"),
            count("*").cast("int").alias("neighbours"),
        )
    )
