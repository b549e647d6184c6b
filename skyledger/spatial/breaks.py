"""Break (changepoint) detection: persistent shifts in a city's temperatures that its neighbours do not share.

Weather cancels out in the difference between two nearby cities, so a step in that difference comes from one of the
two series. A step against most neighbours at once must come from the city itself. This follows the pairwise method of
Menne and Williams, "Homogenization of temperature series via pairwise comparisons", 2009.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    least,
    median,
    sort_array,
    sqrt,
    struct,
    trim,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from skyledger.models.readings import filter_valid_temperatures
from skyledger.schemas import DAY_KEY, HOUR_KEY
from skyledger.sources.scratch import materialize
from skyledger.spatial.neighbours import (
    find_close_neighbours,
    explode_neighbours,
    align_with_neighbours,
)

# With fewer hourly readings, the daily mean is biased by the time of day.
_MIN_HOURS = 20
# Each side of a break must be longer than one three-day forecast, and enough neighbours must confirm it.
_MIN_DAYS = 4
_MIN_NEIGHBOURS = 2
# Minimum variance assumed for a difference series, in degrees squared.
_VARIANCE_FLOOR = 0.01


def _compute_pairwise_shifts(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Compute the ``step`` in mean difference and its t statistic (``score``) for each city, neighbour and start date."""
    pair_window = Window.partitionBy("city_id", "position").orderBy(
        unix_date("observation_date")
    )
    before_window = pair_window.rangeBetween(-window_days, -1)
    after_window = pair_window.rangeBetween(0, window_days - 1)
    difference = col("difference")
    days_before, days_after = (
        count(difference).over(window) for window in (before_window, after_window)
    )
    sum_of_squares = (
        var_pop(difference).over(before_window) * days_before
        + var_pop(difference).over(after_window) * days_after
    )
    pooled_variance = (
        try_divide(sum_of_squares, days_before + days_after - 2) + _VARIANCE_FLOOR
    )
    standard_error = sqrt(pooled_variance * (1 / days_before + 1 / days_after))
    step = avg(difference).over(after_window) - avg(difference).over(before_window)
    score = when(least(days_before, days_after) >= _MIN_DAYS, step / standard_error)
    return (
        explode_neighbours(daily_df)
        .withColumn("difference", col("own") - col("theirs"))
        .filter(difference.isNotNull())
        .withColumns({"step": step, "score": score})
        .filter(col("score").isNotNull())
    )


def find_series_breaks(
    readings_df: DataFrame,
    cities: DataFrame,
    window_days: int = 10,
    min_shift: float = 1.5,
    min_score: float = 5.0,
) -> DataFrame:
    """Detect breaks, returning one row per city and ``break_date`` (the first day at the new level).

    ``shift_celsius`` and ``score`` are the median step and absolute median t statistic over the ``neighbours`` compared,
    of which a majority (``agreeing``) must show a significant step in the same direction. Adding ``correction_celsius``
    to the days from the previous break up to this one aligns them with the city's latest level.
    """
    score = col("score")
    shift = col("shift_celsius")
    agreeing_count = greatest(
        count_if(score >= min_score), count_if(score <= -min_score)
    )
    daily_means_df = (
        filter_valid_temperatures(readings_df)
        .groupBy(*DAY_KEY)
        .agg(
            avg("temperature_celsius").cast("double").alias("mean"),
            count("*").alias("hours"),
        )
        .filter(col("hours") >= _MIN_HOURS)
    )
    candidates_df = (
        _compute_pairwise_shifts(
            align_with_neighbours(
                daily_means_df,
                "observation_date",
                "mean",
                cities,
                find_close_neighbours(cities),
            ),
            window_days,
        )
        .groupBy("city_id", col("observation_date").alias("break_date"))
        .agg(
            count("*").cast("int").alias("neighbours"),
            agreeing_count.cast("int").alias("agreeing"),
            F.round(median("step"), 2).cast("decimal(6,2)").alias("shift_celsius"),
            F.abs(median(score)).alias("score"),
        )
        .filter(
            (col("agreeing") >= _MIN_NEIGHBOURS)
            & (2 * col("agreeing") > col("neighbours"))
        )
        .filter(F.abs(shift) >= min_shift)
    )
    # Dates near a break look like weaker breaks, so keep only the highest-scoring date in each window.
    city_window = Window.partitionBy("city_id").orderBy(unix_date("break_date"))
    ranking_key = struct(score, "break_date")
    is_local_max = ranking_key == F.max(ranking_key).over(
        city_window.rangeBetween(1 - window_days, window_days - 1)
    )
    forward_window = city_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    breaks_df = (
        candidates_df.withColumn("is_best", is_local_max)
        .filter("is_best")
        .drop("is_best")
    )
    return breaks_df.withColumn(
        "correction_celsius", F.sum(shift).over(forward_window).cast("decimal(9,2)")
    )


def homogenize_temperatures(
    readings_df: DataFrame, cities: DataFrame, breaks_df: DataFrame
) -> DataFrame:
    """Return each reading's temperature with its ``correction_celsius`` and the resulting ``adjusted_celsius``.

    ``breaks_df`` comes from :func:`find_series_breaks`. Each reading uses the correction of its city's
    ``next_break_date``. The correction is zero after the last break, and for cities with no breaks or no registry entry.
    A name shared by several cities resolves to the smallest id. A missing or implausible temperature stays null.
    """
    city_ids_df = cities.groupBy(trim("name").alias("city_name")).agg(
        F.min("city_id").alias("city_id")
    )
    # One array per city avoids join fan-out. Breaks are days apart, so the date range bounds its size.
    sorted_breaks = sort_array(
        collect_list(struct("break_date", "correction_celsius"))
    ).alias("breaks")
    breaks_by_city_df = materialize(
        breaks_df.join(city_ids_df, "city_id").groupBy("city_name").agg(sorted_breaks)
    )
    next_break = get(
        F.filter("breaks", lambda x: x["break_date"] > col("observation_date")), 0
    )
    correction = zeroifnull(next_break["correction_celsius"]).cast("decimal(9,2)")
    return readings_df.join(breaks_by_city_df, "city_name", "left").select(
        *HOUR_KEY,
        "temperature_celsius",
        next_break["break_date"].alias("next_break_date"),
        correction.alias("correction_celsius"),
        (col("temperature_celsius") + correction).alias("adjusted_celsius"),
    )
