"""Daily analytics per city. Readings are aggregated first, so a city's window partition has at most one row per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    year,
)

from skyledger.functions.decimals import MEASURE_TYPE, TOTAL_TYPE, exact_ratio
from skyledger.functions.weather import (
    CONDITION_CODES,
    UNKNOWN_CONDITION,
    condition_label,
)
from skyledger.models.readings import daily_means
from skyledger.operators.ranking import top_n_per_key
from skyledger.schemas import DAY_KEY

_CONDITIONS = (
    "clear",
    "cloudy",
    "fog",
    "drizzle",
    "rain",
    "snow",
    "shower",
    "storm",
    "unknown",
)
_LABEL_BY_COLUMN = {
    f"{name}_hours": label
    for name, label in zip(
        _CONDITIONS, (*CONDITION_CODES, UNKNOWN_CONDITION), strict=True
    )
}


def count_hours_by_condition(readings: DataFrame) -> DataFrame:
    """Count hours by condition per city and day, and label the most frequent one. Ties go to the milder condition."""
    counts = [
        count_if(col("label") == label).alias(name)
        for name, label in _LABEL_BY_COLUMN.items()
    ]
    daily_counts = (
        readings.withColumn("label", condition_label("weather_code"))
        .groupBy(*DAY_KEY)
        .agg(*counts)
    )
    max_hours = greatest(*_LABEL_BY_COLUMN)
    top_labels = [
        when(col(name) == max_hours, label) for name, label in _LABEL_BY_COLUMN.items()
    ]
    return daily_counts.withColumn("prevailing_label", coalesce(*top_labels))


def degree_days(readings: DataFrame, base_celsius: int = 18) -> DataFrame:
    """Compute heating (daily mean below the base) and cooling (above it) degree days, with year-to-date totals."""
    deviation = col("mean_celsius") - base_celsius
    metrics = {
        "heating": greatest(-deviation, lit(0)),
        "cooling": greatest(deviation, lit(0)),
    }
    ytd_window = Window.partitionBy("city_name", year("observation_date")).orderBy(
        "observation_date"
    )
    return (
        daily_means(readings)
        .withColumns(
            {name: degrees.cast(MEASURE_TYPE) for name, degrees in metrics.items()}
        )
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(ytd_window).cast(TOTAL_TYPE)
                for name in metrics
            }
        )
    )


def compute_temperature_anomalies(
    readings: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compare each daily mean to a trailing baseline of at least ``min_days`` days, and flag record highs to date."""
    city_window = Window.partitionBy("city_name").orderBy(unix_date("observation_date"))
    baseline_window = city_window.rangeBetween(-baseline_days, -1)
    history_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    mean = col("mean_celsius")
    day_count = F.count("mean_celsius").over(baseline_window)
    with_baseline = daily_means(readings).withColumns(
        {
            "baseline_days": day_count.cast("int"),
            "baseline_celsius": when(
                day_count >= min_days,
                exact_ratio(F.sum(mean).over(baseline_window), day_count),
            ),
            "spread": stddev_samp(mean).over(baseline_window),
            "record": F.max(mean).over(history_window),
        }
    )
    anomaly = mean - col("baseline_celsius")
    return with_baseline.withColumns(
        {
            "anomaly_celsius": anomaly,
            "z_score": try_divide(anomaly, "spread"),
            "is_record": (mean > col("record")).eqNullSafe(True),
        }
    ).drop("spread", "record")


def rank_top_cities(readings: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` warmest, coldest, wettest and windiest cities per country and day."""
    metrics = {
        "warmest": F.max("temperature_celsius"),
        "coldest": F.min("temperature_celsius"),
        "wettest": F.sum("precipitation"),
        "windiest": F.max("wind_speed_10m"),
    }
    daily_metrics = (
        readings.groupBy("country", *DAY_KEY)
        .agg(*(metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()))
        .unpivot(["country", *DAY_KEY], list(metrics), "metric", "value")
        .filter(col("value").isNotNull())
    )
    partition_keys = ["country", "observation_date", "metric"]
    sort_key = when(col("metric") == "coldest", col("value")).otherwise(-col("value"))
    top_cities = top_n_per_key(
        daily_metrics, partition_keys, [sort_key, "city_name"], count
    )
    return top_cities.select(*partition_keys, "position", "city_name", "value")
