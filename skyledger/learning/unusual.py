"""Anomaly detection: rank each city's days by their deviation from the city's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    cos,
    count,
    desc,
    greatest,
    lit,
    log1p,
    percentile,
    radians,
    row_number,
    sin,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.functions.weather import CONDITION_CODES
from skyledger.schemas import DAY_KEY

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _daily_features() -> dict[str, tuple[Column, float]]:
    """Return each daily feature's aggregate and a minimum scale, so low-variance features cannot inflate the score."""
    celsius = col("temperature_celsius")
    speed = col("wind_speed_10m")
    direction = radians("wind_direction_10m")

    def log_daily_mm(hourly_mm: Column) -> Column:
        return log1p(24 * avg(when(hourly_mm >= 0, hourly_mm)))

    return {
        "temperature": (avg(celsius), 1.0),
        "temperature_range": (F.max(celsius) - F.min(celsius), 1.0),
        "felt_difference": (avg(col("apparent_temperature") - celsius), 0.5),
        "humidity": (avg("relative_humidity_2m"), 3.0),
        "precipitation": (log_daily_mm(col("precipitation")), 1.0),
        "frozen_precipitation": (log_daily_mm(col("precipitation") - col("rain")), 1.0),
        "thunderstorms": (
            avg(col("weather_code").isin(*CONDITION_CODES["Orage"]).cast("int")),
            0.1,
        ),
        "pressure": (avg("surface_pressure"), 2.0),
        "wind_speed": (avg(speed), 2.0),
        "wind_from_east": (avg(speed * sin(direction)), 3.0),
        "wind_from_north": (avg(speed * cos(direction)), 3.0),
    }


def score_daily_anomalies(readings: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` per city and day, and its rank within the city (``position``), highest first.

    Daily features are standardized per city using the median and interquartile range, which are robust to outliers.
    The score is the root mean square of these z-scores, so a typical day scores about 1. ``leading_trait`` and
    ``leading_deviation`` identify the largest absolute z-score. A day without measurements has a null score.
    """
    features = _daily_features()
    city_window = Window.partitionBy("city_name")
    daily_df = readings.groupBy(*DAY_KEY).agg(
        count("*").alias("readings"),
        *(value.cast("double").alias(name) for name, (value, _) in features.items()),
    )
    quartiles = {
        f"{name}_quartiles": percentile(name, [0.25, 0.5, 0.75]).over(city_window)
        for name in features
    }

    def robust_z_score(name: str, min_scale: float) -> Column:
        q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
        z_score = (col(name) - median) / greatest(
            (q3 - q1) / _NORMAL_IQR, lit(min_scale)
        )
        return struct(
            F.abs(z_score).alias("size"),
            lit(name).alias("trait"),
            z_score.alias("value"),
        )

    z_scores = array(
        *(robust_z_score(name, min_scale) for name, (_, min_scale) in features.items())
    )
    sum_of_squares = aggregate(
        "deviations", lit(0.0), lambda acc, x: acc + x["size"] ** 2
    )
    scored_df = (
        daily_df.withColumns(quartiles)
        .withColumn("deviations", F.filter(z_scores, lambda x: x["size"].isNotNull()))
        .select(
            *DAY_KEY,
            "readings",
            F.round(sqrt(try_divide(sum_of_squares, size("deviations"))), 6).alias(
                "score"
            ),
            array_max("deviations")["trait"].alias("leading_trait"),
            F.round(array_max("deviations")["value"], 6).alias("leading_deviation"),
        )
    )
    return scored_df.withColumn(
        "position",
        row_number().over(city_window.orderBy(desc("score"), "observation_date")),
    )
