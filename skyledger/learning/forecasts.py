"""Short-range forecasts. Each model trains on data before a cutoff date and scores data from that date onward."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    date_add,
    lit,
    log1p,
    percentile_approx,
    signum,
    sin,
    unix_date,
    when,
)

from skyledger.analytics.verification import lead_days, with_final_revision
from skyledger.functions.clock import HOUR, count_whole_periods
from skyledger.functions.decimals import exact_mean
from skyledger.functions.weather import is_wet, plausible_temperature
from skyledger.learning.estimators import fit_logistic, fit_ridge
from skyledger.models.readings import filter_valid_temperatures
from skyledger.operators.windows import value_at, with_window_aggregates
from skyledger.schemas import DAY_KEY, HOUR_KEY
from skyledger.sources.scratch import materialize

CORRECTION_FIELDS = ("latitude", "longitude", "temperature_2m")

# Day-to-day changes and forecast errors beyond these limits are likely bad data; they are clipped, not dropped.
_MAX_SWING_CELSIUS = 15
_MAX_ERROR_CELSIUS = 5
# Shrinkage prior: a location's forecast bias gets half weight at this number of training examples.
_PRIOR_SAMPLE_SIZE = 24


def _clip(value: Column, limit: float) -> Column:
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(
        value.cast("double")
    )


def next_day_temperature(readings: DataFrame, cutoff: date) -> DataFrame:
    """Predict each city's daily mean temperature one day ahead, for dates on or after ``cutoff``.

    The change from today's mean is regressed on four features, each relative to that mean: the evening mean, the
    early-morning mean, yesterday's mean and the city's 28-day rolling mean.
    """
    celsius = col("temperature_celsius")
    hour = F.hour("observation_time")
    mean = col("previous_celsius")
    daily_groups = filter_valid_temperatures(readings).groupBy(*DAY_KEY)
    daily_df = daily_groups.agg(
        exact_mean(celsius).alias("previous_celsius"),
        avg(when(hour >= 21, celsius)).alias("evening"),
        avg(when(hour < 3, celsius)).alias("early"),
    )
    city_window = Window.partitionBy("city_name").orderBy(unix_date("observation_date"))
    derived_columns = {
        "target_date": date_add("observation_date", 1),
        "actual_celsius": F.max(mean).over(city_window.rangeBetween(1, 1)),
        "yesterday": F.max(mean).over(city_window.rangeBetween(-1, -1)),
        "usual": avg(mean).over(city_window.rangeBetween(-27, 0)),
    }
    examples_df = materialize(daily_df.withColumns(derived_columns))

    def clipped_delta(name: str) -> Column:
        return _clip(col(name) - mean, _MAX_SWING_CELSIUS)

    train_df = examples_df.filter(
        (col("target_date") < cutoff) & col("actual_celsius").isNotNull()
    )
    features = [
        clipped_delta(name) for name in ("evening", "early", "yesterday", "usual")
    ]
    predicted = mean + fit_ridge(train_df, features, clipped_delta("actual_celsius"))
    return examples_df.filter(col("target_date") >= cutoff).select(
        "city_name",
        "target_date",
        "previous_celsius",
        "actual_celsius",
        predicted.alias("predicted_celsius"),
    )


def precipitation_probability(readings: DataFrame, cutoff: date) -> DataFrame:
    """Predict the precipitation probability for each hour on or after ``cutoff`` from the previous two hours."""
    lags = {
        "last_mm": value_at("precipitation", -HOUR),
        "last_humidity": value_at("relative_humidity_2m", -HOUR),
        "older_mm": value_at("precipitation", -2 * HOUR),
    }
    examples_df = materialize(
        with_window_aggregates(
            readings.filter(col("precipitation").isNotNull()),
            ["city_name"],
            "observation_time",
            lags,
        )
        .filter(col("last_mm").isNotNull())
        .select(
            *HOUR_KEY,
            "observation_date",
            is_wet("precipitation").alias("is_wet"),
            *lags,
        )
    )
    humidity = col("last_humidity")
    features = [when(humidity.between(0, 100), humidity - 70)]
    for lag_column in ("last_mm", "older_mm"):
        features += [is_wet(lag_column), when(is_wet(lag_column), log1p(lag_column))]
    is_train = col("observation_date") < cutoff
    probability = fit_logistic(examples_df.filter(is_train), features, col("is_wet"))
    return examples_df.filter(~is_train).select(
        *HOUR_KEY, "is_wet", probability.alias("probability")
    )


def correct_forecast_bias(revisions: DataFrame, cutoff: date) -> DataFrame:
    """Bias-correct the early temperature forecasts for hours on or after ``cutoff``.

    The error is modelled as a global term based on lead time and time of day, plus each location's median residual,
    which is robust to outliers. ``revisions`` must contain the :data:`CORRECTION_FIELDS`.
    """
    location_key = ["city_name", "latitude", "longitude"]
    examples_df = materialize(
        with_final_revision(revisions)
        .filter(lead_days() > 0)
        .select(
            "record_id",
            *location_key,
            "observation_time",
            (count_whole_periods("loaded_at", "observation_time", HOUR) / 24).alias(
                "lead"
            ),
            plausible_temperature("temperature_2m").alias("forecast_celsius"),
            plausible_temperature("final.temperature_2m").alias("final_celsius"),
        )
        .dropna()
    )
    is_train = col("observation_time") < lit(cutoff).cast("timestamp_ntz")
    train_df = examples_df.filter(is_train)
    error = col("final_celsius") - col("forecast_celsius")
    lead = col("lead")
    phase = F.hour("observation_time") * (math.tau / 24)
    features = [lead, lead * sin(phase), lead * cos(phase)]
    global_bias = fit_ridge(train_df, features, _clip(error, _MAX_ERROR_CELSIUS))
    location_bias = (
        percentile_approx(error - global_bias, 0.5)
        * count("*")
        / (count("*") + _PRIOR_SAMPLE_SIZE)
    )
    location_bias_df = train_df.groupBy(*location_key).agg(location_bias.alias("bias"))
    corrected = col("forecast_celsius") + global_bias + coalesce("bias", lit(0.0))
    scored_df = examples_df.filter(~is_train).join(
        materialize(location_bias_df), location_key, "left"
    )
    return scored_df.select(
        "record_id",
        *HOUR_KEY,
        "forecast_celsius",
        "final_celsius",
        corrected.alias("corrected_celsius"),
    )
