"""Forecast verification: compare each hour's earlier revisions to its final one. The input may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.functions.clock import to_local_date
from skyledger.functions.weather import is_wet, plausible_temperature
from skyledger.ingest.revisions import REVISION_ORDER
from skyledger.operators.ranking import latest_per_key
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import materialize

VERIFIED_MEASURES = ("temperature_2m", "precipitation", "wind_speed_10m")


def lead_days() -> Column:
    """Return the lead time in calendar days from a revision's load date to its observation date."""
    return datediff(to_local_date("observation_time"), to_local_date("loaded_at"))


def with_final_revision(revisions: DataFrame) -> DataFrame:
    """Join the distinct earlier revisions of each finalized hour to its latest revision, as the struct ``final``.

    An hour is finalized once a revision has been loaded on or after its observation date.
    """
    latest = latest_per_key(revisions, HOUR_KEY, REVISION_ORDER).filter(
        lead_days() <= 0
    )
    value_columns = [name for name in revisions.columns if name not in HOUR_KEY]
    final_revisions = materialize(
        latest.select(*HOUR_KEY, struct(*value_columns).alias("final"))
    )
    return (
        revisions.distinct()
        .join(final_revisions, list(HOUR_KEY))
        .filter(col("record_id") != col("final.record_id"))
    )


def compute_error_by_lead_time(revisions: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per measure and lead time in days."""

    def forecast_error(measure: str) -> Column:
        get_value = plausible_temperature if measure == "temperature_2m" else col
        return (get_value(measure) - get_value(f"final.{measure}")).alias(measure)

    # Errors have low cardinality, so pre-aggregate them into a histogram to avoid decimal sums over the large table.
    histogram = (
        with_final_revision(revisions)
        .select(lead_days().alias("lead_days"), *map(forecast_error, VERIFIED_MEASURES))
        .unpivot("lead_days", list(VERIFIED_MEASURES), "measure", "error")
        .filter(col("error").isNotNull())
        .groupBy("measure", "lead_days", "error")
        .count()
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("count")).cast("double") / F.sum("count")

    return histogram.groupBy("measure", "lead_days").agg(
        F.sum("count").alias("pairs"),
        weighted_mean(col("error")).alias("bias"),
        weighted_mean(F.abs("error")).alias("mae"),
        sqrt(weighted_mean(col("error") * col("error"))).alias("rmse"),
    )


def compute_precipitation_skill(revisions: DataFrame) -> DataFrame:
    """Compute each city's wet/dry contingency table and threat score, comparing day-ahead to final revisions."""
    revision = struct(*REVISION_ORDER, "precipitation")
    is_day_ahead = lead_days() > 0
    hourly_pairs = revisions.groupBy(*HOUR_KEY).agg(
        F.max(when(is_day_ahead, revision))["precipitation"].alias("expected"),
        F.max(when(~is_day_ahead, revision))["precipitation"].alias("final"),
    )
    forecast_wet = is_wet("expected")
    final_wet = is_wet("final")
    by_city = hourly_pairs.dropna().groupBy("city_name")
    return by_city.agg(
        count_if(forecast_wet & final_wet).alias("hits"),
        count_if(~forecast_wet & final_wet).alias("misses"),
        count_if(forecast_wet & ~final_wet).alias("false_alarms"),
        count_if(~forecast_wet & ~final_wet).alias("correct_dry"),
        try_divide(
            count_if(forecast_wet & final_wet), count_if(forecast_wet | final_wet)
        ).alias("threat_score"),
    )
