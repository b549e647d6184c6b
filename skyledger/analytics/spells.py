"""Weather event detection: runs of consecutive wet hours, hot days and frost days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from skyledger.functions.clock import DAY, HOUR, interval, count_whole_periods
from skyledger.functions.decimals import TOTAL_TYPE
from skyledger.functions.weather import TEMPERATURE_LIMITS_CELSIUS, is_heavy, is_wet
from skyledger.operators.runs import Runs
from skyledger.schemas import DAY_KEY


def precipitation_spells(readings: DataFrame) -> DataFrame:
    """Group wet readings at most an hour apart into spells, with totals, peaks and hours since the previous spell."""
    amount = col("precipitation")
    wet_readings = readings.filter(is_wet(amount)).withColumns(
        {
            "heavy_hours": is_heavy(amount).cast("bigint"),
            "total_mm": amount,
            "peak_mm": amount,
        }
    )
    spells = Runs(
        ["city_name"],
        "observation_time",
        step=lambda gap: gap <= interval(HOUR),
        totals={"heavy_hours": F.sum, "total_mm": F.sum, "peak_mm": F.max},
    )
    return spells.find(wet_readings).select(
        "city_name",
        col("run_start").alias("spell_start"),
        col("run_end").alias("spell_end"),
        col("run_rows").alias("wet_hours"),
        "heavy_hours",
        col("total_mm").cast(TOTAL_TYPE),
        "peak_mm",
        count_whole_periods("previous_end", "run_start", HOUR).alias(
            "hours_since_previous"
        ),
    )


def find_temperature_spells(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days that reach the highest (``heat``) or lowest (``frost``) temperature band."""
    low, high = col("low"), col("high")

    def build_extreme_day(kind: str, celsius: Column, sort_key: Column) -> Column:
        extreme = struct(
            sort_key.alias("mildness"), "observation_date", celsius.alias("celsius")
        )
        return struct(lit(kind).alias("kind"), extreme.alias("extreme"))

    extremes = array(
        when(
            high > TEMPERATURE_LIMITS_CELSIUS[-1],
            build_extreme_day("heat", high, -high),
        ),
        when(low < TEMPERATURE_LIMITS_CELSIUS[0], build_extreme_day("frost", low, low)),
    )
    extreme_days = (
        readings.groupBy(*DAY_KEY)
        .agg(
            F.min("temperature_celsius").alias("low"),
            F.max("temperature_celsius").alias("high"),
        )
        .select(*DAY_KEY, inline(array_compact(extremes)))
    )
    spells = Runs(
        ["city_name", "kind"],
        "observation_date",
        step=lambda gap: gap == interval(DAY),
        totals={"extreme": F.min},
        block=365 * DAY,
    )
    return spells.find(extreme_days, min_days).select(
        "city_name",
        "kind",
        col("run_start").alias("start_date"),
        col("run_end").alias("end_date"),
        col("run_rows").cast("int").alias("days"),
        col("extreme.celsius").alias("extreme_celsius"),
        col("extreme.observation_date").alias("extreme_date"),
    )
