"""Unit conversion, bucketing and labels for weather measures. The French labels are published data."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, get, lit, pmod, when

from skyledger.functions import ColumnOrName, as_column

# Inclusive range of plausible temperatures, in °C.
PLAUSIBLE_CELSIUS = (-60, 60)

# Hourly precipitation above this many millimetres is heavy.
HEAVY_PRECIPITATION_MM = 5

# Bucket boundaries, and the labels of the buckets below, between and above them.
TEMPERATURE_LIMITS_CELSIUS = (0, 10, 20, 30)
TEMPERATURE_LABELS = ("Gel", "Froid", "Doux", "Chaud", "Très Chaud")
WIND_LIMITS_KMH = (10, 25, 45)
WIND_LABELS = ("Calme", "Brise", "Venté", "Fort Vent / Bourrasque")

# WMO weather codes by condition label.
CONDITION_CODES = {
    "Ciel Dégagé": (0,),
    "Partiellement Nuageux": (1, 2, 3),
    "Brouillard": (45, 48),
    "Bruine": (51, 53, 55),
    "Pluie": (61, 63, 65),
    "Neige": (71, 73, 75),
    "Averses": (80, 81, 82),
    "Orage": (95, 96, 99),
}
UNKNOWN_CONDITION = "Indéterminé"

# Compass sectors, clockwise from north.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def fahrenheit(celsius: ColumnOrName) -> Column:
    """Convert a decimal Celsius temperature to Fahrenheit, rounded to two decimal places."""
    return F.round(as_column(celsius) * lit(Decimal("1.8")) + 32, 2).cast(
        "decimal(9,2)"
    )


def plausible_temperature(celsius: ColumnOrName) -> Column:
    """Return the temperature, or null if it is outside the plausible range."""
    value = as_column(celsius)
    return when(value.between(*PLAUSIBLE_CELSIUS), value)


def _bucketize(
    value: Column, bounds: tuple[int, ...], labels: tuple[str, ...]
) -> Column:
    """Return the value's bucket label. Upper bounds are inclusive except the first; null maps to the top bucket."""
    bucket = when(value < bounds[0], labels[0])
    for upper_bound, label in zip(bounds[1:], labels[1:-1], strict=True):
        bucket = bucket.when(value <= upper_bound, label)
    return bucket.otherwise(labels[-1])


def temperature_category(celsius: ColumnOrName) -> Column:
    """Return the temperature bucket label. Null maps to the hottest bucket."""
    return _bucketize(
        as_column(celsius), TEMPERATURE_LIMITS_CELSIUS, TEMPERATURE_LABELS
    )


def wind_category(kmh: ColumnOrName) -> Column:
    """Return the wind speed bucket label. Null maps to the strongest bucket."""
    return _bucketize(as_column(kmh), WIND_LIMITS_KMH, WIND_LABELS)


def is_wet(mm: ColumnOrName) -> Column:
    """Return whether precipitation is above zero; false for null."""
    return coalesce(as_column(mm) > 0, lit(False))


def is_heavy(mm: ColumnOrName) -> Column:
    """Return whether hourly precipitation exceeds :data:`HEAVY_PRECIPITATION_MM`; false for null."""
    return coalesce(as_column(mm) > HEAVY_PRECIPITATION_MM, lit(False))


def condition_label(code: ColumnOrName) -> Column:
    """Map a WMO weather code to its label. Null and unlisted codes map to :data:`UNKNOWN_CONDITION`."""
    matches = [
        when(as_column(code).isin(*codes), label)
        for label, codes in CONDITION_CODES.items()
    ]
    return coalesce(*matches, lit(UNKNOWN_CONDITION))


def compass_sector(degrees: ColumnOrName) -> Column:
    """Map a bearing to the nearest of the eight compass sectors."""
    sector_index = floor(as_column(degrees) * len(SECTORS) / 360 + 0.5)
    return get(lit(list(SECTORS)), pmod(sector_index, lit(len(SECTORS))).cast("int"))


def out_of_range_conditions() -> dict[str, Column]:
    """Return an out-of-range predicate for each raw measure with physical or scale limits."""
    return {
        "temperature_2m": ~col("temperature_2m").between(*PLAUSIBLE_CELSIUS),
        "relative_humidity_2m": ~col("relative_humidity_2m").between(0, 100),
        "precipitation": col("precipitation") < 0,
        "rain": (col("rain") < 0) | (col("rain") > col("precipitation")),
        "weather_code": ~col("weather_code").between(0, 99),
        "wind_speed_10m": col("wind_speed_10m") < 0,
        "wind_direction_10m": ~col("wind_direction_10m").between(0, 360),
    }
