"""Time zone validation and conversion between local time and UTC."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import convert_timezone, lit, when

from skyledger.functions import ColumnOrName, as_column
from skyledger.functions.clock import DAY, interval

# IANA names that Java does not list but Spark accepts, and the prefix of retired names that only Java still lists.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")
_RETIRED_PREFIX = "SystemV/"


@cache
def zone_names() -> list[str]:
    """Return the IANA zone names known to the JVM, whose tz database also supplies their rules."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(
        {
            *_FIXED_OFFSET_ZONES,
            *(name for name in zone_ids if not name.startswith(_RETIRED_PREFIX)),
        }
    )


def valid_zone_or_null(zone: ColumnOrName) -> Column:
    """Return the zone if it is an exact IANA name, else null. Spark alone would also accept ``+01:00`` or ``PST``."""
    name = as_column(zone)
    # ROC is the only IANA alias that Java does not recognize.
    return when(name == "ROC", "Asia/Taipei").when(name.isin(zone_names()), name)


def to_utc(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert local time to UTC. Ambiguous times use the earlier instant; times in a DST gap shift forward."""
    return convert_timezone(as_column(zone), lit("UTC"), time)


def from_utc(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in the given zone."""
    return convert_timezone(lit("UTC"), as_column(zone), time)


def classify_local_time(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return ``unknown_zone`` (null zone), ``skipped`` (DST gap), ``ambiguous`` (DST overlap) or ``ok``."""
    local, utc = as_column(time), to_utc(time, zone)
    utc_next_day_offset = to_utc(local + interval(DAY), zone) - interval(DAY)
    return (
        when(as_column(zone).isNull(), "unknown_zone")
        .when(from_utc(utc, zone) != local, "skipped")
        .when(
            (utc_next_day_offset > utc)
            & (from_utc(utc_next_day_offset, zone) == local),
            "ambiguous",
        )
        .otherwise("ok")
    )
