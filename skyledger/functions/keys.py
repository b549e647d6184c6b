"""Surrogate keys for the marts. Keys are hashes, so any task can compute them without a lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, md5, trim

from skyledger.functions import ColumnOrName, as_column


def folded_name(city: ColumnOrName) -> Column:
    """Trim and lowercase a city name. The marts compare cities by this normalized form."""
    return lower(trim(city))


def city_key(city: ColumnOrName) -> Column:
    """Return the surrogate key shared by all cities with the same normalized name."""
    return md5(folded_name(city))


def daily_key(city: ColumnOrName, date: ColumnOrName) -> Column:
    """Return the surrogate key for a city and date. The city name is case-sensitive."""
    return md5(concat(city, lit("_"), as_column(date).cast("string")))
