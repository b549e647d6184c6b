"""The registry of cities to poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import CITIES_SCHEMA
from skyledger.sources.scratch import create_small_dataframe

City = tuple[str, str, float, float]

# Name, country, latitude and longitude of the cities polled when the caller provides none.
DEFAULT_CITIES: tuple[City, ...] = (
    ("Paris", "France", 48.8566, 2.3522),
    ("Lyon", "France", 45.7640, 4.8357),
    ("Marseille", "France", 43.2965, 5.3698),
    ("Toulouse", "France", 43.6047, 1.4442),
    ("Nice", "France", 43.7102, 7.2620),
    ("Bruxelles", "Belgique", 50.8503, 4.3517),
    ("Geneve", "Suisse", 46.2044, 6.1432),
)


def build_city_registry(
    spark: SparkSession, cities: DataFrame | Sequence[City] | None = None
) -> DataFrame:
    """Build the registry from a DataFrame of any size or a list, using the defaults if it is ``None`` or empty."""
    if isinstance(cities, DataFrame):
        return build_city_registry(spark) if cities.isEmpty() else cities
    return create_small_dataframe(
        spark,
        [(city_id, *city) for city_id, city in enumerate(cities or DEFAULT_CITIES, 1)],
        CITIES_SCHEMA,
    )
