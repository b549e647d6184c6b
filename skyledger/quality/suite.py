"""The eighteen data quality checks that every build must pass, and queries for the rows that fail them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from skyledger.functions.keys import city_key
from skyledger.functions.weather import PLAUSIBLE_CELSIUS
from skyledger.models import marts, staging
from skyledger.operators.checks import (
    Check,
    InRange,
    NotNull,
    Relationship,
    Tables,
    Unique,
)
from skyledger.schemas import PLACE_COLUMNS
from skyledger.sources.scratch import materialize

# The primary key and other non-nullable columns of each checked layer.
PRIMARY_KEYS = {
    "staged": "observation_id",
    "dimension": "city_key",
    "fact": "fact_weather_key",
    "daily": "daily_summary_key",
}
REQUIRED_COLUMNS = {
    "staged": ("city_name", "observation_time", "temperature_celsius"),
    "dimension": ("city_name",),
    "fact": ("city_key", "temperature_celsius"),
    "daily": ("min_temperature_celsius", "max_temperature_celsius"),
}

UNIQUE_KEY_CHECKS = tuple(Unique(table, key) for table, key in PRIMARY_KEYS.items())
NOT_NULL_CHECKS = tuple(
    NotNull(table, name)
    for table, key in PRIMARY_KEYS.items()
    for name in (key, *REQUIRED_COLUMNS[table])
)
CITY_RELATIONSHIP_CHECK = Relationship(
    "fact", "city_key", parent="dimension", parent_column="city_key"
)
TEMPERATURE_RANGE_CHECK = InRange("fact", "temperature_celsius", *PLAUSIBLE_CELSIUS)

CHECKS: tuple[Check, ...] = (
    *UNIQUE_KEY_CHECKS,
    *NOT_NULL_CHECKS,
    CITY_RELATIONSHIP_CHECK,
    TEMPERATURE_RANGE_CHECK,
)

# The staging columns that all checked columns are derived from.
_CHECKED_COLUMNS = (
    "observation_id",
    *PLACE_COLUMNS,
    "observation_time",
    "observation_date",
    "temperature_celsius",
)


def derive_layers(staged: DataFrame) -> Tables:
    """Derive the four checked layers from staged observations instead of reading them from a warehouse."""
    dimension = materialize(marts.city_dimension(staged))
    return {
        "staged": staged,
        "dimension": dimension,
        "fact": marts.hourly_facts(staging.enrich_observations(staged), dimension),
        "daily": marts.daily_summary_from_staged(staged),
    }


def materialize_layers(staged: DataFrame) -> Tables:
    """Like :func:`derive_layers`, but materialize the input for repeated scans. Unchecked measures are set to null."""
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in staged.dtypes
        if name not in _CHECKED_COLUMNS
    }
    return derive_layers(
        materialize(staged.select(*_CHECKED_COLUMNS)).withColumns(null_columns)
    )


def find_duplicate_keys(layers: Tables) -> DataFrame:
    """Return the duplicate primary key values in each layer with their row counts."""
    violation_dfs = [
        check.violations(layers).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("key_value"),
            "occurrences",
        )
        for check in UNIQUE_KEY_CHECKS
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def find_missing_values(layers: Tables) -> DataFrame:
    """Return one row per null value in a required column. Each layer is scanned once."""
    violation_dfs = []
    for table, key in PRIMARY_KEYS.items():
        null_column_names = [
            when(check.is_broken(), check.column)
            for check in NOT_NULL_CHECKS
            if check.table == table
        ]
        rows_with_nulls = layers[table].filter(coalesce(*null_column_names).isNotNull())
        violation_dfs.append(
            rows_with_nulls.select(
                lit(table).alias("table_name"),
                explode(array_compact(array(*null_column_names))).alias("column_name"),
                col(key).alias("row_key"),
                "city_name",
            )
        )
    return reduce(DataFrame.unionByName, violation_dfs)


def find_orphan_facts(layers: Tables, cities: DataFrame) -> DataFrame:
    """Return one row per fact and ``parent`` table (dimension or registry) that is missing the fact's city key."""
    tables = {**layers, "registry": cities.select(city_key("name").alias("city_key"))}
    registry_check = Relationship(
        "fact", "city_key", parent="registry", parent_column="city_key"
    )
    violation_dfs = [
        check.violations(tables).select(
            lit(check.parent).alias("parent"),
            "fact_weather_key",
            "city_key",
            "city_name",
            "observation_time",
        )
        for check in (CITY_RELATIONSHIP_CHECK, registry_check)
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def find_implausible_facts(layers: Tables) -> DataFrame:
    """Return the facts whose temperature is outside the plausible range."""
    violations = TEMPERATURE_RANGE_CHECK.violations(layers)
    return violations.select(
        "fact_weather_key", "city_name", "observation_time", "temperature_celsius"
    )
