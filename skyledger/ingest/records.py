"""Record validation for the raw table. Parquet enforces no constraints, so they are checked here."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    lit,
    nanvl,
    struct,
    to_json,
    when,
)

from skyledger.schemas import FIELD_TYPES, FIELDS, MEASURES, RECORDS_SCHEMA

# Maximum length of each text field, in characters.
MAX_TEXT_LENGTHS = {"city_name": 100, "country": 100, "timezone": 50}

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?\z"

# Exclusive bounds of the values that fit each numeric storage type after rounding.
_BOUNDS_BY_TYPE = {
    "decimal(5,2)": (-999.995, 999.995),
    "decimal(7,2)": (-99_999.995, 99_999.995),
    "decimal(8,5)": (-999.999995, 999.999995),
    "int": (-2_147_483_648.5, 2_147_483_647.5),
}


def _nan_to_null(name: str) -> Column:
    """Return the input field with NaN replaced by null."""
    return (
        nanvl(name, lit(None).cast("double"))
        if RECORDS_SCHEMA[name] == "double"
        else col(name)
    )


@cache
def typed(name: str) -> Column:
    """Cast the field to its storage type, rounding ties away from zero; null if the cast fails."""
    value = _nan_to_null(name)
    data_type = FIELD_TYPES[name]
    if data_type == "timestamp_ntz":
        value = when(value.rlike(_TIME_PATTERN), value)
    elif data_type == "int":
        value = F.round(value)
    return value.try_cast(data_type)


@cache
def _validation_error(name: str) -> Column:
    """Return the field's validation error, or null if valid. Measures are nullable; all other fields are required."""
    value = _nan_to_null(name)
    if name in MAX_TEXT_LENGTHS:
        error = when(char_length(value) > MAX_TEXT_LENGTHS[name], "too_long")
    elif name == "observation_time":
        error = when(typed(name).isNull(), "bad_time")
    else:
        low, high = _BOUNDS_BY_TYPE[FIELD_TYPES[name]]
        error = when((value <= low) | (value >= high), "out_of_range")
    return (
        error if name in MEASURES else when(value.isNull(), "missing").otherwise(error)
    )


def is_valid(fields: Sequence[str] = FIELDS) -> Column:
    """Return whether a record passes validation for the given fields."""
    return coalesce(*map(_validation_error, fields)).isNull()


def faults() -> Column:
    """Return a record's validation errors as an array of ``column_name`` and ``reason`` structs."""
    checks = [
        struct(lit(name).alias("column_name"), _validation_error(name).alias("reason"))
        for name in FIELDS
    ]
    return F.filter(array(*checks), lambda check: check["reason"].isNotNull())


@cache
def audit_json() -> Column:
    """Serialize a record's input fields to a JSON object, including null fields."""
    return to_json(
        struct(*(_nan_to_null(name).alias(name) for name in FIELDS)),
        {"ignoreNullFields": "false"},
    )


def conform(records: DataFrame) -> DataFrame:
    """Deduplicate valid records, cast them to the raw table's types, and add the ingest time and audit JSON."""
    return (
        records.filter(is_valid())
        .distinct()
        .select(
            "record_id",
            "load_id",
            *(typed(name).alias(name) for name in FIELDS),
            col("loaded_at").alias("ingested_at"),
            audit_json().alias("raw_payload"),
        )
    )
