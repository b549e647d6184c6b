"""Validation and flattening of JSON responses from the forecast API.

A payload contains a ``timezone`` and an ``hourly`` object of parallel arrays: ``time`` and one per measure.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    replace,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)

from skyledger.operators.documents import (
    json_type,
    with_computed_once,
    with_parsed_json,
)
from skyledger.schemas import MEASURES, to_ddl
from skyledger.sources.service import MIN_ERROR_STATUS

HOURLY_FIELDS = ("time", *MEASURES)
DEFAULT_TIMEZONE = "UTC"

# Statuses that trigger a retry, and statuses of payloads that were received but are invalid.
FAILED_STATUSES = ("http_error", "not_json")
INVALID_PAYLOAD_STATUSES = ("bad_shape", "bad_value")

# Expected payload schema. Validation uses variants, which distinguish missing, null and mistyped fields.
_PAYLOAD_SCHEMA = "struct<timezone variant, hourly variant>"
_HOURLY_VARIANT_SCHEMA = f"struct<{to_ddl(dict.fromkeys(HOURLY_FIELDS, 'variant'))}>"
_HOURLY_TYPED_SCHEMA = (
    f"struct<time array<string>, {to_ddl(dict.fromkeys(MEASURES, 'array<double>'))}>"
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def is_http_error() -> Column:
    """Return whether the request timed out or received an error status."""
    return col("http_status").isNull() | (col("http_status") >= MIN_ERROR_STATUS)


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``document``, the body parsed as a variant; null on HTTP errors or if it is not a single JSON object."""
    return with_parsed_json(responses, when(~is_http_error(), col("body")))


def _starts_with_numbers(array: Column, count: Column) -> Column:
    """Return whether the first ``count`` elements are numbers or null. The array type check usually short-circuits."""
    prefix = F.slice(array.try_cast("array<variant>"), 1, count)
    is_numeric = schema_of_variant(array).rlike("^ARRAY<(BIGINT|DECIMAL|DOUBLE|VOID)")
    return is_numeric | forall(
        prefix, lambda element: json_type(element).isin("number", "null")
    )


@cache
def _status() -> Column:
    payload = col("_answer")
    series = col("_series")
    times = col("_times")
    num_hours = array_size(times)
    last_hour_path = concat(lit("$["), greatest(num_hours - 1, lit(0)), lit("]"))
    length_checks = [
        try_variant_get(series[name], last_hour_path, "variant").isNotNull()
        for name in MEASURES
    ]
    type_checks = [
        payload["timezone"].isNull()
        | json_type(payload["timezone"]).isin("string", "null"),
        forall(times, lambda element: json_type(element) == "string"),
        *(_starts_with_numbers(series[name], num_hours) for name in MEASURES),
    ]
    return (
        when(is_http_error(), "http_error")
        .when(payload.isNull(), "not_json")
        .when(
            payload["hourly"].isNull()
            | (series.isNotNull() & series["time"].isNull())
            | (num_hours == 0),
            "empty",
        )
        .when(times.isNull() | ~reduce(and_, length_checks), "bad_shape")
        .when(~reduce(and_, type_checks), "bad_value")
        .otherwise("ok")
    )


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``, ``timezone`` and, if it is ``ok``, its typed ``hourly`` arrays.

    Malformed bodies never fail the job. The status is the first that applies:

    * ``http_error``: a timeout or an error status;
    * ``not_json``: the body is not exactly one JSON object;
    * ``empty``: the payload has no hourly timestamps;
    * ``bad_shape``: an hourly field is missing, is not an array, or is shorter than ``time``;
    * ``bad_value``: a used element or the time zone has the wrong JSON type;
    * ``ok``: unknown fields and elements beyond the length of ``time`` are ignored.
    """
    payload = col("_answer")
    series = col("_series")
    is_ok = col("_status") == "ok"
    typed_body = from_json(
        "body",
        f"hourly {_HOURLY_TYPED_SCHEMA}, unfit string",
        {"columnNameOfCorruptRecord": "unfit"},
    )
    parsed = (
        with_parsed_body(responses)
        .withColumn("_answer", col("document").try_cast(_PAYLOAD_SCHEMA))
        .withColumn("_series", payload["hourly"].try_cast(_HOURLY_VARIANT_SCHEMA))
        .withColumn("_times", series["time"].try_cast("array<variant>"))
        .withColumn("_status", _status())
        .withColumn("_declared", when(is_ok, typed_body))
    )
    # Reparsing the body is several times faster than casting the variant, but fails on mistyped extra elements.
    hourly = when(col("_declared.unfit").isNull(), col("_declared.hourly"))
    zone = payload["timezone"]
    validated = with_computed_once(
        parsed,
        status=col("_status"),
        timezone=when(zone.isNull(), DEFAULT_TIMEZONE).otherwise(
            zone.try_cast("string")
        ),
        hourly=hourly.otherwise(payload["hourly"].try_cast(_HOURLY_TYPED_SCHEMA)),
    )
    return validated.select(*responses.columns, "status", "timezone", "hourly")


def payload_hour_count() -> Column:
    """Return the number of hours in a parsed payload; null unless its status is ``ok`` or ``empty``."""
    return when(col("status") == "empty", 0).otherwise(array_size("hourly.time"))


def with_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a ``city`` struct with the registry's name, country and coordinates; null for an unknown ``city_id``.

    The API snaps coordinates to its own grid, so those in the response body are never used.
    """
    city = struct(col("name").alias("city_name"), "country", "latitude", "longitude")
    return df.join(cities.select("city_id", city.alias("city")), "city_id", "left")


def flatten_hourly(payloads: DataFrame) -> DataFrame:
    """Explode each ``ok`` payload that has a ``city`` into one uncast record per hour, with its array ``position``.

    The payload's other columns are passed through.
    """
    passthrough_cols = [
        name
        for name in payloads.columns
        if name not in ("body", "status", "hourly", "city")
    ]
    valid = payloads.filter((col("status") == "ok") & col("city").isNotNull())
    exploded = valid.select(
        "*", posexplode("hourly.time").alias("position", "local_time")
    )
    return exploded.select(
        *passthrough_cols,
        "position",
        "city.*",
        replace("local_time", lit("T"), lit(" ")).alias("observation_time"),
        *(get(f"hourly.{name}", "position").alias(name) for name in MEASURES),
    )
