"""Detection of schema drift in API responses and of value drift between stored rows and their audit JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    try_variant_get,
    when,
)

from skyledger.functions.decimals import TOTAL_TYPE
from skyledger.ingest.payloads import (
    HOURLY_FIELDS,
    with_parsed_body,
    deduplicate_responses,
)
from skyledger.operators.documents import json_type, with_parsed_json
from skyledger.schemas import MEASURES
from skyledger.sources.scratch import materialize


def _extract_json_fields(level: str, path: str) -> Column:
    """Return the name and JSON type of each field at ``path``, or an empty array if it is not an object."""
    entries = map_entries(try_variant_get("document", path, "map<string, variant>"))
    fields = transform(
        entries,
        lambda entry: struct(
            lit(level).alias("level"),
            entry["key"].alias("member"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    return coalesce(fields, array())


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen times of each field and JSON type in well-formed responses."""
    fields = concat(
        _extract_json_fields("top", "$"), _extract_json_fields("hourly", "$.hourly")
    )
    parsed = with_parsed_body(responses).filter(col("document").isNotNull())
    schema_counts = materialize(
        deduplicate_responses(
            parsed.select("response_id", "fetched_at", fields.alias("members"))
        )
        .groupBy("members")
        .agg(
            count("*").alias("answers"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    total_responses = schema_counts.select(F.sum("answers")).scalar()
    field = col("member")
    is_used = when(col("level") == "top", field.isin("timezone", "hourly")).otherwise(
        field.isin(*HOURLY_FIELDS)
    )
    return (
        schema_counts.select(inline("members"), "answers", "first", "last")
        .groupBy("level", "member", "json_type")
        .agg(
            F.sum("answers").alias("responses"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumns({"share": col("responses") / total_responses, "is_used": is_used})
        .select(
            "level",
            "member",
            "json_type",
            "responses",
            "share",
            "first_seen",
            "last_seen",
            "is_used",
        )
    )


def compute_audit_drift(raw: DataFrame) -> DataFrame:
    """Count rows that differ from their audit JSON and find the largest difference, per city and measure."""
    wide_decimal = "decimal(36,2)"

    def build_comparison(name: str) -> Column:
        field = try_variant_get("document", f"$.{name}", "variant")
        return struct(
            lit(name).alias("measure"),
            col(name).cast(wide_decimal).alias("stored"),
            field.alias("member"),
        )

    audited = raw.filter(col("city_name").isNotNull() & col("raw_payload").isNotNull())
    documents = with_parsed_json(audited, col("raw_payload")).filter(
        col("document").isNotNull()
    )
    is_number = col("is_number")
    stored = col("stored")
    # A number that overflows the decimal type has a null shift, but still counts as a mismatch.
    is_stale = when(is_number, ~col("shift").eqNullSafe(0)).otherwise(
        stored.isNotNull()
    )
    return (
        documents.select(
            "city_name", inline(array(*(build_comparison(name) for name in MEASURES)))
        )
        .withColumn("is_number", json_type("member") == "number")
        .withColumn(
            "shift",
            when(is_number, F.abs(col("member").try_cast(wide_decimal) - stored)),
        )
        .groupBy("city_name", "measure")
        .agg(
            count("*").alias("audited_rows"),
            count_if(is_stale).alias("stale_rows"),
            F.max("shift").try_cast(TOTAL_TYPE).alias("max_shift"),
        )
    )
