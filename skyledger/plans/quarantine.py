"""Jobs that quarantine invalid input, unchanged and with the rejection reason, so it can be fixed and reprocessed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from skyledger.ingest.payloads import (
    INVALID_PAYLOAD_STATUSES,
    payload_hour_count,
    parse_payloads,
    deduplicate_responses,
)
from skyledger.ingest.records import faults, is_valid
from skyledger.schemas import RECORDS_SCHEMA, RESPONSES_SCHEMA, Columns
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

INVALID_RECORDS_SCHEMA: Columns = {
    **RECORDS_SCHEMA,
    "faults": "array<struct<column_name string, reason string>>",
}


def quarantine_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Store the malformed answers in ``raw.malformed_responses``; return every answer's status and hours."""
    is_malformed = col("status").isin("not_json", *INVALID_PAYLOAD_STATUSES)
    # Null out valid bodies first to avoid shuffling them during deduplication.
    column_updates = {
        "body": when(is_malformed, col("body")),
        "hours": payload_hour_count(),
    }
    parsed = (
        parse_payloads(responses)
        .withColumns(column_updates)
        .select(*RESPONSES_SCHEMA, "status", "hours")
    )
    deduplicated = materialize(deduplicate_responses(parsed))
    warehouse.create()
    warehouse.table(
        "raw.malformed_responses", {**RESPONSES_SCHEMA, "status": "string"}
    ).publish(deduplicated.filter(is_malformed))
    return deduplicated.select("response_id", "load_id", "city_id", "status", "hours")


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their validation errors in an added ``faults`` column."""
    return records.filter(~is_valid()).distinct().withColumn("faults", faults())


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Split records into ``raw.valid_records`` and ``raw.invalid_records``; return one row per fault."""
    warehouse.create()
    warehouse.table("raw.valid_records", RECORDS_SCHEMA).publish(
        records.filter(is_valid()).distinct()
    )
    quarantine_table = warehouse.table("raw.invalid_records", INVALID_RECORDS_SCHEMA)
    quarantine_table.publish(find_invalid_records(records))
    validation_errors = quarantine_table.read().select(
        "record_id", "load_id", inline("faults")
    )
    return validation_errors.select("record_id", "column_name", "load_id", "reason")
