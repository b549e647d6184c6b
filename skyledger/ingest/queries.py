"""Read-only ingestion queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest import drift, fetches, loads, payloads, records
from skyledger.models.staging import current_writes
from skyledger.schemas import FIELDS
from skyledger.sources import inputs


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's fetch outcome after up to three recorded attempts, and whether its load is aborted."""
    return fetches.resolve_fetch_outcomes(
        inputs.responses.read(spark, data_dir), inputs.cities.read(spark, data_dir)
    )


def flatten_hourly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into one record per hour, before type casting."""
    parsed = payloads.parse_payloads(
        payloads.deduplicate_responses(inputs.responses.read(spark, data_dir))
    )
    flattened = payloads.flatten_hourly(
        payloads.with_city(parsed, inputs.cities.read(spark, data_dir))
    )
    return flattened.select("response_id", "position", "load_id", *FIELDS)


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records, conformed to the raw table's types."""
    return records.conform(inputs.records.read(spark, data_dir))


def preview_poll_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest job, returning each load's record counts and rejection reason, if any."""
    responses = inputs.responses.read(spark, data_dir)
    cities = inputs.cities.read(spark, data_dir)
    polled_records, load_statuses = loads.unpack_polls(responses, cities)
    return loads.validate_loads(polled_records, loads.POLL_ORDER, load_statuses)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields in API responses to detect schema drift."""
    return drift.profile_json_fields(inputs.responses.read(spark, data_dir))


def audit_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far revised measures have drifted from the audit JSON of the initial insert."""
    return drift.compute_audit_drift(inputs.observations.read(spark, data_dir))
