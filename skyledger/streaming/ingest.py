"""Streaming ingestion: validate each response independently and upsert it into the raw table as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from skyledger.ingest.loads import UPDATE_COLUMNS, compact_writes_by_city
from skyledger.ingest.payloads import (
    flatten_hourly,
    parse_payloads,
    with_city,
    deduplicate_responses,
)
from skyledger.ingest.records import is_valid
from skyledger.plans.load import SOURCE_ORDER, apply_writes
from skyledger.schemas import ATTRIBUTES, RESPONSES_SCHEMA
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.job import StreamJob
from skyledger.streaming.state import BATCH, BY_BATCH, of_batch


class ResponseIngest(StreamJob):
    """Upserts valid responses into the raw table and quarantines the rest in ``raw.refused_responses``.

    Responses are applied in fetch order, regardless of arrival order. Seeded rows precede all responses. A row
    inserted by a batch load keeps its attributes, and only responses fetched later overwrite its measures.
    """

    name = "response_ingest"
    columns = RESPONSES_SCHEMA

    def __init__(self, warehouse: Warehouse, cities: DataFrame):
        super().__init__(warehouse)
        self.cities = cities
        self.table = warehouse.raw
        self.quarantine = warehouse.table(
            "raw.refused_responses",
            {**RESPONSES_SCHEMA, "reason": "string", **BATCH},
            BY_BATCH,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = (
            parse_payloads(deduplicate_responses(batch))
            .drop("body")
            .withColumnRenamed("fetched_at", "loaded_at")
        )
        payloads = materialize(with_city(parsed, self.cities))
        rejected = materialize(_find_rejected_responses(payloads))
        self.quarantine.replace_partitions(
            of_batch(batch.join(rejected, "response_id").distinct(), batch_id)
        )

        valid_records = flatten_hourly(
            payloads.join(rejected, "response_id", "left_anti")
        )
        # A null first_source means no stream inserted the row; a null last_source means it has never been updated.
        is_earlier = expr("new.first_source < old.first_source")
        is_later = expr("old.last_source IS NULL OR new.last_source > old.last_source")
        update_conditions = dict.fromkeys(
            [*ATTRIBUTES, "raw_payload", "first_source"], is_earlier
        )
        update_conditions |= dict.fromkeys([*UPDATE_COLUMNS, "last_source"], is_later)
        apply_writes(
            self.warehouse,
            materialize(compact_writes_by_city(valid_records, list(SOURCE_ORDER))),
            update_conditions,
        )


def _find_rejected_responses(payloads: DataFrame) -> DataFrame:
    """Return the ``response_id`` and rejection ``reason`` of each invalid response."""
    invalid_records = flatten_hourly(payloads).filter(~is_valid())
    invalid_responses = invalid_records.select(
        "response_id", lit(True).alias("is_spoiled")
    ).distinct()
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("city").isNull(), "unknown_city")
        .when(col("is_spoiled"), "invalid_record")
    )
    return (
        payloads.join(invalid_responses, "response_id", "left")
        .select("response_id", reason.alias("reason"))
        .dropna()
    )
