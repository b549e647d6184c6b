"""The load job: validate loads and upsert the valid ones into the raw table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, when, zeroifnull

from skyledger.ingest import loads
from skyledger.models.staging import current_writes
from skyledger.operators.splits import split_by_key_bitmap
from skyledger.operators.upsert import is_applied, upsert, with_surrogate_ids
from skyledger.plans import layout
from skyledger.schemas import HOUR_KEY, RAW_SCHEMA, Columns, to_ddl
from skyledger.sources.scratch import materialize, create_small_dataframe
from skyledger.sources.service import MAX_ATTEMPTS
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA: Columns = {
    "load_id": "bigint",
    "status": "string",
    "reason": "string",
    "records": "bigint",
    "invalid_records": "bigint",
    "loaded_records": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
}

# Two hidden columns in the raw files, preserved by every rewrite, hold the sort keys of the records that supplied a
# row's attributes and its measures. A stream uses them to decide whether a late response should update the row.
SOURCE_ORDER: Columns = {
    "loaded_at": "timestamp_ntz",
    "response_id": "bigint",
    "position": "int",
}
_SOURCE_TYPE = f"struct<{to_ddl(SOURCE_ORDER)}>"
SOURCE_COLUMNS: Columns = dict.fromkeys(("first_source", "last_source"), _SOURCE_TYPE)

_ROWS_PER_FOLDER = 1_000_000


class NothingLoaded(RuntimeError):
    """Raised when every non-empty load was rejected."""


class LoadResult(NamedTuple):
    """The result of a load job: one :data:`LOAD_REPORT_SCHEMA` row per load, the written keys, and two totals."""

    report: DataFrame
    written_keys: DataFrame
    loaded_records: int
    rejected_loads: int


def load_reports(warehouse: Warehouse) -> Table:
    """Return the load audit table, which has one row for each time a load was submitted."""
    return warehouse.table(
        "raw.load_reports", {**LOAD_REPORT_SCHEMA, "reported_at": "timestamp"}
    )


def _id_watermark_table(warehouse: Warehouse) -> Table:
    """Return the table of the highest id assigned by each write, which lets loads avoid a full raw table scan."""
    return warehouse.table("intermediate.id_marks", {"id": "bigint"})


def _record_id_watermark(warehouse: Warehouse, max_id: int) -> None:
    watermark_table = _id_watermark_table(warehouse)
    watermark_table.append(
        create_small_dataframe(warehouse.spark, [(max_id,)], watermark_table.columns)
    )


def seed_raw(
    warehouse: Warehouse, landing: DataFrame, keep_history: bool = False
) -> None:
    """Seed the raw table with the current writes of a landing table. A non-empty raw table is left unchanged.

    With ``keep_history``, superseded and unkeyed writes are stored too. A new table gets enough city buckets to
    keep each partition of its largest date at about a million rows.
    """
    warehouse.raw.finish_swap()
    is_empty = warehouse.raw.read().isEmpty()
    if is_empty:
        date_stats = (
            landing.groupBy(warehouse.raw.partition())
            .agg(F.count("*"), zeroifnull(F.max("id")))
            .collect()
        )
        warehouse.split_raw(
            max((row_count for _, row_count, _ in date_stats), default=0)
            // _ROWS_PER_FOLDER
            + 1
        )
    warehouse.create()
    if is_empty:
        _record_id_watermark(
            warehouse, max((max_id for _, _, max_id in date_stats), default=0)
        )
        if keep_history:
            warehouse.keep_history()
            layout.publish_history(warehouse.raw, landing)
        else:
            warehouse.raw.publish(
                layout.deduplicate_by_partition(warehouse.raw, landing), arranged=True
            )


def _with_reserved_ids(warehouse: Warehouse, new_rows: DataFrame) -> DataFrame:
    """Materialize new rows with unused ids. The ids are reserved before the rows are inserted, so none is reused."""
    last_id = _id_watermark_table(warehouse).read().select(F.max("id")).first()[0]
    if last_id is None:
        last_id = warehouse.raw.read().select(F.max("id")).first()[0] or 0
    rows_with_ids = materialize(with_surrogate_ids(new_rows, HOUR_KEY, last_id))
    if (max_id := rows_with_ids.select(F.max("id")).first()[0]) is not None:
        _record_id_watermark(warehouse, max_id)
    return rows_with_ids


def apply_writes(
    warehouse: Warehouse,
    writes: DataFrame,
    updated: Sequence[str] | Mapping[str, Column],
) -> DataFrame:
    """Upsert materialized, deduplicated writes and return the inserted ones.

    The source columns of ``writes`` must have the type in :data:`SOURCE_COLUMNS`.

    Only the partitions containing their keys are read and rewritten, and only new keys get an id and an audit copy.
    Within those partitions, city-days with no incoming writes are copied without a shuffle. Rerunning a batch load
    that has already been applied rewrites nothing.
    """
    warehouse.create()
    raw_table = replace(warehouse.raw, columns={**RAW_SCHEMA, **SOURCE_COLUMNS})
    partitions = [
        name for (name,) in writes.select(raw_table.folder()).distinct().collect()
    ]
    if not partitions:
        return writes
    day_key = layout.city_day_key()
    existing, unaffected = split_by_key_bitmap(
        raw_table.read(partitions), day_key, writes.select(*day_key)
    )
    candidate_updates, new_day_writes = split_by_key_bitmap(
        writes, day_key, materialize(existing.select(*day_key).distinct())
    )
    current = (
        materialize(current_writes(existing)) if warehouse.keeps_history else existing
    )
    inserts = _with_reserved_ids(
        warehouse,
        candidate_updates.join(existing, list(HOUR_KEY), "left_anti").unionByName(
            new_day_writes
        ),
    )
    batch = loads.with_insert_columns(candidate_updates)
    new_rows = loads.with_insert_columns(inserts)
    merged = upsert(current, batch, HOUR_KEY, updated, new_rows)
    if warehouse.keeps_history:
        merged = merged.unionByName(existing.join(current, "id", "left_anti"))
    may_be_rerun = not isinstance(updated, Mapping) and inserts.isEmpty()
    if not (may_be_rerun and is_applied(current, batch, HOUR_KEY, updated)):
        raw_table.replace_partitions(
            raw_table.arrange(merged).unionByName(unaffected), arranged=True
        )
    warehouse.raw.register(partitions)
    return inserts


def load_records(warehouse: Warehouse, records: DataFrame) -> LoadResult:
    """Idempotently upsert flat records. A load with any invalid record is rejected entirely."""
    return _load_records(warehouse, records, loads.RECORD_ORDER)


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    attempts: int = MAX_ATTEMPTS,
) -> LoadResult:
    """Upsert polled responses. A load is also rejected for a failed fetch, an unlisted city or an unusable body."""
    records, rejections = loads.unpack_polls(responses, cities, attempts)
    return _load_records(warehouse, records, loads.POLL_ORDER, rejections)


def _load_records(
    warehouse: Warehouse,
    records: DataFrame,
    order: Sequence[str],
    rejections: DataFrame | None = None,
) -> LoadResult:
    """Validate all loads, then rewrite only the partitions affected by the accepted ones."""
    validation_results = loads.validate_loads(records, order, rejections)
    source_columns = {
        "load_id": col("first_source.load_id"),
        "first_source": lit(None).cast(_SOURCE_TYPE),
        "last_source": expr("struct(ingested_at, NULL, NULL)").cast(_SOURCE_TYPE),
    }
    accepted = loads.filter_accepted_records(records, validation_results)
    writes = materialize(
        loads.compact_writes_by_city(accepted, order).withColumns(source_columns)
    )
    report = materialize(
        _build_load_report(
            validation_results, apply_writes(warehouse, writes, loads.UPDATE_COLUMNS)
        )
    )
    return LoadResult(
        report, writes.select(*HOUR_KEY), *_write_load_report(warehouse, report)
    )


def _write_load_report(warehouse: Warehouse, report: DataFrame) -> tuple[int, int]:
    """Store and log a load report, and return the counts of loaded records and rejected loads."""
    counts_by_reason = (
        report.groupBy("reason").agg(F.count("*"), F.sum("loaded_records")).collect()
    )
    if not counts_by_reason:
        log.warning("There was nothing to load.")
        return 0, 0
    reports_table = load_reports(warehouse)
    reports_table.append(report.withColumn("reported_at", current_timestamp()))
    reports_table.register()
    loaded_count = sum(count for _, _, count in counts_by_reason)
    rejected_counts = {reason: count for reason, count, _ in counts_by_reason if reason}
    log.info("Loaded %d records into %s.", loaded_count, warehouse.raw.name)
    if rejected_counts:
        log.warning(
            "Rejected loads by reason: %s. See %s.", rejected_counts, reports_table.name
        )
    return loaded_count, sum(rejected_counts.values())


def _build_load_report(validation_results: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Build the load report. A new key's first record counts as an insert; all other loaded records are updates."""
    insert_counts = new_rows.groupBy("load_id").agg(F.count("*").alias("inserted"))
    is_loaded = col("reason").isNull()
    return (
        validation_results.join(insert_counts, "load_id", "left")
        .fillna({"inserted": 0})
        .withColumn("status", when(is_loaded, "loaded").otherwise("rejected"))
        .withColumn("loaded_records", when(is_loaded, col("records")).otherwise(0))
        .withColumn("updated", col("loaded_records") - col("inserted"))
        .select(*LOAD_REPORT_SCHEMA)
    )
