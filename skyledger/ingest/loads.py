"""Validation and compaction of loads: batches of records written to the raw table all-or-nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from skyledger.ingest.fetches import get_first_successes
from skyledger.ingest.payloads import (
    FAILED_STATUSES,
    INVALID_PAYLOAD_STATUSES,
    flatten_hourly,
    parse_payloads,
    with_city,
    deduplicate_responses,
)
from skyledger.ingest.records import audit_json, is_valid, typed
from skyledger.operators.splits import split_hot_keys
from skyledger.schemas import ATTRIBUTES, FIELDS, MEASURES
from skyledger.sources.scratch import materialize
from skyledger.sources.service import MAX_ATTEMPTS

# Sort keys for applying records. Each also uniquely identifies a record, so rows with equal keys are duplicates.
RECORD_ORDER = ("loaded_at", "record_id", "load_id")
POLL_ORDER = ("loaded_at", "load_id", "city_id", "position")

# Columns that an upsert overwrites for an existing key. All others keep their inserted values.
UPDATE_COLUMNS = (*MEASURES, "ingested_at")


def unpack_polls(
    responses: DataFrame, cities: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> tuple[DataFrame, DataFrame]:
    """Return the records from each load's accepted responses, and one row per load with its rejection ``reason``.

    The reason is null for a valid load. A load's timestamp is that of its last accepted response. All of this is
    computed on narrow projections, so the hourly arrays are joined only to small tables, and only once regardless
    of how often the records are read.
    """
    payloads = materialize(
        parse_payloads(deduplicate_responses(responses)).drop("body")
    )
    accepted = get_first_successes(
        payloads,
        ~col("status").isin(*FAILED_STATUSES),
        ["fetched_at", "status"],
        max_attempts,
    )
    fetches = materialize(with_city(accepted, cities))
    rejection_reason = (
        when(col("response_id").isNull(), "fetch_failed")
        .when(col("city").isNull(), "unknown_city")
        .when(col("status").isin(*INVALID_PAYLOAD_STATUSES), col("status"))
    )
    loads = materialize(
        fetches.groupBy("load_id").agg(
            F.max("fetched_at").alias("loaded_at"),
            F.min(rejection_reason).alias("reason"),
        )
    )
    valid = payloads.filter((col("status") == "ok") & col("response_id").isNotNull())
    unused_ids = materialize(
        valid.select("response_id").join(
            fetches.dropna(subset="load_id"), "response_id", "left_anti"
        )
    )
    # Keep the arrays on the left of left joins: they compress so well that Spark would otherwise broadcast them.
    timestamped = valid.join(unused_ids, "response_id", "left_anti").join(
        loads.drop("reason"), "load_id", "left"
    )
    records = flatten_hourly(materialize(with_city(timestamped, cities)))
    return records, loads.select("load_id", "reason")


def validate_loads(
    records: DataFrame,
    order_cols: Sequence[str],
    load_statuses: DataFrame | None = None,
) -> DataFrame:
    """Return each load's distinct ``records`` and ``invalid_records`` counts and its rejection ``reason``, if any.

    ``load_statuses`` lists all loads, including empty ones, with any upstream rejection reason, such as a failed fetch.
    """
    hot, cold = split_hot_keys(
        records.select(*order_cols, is_valid().alias("is_valid")), "load_id"
    )
    # Records in a load have similar sort keys, so they compress well when kept in the same partition.
    deduplicated = cold.repartition("load_id").distinct().unionByName(hot.distinct())
    loads = deduplicated.groupBy("load_id").agg(
        count("*").alias("records"), count_if(~col("is_valid")).alias("invalid_records")
    )
    reason = when(col("invalid_records") > 0, "invalid_record")
    if load_statuses is None:
        return materialize(loads.withColumn("reason", reason))
    all_loads = loads.join(load_statuses, "load_id", "right").fillna(0)
    return materialize(all_loads.withColumn("reason", coalesce("reason", reason)))


def filter_accepted_records(
    records: DataFrame, validated_loads: DataFrame
) -> DataFrame:
    """Drop the records of loads rejected by :func:`validate_loads`."""
    return records.join(
        validated_loads.filter(col("reason").isNotNull()), "load_id", "left_anti"
    )


def compact_writes(records: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Compact valid records, ordered by ``order_cols``, into one upsert per city and hour.

    The last record supplies the measures and ingest time, and the ``first`` is kept unmodified. ``first_source`` and
    ``last_source`` hold their sort keys. Records are aggregated before casting, so casts run once per key rather than
    once per revision, and duplicates do not affect the result.
    """
    sort_key = struct(*order_cols).alias("source")
    value_cols = [name for name in FIELDS if name != "city_name"]
    compacted = records.groupBy(
        "city_name", typed("observation_time").alias("hour")
    ).agg(
        F.min(struct(sort_key, *value_cols)).alias("first"),
        F.max(struct(sort_key, *MEASURES)).alias("last"),
    )
    return compacted.select("city_name", "hour", "first", "last.*").select(
        "city_name",
        col("hour").alias("observation_time"),
        *(typed(name).alias(name) for name in MEASURES),
        col("source.loaded_at").alias("ingested_at"),
        "first",
        col("first.source").alias("first_source"),
        col("source").alias("last_source"),
    )


def compact_writes_by_city(records: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Run :func:`compact_writes` with a smaller shuffle, for records that are cheap to rescan.

    A task rarely sees the same key twice, so map-side aggregation would shuffle each record as both first and last.
    Only hot cities are pre-aggregated. The rest are repartitioned by city, so their records are shuffled once and
    colocated, which compresses well.
    """
    hot, cold = split_hot_keys(records, "city_name")
    return compact_writes(cold.repartition("city_name"), order_cols).unionByName(
        compact_writes(hot, order_cols)
    )


def with_insert_columns(writes: DataFrame) -> DataFrame:
    """Replace ``first`` from :func:`compact_writes` with the insert-only columns: attributes and audit JSON."""
    unpacked = writes.select(
        struct(*writes.drop("first").columns).alias("write"), "city_name", "first.*"
    )
    attributes = (typed(name).alias(name) for name in ATTRIBUTES)
    return unpacked.select("write.*", *attributes, audit_json().alias("raw_payload"))
