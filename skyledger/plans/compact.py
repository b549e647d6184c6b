"""The compaction job: split a landing table into current, superseded and unkeyed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from skyledger.functions.clock import to_local_date
from skyledger.functions.decimals import total
from skyledger.models.staging import current_writes, has_key
from skyledger.operators.splits import split_hot_keys
from skyledger.plans.layout import flag_current_by_partition
from skyledger.schemas import HOUR_KEY, RAW_SCHEMA
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.table import PARTITION_BY_OBSERVATION_DATE, partition_by_month
from skyledger.sources.warehouse import Warehouse


def compact(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Write each landing row to exactly one of three tables, and return per-date control totals from the written data.

    The tables are ``raw.compacted_writes``, ``raw.superseded_writes`` and ``raw.unkeyed_writes``.
    """
    compacted_table = warehouse.table(
        "raw.compacted_writes", RAW_SCHEMA, PARTITION_BY_OBSERVATION_DATE, HOUR_KEY
    )
    superseded_table = warehouse.table(
        "raw.superseded_writes",
        RAW_SCHEMA,
        partition_by_month("observation_month", "observation_time"),
        HOUR_KEY,
    )
    warehouse.create()
    with scratch_scope():
        hot_writes, non_hot_writes = split_hot_keys(
            landing.filter(has_key()).select(*RAW_SCHEMA), "city_name"
        )
        flagged = materialize(
            flag_current_by_partition(compacted_table, non_hot_writes)
        )
        hot_current = materialize(current_writes(hot_writes))
        compacted_table.publish(
            flagged.filter("is_current")
            .select(*RAW_SCHEMA)
            .unionByName(compacted_table.arrange(hot_current)),
            arranged=True,
        )
        # An anti join on the unique id avoids skew, whereas ranking all writes would put a hot key in one task.
        hot_superseded = hot_writes.join(hot_current, "id", "left_anti")
        superseded_table.publish(
            flagged.filter("id IS DISTINCT FROM current_id")
            .select(*RAW_SCHEMA)
            .unionByName(hot_superseded)
        )
    warehouse.table("raw.unkeyed_writes", RAW_SCHEMA).publish(
        landing.filter(~has_key())
    )

    observation_date = to_local_date("observation_time").alias("observation_date")
    superseded_counts = (
        superseded_table.read()
        .groupBy(observation_date)
        .agg(count("*").alias("superseded_rows"))
    )
    return (
        compacted_table.read()
        .groupBy(observation_date)
        .agg(
            count("*").alias("kept_rows"),
            count_distinct("city_name").alias("cities"),
            total("temperature_2m").alias("temperature_sum"),
        )
        .join(superseded_counts, "observation_date", "left")
        .fillna({"superseded_rows": 0})
        .select(
            "observation_date",
            "kept_rows",
            "superseded_rows",
            "cities",
            "temperature_sum",
        )
    )
