"""Deduplicate writes in the same shuffle that groups a table's rows by partition."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    expr,
    first,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from skyledger.functions.clock import to_local_date
from skyledger.models.staging import WRITE_ORDER, current_writes, has_key
from skyledger.operators.splits import split_hot_keys, split_by_key_bitmap
from skyledger.schemas import HOUR_KEY
from skyledger.sources.table import Table

_ROWS_PER_LANE = 250_000


def city_day_key() -> list[Column]:
    """Return the columns for a write's exact city name and observation date."""
    return [
        col("city_name"),
        to_local_date("observation_time").alias("observation_date"),
    ]


def _repartition_by_bucket(
    table: Table, writes: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Repartition writes by table partition and, when partitions are large, by city hash bucket.

    Returns the repartitioned writes and the names of the shuffle key columns.
    """
    (max_partition_rows,) = (
        writes.groupBy(*map(expr, table.partition_by.values()))
        .count()
        .select(F.max("count"))
        .first()
    )
    shuffle_keys = {
        name: expr(expression) for name, expression in table.partition_by.items()
    }
    shuffle_keys["_lane"] = pmod(
        xxhash64("city_name"), lit((max_partition_rows or 0) // _ROWS_PER_LANE + 1)
    )
    return writes.withColumns(shuffle_keys).repartition(*shuffle_keys), list(
        shuffle_keys
    )


def deduplicate_by_partition(table: Table, writes: DataFrame) -> DataFrame:
    """Return the ``current_writes``, repartitioned for a table whose partitions depend only on city name and time.

    Hot city keys are shuffled separately, so that each task drops their superseded writes before the shuffle.
    """
    hot_writes, non_hot_writes = split_hot_keys(writes.filter(has_key()), "city_name")
    current = current_writes(*_repartition_by_bucket(table, non_hot_writes))
    return current.select(*table.columns).unionByName(
        table.arrange(current_writes(hot_writes))
    )


def flag_current_by_partition(table: Table, non_hot_writes: DataFrame) -> DataFrame:
    """Repartition writes for the table and add ``is_current`` and ``current_id``.

    The input must exclude unkeyed writes and hot city keys.
    """
    repartitioned, shuffle_keys = _repartition_by_bucket(table, non_hot_writes)
    latest_first = Window.partitionBy(*shuffle_keys, *HOUR_KEY).orderBy(
        *map(desc_nulls_first, WRITE_ORDER)
    )
    running_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return repartitioned.withColumns(
        {
            "is_current": row_number().over(running_window) == 1,
            "current_id": first("id").over(running_window),
        }
    )


def _with_current_flag(table: Table) -> Table:
    """Return the table with its hidden ``is_current`` column. Any partition rewrite drops it, so it is never stale."""
    return replace(table, columns={**table.columns, "is_current": "boolean"})


def publish_history(table: Table, writes: DataFrame) -> None:
    """Store all writes, flagging the current ones so that :func:`read_current` can find them without a shuffle."""
    flagged_table = _with_current_flag(table)
    hot_writes, non_hot_writes = split_hot_keys(writes.filter(has_key()), "city_name")
    unflagged = hot_writes.unionByName(writes.filter(~has_key())).withColumn(
        "is_current", lit(None)
    )
    history = (
        flag_current_by_partition(table, non_hot_writes)
        .select(*flagged_table.columns)
        .unionByName(flagged_table.arrange(unflagged))
    )
    flagged_table.replace(history, arranged=True)
    table.register()


def read_current(table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
    """Read a history table's current writes, clustered by partition. Unflagged writes are deduplicated on read."""
    stored = _with_current_flag(table).read(partitions).filter(has_key())
    unflagged = stored.filter(col("is_current").isNull())
    possibly_superseded, known_current = split_by_key_bitmap(
        stored.filter("is_current"), city_day_key(), unflagged.select(*city_day_key())
    )
    return known_current.select(*table.columns).unionByName(
        deduplicate_by_partition(table, unflagged.unionByName(possibly_superseded))
    )
