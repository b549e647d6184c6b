"""Upserts on immutable data, where some columns are first-write-wins and the others are last-write-wins."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

_ID_BUCKETS = 1 << 16


class OrderedColumnGroup(NamedTuple):
    """Columns that are taken together, including nulls, from the single write selected by ``order``."""

    columns: Sequence[str]
    order: Sequence[str]


def aggregate_writes(
    writes: DataFrame,
    keys: Sequence[str],
    first: OrderedColumnGroup,
    last: OrderedColumnGroup,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key: ``first`` from its earliest write, ``last`` from its latest, and ``extra_aggs``.

    Each task partially aggregates its rows before the shuffle, so a hot key is not a bottleneck.
    """
    aggregated = writes.groupBy(*keys).agg(
        min_by(struct(*first.columns), struct(*first.order)).alias("_first"),
        max_by(struct(*last.columns), struct(*last.order)).alias("_last"),
        *extra_aggs,
    )
    return aggregated.select("*", "_first.*", "_last.*").drop("_first", "_last")


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | Mapping[str, Column],
    inserts: DataFrame | None = None,
) -> DataFrame:
    """Return ``existing`` with the batch's new keys inserted and ``update_columns`` overwritten for matching keys.

    Both inputs must have one row per non-null key; use :func:`aggregate_writes` to deduplicate a batch. A null in the
    batch overwrites a stored value. ``update_columns`` may map each column to a condition on the aliases ``old`` and
    ``new``. Pass ``inserts`` if the new rows are already known. The result has the columns of ``existing``.

    Updates use a left join, so Spark broadcasts a small batch instead of shuffling the stored rows.
    """
    conditions = (
        update_columns
        if isinstance(update_columns, Mapping)
        else dict.fromkeys(update_columns, lit(True))
    )

    def merge_column(name: str) -> Column:
        if name not in conditions:
            return col(f"old.{name}")
        should_update = col("new._present") & conditions[name]
        return (
            when(should_update, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
        )

    if inserts is None:
        inserts = batch.join(existing, list(keys), "left_anti")
    joined = existing.alias("old").join(
        batch.withColumn("_present", lit(True)).alias("new"), list(keys), "left"
    )
    return joined.select(*map(merge_column, existing.columns)).unionByName(
        inserts.select(*existing.columns)
    )


def is_applied(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> bool:
    """Return whether ``existing`` already contains every key in the batch, with the same ``update_columns`` values."""
    return (
        batch.select(*keys, *update_columns)
        .subtract(existing.select(*keys, *update_columns))
        .isEmpty()
    )


def with_change_type(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``change`` column to ``after``: ``new``, ``changed`` or ``same``, using null-safe comparison."""
    row = struct(*after.columns)
    change_type = (
        when(col("_before").isNull(), "new")
        .when(col("_before") == row, "same")
        .otherwise("changed")
    )
    joined = after.join(before.select(*keys, row.alias("_before")), list(keys), "left")
    return joined.select(*after.columns, change_type.alias("change"))


def with_surrogate_ids(df: DataFrame, keys: Sequence[str], after: int) -> DataFrame:
    """Add a surrogate ``id`` that is unique, greater than ``after``, and deterministic across task retries.

    Keys are hashed into buckets that are numbered independently with interleaved ids, which leaves small gaps but
    avoids a global sort. The rows must be unique on ``keys``.
    """
    bucket = pmod(xxhash64(*keys), lit(_ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint") - 1
    )
    return (
        df.withColumn("_lane", bucket)
        .withColumn("id", row_index * _ID_BUCKETS + col("_lane") + after + 1)
        .drop("_lane")
    )
