"""Time-based window aggregates that avoid processing a key's whole history in one task.

Each series is partitioned into time blocks. Rows just outside a block are replicated into it when its window frames
need them, so blocks are independent and results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from skyledger.functions import ColumnOrName
from skyledger.functions.clock import MICROSECOND, WEEK, micros

_ZERO_DURATION = timedelta(0)
_PERIODS_PER_BLOCK = 7


class WindowAggregate(NamedTuple):
    """An aggregate over the frame from ``start`` to ``end``, both inclusive and relative to the current row."""

    aggregate: Column
    start: timedelta
    end: timedelta


def value_at(column: ColumnOrName, offset: timedelta) -> WindowAggregate:
    """Define a lookup of the value exactly ``offset`` from the current row, or null if there is no such row."""
    return WindowAggregate(F.max(column), offset, offset)


def trailing(aggregate: Column, duration: timedelta) -> WindowAggregate:
    """Define an aggregate over the current row and the rows less than ``duration`` before it."""
    return WindowAggregate(aggregate, MICROSECOND - duration, _ZERO_DURATION)


def replicate_to_time_blocks(
    df: DataFrame,
    time_column: str,
    block_size: timedelta,
    before: timedelta = _ZERO_DURATION,
    after: timedelta = _ZERO_DURATION,
) -> DataFrame:
    """Replicate each row to every block that needs it, given a lookback of ``before`` and a lookahead of ``after``.

    Adds ``block``, ``micros`` (the time in microseconds) and ``is_own``, which is true in exactly one block per row.
    """
    block_micros = block_size // MICROSECOND

    def get_block_start(offset: timedelta) -> Column:
        shifted = col("micros") + offset // MICROSECOND
        return shifted - pmod(shifted, lit(block_micros))

    return (
        df.withColumn("micros", micros(time_column))
        .withColumn(
            "block",
            explode(
                sequence(
                    get_block_start(-after), get_block_start(before), lit(block_micros)
                )
            ),
        )
        .withColumn("is_own", col("block") == get_block_start(_ZERO_DURATION))
    )


def _build_window_columns(
    window: WindowSpec, window_aggs: Mapping[str, WindowAggregate]
) -> dict[str, Column]:
    ordered_window = window.orderBy("micros")
    return {
        name: spec.aggregate.over(
            ordered_window.rangeBetween(
                spec.start // MICROSECOND, spec.end // MICROSECOND
            )
        )
        for name, spec in window_aggs.items()
    }


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add one column per window aggregate, partitioned by ``keys``."""
    lookback = max(_ZERO_DURATION, *(-spec.start for spec in window_aggs.values()))
    lookahead = max(_ZERO_DURATION, *(spec.end for spec in window_aggs.values()))
    blocks = replicate_to_time_blocks(df, time_column, WEEK, lookback, lookahead)
    block_window = Window.partitionBy(*keys, "block")
    return (
        blocks.withColumns(_build_window_columns(block_window, window_aggs))
        .filter("is_own")
        .drop("block", "micros", "is_own")
    )


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


# Maps each aggregate function to the function that merges two of its partial results.
_MERGE_FUNCTIONS = {
    count: _null_safe_add,
    F.sum: _null_safe_add,
    F.min: least,
    F.max: greatest,
}


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    duration: timedelta,
    trailing_aggs: Mapping[str, tuple[Callable[[Column], Column], str]],
    window_aggs: Mapping[str, WindowAggregate] | None = None,
) -> DataFrame:
    """Add trailing aggregates (count, sum, min or max) over each row and the rows less than ``duration`` before it.

    Spark recomputes a sliding frame for every row. To avoid that, time is split into periods of ``duration``, so a
    row's frame is a prefix of its own period plus a suffix of the previous one: two running aggregates, regardless of
    row density. ``window_aggs`` that only look back, by at most ``duration``, can share the shuffle and the first
    running aggregate's sort.
    """
    period_micros = duration // MICROSECOND
    blocks = replicate_to_time_blocks(
        df, time_column, _PERIODS_PER_BLOCK * duration, duration
    ).repartition(*keys, "block")
    periods = blocks.withColumn("is_carried", explode(lit([False, True]))).withColumns(
        {
            "phase": pmod("micros", lit(period_micros)),
            "period": expr(
                f"micros - pmod(micros, {period_micros}) + if(is_carried, {period_micros}, 0)"
            ),
        }
    )
    period_window = Window.partitionBy(*keys, "block", "period")
    prefix_window = period_window.orderBy("micros").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = period_window.orderBy(desc("phase")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def build_trailing_column(
        agg_func: Callable[[Column], Column], name: str
    ) -> Column:
        current_agg, previous_agg = (
            agg_func(when(col("is_carried") == is_carried, col(name)))
            for is_carried in (False, True)
        )
        return _MERGE_FUNCTIONS[agg_func](
            current_agg.over(prefix_window), previous_agg.over(suffix_window)
        )

    periods_in_block = periods.filter(
        (col("period") - col("block")).between(
            0, (_PERIODS_PER_BLOCK - 1) * period_micros
        )
    )
    trailing_columns = {
        name: build_trailing_column(*spec) for name, spec in trailing_aggs.items()
    }
    aggregated = periods_in_block.withColumns(
        {**trailing_columns, **_build_window_columns(period_window, window_aggs or {})}
    )
    return aggregated.filter("NOT is_carried").select(
        *df.columns, *trailing_aggs, *(window_aggs or ())
    )
