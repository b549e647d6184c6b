"""Top-N selection per key and consecutive global row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from skyledger.functions import ColumnOrName
from skyledger.sources.scratch import materialize, create_small_dataframe


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit on both sides of the shuffle, so a hot key sends at most ``count`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values. Nulls count as greatest."""
    return top_n_per_key(
        df, keys, [desc_nulls_first(name) for name in order], 1, "_rank"
    ).drop("_rank")


def with_global_row_number(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number in the given order, without a single-partition shuffle.

    Rows are sorted in parallel and materialized with their range partition id. Per-partition counts then give the
    offsets that convert local positions to global row numbers. Ties in ``order`` are broken arbitrarily.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_row_id))
        next_position += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, {"_range": "int", "_shift": "bigint"}
    )
    return sorted_df.join(offsets_df, "_range").select(
        *df.columns, (col("_place") + col("_shift")).alias("position")
    )
