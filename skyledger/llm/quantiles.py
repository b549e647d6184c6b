"""Mergeable quantile sketches as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in logarithmically spaced buckets. Merging sums the counts, so the result is independent of
partitioning and merge order, and sketches from separate crawls can be stored and combined.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_INDEXABLE_VALUE = 1e-6
_ZERO_BUCKET = math.floor(math.log(_MIN_INDEXABLE_VALUE, _GAMMA))


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``bucket`` and ``count`` rows per key. Nulls are ignored; values below 1e-6 count as zero."""
    bucket = when(
        col(value_col) >= _MIN_INDEXABLE_VALUE, ceil(log(_GAMMA, value_col))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key. The inputs may be grouped by ``keys`` or at a finer grain."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and one named column per requested quantile.

    Each window partition holds only one key's buckets, a few thousand rows at most.
    """
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET, 2 * F.pow(_GAMMA, "bucket") / (1 + _GAMMA)
    ).otherwise(0.0)
    estimates = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
