"""Two-way fixed effects model: daily mean temperature as a city effect plus a per-country date effect.

Given one factor's effects, the other's are group means. The higher-cardinality factor (the *units*, usually cities)
is therefore eliminated, leaving one normal equation per value of the other (the *levels*, usually dates). Each task
computes partial sums of those equations, and the reduced system is solved directly. The result is exact even when
cities barely overlap in time and an iterative solver would converge slowly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from skyledger.models.readings import daily_means
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import materialize

_DAYS_PER_SHARD = 200_000
_UNIT_BATCH_SIZE = 4096
_EQUATIONS_SCHEMA = (
    "country string, level string, other_level string, weight double, total double"
)


def _build_shard_equations(days: pd.DataFrame) -> pd.DataFrame:
    """Compute a shard's part of its country's normal equations: a ``weight`` per level pair, a ``total`` per level."""
    level_index, levels = pd.factorize(days["level"], sort=True)
    unit_index, _ = pd.factorize(days["unit"])
    unit_sizes = np.bincount(unit_index)
    weights = np.diag(np.bincount(level_index).astype(float))
    for start in range(0, len(unit_sizes), _UNIT_BATCH_SIZE):
        sizes = unit_sizes[start : start + _UNIT_BATCH_SIZE]
        batch_mask = (unit_index >= start) & (unit_index < start + len(sizes))
        incidence = np.zeros((len(sizes), len(levels)))
        incidence[unit_index[batch_mask] - start, level_index[batch_mask]] = 1
        weights -= incidence.T @ (incidence / sizes[:, None])
    values = days["value"].to_numpy()
    totals = np.bincount(
        level_index, values - (np.bincount(unit_index, values) / unit_sizes)[unit_index]
    )
    row_index, col_index = np.nonzero(np.triu(weights))
    return pd.DataFrame(
        {
            "country": days["country"].iloc[0],
            "level": levels[row_index],
            "other_level": levels[col_index],
            "weight": weights[row_index, col_index],
            "total": np.where(row_index == col_index, totals[row_index], 0.0),
        }
    )


def _solve_level_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve a country's normal equations. The system is singular, but all solutions give the same fitted values."""
    level_codes, levels = pd.factorize(
        pd.concat([equations["level"], equations["other_level"]]), sort=True
    )
    row_index, col_index = level_codes.reshape(2, -1)
    weights = np.zeros((len(levels), len(levels)))
    weights[row_index, col_index] = weights[col_index, row_index] = equations["weight"]
    totals = np.bincount(row_index, equations["total"], len(levels))
    # Diagonal scaling preserves precision for a date with one city when other dates have millions.
    scale = np.diag(weights) ** -0.5
    inverse = np.linalg.pinv(
        weights * np.outer(scale, scale), rcond=1e-12, hermitian=True
    )
    effects = scale * (inverse @ (scale * totals))
    return pd.DataFrame(
        {"country": equations["country"].iloc[0], "level": levels, "effect": effects}
    )


def _with_factors_and_shard(means_df: DataFrame, days_per_shard: int) -> DataFrame:
    """Add ``unit``, ``level`` and ``value`` columns, and a ``shard`` that hash-partitions each country's units."""
    country_stats_df = means_df.groupBy("country").agg(
        (
            approx_count_distinct("city_name")
            >= approx_count_distinct("observation_date")
        ).alias("has_more_cities"),
        ceil(count("*") / days_per_shard).alias("shards"),
    )
    city = col("city_name")
    date = col("observation_date").cast("string")
    has_more_cities = col("has_more_cities")
    model_columns = {
        "unit": when(has_more_cities, city).otherwise(date),
        "level": when(has_more_cities, date).otherwise(city),
        "value": col("mean_celsius").cast("double"),
    }
    daily_df = means_df.join(materialize(country_stats_df), "country").withColumns(
        model_columns
    )
    return daily_df.withColumn("shard", pmod(xxhash64("unit"), "shards"))


def fit_city_and_day_effects(
    readings: DataFrame, days_per_shard: int = _DAYS_PER_SHARD
) -> DataFrame:
    """Return the daily mean, least-squares ``fitted_celsius`` and residual for each country, city and date."""
    daily_df = _with_factors_and_shard(
        materialize(daily_means(readings, "country")), days_per_shard
    )
    effects_df = materialize(
        daily_df.select("country", "shard", "unit", "level", "value")
        .groupBy("country", "shard")
        .applyInPandas(_build_shard_equations, _EQUATIONS_SCHEMA)
        .groupBy("country", "level", "other_level")
        .agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
        .groupBy("country")
        .applyInPandas(
            _solve_level_effects, "country string, level string, effect double"
        )
    )
    # A level whose units appear in no other level has no equation; the unit effects absorb its effect.
    level_effect = coalesce("effect", lit(0.0))
    unit_effect = avg(col("value") - level_effect).over(
        Window.partitionBy("country", "unit")
    )
    fitted_df = daily_df.join(effects_df, ["country", "level"], "left").withColumn(
        "fitted_celsius", unit_effect + level_effect
    )
    residual = col("value") - col("fitted_celsius")
    return fitted_df.select(
        "country",
        *DAY_KEY,
        "mean_celsius",
        "fitted_celsius",
        residual.alias("residual_celsius"),
    )
