"""Per-country least-squares regression of apparent temperature."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pandas_udf

from skyledger.schemas import to_ddl

_VARIABLES = (
    "temperature_celsius",
    "relative_humidity_2m",
    "wind_speed_10m",
    "apparent_temperature",
)
_FIT_COLUMNS = ("intercept", "per_degree", "per_humidity_point", "per_kmh", "rmse")

# Upper-triangle indices of the Gram matrix, over the intercept term followed by the variables.
_VARIABLE_INDEX_PAIRS = list(
    combinations_with_replacement(range(len(_VARIABLES) + 1), 2)
)


def _solve_normal_equations(sums: list) -> list[float | None]:
    """Return the coefficients and RMSE from the sums of products.

    Exact fractions distinguish a singular system from an ill-conditioned one.
    """
    size = len(_VARIABLES)
    matrix = [[Fraction(0)] * (size + 1) for _ in range(size + 1)]
    for (i, j), value in zip(_VARIABLE_INDEX_PAIRS, sums, strict=True):
        matrix[i][j] = matrix[j][i] = Fraction(value)
    scaled_count = matrix[0][0]
    for k in range(size):
        if not matrix[k][k]:
            return [None] * len(_FIT_COLUMNS)
        pivot_row = [value / matrix[k][k] for value in matrix[k]]
        matrix = [
            [
                value - row[k] * entry
                for value, entry in zip(row, pivot_row, strict=True)
            ]
            for row in matrix
        ]
        matrix[k] = pivot_row
    *coefficients, squared_error = (row[-1] for row in matrix)
    return [*map(float, coefficients), math.sqrt(squared_error / scaled_count)]


def _solve_normal_equations_batch(sums: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(_solve_normal_equations, sums), columns=list(_FIT_COLUMNS))


def fit_apparent_temperature_by_country(
    readings: DataFrame, min_samples: int = 100
) -> DataFrame:
    """Regress apparent temperature on temperature, humidity and wind; the fit is null if the system is singular.

    Spark aggregates each country, regardless of size, to fifteen exact sums. Only those are passed to Python.
    """
    scaled_cols = [(col(name) * 100).cast("bigint").alias(name) for name in _VARIABLES]
    terms = [lit(100), *map(col, _VARIABLES)]
    sums = array(
        *(
            F.sum((terms[i] * terms[j]).cast("decimal(18,0)"))
            for i, j in _VARIABLE_INDEX_PAIRS
        )
    )
    solve_udf = pandas_udf(
        _solve_normal_equations_batch, to_ddl(dict.fromkeys(_FIT_COLUMNS, "double"))
    )
    return (
        readings.select("country", *scaled_cols)
        .dropna(subset=list(_VARIABLES))
        .groupBy("country")
        .agg(count("*").alias("samples"), sums.alias("sums"))
        .where(col("samples") >= min_samples)
        .withColumn("fit", solve_udf("sums"))
        .select("country", "samples", "fit.*")
    )
