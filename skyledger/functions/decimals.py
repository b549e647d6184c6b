"""Exact decimal statistics, rounded once to two places with ties away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from skyledger.functions import ColumnOrName

MEASURE_TYPE = "decimal(5,2)"
TOTAL_TYPE = "decimal(18,2)"


def exact_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, data_type: str = MEASURE_TYPE
) -> Column:
    """Divide a decimal by an integer and round to two places. Return null if the divisor is zero."""
    return F.round(try_divide(dividend, divisor), 2).cast(data_type)


def exact_mean(value: ColumnOrName, data_type: str = MEASURE_TYPE) -> Column:
    """Return the mean of a group's non-null values. Avoids ``avg``, which can cause double rounding errors."""
    return exact_ratio(F.sum(value), count(value), data_type)


def total(value: ColumnOrName) -> Column:
    """Return the sum of a group's non-null values, or null if there are none."""
    return F.sum(value).cast(TOTAL_TYPE)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of a group's non-null values, or zero if there are none."""
    return coalesce(F.sum(value), lit(0)).cast(TOTAL_TYPE)
