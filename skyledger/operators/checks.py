"""Declarative data quality checks. Each check returns its violations, and a suite counts them in a single report."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    lower,
    struct,
    unhex,
    when,
    xxhash64,
)

from skyledger.operators.splits import split_by_key_bitmap
from skyledger.schemas import Columns

Tables = Mapping[str, DataFrame]

REPORT_SCHEMA: Columns = {
    "table_name": "string",
    "check_name": "string",
    "column_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}

_MD5_PATTERN = r"\A[0-9a-f]{32}\z"


class ChecksFailed(RuntimeError):
    """Raised when at least one check finds violations."""


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of a named table."""

    name: ClassVar[str]
    table: str
    column: str

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the violations of the rule. An empty result means the check passes."""


class RowCheck(Check):
    """A rule evaluated independently on each row, so multiple checks can share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a condition that is true for rows that violate the rule."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_broken())


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that values are within the inclusive bounds. Nulls pass."""

    name = "in_range"
    low: float
    high: float

    def is_broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


class Unique(Check):
    """Check that non-null values are unique. Each duplicated value is one violation, with its ``occurrences``."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        df = tables[self.table].filter(col(self.column).isNotNull())
        occurrences = F.count("*").alias("occurrences")
        value = col(self.column)
        if df.select(value).dtypes[0][1] != "string":
            return df.groupBy(value).agg(occurrences).filter("occurrences > 1")
        # Only strings with a duplicate hash can be duplicates, so prefilter by hash to avoid shuffling the rest.
        duplicate_hashes_df = (
            df.groupBy(xxhash64(value).alias("hash"))
            .agg(occurrences)
            .filter("occurrences > 1")
        )
        candidates_df, _ = split_by_key_bitmap(
            df, [xxhash64(value)], duplicate_hashes_df.select("hash")
        )
        # Hex digests do not compress in a shuffle, so pack them losslessly into 16 bytes.
        is_digest = value.rlike(_MD5_PATTERN)
        packed_keys = when(is_digest, unhex(value)).alias("digest"), when(
            ~is_digest, value
        ).alias("text")
        duplicates_df = (
            candidates_df.groupBy(*packed_keys)
            .agg(occurrences)
            .filter("occurrences > 1")
        )
        return duplicates_df.select(
            coalesce("text", lower(F.hex("digest"))).alias(self.column), "occurrences"
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in ``parent_column`` of the ``parent`` table."""

    name = "relationships"
    parent: str
    parent_column: str

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys_df = tables[self.parent].select(
            col(self.parent_column).alias(self.column)
        )
        return (
            tables[self.table]
            .filter(col(self.column).isNotNull())
            .join(parent_keys_df, self.column, "left_anti")
        )


def _build_report_rows(
    df: DataFrame, failure_counts: Mapping[Check, Column]
) -> DataFrame:
    report_structs = [
        struct(
            lit(check.table).alias("table_name"),
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            count.alias("failures"),
        )
        for check, count in failure_counts.items()
    ]
    return df.agg(array(*report_structs).alias("lines")).select(inline("lines"))


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one :data:`REPORT_SCHEMA` row per check, even if some fail. Row checks on a table share one scan."""
    report_dfs = [
        _build_report_rows(check.violations(tables), {check: F.count("*")})
        for check in checks
        if not isinstance(check, RowCheck)
    ]
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    for table in sorted({check.table for check in row_checks}):
        failure_counts = {
            check: count_if(check.is_broken())
            for check in row_checks
            if check.table == table
        }
        report_dfs.append(_build_report_rows(tables[table], failure_counts))
    return reduce(DataFrame.unionByName, report_dfs).withColumn(
        "passed", col("failures") == 0
    )


def failed_checks(report_df: DataFrame) -> list[str]:
    """Return a readable message for each failed check in the report."""
    return sorted(
        f"{row.check_name}({row.table_name}.{row.column_name}): {row.failures}"
        for row in report_df.filter(~col("passed")).collect()
    )


def enforce_checks(report_df: DataFrame) -> None:
    """Raise :class:`ChecksFailed` if any check in the report failed."""
    if failure_messages := failed_checks(report_df):
        raise ChecksFailed("; ".join(failure_messages))
