"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.statements import load_statement
from tests.rows import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples, using Arrow so that the system time zone does not affect wall-clock times."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        _sort_rows(tuples(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named reference SQL statement."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_statement(name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(tuples(actual), tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}
