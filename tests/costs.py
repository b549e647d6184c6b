"""Helpers for measuring the cost of a query or job from its executed plan metrics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.rows import at, make_observation


def _walk_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan_nodes(node.children().apply(index))


def metric(rows: DataFrame, operator: str, metric_name: str) -> list[int]:
    """Execute the DataFrame and return the named metric for each plan node matching ``operator``."""
    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes = _walk_plan_nodes(execution.executedPlan())
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName() == operator
    ]


def shuffled_rows(rows: DataFrame) -> int:
    return sum(metric(rows, "Exchange", "shuffleRecordsWritten"))


def shuffled_columns(rows: DataFrame) -> set[str]:
    nodes = _walk_plan_nodes(rows._jdf.queryExecution().executedPlan())
    return {
        name
        for node in nodes
        if node.nodeName() == "Exchange"
        for name in node.schema().fieldNames()
    }


@contextmanager
def rows_shuffled_into(
    folder: str, measure: Callable[[DataFrame], object] = shuffled_rows
) -> Iterator[list]:
    """Record ``measure`` (shuffled row count by default) for each Parquet write whose path contains ``folder``."""
    measurements = []
    original_parquet = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        if folder in path:
            measurements.append(measure(writer._df))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield measurements


def make_hourly_city_records(cities: int = 20, hours: int = 24) -> list[dict]:
    """Build one synthetic record per city and hour, for cities named ``City 0``, ``City 1`` and so on."""
    return [
        make_observation(
            city_name=f"City {city_index}",
            observation_time=at(hour),
            temperature_2m=city_index + hour % 7,
        )
        for city_index in range(cities)
        for hour in range(hours)
    ]
