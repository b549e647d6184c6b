"""Tests comparing generic operators with brute-force results on inputs that cross block and partition boundaries."""

import math
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.clock import DAY, HOUR, MINUTE
from skyledger.operators.components import with_component
from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.similarity import approximate_nearest, nearest_in_pivot_tree
from skyledger.operators.upsert import upsert, with_surrogate_ids
from skyledger.operators.windows import (
    trailing,
    value_at,
    with_window_aggregates,
    with_trailing_aggregates,
)
from tests.compare import assert_same_rows, connected_components, tuples
from tests.rows import at


def table(spark, column_names: str, rows):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_names.split(), row, strict=True)) for row in rows]
    )
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def generate_state_series(seed: int) -> list[tuple]:
    """Generate (key, time, tiebreaker, state) rows with long and short runs and many duplicate timestamps."""
    rng, rows = random.Random(seed), []
    for key, stay_probability in (("steady", 0.98), ("mixed", 0.6), ("restless", 0.0)):
        minute, state = 0, None
        for sequence_number in range(300):
            minute += rng.choice([0, 0, 1, 2, 7] + [25] * (key != "steady"))
            state = (
                state if rng.random() < stay_probability else rng.choice([None, 1, 2])
            )
            rows.append((key, at(minutes=minute), sequence_number, state))
    return rows


def expected_state_runs(rows: list[tuple]) -> list[tuple]:
    expected = []
    for key, key_rows in groupby(rows, key=lambda row: row[0]):
        runs = []
        for _, time, sequence_number, state in key_rows:
            if (
                not runs
                or runs[-1]["state"] != state
                or time - runs[-1]["times"][-1] > 10 * MINUTE
            ):
                runs.append({"state": state, "times": [], "total": 0})
            runs[-1]["times"].append(time)
            runs[-1]["total"] += sequence_number
        ends, starts = [None] + [run["times"][-1] for run in runs], [
            run["times"][0] for run in runs
        ] + [None]
        expected += [
            (
                key,
                run["state"],
                starts[n],
                ends[n + 1],
                len(run["times"]),
                run["total"],
                ends[n],
                starts[n + 1],
                n + 1,
            )
            for n, run in enumerate(runs)
        ]
    return expected


def test_window_frames_cross_block_boundaries_even_when_longer_than_a_block(spark):
    values = {at(hour): hour for hour in random.Random(0).sample(range(1000), 500)}
    window_specs = {
        "sum": trailing(F.sum("value"), 10 * DAY),
        "later": value_at("value", 2 * HOUR),
    }
    result_df = with_window_aggregates(
        table(spark, "time value", values.items()), [], "time", window_specs
    )
    expected = [
        (
            time,
            value,
            sum(v for t, v in values.items() if time - 10 * DAY < t <= time),
            values.get(time + 2 * HOUR),
        )
        for time, value in values.items()
    ]
    assert_same_rows(result_df, expected)


def test_global_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    numbered_df = with_global_row_number(spark.range(5000).repartition(7), [desc("id")])
    assert_same_rows(numbered_df, [(i, 5000 - i) for i in range(5000)])


def test_upsert_updates_only_specified_columns_even_with_null(spark):
    existing_df = table(spark, "key kept value", [(1, None, 10), (2, "old", 20)])
    batch_df = table(spark, "key kept value", [(1, "new", None), (3, "new", 30)])
    assert_same_rows(
        upsert(existing_df, batch_df, ["key"], ["value"]),
        [(1, None, None), (2, "old", 20), (3, "new", 30)],
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(200_000).toDF("key")
    ids = dict(tuples(with_surrogate_ids(df, ["key"], after=77)))
    assert len(set(ids.values())) == len(ids) and min(ids.values()) > 77
    assert dict(tuples(with_surrogate_ids(df.repartition(3), ["key"], after=77))) == ids


@pytest.mark.parametrize("task_edges", [0, 300, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, many_partitions, task_edges
):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**61), 2**61), 3000)
    path_nodes = nodes[:1000]
    star_nodes = nodes[1000:2000]
    random_nodes = nodes[2000:]
    edges = list(zip(path_nodes, path_nodes[1:], strict=False)) + [
        (star_nodes[0], node) for node in star_nodes
    ]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(500)]
    components = with_component(
        table(spark, "node", zip(nodes)), "node", table(spark, "a b", edges), task_edges
    ).toPandas()
    assert set(
        components.groupby("component")["node"].agg(frozenset)
    ) == connected_components(nodes, edges)


@pytest.mark.parametrize("tolerance", [1.0, 1.25])
def test_approximate_nearest_matches_are_within_tolerance(spark, tolerance):
    rng = np.random.default_rng(0)
    corpus = np.vstack([rng.normal(size=(400, 6)), np.zeros((200, 6))])
    queries = np.vstack(
        [rng.normal(size=(100, 6)), np.zeros((50, 6)), np.full((1, 6), 50.0)]
    )
    input_dfs = [
        table(spark, "id vector", enumerate(vectors.tolist()))
        for vectors in (queries, corpus)
    ]
    matches = approximate_nearest(*input_dfs, tolerance, rows_per_shard=25).toPandas()
    assert sorted(matches["id"]) == list(range(len(queries)))
    for row in matches.itertuples():
        distances = np.linalg.norm(corpus - queries[row.id], axis=1)
        assert math.isclose(row.distance, distances[row.match])
        assert row.distance <= tolerance * distances.min() + 1e-9


def test_deep_pivot_tree_finds_near_optimal_matches_for_random_vectors(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    corpus = np.vstack([rng.normal(size=(8000, 24)), np.ones((4000, 24))])
    queries = rng.normal(size=(200, 24))
    input_dfs = [
        table(spark, "id vector", enumerate(vectors.tolist()))
        for vectors in (queries, corpus)
    ]
    matches = nearest_in_pivot_tree(*input_dfs, fan_out=16).toPandas().sort_values("id")
    distances = np.array([np.linalg.norm(corpus - query, axis=1) for query in queries])
    assert matches.distance.tolist() == pytest.approx(
        distances[np.arange(200), matches.match]
    )
    assert np.mean(matches.distance <= 1.25 * distances.min(axis=1)) >= 0.95


def test_trailing_aggregates_match_sliding_window_frames(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (key, at(rng.randrange(-900, 900) / 2), rng.choice([None, *range(50)]))
        for key in "ab" * 400
    ]
    rows = table(spark, "key time value", rows)
    aggregates = (count, F.sum, F.min, F.max)
    aggregate_specs = {
        aggregate.__name__: (aggregate, "value") for aggregate in aggregates
    }
    window_specs = {
        aggregate.__name__: trailing(aggregate("value"), DAY)
        for aggregate in aggregates
    }
    assert_same_rows(
        with_trailing_aggregates(rows, ["key"], "time", DAY, aggregate_specs),
        with_window_aggregates(rows, ["key"], "time", window_specs),
    )


def test_trailing_aggregates_handle_per_second_readings(spark):
    df = spark.range(200_000).selectExpr(
        "id", "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS time"
    )
    result_df = with_trailing_aggregates(df, [], "time", DAY, {"oldest": (F.min, "id")})
    assert result_df.where("oldest = greatest(id - 86399, 0)").count() == 200_000
