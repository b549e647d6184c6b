"""Test Hilbert keys against the curve's adjacency property, and nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.hilbert import hilbert_keys
from skyledger.llm.neighbours import SearchConfig, find_nearest_neighbours
from skyledger.sources.scratch import create_small_dataframe
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import stored, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, list(rows), {"vec_id": "bigint", "embedding": "array<double>"}
    ).repartition(3)


def find_neighbours_brute_force(vectors, query_ids, count=10):
    neighbours = []
    for query_id in query_ids:
        by_distance = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        )
        candidates = [
            (vec_id, score) for score, vec_id in by_distance if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, *candidate)
            for rank, candidate in enumerate(candidates[:count], 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_small_window_meets_recall_target_on_low_rank_data(spark, many_partitions):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 48)) + rng.normal(
        0, 0.05, (6000, 48)
    )
    vectors = dict(enumerate(matrix.tolist()))
    df = make_embeddings_df(spark, vectors.items())
    actual = tuples(
        find_nearest_neighbours(
            df,
            df.filter("vec_id % 100 = 0"),
            search=SearchConfig(window=40, block_size=500),
        )
    )
    assert (
        recall(actual, find_neighbours_brute_force(vectors, range(0, 6000, 100))) >= 0.9
    )


def test_handles_ties_duplicates_and_invalid_rows(spark, many_partitions):
    vectors = {
        vec_id: [float(x), float(y)]
        for vec_id, (x, y) in enumerate(product(range(1, 6), range(5)))
    }
    vectors |= dict.fromkeys(range(100, 400), [3.0, 2.0])
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, [3.0, 2.5]),
        *enumerate(invalid_vectors, 500),
        (600, [9.0]),
    ]
    vectors[600] = [9.0, 0.0]
    rows = with_conflicting_columns(make_embeddings_df(spark, rows))
    result_df = find_nearest_neighbours(
        rows, rows, search=SearchConfig(window=30, block_size=7)
    )
    assert_same_rows(result_df, find_neighbours_brute_force(vectors, vectors))


def test_handles_few_or_no_candidates_and_external_queries(spark):
    corpus_df = make_embeddings_df(spark, [(1, [3.0, 4.0]), (2, [3.0, 5.0])])
    external_df = make_embeddings_df(spark, [(9, [6.0, 0.0])])
    assert_same_rows(
        find_nearest_neighbours(corpus_df, external_df),
        [(9, 1, 1, 5.0), (9, 2, 2, math.sqrt(34))],
    )
    for vectors_df, queries_df in (
        (external_df, external_df),
        (make_embeddings_df(spark, []), corpus_df),
        (make_embeddings_df(spark, []), make_embeddings_df(spark, [])),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []


def test_query_meets_recall_target_and_ranks_by_exact_distance(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in stored(data_dir, "embeddings").to_pylist()
    }
    result_df = queries.nearest_embeddings(spark, data_dir)
    actual = sorted(tuples(result_df))
    expected = find_neighbours_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in expected
    ) and recall(actual, expected) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-12)
        for a, _, b, score in actual
    )
