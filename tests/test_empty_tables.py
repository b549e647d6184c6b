"""Test that training, iterative and sketch-based queries handle the empty tables of a new warehouse."""

import pytest

from skyledger.cli import discover_queries
from tests.rows import write_tables

_PREFIXES = (
    "learn_",
    "fit_",
    "approx_",
    "nearest_",
    "cluster_",
    "track_",
    "city_and_day_",
    "homogenize_",
)
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith(_PREFIXES)
}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
