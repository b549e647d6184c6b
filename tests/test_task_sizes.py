"""Test that larger tables increase task count rather than task size, even in a session not tuned for weather tables."""

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.cli import discover_queries
from skyledger.operators import nearest
from skyledger.quality.suite import materialize_layers
from skyledger.sources import inputs, sizing
from skyledger.spatial.places import nearest_cities
from tests.compare import assert_same_rows
from tests.costs import make_hourly_city_records
from tests.rows import write_tables


@pytest.fixture
def plain_session(spark, monkeypatch):
    """Return a session that defaults to one task for a small table, with the library's task sizes scaled down to match."""
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    for config_key in sizing.TASK_SIZES:
        session.conf.unset(config_key)
        monkeypatch.setitem(sizing.TASK_SIZES, config_key, "2k")
    return session


@pytest.fixture
def hours_dir(tmp_path) -> str:
    return write_tables(tmp_path, weather_observations=make_hourly_city_records(100))


def tasks(df) -> int:
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def test_rolling_metrics_use_multiple_tasks(plain_session, hours_dir):
    assert (
        tasks(discover_queries()["rolling_24h_metrics"](plain_session, hours_dir)) > 1
    )


def test_stuck_temperature_runs_use_multiple_tasks(plain_session, hours_dir):
    assert (
        tasks(discover_queries()["stuck_temperature_runs"](plain_session, hours_dir))
        > 1
    )


def test_large_table_increases_initial_shuffle_partitions(
    plain_session, hours_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_PARTITION", 1000)
    enriched_df = discover_queries()["enrich_hourly_metrics"](plain_session, hours_dir)
    assert tasks(enriched_df) > int(
        plain_session.conf.get("spark.sql.shuffle.partitions")
    )


def test_observation_scan_uses_small_splits_unless_size_is_configured(
    plain_session, hours_dir
):
    assert tasks(inputs.observations.read(plain_session, hours_dir)) > 1
    plain_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert tasks(inputs.observations.read(plain_session, hours_dir)) == 1


def test_quality_check_layers_are_materialized_by_multiple_tasks(
    plain_session, hours_dir
):
    layers = materialize_layers(
        discover_queries()["stage_observations"](plain_session, hours_dir)
    )
    assert len(layers["staged"].inputFiles()) > 1


def test_multilevel_grid_indexing_limits_rows_per_partition(spark, monkeypatch):
    max_partition_sizes = []
    original_in_cubes = nearest._in_cubes

    def in_cubes_spy(points, levels):
        indexed_df = original_in_cubes(points, levels)
        max_partition_sizes.append(
            max(
                row_count
                for _, row_count in indexed_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
        )
        return indexed_df

    monkeypatch.setattr(nearest, "_in_cubes", in_cubes_spy)
    # Synthetic pairs of cities along the equator, each pair far from the next.
    cities_df = spark.range(10_000).selectExpr(
        "id AS city_id",
        "0D AS latitude",
        "(id div 2) * 0.03D + id % 2 * 0.001D AS longitude",
    )
    neighbours_df = nearest_cities(cities_df, 1).select("city_id", "neighbour_id")
    assert_same_rows(
        neighbours_df, [(city_id, city_id ^ 1) for city_id in range(10_000)]
    )
    assert max(max_partition_sizes) <= 100_000
