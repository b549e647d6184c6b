"""Retirement job: remove cities that are no longer in the registry from the warehouse and archive their raw rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from skyledger.functions.keys import city_key
from skyledger.models.staging import WRITE_ORDER
from skyledger.plans.build import place_day_table
from skyledger.schemas import HOUR_KEY, RAW_SCHEMA
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.table import Table, partition_by_month
from skyledger.sources.warehouse import Warehouse


def archive_table(warehouse: Warehouse) -> Table:
    """Return the table that holds the unmodified raw rows of all retired cities."""
    return warehouse.table(
        "raw.retired_observations",
        RAW_SCHEMA,
        partition_by_month("observation_month", "observation_time"),
        HOUR_KEY,
    )


def find_unlisted_keys(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each ``city_key`` not in the registry. A registry with no names is assumed invalid and yields no keys."""
    keys = df.select("city_key").dropna().distinct()
    registry_keys = cities.select(city_key("name").alias("city_key")).dropna()
    return (
        keys.filter(lit(False))
        if registry_keys.isEmpty()
        else keys.join(registry_keys, "city_key", "left_anti")
    )


def _count_rows_per_name(raw: DataFrame) -> DataFrame:
    """Return the ``city_key`` and row ``count`` per city name. Aggregates first to avoid hashing every row."""
    return (
        raw.groupBy("city_name")
        .count()
        .select(city_key("city_name").alias("city_key"), "count")
    )


def _archive_retired_rows(warehouse: Warehouse, retired_keys: DataFrame) -> None:
    """Append the retired cities' raw rows to the archive, skipping rows already archived by an interrupted run."""
    archive = archive_table(warehouse)
    write_key = struct(*WRITE_ORDER)
    retired_rows = warehouse.raw.read().join(
        retired_keys, city_key("city_name") == col("city_key"), "left_semi"
    )
    archived_keys = archive.read().select(write_key.alias("archived"))
    archive.append(
        retired_rows.join(archived_keys, write_key == col("archived"), "left_anti")
    )
    archive.register()


@scratch_scope()
def retire_cities(
    warehouse: Warehouse,
    cities: DataFrame,
    on_progress: Callable[[str], None] = lambda step: None,
) -> None:
    """Move the raw rows of every unregistered city key to the archive and delete the key from the published marts.

    As in the marts, names are matched ignoring case and surrounding spaces. Rows without a name are kept. Mart rows
    are independent across keys, so the result matches a full rebuild. The job is resumable and idempotent because
    rows are archived before they are deleted and keys are deleted from the dimension last. ``on_progress`` is called
    with the name of each completed step.
    """
    warehouse.create()
    for table in warehouse.mart_tables:
        table.finish_swap()
    published_keys = warehouse.read_marts().dimension.select("city_key")
    raw_keys = _count_rows_per_name(warehouse.raw.read()).select("city_key")
    retired_keys = materialize(
        find_unlisted_keys(raw_keys.union(published_keys), cities)
    )
    if retired_keys.isEmpty():
        return

    _archive_retired_rows(warehouse, retired_keys)
    on_progress("archive")
    warehouse.raw.remove_rows(city_key("city_name"), retired_keys)
    warehouse.raw.register()
    on_progress("raw")
    place_day_table(warehouse).remove_rows(col("city_key"), retired_keys)
    for step, mart in {
        "facts": warehouse.facts,
        "daily": warehouse.daily,
        "dimension": warehouse.dimension,
    }.items():
        mart.remove_rows(col("city_key"), retired_keys)
        mart.register()
        on_progress(step)


def retirement_report(warehouse: Warehouse, cities: DataFrame) -> DataFrame:
    """Return each city key's ``retired`` flag and its row counts in the raw table, the archive and each mart."""
    marts = warehouse.read_marts()
    counts = {
        "raw_rows": _count_rows_per_name(warehouse.raw.read()),
        "archived_rows": _count_rows_per_name(archive_table(warehouse).read()),
        "dimension_rows": marts.dimension.groupBy("city_key").count(),
        "fact_rows": marts.facts.groupBy("city_key").count(),
        "daily_rows": marts.daily.groupBy("city_key").count(),
    }
    all_counts = reduce(
        DataFrame.unionByName,
        (df.withColumn("layer", lit(name)) for name, df in counts.items()),
    )
    layer_totals = (
        F.sum(when(col("layer") == name, col("count")).otherwise(0)).alias(name)
        for name in counts
    )
    counts_by_key = materialize(
        all_counts.dropna().groupBy("city_key").agg(*layer_totals)
    )
    retired_keys = find_unlisted_keys(counts_by_key, cities).withColumn(
        "retired", lit(True)
    )
    return (
        counts_by_key.join(retired_keys, "city_key", "left")
        .fillna({"retired": False})
        .select("city_key", "retired", *counts)
    )
