"""The build job: publish the staged view and the three marts, as a full refresh or incrementally after a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from skyledger.functions.clock import to_local_date
from skyledger.functions.decimals import total
from skyledger.functions.keys import city_key, daily_key
from skyledger.models.marts import (
    daily_summary,
    city_dimension_from_days,
    hourly_facts,
    place_days,
)
from skyledger.models.staging import (
    STAGED_COLUMNS,
    clean_observations,
    current_writes_sql,
    enrich_observations,
)
from skyledger.operators.checks import Tables
from skyledger.operators.splits import split_by_key_bitmap
from skyledger.plans.layout import read_current
from skyledger.schemas import DAY_KEY, DIMENSION_SCHEMA
from skyledger.sources.files import get_size_bytes
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.table import PARTITION_BY_OBSERVATION_MONTH, Table
from skyledger.sources.warehouse import Warehouse

_CITY_DAY_KEY = ["city_key", "observation_date"]

# About a million places. Only their names and keys are broadcast.
_BROADCAST_DIMENSION_BYTES = 32 << 20


def _read_staged(warehouse: Warehouse, dates: Sequence[str] | None = None) -> DataFrame:
    return clean_observations(
        read_current(warehouse.raw, dates)
        if warehouse.keeps_history
        else warehouse.raw.read(dates)
    )


def publish_staged(warehouse: Warehouse) -> None:
    """Publish the staged layer as a view over the raw table."""
    warehouse.create()
    source = (
        current_writes_sql(warehouse.raw.name)
        if warehouse.keeps_history
        else warehouse.raw.name
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.staged_view} AS SELECT {', '.join(STAGED_COLUMNS)} FROM {source}"
    )


def place_day_table(warehouse: Warehouse) -> Table:
    """Return the intermediate table with one row per place and date.

    Incremental updates use it to recompute the dimension without reading hourly rows for other dates.
    """
    columns = {
        name: data_type
        for name, data_type in DIMENSION_SCHEMA.items()
        if name != "total_days_tracked"
    }
    columns["observation_date"] = "date"
    return warehouse.table(
        "intermediate.place_days",
        columns,
        PARTITION_BY_OBSERVATION_MONTH,
        _CITY_DAY_KEY,
    )


def _build_keyed_place_days(staged: DataFrame) -> DataFrame:
    return place_days(staged).withColumn("city_key", city_key("city_name"))


def _repartition_and_add_keys(table: Table, daily_rows: DataFrame) -> DataFrame:
    """Repartition daily rows for the table. Hash keys are added after the shuffle because digests do not compress."""
    key_columns = {
        "city_key": city_key("city_name"),
        "daily_summary_key": daily_key(*DAY_KEY),
    }
    return table.arrange(daily_rows).withColumns(key_columns).select(*table.columns)


def publish_dimension(warehouse: Warehouse) -> None:
    """Overwrite the city dimension."""
    day_table = place_day_table(warehouse)
    day_table.replace(
        _repartition_and_add_keys(
            day_table, _build_keyed_place_days(_read_staged(warehouse))
        ),
        arranged=True,
    )
    warehouse.dimension.publish(city_dimension_from_days(day_table.read()))


def publish_facts(warehouse: Warehouse) -> None:
    """Overwrite the hourly facts, using the published dimension.

    The raw table is already partitioned by date, so hourly rows are not shuffled if the dimension can be broadcast.
    """
    path = warehouse.dimension.path
    dimension = warehouse.dimension.read()
    can_broadcast = (
        warehouse.dimension.is_published()
        and get_size_bytes(warehouse.spark, path) <= _BROADCAST_DIMENSION_BYTES
    )
    facts = hourly_facts(
        enrich_observations(_read_staged(warehouse)),
        broadcast(dimension) if can_broadcast else dimension,
    )
    warehouse.facts.publish(facts, arranged=can_broadcast)


def publish_daily(warehouse: Warehouse) -> None:
    """Overwrite the daily summary. The published facts are sorted by city, so tasks aggregate before the shuffle."""
    summary = _repartition_and_add_keys(
        warehouse.daily, daily_summary(warehouse.facts.read())
    )
    warehouse.daily.publish(summary, arranged=True)


BUILD_STEPS = {
    "staged": publish_staged,
    "dimension": publish_dimension,
    "facts": publish_facts,
    "daily": publish_daily,
}


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild every layer from the raw table."""
    for step in BUILD_STEPS.values():
        step(warehouse)


def read_published_layers(warehouse: Warehouse) -> Tables:
    """Return the staged view and the three published marts, keyed by the names that the checks use."""
    marts = warehouse.read_marts()
    if not warehouse.spark.catalog.tableExists(warehouse.staged_view):
        publish_staged(warehouse)
    staged = warehouse.spark.table(warehouse.staged_view)
    return {
        "staged": staged,
        "dimension": marts.dimension,
        "fact": marts.facts,
        "daily": marts.daily,
    }


def reconcile(layers: Tables) -> DataFrame:
    """Return each layer's row count and the daily summary totals per city key, to verify that no data was lost."""
    counts = (
        layers["staged"]
        .groupBy(city_key("city_name").alias("city_key"))
        .agg(count("*").alias("staged_rows"))
    )
    for name in ("dimension", "fact"):
        layer_counts = (
            layers[name].groupBy("city_key").agg(count("*").alias(f"{name}_rows"))
        )
        counts = counts.join(layer_counts, "city_key", "full")
    daily_by_city = layers["daily"].groupBy("city_key")
    summary_totals = daily_by_city.agg(
        count("*").alias("daily_rows"),
        F.sum("total_hourly_records").alias("summarized_records"),
        total("total_precipitation_mm").alias("total_precipitation_mm"),
    )
    return counts.join(summary_totals, "city_key", "full")


@scratch_scope()
def update_marts(warehouse: Warehouse, written_keys: DataFrame) -> None:
    """Incrementally update the published marts with the raw rows that a load wrote, leaving other cities unchanged.

    Only the written days are recomputed, unless a city key gained a dimension row: that fans out its older facts
    too, so all its days are recomputed. The dimension is written last, so an interrupted update is safe to retry.
    """
    for table in warehouse.mart_tables:
        table.finish_swap()
    marts = warehouse.read_marts()
    day_table = place_day_table(warehouse)
    written_days = written_keys.select(
        "city_name", to_local_date("observation_time").alias("observation_date")
    ).distinct()
    affected_days = materialize(
        written_days.select(city_key("city_name").alias("city_key"), "observation_date")
    )
    if not (affected_dates := _collect_dates(affected_days)):
        return

    if day_table.is_published():
        recomputed_days = _build_keyed_place_days(
            _filter_staged_to_scope(
                _read_staged(warehouse, affected_dates), affected_days
            )
        )
        day_table.replace_rows(
            recomputed_days, affected_days, day_table.partitions_of(affected_days)
        )
    else:
        day_table.replace(_build_keyed_place_days(_read_staged(warehouse)))
    dimension_updates = materialize(
        city_dimension_from_days(
            day_table.read().join(affected_days, "city_key", "left_semi")
        )
    )
    changed_counts = (
        dimension_updates.groupBy("city_key")
        .count()
        .subtract(marts.dimension.groupBy("city_key").count())
    )
    fan_out_days = marts.daily.join(changed_counts, "city_key", "left_semi").select(
        *_CITY_DAY_KEY
    )
    scope = materialize(affected_days.unionByName(fan_out_days).distinct())

    dates = _collect_dates(scope)
    warehouse.facts.replace_rows(
        hourly_facts(
            enrich_observations(
                _filter_staged_to_scope(_read_staged(warehouse, dates), scope)
            ),
            dimension_updates,
        ),
        scope,
        dates,
    )
    new_facts = _filter_to_scope(warehouse.facts.read(dates), scope)
    warehouse.daily.replace_rows(
        daily_summary(new_facts), scope, warehouse.daily.partitions_of(scope)
    )
    warehouse.dimension.replace(
        marts.dimension.join(dimension_updates, "city_key", "left_anti").unionByName(
            dimension_updates
        )
    )
    warehouse.create()
    for table in warehouse.mart_tables:
        table.register()


def _collect_dates(city_days: DataFrame) -> list[str]:
    return [
        date
        for (date,) in city_days.select(col("observation_date").cast("string"))
        .distinct()
        .collect()
    ]


def _filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    candidates, _ = split_by_key_bitmap(df, scope.columns, scope)
    return candidates.join(scope, scope.columns, "left_semi")


def _filter_staged_to_scope(staged: DataFrame, scope: DataFrame) -> DataFrame:
    return _filter_to_scope(staged.withColumn("city_key", city_key("city_name")), scope)
