"""End-to-end batch jobs over the tables in a data directory.

Each job writes to the given ``warehouse``, or to a temporary one by default, and returns the stored result.
"""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from skyledger.models import marts, staging
from skyledger.models.queries import stage_observations
from skyledger.operators.checks import failed_checks
from skyledger.operators.upsert import with_change_type
from skyledger.plans import build, load, quarantine, retire
from skyledger.plans.check import check_layers
from skyledger.plans.compact import compact
from skyledger.plans.drills import run_until
from skyledger.plans.outcomes import judge_runs
from skyledger.plans.poll import poll_forecasts
from skyledger.plans.refresh import refresh
from skyledger.plans.run_log import RunLog
from skyledger.quality.suite import materialize_layers
from skyledger.schemas import DAILY_SCHEMA, DAY_KEY, DIMENSION_SCHEMA
from skyledger.sources import inputs
from skyledger.sources.scratch import materialize, create_scratch_folder
from skyledger.sources.service import ForecastService
from skyledger.sources.warehouse import Marts, Warehouse


def seeded_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> Warehouse:
    """Return the warehouse, seeding its raw table from the landing table if the raw table is empty."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load.seed_raw(warehouse, inputs.observations.read(spark, data_dir))
    return warehouse


def _with_count(
    df: DataFrame, detail_df: DataFrame, join_keys: list[str], count_column: str
) -> DataFrame:
    counts = detail_df.groupBy(*join_keys).agg(count("*").alias(count_column))
    return df.join(counts, join_keys, "left").fillna({count_column: 0})


def fetch_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    service: ForecastService | None = None,
    landing_path: str | None = None,
) -> DataFrame:
    """Poll the forecast service for every registered city, write the attempts to ``landing_path`` and return them."""
    landing_path = landing_path or f"{create_scratch_folder(spark)}/responses"
    return poll_forecasts(
        spark,
        landing_path,
        service or ForecastService(),
        inputs.cities.read(spark, data_dir),
    )


def validate_payloads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the recorded responses, quarantine malformed ones and return each response's status."""
    return quarantine.quarantine_responses(
        warehouse or Warehouse.temporary(spark), inputs.responses.read(spark, data_dir)
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the records that would abort their load and return their validation errors."""
    return quarantine.quarantine_records(
        warehouse or Warehouse.temporary(spark), inputs.records.read(spark, data_dir)
    )


def extract_and_load_raw(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the recorded responses and return the raw table. Each load is all-or-nothing."""
    warehouse = seeded_warehouse(spark, data_dir, warehouse)
    load.load_responses(
        warehouse,
        inputs.responses.read(spark, data_dir),
        inputs.cities.read(spark, data_dir),
    )
    return warehouse.raw.read()


def scheduled_run_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Evaluate each recorded six-hour run and return its outcome per registered city and whether it failed."""
    responses = inputs.responses.read(spark, data_dir)
    cities = inputs.cities.read(spark, data_dir)
    return judge_runs(warehouse or Warehouse.temporary(spark), responses, cities)


def upsert_raw_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the pending records and return the raw table. Each load is all-or-nothing."""
    warehouse = seeded_warehouse(spark, data_dir, warehouse)
    load.load_records(warehouse, inputs.records.read(spark, data_dir))
    return warehouse.raw.read()


def load_into_empty_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the pending records into a new warehouse and return the insert and update counts per load."""
    result = load.load_records(
        warehouse or Warehouse.temporary(spark), inputs.records.read(spark, data_dir)
    )
    return result.report.drop("reason")


def compact_raw_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact the landing table by date, dropping superseded rows, and return control totals per date."""
    return compact(
        warehouse or Warehouse.temporary(spark),
        inputs.observations.read(spark, data_dir),
    )


def rebuild_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the staging view and the three marts, and return their row counts per city key."""
    warehouse = seeded_warehouse(spark, data_dir, warehouse)
    build.build_marts(warehouse)
    return build.reconcile(build.read_published_layers(warehouse))


def retire_unlisted_cities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the full landing table, publish the marts and retire cities that are no longer in the registry.

    Returns the resulting row counts per city key in the raw table, the archive and the marts.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    cities = inputs.cities.read(spark, data_dir)
    load.seed_raw(
        warehouse, inputs.observations.read(spark, data_dir), keep_history=True
    )
    build.build_marts(warehouse)
    retire.retire_cities(warehouse, cities)
    return retire.retirement_report(warehouse, cities)


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the marts, load the pending records and incrementally update the affected mart rows.

    Returns the daily summary with each row's change type in the ``change`` column.
    """
    warehouse = seeded_warehouse(spark, data_dir, warehouse)
    build.build_marts(warehouse)
    previous_daily = materialize(warehouse.daily.read())
    build.update_marts(
        warehouse,
        load.load_records(warehouse, inputs.records.read(spark, data_dir)).written_keys,
    )
    return with_change_type(warehouse.daily.read(), previous_daily, DAY_KEY)


def run_quality_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the layers derived from the landing table before they are published, and return the stored report."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return check_layers(
        warehouse,
        materialize_layers(stage_observations(spark, data_dir)),
        RunLog(warehouse),
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the recorded responses, rebuild and run checks. Return the daily summary with the failed check count."""
    warehouse = seeded_warehouse(spark, data_dir, warehouse)
    responses = inputs.responses.read(spark, data_dir)
    cities = inputs.cities.read(spark, data_dir)
    report = refresh(
        warehouse, partial(load.load_responses, responses=responses, cities=cities)
    )
    return warehouse.daily.read().withColumn(
        "failed_checks", lit(len(failed_checks(report)))
    )


def resume_refresh_after_stop(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test recovery by interrupting and resuming a refresh of the pending records after the load and dimension steps.

    Returns the final dimension with the fact and daily row counts for each key.
    """
    warehouse = seeded_warehouse(spark, data_dir, warehouse)
    load_pending = partial(
        load.load_records, records=inputs.records.read(spark, data_dir)
    )
    run_refresh = partial(refresh, warehouse, load_pending, RunLog(warehouse).run_id)
    run_until("load", run_refresh)
    run_until("dimension", run_refresh)
    run_refresh()
    dimension, facts, daily = warehouse.read_marts()
    with_fact_counts = _with_count(dimension, facts, ["city_key"], "fact_rows")
    return _with_count(with_fact_counts, daily, ["city_key"], "daily_rows").select(
        *DIMENSION_SCHEMA, "fact_rows", "daily_rows"
    )
