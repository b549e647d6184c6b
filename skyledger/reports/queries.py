"""Dashboard queries. Each reads the published marts if a ``warehouse`` is given, and the landing table otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from skyledger.models import marts, staging
from skyledger.models.queries import (
    build_city_dimension,
    build_daily_summary,
    stage_observations,
)
from skyledger.reports import dashboard
from skyledger.sources import inputs
from skyledger.sources.warehouse import Warehouse


def _get_daily_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    return (
        warehouse.read_marts().daily
        if warehouse
        else build_daily_summary(spark, data_dir)
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the metrics for the dashboard's four KPI cards, plus the uncapped fact count."""
    dimension = (
        warehouse.read_marts().dimension
        if warehouse
        else build_city_dimension(spark, data_dir)
    )
    return dashboard.build_kpis(
        dimension, _get_daily_summary(spark, data_dir, warehouse)
    )


def city_filter_names(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ordered city filter options. The summary is not built, as rows with a valid key give the same names."""
    if warehouse:
        return dashboard.city_names(warehouse.read_marts().dimension)
    keyed_observations = inputs.observations.read(spark, data_dir).filter(
        staging.has_key()
    )
    return dashboard.city_names(
        keyed_observations.select(trim("city_name").alias("city_name"))
    )


def temperature_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the mean temperature per city and day for each saved selection."""
    series = dashboard.temperature_series(
        _get_daily_summary(spark, data_dir, warehouse)
    )
    return dashboard.join_selections(series, inputs.selections.read(spark, data_dir))


def precipitation_by_city(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the total precipitation per city for each saved selection."""
    totals = dashboard.precipitation_by_city(
        _get_daily_summary(spark, data_dir, warehouse)
    )
    return dashboard.join_selections(totals, inputs.selections.read(spark, data_dir))


def peak_wind_by_city(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the maximum hourly wind speed per city for each saved selection."""
    peaks = dashboard.peak_wind_by_city(_get_daily_summary(spark, data_dir, warehouse))
    return dashboard.join_selections(peaks, inputs.selections.read(spark, data_dir))


def daily_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the daily summary with row numbers for pagination, latest date first."""
    return dashboard.daily_report(_get_daily_summary(spark, data_dir, warehouse))
