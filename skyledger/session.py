"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from skyledger.sources.sizing import TASK_SIZES

SETTINGS = {
    **TASK_SIZES,
    # Broadcast hints are only used on inputs of bounded size. Elsewhere AQE picks the join and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression dominates the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streams rerun the same plans; these two settings let their generated code be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "skyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the defaults, overridden by ``settings``. Resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
