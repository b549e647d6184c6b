"""The check job: run the declared data quality checks and store the results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.operators.checks import REPORT_SCHEMA, Tables, failed_checks, run_checks
from skyledger.plans.run_log import PARTITION_BY_RUN, RunLog
from skyledger.quality.suite import CHECKS
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _reports_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "analytics.check_reports",
        {**REPORT_SCHEMA, "run_id": "string"},
        PARTITION_BY_RUN,
    )


def read_check_report(warehouse: Warehouse, run_log: RunLog) -> DataFrame:
    """Read the stored report for a run, with one row per check."""
    return _reports_table(warehouse).read([run_log.run_id]).select(*REPORT_SCHEMA)


def check_layers(warehouse: Warehouse, layers: Tables, run_log: RunLog) -> DataFrame:
    """Run every check, store the report, and record the run as passed or failed. The layers are not modified.

    Failed checks do not raise here; pass the returned report to ``operators.checks.enforce_checks`` for that.
    """
    warehouse.create()
    reports_table = _reports_table(warehouse)
    reports_table.replace_partitions(
        run_checks(layers, CHECKS).withColumn("run_id", lit(run_log.run_id))
    )
    reports_table.register([run_log.run_id])
    report = read_check_report(warehouse, run_log)
    failures = "; ".join(failed_checks(report))
    run_log.record("run", "failed" if failures else "passed", failures)
    if failures:
        log.warning("Run %s failed its checks: %s", run_log.run_id, failures)
    return report
