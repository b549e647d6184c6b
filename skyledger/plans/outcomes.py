"""The outcomes job: determine whether each scheduled ingest run succeeded or failed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from skyledger.ingest.schedule import RUN_OUTCOME_COLUMNS, run_outcomes
from skyledger.plans.run_log import RunLog
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.service import MAX_ATTEMPTS
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunsFailed(RuntimeError):
    """Raised when scheduled runs ended with listed cities rejected or with no accepted loads."""


def describe_failed_runs(outcomes: DataFrame) -> list[str]:
    """Return one message per failed run, in chronological order. The list grows with runs, not with cities."""
    failed_runs = outcomes.filter("run_failed").groupBy(col("run_start").cast("string"))
    city_counts = failed_runs.agg(
        count_if(col("outcome") != "loaded"), count("*")
    ).collect()
    return [
        f"{run_start}: {num_not_loaded} of {num_cities} cities not loaded"
        for run_start, num_not_loaded, num_cities in sorted(city_counts)
    ]


def enforce_runs(outcomes: DataFrame) -> None:
    """Raise :class:`RunsFailed` if any run failed."""
    if failures := describe_failed_runs(outcomes):
        raise RunsFailed("; ".join(failures))


@scratch_scope()
def judge_runs(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Replace ``analytics.run_outcomes`` by the outcomes of all runs that the answers span, and return them.

    If any run failed, this job is recorded as failed in the run log and an error is logged, but the rows are stored and
    returned all the same. Pass them to :func:`enforce_runs` for an exception.
    """
    run_log = RunLog(warehouse)
    outcomes_table = warehouse.table(
        "analytics.run_outcomes", RUN_OUTCOME_COLUMNS, sort_by=["run_start", "city_id"]
    )
    outcomes_table.publish(run_outcomes(responses, cities, attempts))
    failures = "; ".join(describe_failed_runs(outcomes_table.read()))
    run_log.record("run", "failed" if failures else "passed", failures)
    if failures:
        log.error("Scheduled runs failed: %s. See %s.", failures, outcomes_table.name)
    return outcomes_table.read()
