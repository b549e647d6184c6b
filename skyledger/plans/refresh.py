"""Scheduled refresh job: a resumable load, build and check pipeline."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans.build import BUILD_STEPS, read_published_layers
from skyledger.plans.check import check_layers, read_check_report
from skyledger.plans.run_log import RunLog
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Warehouse

Step = Callable[[Warehouse], object]


def refresh(
    warehouse: Warehouse,
    load: Step,
    run_id: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run ``load``, rebuild each layer, run the quality checks and return the check report.

    An exception in any step aborts the run. Rerunning with the same ``run_id`` skips finished steps and retries the
    unfinished one, which is safe because every step overwrites its output. Failed checks do not trigger a rollback.

    ``on_written`` is called with each step's name after its output is written and before it is marked finished.
    """
    run_log = RunLog(warehouse, run_id)
    steps: dict[str, Step] = {
        "load": load,
        **BUILD_STEPS,
        "check": lambda wh: check_layers(wh, read_published_layers(wh), run_log),
    }
    finished = run_log.finished_steps()
    for name, step in steps.items():
        if name in finished:
            continue
        try:
            with scratch_scope():
                step(warehouse)
        except Exception as error:
            run_log.record(name, "broken", f"{type(error).__name__}: {error}")
            raise
        if on_written:
            on_written(name)
        run_log.record(name, "finished")
    return read_check_report(warehouse, run_log)
