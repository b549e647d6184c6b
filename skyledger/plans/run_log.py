"""Persistent log of each run's progress."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from skyledger.schemas import Columns
from skyledger.sources.scratch import create_small_dataframe
from skyledger.sources.warehouse import Warehouse

PARTITION_BY_RUN = {"run_id": "run_id"}

_ENTRY_SCHEMA: Columns = {
    "run_id": "string",
    "step": "string",
    "status": "string",
    "detail": "string",
}


class RunLog:
    """The entries of one run in ``intermediate.run_log``.

    A step is ``finished`` or ``broken``. The entry for the step ``run`` says whether the run ``passed`` or
    ``failed`` its checks. Without a ``run_id`` a new run begins.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.run_id):
            raise ValueError(
                f"A run id may hold only letters, digits and _.-, not {run_id!r}."
            )
        warehouse.create()
        self._table = warehouse.table(
            "intermediate.run_log",
            {**_ENTRY_SCHEMA, "recorded_at": "timestamp"},
            PARTITION_BY_RUN,
        )

    def entries(self) -> DataFrame:
        """Return all log entries for this run."""
        return self._table.read([self.run_id])

    def finished_steps(self) -> set[str]:
        """Return the names of the finished steps, which a resumed run can skip."""
        return {
            entry.step
            for entry in self.entries().filter(col("status") == "finished").collect()
        }

    def record(self, step: str, status: str, detail: str = "") -> None:
        """Append an entry to the log."""
        entry = create_small_dataframe(
            self._table.spark, [(self.run_id, step, status, detail)], _ENTRY_SCHEMA
        )
        self._table.append(entry.withColumn("recorded_at", current_timestamp()))
        self._table.register([self.run_id])
