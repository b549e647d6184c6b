"""Streaming jobs that track failed requests to the forecast service."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from skyledger.functions.clock import DAY, to_local_date, interval
from skyledger.ingest.failures import (
    OUTAGE_GAP,
    OUTAGE_COLUMNS,
    RECOVERY_COLUMNS,
    RECOVERY_WINDOW,
    outages,
    find_recoveries,
)
from skyledger.ingest.payloads import is_http_error
from skyledger.operators.ranking import latest_per_key
from skyledger.schemas import REQUESTS_SCHEMA
from skyledger.sources.scratch import materialize, create_small_dataframe
from skyledger.sources.table import partition_by_day
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.job import StreamJob
from skyledger.streaming.state import Journal


def _time_ranges_by_city(df: DataFrame, since: Column, until: Column) -> DataFrame:
    """Return the earliest ``since`` and the latest ``until`` for each city."""
    return df.groupBy("city_id").agg(
        F.min(since).alias("since"), F.max(until).alias("until")
    )


def _read_requests_in_ranges(journal: Journal, time_ranges: DataFrame) -> DataFrame:
    """Read the journal's requests within each city's time range, scanning only the date partitions covered."""
    dates = time_ranges.select(
        explode(sequence(to_local_date("since"), to_local_date("until"))).alias(
            "fetched_at"
        )
    )
    requests = journal.table.read(journal.table.partitions_of(dates)).join(
        time_ranges, "city_id"
    )
    return requests.filter(col("fetched_at").between(col("since"), col("until"))).drop(
        "since", "until"
    )


class OutageSessions(StreamJob):
    """Sessionizes each city's failed requests into outages.

    A late-arriving failure can move an outage's start earlier or merge two outages. Superseded outages stay in the
    table with ``is_current`` set to false, so that consumers who already read them can detect the change.
    """

    name = "outage_sessions"
    columns = REQUESTS_SCHEMA

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            "analytics.outages",
            {**OUTAGE_COLUMNS, "is_current": "boolean"},
            partition_by_day("first_failure_date", "first_failure_at"),
        )
        self._journal = Journal(
            warehouse, self.name, REQUESTS_SCHEMA, "response_id", "fetched_at"
        )
        self._ends = warehouse.table(
            "intermediate.outage_ends",
            {"partition": "string", "until": "timestamp_ntz"},
        )

    def outages_near(self, days: list[str]) -> DataFrame:
        """Read only the partitions containing outages that a failure on one of ``days`` could extend."""
        since = datetime.fromisoformat(min(days)) - OUTAGE_GAP
        until = datetime.fromisoformat(max(days)) + DAY + OUTAGE_GAP
        overlapping = self._ends.read().filter(
            f"until >= TIMESTAMP_NTZ '{since}' AND partition <= '{until.date()}'"
        )
        return self.table.read(
            [
                partition
                for (partition,) in overlapping.select("partition").distinct().collect()
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_failures, days = self._journal.admit(
            batch.filter(is_http_error()), batch_id
        )
        if not days:
            return
        gap = interval(OUTAGE_GAP)
        first = col("first_failure_at")
        last = col("last_failure_at")
        new_ranges = _time_ranges_by_city(
            new_failures, col("fetched_at"), col("fetched_at")
        )
        candidates = self.outages_near(days)
        affected = candidates.join(new_ranges, "city_id").filter(
            (last >= col("since") - gap) & (first <= col("until") + gap)
        )
        time_ranges = materialize(
            _time_ranges_by_city(
                new_ranges.unionByName(_time_ranges_by_city(affected, first, last)),
                col("since"),
                col("until"),
            )
        )

        recomputed = outages(
            _read_requests_in_ranges(self._journal, time_ranges)
        ).withColumn("is_current", lit(True))
        superseded = affected.select(*OUTAGE_COLUMNS, lit(False).alias("is_current"))
        key = ["city_id", "first_failure_at"]
        changes = materialize(
            latest_per_key(recomputed.unionByName(superseded), key, ["is_current"])
        )
        partition_ends = (
            changes.groupBy(self.table.partition())
            .agg(F.max(last).cast("string"))
            .collect()
        )
        self._ends.append(
            create_small_dataframe(
                self.warehouse.spark, partition_ends, self._ends.columns
            )
        )
        self.table.replace_rows(
            changes,
            changes.select(*key),
            [partition for partition, _ in partition_ends],
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("is_current").select(*OUTAGE_COLUMNS)


class RetryRecovery(StreamJob):
    """Matches each failed request to the success that recovered it, updating the match if a better one arrives late."""

    name = "retry_recovery"
    columns = REQUESTS_SCHEMA

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            "analytics.retry_recoveries",
            RECOVERY_COLUMNS,
            partition_by_day("failure_date", "failed_at"),
        )
        self._journal = Journal(
            warehouse, self.name, REQUESTS_SCHEMA, "response_id", "fetched_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_requests, _ = self._journal.admit(batch, batch_id)
        recovery_window = interval(RECOVERY_WINDOW)
        time_ranges = materialize(
            _time_ranges_by_city(
                new_requests,
                col("fetched_at") - recovery_window,
                col("fetched_at") + recovery_window,
            )
        )
        # The end of each range is lookahead only: failures there may have a recovery outside the range.
        matched = find_recoveries(
            _read_requests_in_ranges(self._journal, time_ranges)
        ).join(time_ranges, "city_id")
        changes = materialize(
            matched.filter(col("failed_at") <= col("until") - recovery_window)
        )
        self.table.replace_rows(
            changes, changes.select("response_id"), self.table.partitions_of(changes)
        )
