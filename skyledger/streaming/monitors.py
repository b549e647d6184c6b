"""Streaming jobs that compute windowed health metrics for incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    transform,
    trim,
    try_divide,
    when,
)

from skyledger.functions.clock import (
    DAY,
    floor_time,
    interval,
    period_index,
    period_start,
)
from skyledger.functions.weather import PLAUSIBLE_CELSIUS
from skyledger.ingest.payloads import is_http_error
from skyledger.ingest.records import is_valid, typed
from skyledger.schemas import RECORDS_SCHEMA, REQUESTS_SCHEMA, Columns
from skyledger.sources.service import POLL_INTERVAL
from skyledger.sources.table import partition_by_month
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.job import StreamJob
from skyledger.streaming.state import BATCH, Journal, accumulate

_WINDOW_COLUMNS: Columns = {"window_start": "timestamp_ntz"}
_PARTITION_BY_WINDOW = partition_by_month("window_month", "window_start")


class QualityMonitor(StreamJob):
    """Counts invalid records and null or implausible temperatures in one-day windows sliding by the poll interval."""

    name = "quality_monitor"
    columns = RECORDS_SCHEMA

    _FLAWS = ("invalid_records", "null_temperatures", "implausible_temperatures")
    _COUNTS = ("records", *_FLAWS)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        table_schema = {
            **_WINDOW_COLUMNS,
            **dict.fromkeys(self._COUNTS, "bigint"),
            **BATCH,
        }
        self.table = warehouse.table(
            "analytics.record_quality", table_schema, _PARTITION_BY_WINDOW
        )
        journal_schema = {
            "record_id": "bigint",
            "loaded_at": "timestamp_ntz",
            "flaw": "string",
        }
        self._journal = Journal(
            warehouse, self.name, journal_schema, "record_id", "loaded_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        temperature = typed("temperature_2m")
        quality_issue = (
            when(~is_valid(), "invalid_records")
            .when(temperature.isNull(), "null_temperatures")
            .when(~temperature.between(*PLAUSIBLE_CELSIUS), "implausible_temperatures")
        )
        new_records, _ = self._journal.admit(
            batch.withColumn("flaw", quality_issue), batch_id
        )
        poll_counts = new_records.groupBy(
            period_index("loaded_at", POLL_INTERVAL).alias("poll")
        ).agg(
            count("*").alias("records"),
            *(count_if(col("flaw") == name).alias(name) for name in self._FLAWS)
        )
        start_polls = sequence(col("poll") - (DAY // POLL_INTERVAL - 1), "poll")
        window_starts = transform(
            start_polls, lambda poll: period_start(poll, POLL_INTERVAL)
        )
        windows = poll_counts.withColumn("window_start", explode(window_starts))
        accumulate(
            self.table,
            windows,
            ["window_start"],
            dict.fromkeys(self._COUNTS, F.sum),
            batch_id,
        )

    def result(self) -> DataFrame:
        window_end = (col("window_start") + interval(DAY)).alias("window_end")
        return self.table.read().select("window_start", window_end, *self._COUNTS)


class FetchHealth(StreamJob):
    """Aggregates requests, failures, retries and latency by poll interval and country."""

    name = "fetch_health"
    columns = REQUESTS_SCHEMA

    _COUNTS = ("requests", "failures", "timeouts", "retries")
    _SUMS = (*_COUNTS, "timed_requests", "total_elapsed_ms")

    def __init__(self, warehouse: Warehouse, cities: DataFrame):
        super().__init__(warehouse)
        self.cities = cities
        metric_columns = {
            **dict.fromkeys(self._SUMS, "bigint"),
            "max_elapsed_ms": "int",
            **BATCH,
        }
        self.table = warehouse.table(
            "analytics.fetch_health",
            {**_WINDOW_COLUMNS, "country": "string", **metric_columns},
            _PARTITION_BY_WINDOW,
        )
        self._journal = Journal(
            warehouse, self.name, REQUESTS_SCHEMA, "response_id", "fetched_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_requests, _ = self._journal.admit(batch, batch_id)
        window = floor_time("fetched_at", POLL_INTERVAL).alias("window_start")
        country = coalesce(trim("country"), lit("unknown")).alias("country")
        metrics = (
            new_requests.join(self.cities, "city_id", "left")
            .groupBy(window, country)
            .agg(
                count("*").alias("requests"),
                count_if(is_http_error()).alias("failures"),
                count_if(col("http_status").isNull()).alias("timeouts"),
                count_if(col("attempt") > 1).alias("retries"),
                count("elapsed_ms").alias("timed_requests"),
                F.sum("elapsed_ms").alias("total_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )
        merge_functions = {**dict.fromkeys(self._SUMS, F.sum), "max_elapsed_ms": F.max}
        accumulate(
            self.table, metrics, ["window_start", "country"], merge_functions, batch_id
        )

    def result(self) -> DataFrame:
        mean_latency = try_divide("total_elapsed_ms", "timed_requests").alias(
            "mean_elapsed_ms"
        )
        return self.table.read().select(
            "window_start", "country", *self._COUNTS, mean_latency, "max_elapsed_ms"
        )
