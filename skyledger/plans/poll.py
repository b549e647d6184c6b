"""Polling job: fetch forecasts for every registered city and write the responses to the landing folder."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from skyledger.functions.geo import is_valid_coordinate
from skyledger.ingest.payloads import with_parsed_body
from skyledger.ingest.records import is_valid
from skyledger.schemas import RESPONSES_SCHEMA
from skyledger.sources.cities import City, build_city_registry
from skyledger.sources.scratch import materialize
from skyledger.sources.service import ForecastService

log = logging.getLogger(__name__)


class FetchesFailed(RuntimeError):
    """Raised when some cities have no usable response after all retries."""


def _log_failures(attempts: DataFrame, last_attempt: int) -> int:
    """Log failures by attempt and HTTP status, and return the number of valid cities that failed the last attempt."""
    failed = with_parsed_body(attempts).filter(col("document").isNull())
    counts = failed.groupBy("attempt", "http_status", "can_load").agg(
        F.count("*"), F.min("city_id")
    )
    failed_city_count = 0
    for attempt, status, can_load, count, sample_city_id in counts.orderBy(
        "attempt", "http_status"
    ).collect():
        outcome = "no answer" if status is None else f"status {status}"
        log.warning(
            "Attempt %d failed with %s for %d cities, such as city %s.",
            attempt,
            outcome,
            count,
            sample_city_id,
        )
        if can_load and attempt == last_attempt:
            failed_city_count += count
    return failed_city_count


def poll_forecasts(
    spark: SparkSession,
    landing_path: str,
    service: ForecastService,
    cities: DataFrame | Sequence[City] | None = None,
    cities_per_load: int = 50,
    must_succeed: bool = False,
) -> DataFrame:
    """Append one row per request attempt to the Parquet folder ``landing_path`` and return those rows.

    Cities are batched into loads by consecutive id. One failed city aborts its entire load, so loads are kept small
    and each city with an invalid name, country or coordinates is isolated in its own load. With ``must_succeed``,
    :class:`FetchesFailed` is raised after the write if any valid city has no usable response.
    """
    cities = build_city_registry(spark, cities)
    poll_id = lit(time.time_ns())
    can_load = is_valid(
        ["city_name", "country", "latitude", "longitude"]
    ) & is_valid_coordinate("latitude", "longitude")
    city_validity = cities.withColumnRenamed("name", "city_name").select(
        "city_id", can_load.alias("can_load")
    )
    load_number = when(
        col("can_load"), floor(col("city_id") / cities_per_load)
    ).otherwise(col("city_id"))
    id_columns = {
        "response_id": xxhash64(poll_id, "city_id", "attempt"),
        "load_id": xxhash64(poll_id, "can_load", load_number),
    }
    attempts = (
        materialize(service.fetch(cities))
        .join(city_validity, "city_id", "left")
        .withColumns(id_columns)
    )
    attempts.select(*RESPONSES_SCHEMA).write.mode("append").parquet(landing_path)
    if (
        failed_city_count := _log_failures(attempts, service.attempts)
    ) and must_succeed:
        raise FetchesFailed(
            f"{failed_city_count} cities got no usable answer in {service.attempts} attempts."
        )
    return attempts.select(*RESPONSES_SCHEMA)
