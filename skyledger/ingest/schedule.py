"""Outcomes of scheduled ingest runs for each registered city."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from skyledger.functions.clock import period_index, period_start
from skyledger.ingest.loads import POLL_ORDER, validate_loads, unpack_polls
from skyledger.schemas import Columns
from skyledger.sources.scratch import materialize, create_small_dataframe
from skyledger.sources.service import MAX_ATTEMPTS

RUN_LENGTH = timedelta(hours=6)

RUN_OUTCOME_COLUMNS: Columns = {
    "run_start": "timestamp_ntz",
    "city_id": "bigint",
    "outcome": "string",
    "records": "bigint",
    "missed_runs": "bigint",
    "run_failed": "boolean",
}


def _summarize_city_polls(
    responses: DataFrame, cities: DataFrame, max_attempts: int, run_length: timedelta
) -> DataFrame:
    """Return the ``outcome`` and ``records`` count per ``run`` and polled city, including unregistered cities."""
    records, load_statuses = unpack_polls(responses, cities, max_attempts)
    validated_loads = validate_loads(records, POLL_ORDER, load_statuses).select(
        "load_id", isnull("reason").alias("is_accepted")
    )
    load_runs = responses.groupBy("load_id").agg(
        period_index(F.min("fetched_at"), run_length).alias("run")
    )
    fetches = responses.select("load_id", "city_id").distinct()
    fetches = fetches.join(
        records.groupBy("load_id", "city_id").count(), ["load_id", "city_id"], "left"
    )
    loaded_count = zeroifnull(F.sum(when(col("is_accepted"), col("count"))))
    outcome = (
        when(loaded_count > 0, "loaded")
        .when(bool_or("is_accepted"), "empty")
        .otherwise("rejected")
    )
    fetch_results = fetches.join(
        materialize(load_runs.join(validated_loads, "load_id")), "load_id"
    )
    return fetch_results.groupBy("run", "city_id").agg(
        outcome.alias("outcome"), loaded_count.alias("records")
    )


def run_outcomes(
    responses: DataFrame,
    cities: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    run_length: timedelta = RUN_LENGTH,
) -> DataFrame:
    """Return a :data:`RUN_OUTCOME_COLUMNS` row per registered city and run, from the first to the last run with a load.

    A load belongs to the run in which its first response arrived, and is validated with the loader's rules. The
    ``outcome`` is the first that applies, so an accepted retry takes precedence over a rejection:

    * ``loaded``: accepted loads contain ``records`` for the city;
    * ``empty``: an accepted load polled the city, but received no hourly data;
    * ``rejected``: only rejected loads polled the city;
    * ``not_polled``: no load polled the city.

    ``missed_runs`` counts the runs since the city was last loaded. A run fails if any registered city's outcome is
    ``rejected`` or no load is accepted. The result is empty if there are no responses.
    """
    city_polls = materialize(
        _summarize_city_polls(responses, cities, max_attempts, run_length)
    )
    first_run, last_run = city_polls.agg(F.min("run"), F.max("run")).first()
    if first_run is None:
        return create_small_dataframe(responses.sparkSession, [], RUN_OUTCOME_COLUMNS)

    # Accepted loads contain only registered cities, so a run that is missing here has no accepted loads.
    registered = city_polls.join(cities, "city_id", "left_semi")
    run_statuses = materialize(
        registered.groupBy("run").agg(
            bool_or(col("outcome") == "rejected").alias("run_failed")
        )
    )
    # Each city's window partition has one row per run, regardless of polling frequency.
    city_window = (
        Window.partitionBy("city_id")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_loaded_run = F.max(when(col("outcome") == "loaded", col("run"))).over(
        city_window
    )
    return (
        cities.select(
            "city_id", explode(sequence(lit(first_run), lit(last_run))).alias("run")
        )
        .join(run_statuses, "run", "left")
        .join(city_polls, ["run", "city_id"], "left")
        .fillna({"outcome": "not_polled", "records": 0, "run_failed": True})
        .withColumn(
            "missed_runs",
            col("run").cast("bigint") - coalesce(last_loaded_run, lit(first_run - 1)),
        )
        .withColumn("run_start", period_start("run", run_length))
        .select(*RUN_OUTCOME_COLUMNS)
    )
