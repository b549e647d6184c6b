"""Outage and recovery detection for failed requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    struct,
    when,
)

from skyledger.functions.clock import MINUTE, interval, period_index
from skyledger.ingest.payloads import is_http_error
from skyledger.operators.windows import replicate_to_time_blocks
from skyledger.schemas import Columns

# Maximum gap between consecutive failures in an outage, and maximum delay for a success to count as a recovery.
OUTAGE_GAP = 10 * MINUTE
RECOVERY_WINDOW = 5 * MINUTE

OUTAGE_COLUMNS: Columns = {
    "city_id": "bigint",
    "first_failure_at": "timestamp_ntz",
    "last_failure_at": "timestamp_ntz",
    "failures": "bigint",
    "timeouts": "bigint",
    "loads": "bigint",
}
RECOVERY_COLUMNS: Columns = {
    "response_id": "bigint",
    "city_id": "bigint",
    "http_status": "int",
    "failed_at": "timestamp_ntz",
    "recovery_id": "bigint",
    "recovered_at": "timestamp_ntz",
}


def outages(failures: DataFrame) -> DataFrame:
    """Sessionize each city's deduplicated failures into outages, splitting on gaps longer than :data:`OUTAGE_GAP`.

    Failures in the same time slot of that length always share an outage. Sessionizing slots instead of failures
    bounds each city's window partition by the time range, regardless of polling frequency.
    """
    slot_key = ["city_id", "slot"]
    per_load = failures.groupBy(
        "city_id", period_index("fetched_at", OUTAGE_GAP).alias("slot"), "load_id"
    ).agg(
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
        count("*").alias("failures"),
        count_if(col("http_status").isNull()).alias("timeouts"),
    )
    city_window = Window.partitionBy("city_id").orderBy("slot")
    continues_outage = col("first") - lag("last").over(city_window) <= interval(
        OUTAGE_GAP
    )
    slots = (
        per_load.groupBy(*slot_key)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", when(~continues_outage.eqNullSafe(True), col("first")))
        .select(*slot_key, F.max("begins").over(city_window).alias("first_failure_at"))
    )
    return (
        per_load.join(slots, slot_key)
        .groupBy("city_id", "first_failure_at")
        .agg(
            F.max("last").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.sum("timeouts").alias("timeouts"),
            count_distinct("load_id").alias("loads"),
        )
    )


def find_recoveries(requests: DataFrame) -> DataFrame:
    """Match each distinct failure to the city's first strictly later success within :data:`RECOVERY_WINDOW`, if any.

    A descending window over short time blocks avoids a range join between failures and successes.
    """
    is_failure = is_http_error()
    # Failures sort first on timestamp ties, which keeps a simultaneous success out of their window frame.
    desc_window = Window.partitionBy("city_id", "block").orderBy(
        desc("fetched_at"), is_failure.desc()
    )
    success = when(~is_failure, struct("fetched_at", "response_id"))
    is_recovered = col("next.fetched_at") - col("fetched_at") <= interval(
        RECOVERY_WINDOW
    )
    return (
        replicate_to_time_blocks(
            requests, "fetched_at", 4 * RECOVERY_WINDOW, after=RECOVERY_WINDOW
        )
        .withColumn("next", F.min(success).over(desc_window))
        .filter(col("is_own") & is_failure)
        .select(
            "response_id",
            "city_id",
            "http_status",
            col("fetched_at").alias("failed_at"),
            when(is_recovered, col("next.response_id")).alias("recovery_id"),
            when(is_recovered, col("next.fetched_at")).alias("recovered_at"),
        )
    )
