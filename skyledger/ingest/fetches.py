"""Fetch outcomes: which attempt is accepted for each load and city, and which loads must be aborted.

Attempts are passed as a DataFrame, so the same rules apply to live and recorded responses.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, element_at, lit, struct, when

from skyledger.ingest.payloads import with_parsed_body
from skyledger.operators.ranking import top_n_per_key
from skyledger.sources.cities import City, build_city_registry
from skyledger.sources.scratch import materialize
from skyledger.sources.service import MAX_ATTEMPTS, backoff_delays_s

FETCH_KEY = ("load_id", "city_id")


def get_first_successes(
    attempts: DataFrame,
    succeeded: Column,
    extra_cols: Sequence[str] = (),
    allowed: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return ``attempt``, ``response_id`` and ``extra_cols`` of the first success per load and city; nulls if none.

    Multiple responses to one attempt are deduplicated by lowest ``response_id``. Only the first ``allowed``
    attempts are considered.
    """
    output_cols = ["attempt", "response_id", *extra_cols]
    projected = attempts.select(*FETCH_KEY, *output_cols, succeeded.alias("succeeded"))
    deduplicated = top_n_per_key(projected, [*FETCH_KEY, "attempt"], ["response_id"], 1)
    is_eligible = col("succeeded") & col("attempt").between(1, allowed)
    first_success = F.min(when(is_eligible, struct(*output_cols)))
    return (
        deduplicated.groupBy(*FETCH_KEY)
        .agg(first_success.alias("first"))
        .select(*FETCH_KEY, "first.*")
    )


def resolve_fetch_outcomes(
    responses: DataFrame,
    cities: DataFrame | Sequence[City] | None = None,
    allowed: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return each fetch's attempt count, total backoff in seconds, accepted body, and whether its load is aborted.

    Attempts are read from ``responses``. ``cities`` only supplies names, and defaults to the built-in list.
    Outcomes are computed on a narrow projection, and only the accepted bodies are joined back.
    """
    fetches = materialize(
        get_first_successes(
            with_parsed_body(responses), col("document").isNotNull(), (), allowed
        )
    )
    succeeded = col("response_id").isNotNull()
    loads = materialize(
        fetches.groupBy("load_id").agg(bool_or(~succeeded).alias("load_aborted"))
    )
    city_names = build_city_registry(responses.sparkSession, cities).select(
        "city_id", col("name").alias("city_name")
    )
    bodies = responses.select(*FETCH_KEY, "response_id", "body").dropDuplicates(
        [*FETCH_KEY, "response_id"]
    )
    attempt_count = coalesce("attempt", lit(allowed))
    cumulative_backoff_s = lit(list(accumulate(backoff_delays_s(allowed))))
    return (
        fetches.join(loads, "load_id")
        .join(city_names, "city_id", "left")
        .join(bodies, [*FETCH_KEY, "response_id"], "left")
        .select(
            *FETCH_KEY,
            "city_name",
            succeeded.alias("succeeded"),
            attempt_count.alias("attempts"),
            element_at(cumulative_backoff_s, attempt_count).alias("waited_seconds"),
            "response_id",
            "body",
            "load_aborted",
        )
    )
