"""HTTP client for polling the forecast service from Spark tasks."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame

from skyledger.schemas import MEASURES, RESPONSES_SCHEMA, to_ddl

# The public forecast endpoint, its intended polling interval, and the default attempt limit per city.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
POLL_INTERVAL = timedelta(hours=6)
MAX_ATTEMPTS = 3

MIN_ERROR_STATUS = 400

_RESPONSE_COLUMNS = ["http_status", "body", "fetched_at", "elapsed_ms"]
_ATTEMPT_SCHEMA = {
    name: RESPONSES_SCHEMA[name] for name in ("city_id", "attempt", *_RESPONSE_COLUMNS)
}

Transport = Callable[[str, float], tuple[int | None, str | None]]


def backoff_delays_s(attempts: int) -> list[int]:
    """Return the exponential backoff delay in seconds before each attempt: 0, 2, 4, 8 and so on."""
    if attempts < 1:
        raise ValueError("A fetch needs at least one attempt.")
    return [0, *(2**failures for failures in range(1, attempts))]


def http_get(url: str, timeout_s: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body, or ``(None, None)`` on a timeout or connection failure."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_s)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def _is_success(status: int | None, body: str | None) -> bool:
    if status is None or status >= MIN_ERROR_STATUS or body is None:
        return False
    try:
        # ``int`` rejects NaN and Infinity, which Python would otherwise accept as JSON.
        return isinstance(json.loads(body, parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class ForecastService:
    """Forecast service client. Makes at most ``tasks * requests_per_task`` concurrent requests."""

    url: str = FORECAST_URL
    forecast_days: int = 3
    timeout_s: float = 15
    attempts: int = MAX_ATTEMPTS
    tasks: int = 4
    requests_per_task: int = 4
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def request_url(self, latitude: float, longitude: float) -> str:
        """Build the URL that requests all hourly measures for a location, in its local time zone."""
        query = {
            "latitude": latitude,
            "longitude": longitude,
            "hourly": ",".join(MEASURES),
            "timezone": "auto",
            "forecast_days": self.forecast_days,
        }
        return f"{self.url}?{urllib.parse.urlencode(query, safe=',')}"

    def fetch(self, cities: DataFrame) -> DataFrame:
        """Fetch each city's forecast, returning one row per request attempt, including failed attempts.

        Every action on the result resends the requests, so write it once and read it back from the files.
        """
        locations_df = cities.select("city_id", "latitude", "longitude").repartition(
            self.tasks, "city_id"
        )
        return locations_df.mapInPandas(self._fetch_batches, to_ddl(_ATTEMPT_SCHEMA))

    def _fetch_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fetch each batch, then retry only its failures, so that backoff applies per batch rather than per city."""
        with ThreadPoolExecutor(self.requests_per_task) as pool:
            for pending_pdf in batches:
                for attempt, delay_s in enumerate(backoff_delays_s(self.attempts), 1):
                    if pending_pdf.empty:
                        break
                    if delay_s:
                        self.sleep(delay_s)
                    responses = list(
                        pool.map(
                            self._ask, pending_pdf["latitude"], pending_pdf["longitude"]
                        )
                    )
                    responses_pdf = pd.DataFrame(responses, columns=_RESPONSE_COLUMNS)
                    yield responses_pdf.assign(
                        city_id=pending_pdf["city_id"].to_numpy(), attempt=attempt
                    )
                    pending_pdf = pending_pdf[
                        [
                            not _is_success(status, body)
                            for status, body, *_ in responses
                        ]
                    ]

    def _ask(
        self, latitude: float, longitude: float
    ) -> tuple[int | None, str | None, datetime, int]:
        start_time = time.monotonic()
        status, body = self.transport(
            self.request_url(latitude, longitude), self.timeout_s
        )
        return (
            status,
            body,
            datetime.now(UTC).replace(tzinfo=None),
            round((time.monotonic() - start_time) * 1000),
        )
