"""Run the warehouse's jobs, streams and queries. Schedule ``poll`` and then ``refresh`` every six hours."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.checks import ChecksFailed, enforce_checks
from skyledger.plans import build, load, retire, serve
from skyledger.plans.check import check_layers
from skyledger.plans.outcomes import RunsFailed, enforce_runs, judge_runs
from skyledger.plans.poll import FetchesFailed, poll_forecasts
from skyledger.plans.refresh import refresh
from skyledger.plans.run_log import RunLog
from skyledger.session import create_session
from skyledger.sources.cities import build_city_registry
from skyledger.sources.database import Database
from skyledger.sources.inputs import read_parquet
from skyledger.sources.service import MAX_ATTEMPTS, FORECAST_URL, ForecastService
from skyledger.sources.warehouse import MartMissing, Warehouse
from skyledger.streaming.failures import OutageSessions, RetryRecovery
from skyledger.streaming.forecasts import (
    LatestForecasts,
    LiveDailySummary,
    PrecipitationAlerts,
)
from skyledger.streaming.ingest import ResponseIngest
from skyledger.streaming.job import Feed
from skyledger.streaming.monitors import FetchHealth, QualityMonitor

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "plans",
    "models",
    "reports",
    "ingest",
    "quality",
    "analytics",
    "spatial",
    "streaming",
    "learning",
)
_STREAMS_WITH_CITIES = (ResponseIngest, FetchHealth)
_STREAMS = {
    job.name: job
    for job in (
        *_STREAMS_WITH_CITIES,
        LatestForecasts,
        LiveDailySummary,
        PrecipitationAlerts,
        QualityMonitor,
        OutageSessions,
        RetryRecovery,
    )
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public DataFrame-returning functions of every ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"skyledger.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    if args.city_buckets:
        warehouse.split_raw(args.city_buckets)
    return warehouse


def _read_cities(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_city_registry(
        spark,
        (
            read_parquet(spark, args.cities, schemas.CITIES_SCHEMA)
            if args.cities
            else None
        ),
    )


def _load_input(warehouse: Warehouse, args: argparse.Namespace) -> load.LoadResult:
    spark = warehouse.spark
    if args.records:
        result = load.load_records(
            warehouse, read_parquet(spark, args.records, schemas.RECORDS_SCHEMA)
        )
    else:
        responses = read_parquet(spark, args.responses, schemas.RESPONSES_SCHEMA)
        result = load.load_responses(
            warehouse, responses, _read_cities(spark, args), args.attempts
        )
    if result.rejected_loads and not result.loaded_records:
        raise load.NothingLoaded(
            f"No record was loaded, and {result.rejected_loads} loads were rejected."
        )
    return result


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the forecast for every city and land the API responses; the exit status is 1 if any fetch fails."""
    service = ForecastService(url=args.url, attempts=args.attempts, tasks=args.tasks)
    poll_forecasts(
        spark, args.landing, service, _read_cities(spark, args), must_succeed=True
    )


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed an empty warehouse from an existing landing table."""
    load.seed_raw(
        _open_warehouse(spark, args),
        read_parquet(spark, args.observations, schemas.RAW_SCHEMA),
        args.keep_history,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert API responses or flat records into the raw table; the exit status is 1 if all loads are rejected."""
    warehouse = _open_warehouse(spark, args)
    result = _load_input(warehouse, args)
    if args.update_marts:
        build.update_marts(warehouse, result.written_keys)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the staging view and the three marts."""
    build.build_marts(_open_warehouse(spark, args))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality checks; the exit status is 1 if any fails."""
    warehouse = _open_warehouse(spark, args)
    enforce_checks(
        check_layers(
            warehouse, build.read_published_layers(warehouse), RunLog(warehouse)
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the input, build the marts and run the quality checks; the exit status is 1 if any check fails."""
    enforce_checks(
        refresh(
            _open_warehouse(spark, args),
            lambda warehouse: _load_input(warehouse, args),
            args.run_id,
        )
    )


def _outcomes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the outcome of each six-hour run per city; the exit status is 1 if any run failed."""
    responses = read_parquet(spark, args.responses, schemas.RESPONSES_SCHEMA)
    enforce_runs(
        judge_runs(
            _open_warehouse(spark, args),
            responses,
            _read_cities(spark, args),
            args.attempts,
        )
    )


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the raw rows of cities no longer in the registry, and delete them from the raw table and marts."""
    retire.retire_cities(
        _open_warehouse(spark, args),
        read_parquet(spark, args.cities, schemas.CITIES_SCHEMA),
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the cards, lists and charts for every saved selection from the published marts."""
    serve.export_reports(
        _open_warehouse(spark, args),
        read_parquet(spark, args.selections, schemas.SELECTIONS_SCHEMA),
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard tables."""
    serve.publish_dashboard(_open_warehouse(spark, args), args.city)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the marts to the PostgreSQL database configured by the POSTGRES_* environment variables."""
    serve.export_marts(
        _open_warehouse(spark, args).read_marts(), Database.postgres(schema=args.schema)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files that have landed since the stream last ran."""
    job_cls = _STREAMS[args.name]
    warehouse = _open_warehouse(spark, args)
    stream = (
        job_cls(warehouse, _read_cities(spark, args))
        if job_cls in _STREAMS_WITH_CITIES
        else job_cls(warehouse)
    )
    stream.run(Feed(args.landing, args.bytes_per_batch))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory, and show or write its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="root folder of the warehouse")
    warehouse.add_argument(
        "--prefix",
        default="",
        help="put before the names of its namespaces in the catalog",
    )
    warehouse.add_argument(
        "--city-buckets",
        type=int,
        help="folders per date, if the raw table is yet to be created",
    )
    cities = argparse.ArgumentParser(add_help=False)
    cities.add_argument(
        "--cities", help="Parquet registry of places; the built-in list by default"
    )
    attempts = argparse.ArgumentParser(add_help=False)
    attempts.add_argument(
        "--attempts",
        type=int,
        default=MAX_ATTEMPTS,
        help="how often a poll tries each city",
    )
    inputs = argparse.ArgumentParser(add_help=False, parents=[attempts])
    source = inputs.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--responses", help="Parquet answers of the service, as landed by poll"
    )
    source.add_argument("--records", help="Parquet flat records")

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    poll = add_command("poll", _poll, cities, attempts)
    poll.add_argument("landing", help="folder to which the answers are added")
    poll.add_argument(
        "--url", default=FORECAST_URL, help="endpoint of the forecast service"
    )
    poll.add_argument(
        "--tasks",
        type=int,
        default=ForecastService.tasks,
        help="tasks that send requests at once",
    )
    seed = add_command("seed", _seed, warehouse)
    seed.add_argument("observations", help="Parquet landing table")
    seed.add_argument(
        "--keep-history",
        action="store_true",
        help="also store superseded and unkeyed writes",
    )
    add_command("load", _load, warehouse, inputs, cities).add_argument(
        "--update-marts",
        action="store_true",
        help="also bring the published marts up to date",
    )
    add_command("build", _build, warehouse)
    add_command("check", _check, warehouse)
    add_command("refresh", _refresh, warehouse, inputs, cities).add_argument(
        "--run-id", help="repeat it to resume a run"
    )
    add_command("outcomes", _outcomes, warehouse, cities, attempts).add_argument(
        "responses",
        help="Parquet answers of all the runs to judge; a glob pattern may name several folders",
    )
    add_command("retire", _retire, warehouse).add_argument(
        "cities", help="Parquet registry of the places to keep"
    )
    add_command("reports", _reports, warehouse).add_argument(
        "selections", help="Parquet choices made in the city filter"
    )
    add_command("dashboard", _dashboard, warehouse).add_argument(
        "--city", action="append", help="chart only these cities"
    )
    add_command("export", _export, warehouse).add_argument(
        "--schema", default="", help="existing schema for the tables"
    )
    stream = add_command("stream", _stream, warehouse, cities)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("landing", help="folder in which the Parquet files land")
    stream.add_argument("--bytes-per-batch", type=int, default=Feed.bytes_per_batch)
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="folder that holds the input tables")
    query.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or create_session(), args)
    except (
        ChecksFailed,
        FetchesFailed,
        MartMissing,
        RunsFailed,
        load.NothingLoaded,
    ) as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0
