"""Builders for small synthetic test inputs. Tests override only the fields they care about."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

START_TIME = datetime(2025, 1, 1)

TABLE_SCHEMAS = {
    "weather_observations": schemas.RAW_SCHEMA,
    "temperature_history": schemas.TEMPERATURE_HISTORY_SCHEMA,
    "forecast_records": schemas.RECORDS_SCHEMA,
    "forecast_responses": schemas.RESPONSES_SCHEMA,
    "city_registry": schemas.CITIES_SCHEMA,
    "city_selections": schemas.SELECTIONS_SCHEMA,
}

DEFAULT_MEASURES = dict(
    zip(schemas.MEASURES, (14.5, 65, 13.0, 0, 0, 1, 1008.5, 12.0, 225), strict=True)
)
DEFAULT_LOCATION = {
    "city_name": "Avel",
    "country": "Nordia",
    "latitude": 50.5,
    "longitude": 4.25,
    "timezone": "Europe/Paris",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(7,2)": pa.decimal128(7, 2),
    "decimal(8,5)": pa.decimal128(8, 5),
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from :data:`START_TIME`."""
    return START_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_observation(**overrides) -> dict:
    return {
        **DEFAULT_LOCATION,
        "observation_time": START_TIME,
        **DEFAULT_MEASURES,
        "ingested_at": START_TIME,
        **overrides,
    }


def record(**overrides) -> dict:
    return {
        "load_id": 1,
        "loaded_at": at(6),
        **DEFAULT_LOCATION,
        "observation_time": "2025-01-01 00:00",
        **DEFAULT_MEASURES,
        **overrides,
    }


def make_forecast_body(
    times: Sequence = ("2025-01-01T00:00",),
    timezone: str | None = "Europe/Paris",
    **hourly_overrides,
) -> str:
    """Build a JSON forecast response body for the given timestamps."""
    hourly_defaults = {
        name: [value] * len(times) for name, value in DEFAULT_MEASURES.items()
    }
    return json.dumps(
        {
            "timezone": timezone,
            "hourly": {"time": list(times), **hourly_defaults, **hourly_overrides},
        }
    )


def make_response(**overrides) -> dict:
    defaults = {
        "load_id": 1,
        "city_id": 1,
        "attempt": 1,
        "fetched_at": at(6),
        "http_status": 200,
        "body": make_forecast_body(),
    }
    return {**defaults, **overrides}


def city(**overrides) -> dict:
    return {"name": DEFAULT_LOCATION["city_name"], **DEFAULT_LOCATION, **overrides}


def make_arrow_table(schema: schemas.Columns, rows: Sequence[dict]) -> pa.Table:
    """Build a typed Arrow table. The first column is an ID and defaults to the 1-based row number."""
    rows_with_ids = [
        {next(iter(schema)): row_id, **row} for row_id, row in enumerate(rows, 1)
    ]

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows_with_ids]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in schema.items()}
    )


def make_dataframe(
    spark: SparkSession, schema: schemas.Columns, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_tables(folder: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
