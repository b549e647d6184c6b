"""The input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.sizing import configure_partition_sizes


def read_parquet(spark: SparkSession, path: str, columns: schemas.Columns) -> DataFrame:
    """Read Parquet files with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


@dataclass(frozen=True)
class InputTable:
    """The name and schema of a table in the data folder."""

    name: str
    columns: schemas.Columns

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table."""
        return read_parquet(spark, self.path(data_dir), self.columns)


class HourlyTable(InputTable):
    """A table of hourly data, which is many times larger in memory than on disk."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and tune the session's partition sizes for it."""
        df = super().read(spark, data_dir)
        configure_partition_sizes(spark, self.path(data_dir))
        return df


# The landing table: one row per ingested version of a city and hour, so it may contain duplicate keys.
observations = HourlyTable("weather_observations", schemas.RAW_SCHEMA)

# Temperatures retained from an earlier landing table. May also contain duplicate keys.
history = HourlyTable("temperature_history", schemas.TEMPERATURE_HISTORY_SCHEMA)

# Flattened forecast records to be loaded: not yet cast, validated or deduplicated.
records = HourlyTable("forecast_records", schemas.RECORDS_SCHEMA)

# Forecast service responses, one per request attempt. May contain duplicate deliveries.
responses = HourlyTable("forecast_responses", schemas.RESPONSES_SCHEMA)

# The registry of cities to poll.
cities = InputTable("city_registry", schemas.CITIES_SCHEMA)

# Selections made in the dashboard's city filter.
selections = InputTable("city_selections", schemas.SELECTIONS_SCHEMA)
