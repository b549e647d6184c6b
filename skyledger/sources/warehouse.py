"""The warehouse: four namespaces of Parquet tables under one root folder."""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.schemas import DAY_KEY, HOUR_KEY, Columns
from skyledger.sources.files import (
    absolute_path,
    ensure_folder,
    glob_paths,
    path_exists,
)
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.table import (
    PARTITION_BY_OBSERVATION_DATE,
    PARTITION_BY_OBSERVATION_MONTH,
    Table,
    partition_by_hash,
)

NAMESPACES = ("raw", "staging", "intermediate", "analytics")

# Catalog table names of the marts.
DIMENSION_TABLE = "dim_cities"
FACT_TABLE = "fact_weather_observations"
DAILY_TABLE = "mart_daily_weather_summary"


class MartMissing(RuntimeError):
    """A mart has not been built yet, or its last build did not finish."""


class Marts(NamedTuple):
    """The three published tables."""

    dimension: DataFrame
    facts: DataFrame
    daily: DataFrame


class Warehouse:
    """Table names and locations. All state is stored under ``root``, so any later session can resume from it.

    ``prefix`` is prepended to the namespace names, which lets several warehouses share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"A namespace prefix may hold only a-z, 0-9 and _, not {prefix!r}."
            )
        self.spark = spark
        self.root = absolute_path(spark, root)
        self.prefix = prefix
        self.staged_view = f"{prefix}staging.stg_weather_observations"
        self._bucket_marker = f"{self.root}/intermediate/raw_layout/city_buckets="
        self._history_marker = f"{self.root}/intermediate/raw_layout/keeps_history"
        self._has_namespaces = False
        self.dimension = self.table(
            f"analytics.{DIMENSION_TABLE}", schemas.DIMENSION_SCHEMA
        )
        self.facts = self.table(
            f"analytics.{FACT_TABLE}",
            schemas.FACTS_SCHEMA,
            PARTITION_BY_OBSERVATION_DATE,
            HOUR_KEY,
        )
        # Partition by month: a month of daily rows is about as large as a day of hourly rows.
        self.daily = self.table(
            f"analytics.{DAILY_TABLE}",
            schemas.DAILY_SCHEMA,
            PARTITION_BY_OBSERVATION_MONTH,
            DAY_KEY,
        )

    @property
    def raw(self) -> Table:
        """The raw table, partitioned by date and, if configured with :meth:`split_raw`, by city hash bucket."""
        bucket_counts = [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{self._bucket_marker}*")
        ]
        partition_by = {
            **PARTITION_BY_OBSERVATION_DATE,
            **partition_by_hash(
                "city_bucket", "city_name", max(bucket_counts, default=1)
            ),
        }
        return self.table(
            "raw.weather_observations", schemas.RAW_SCHEMA, partition_by, HOUR_KEY
        )

    def split_raw(self, city_buckets: int) -> None:
        """Subpartition each date of the raw table into ``city_buckets``, so late data rewrites only its city's bucket.

        The partitioning is fixed when the table is created; after that this is a no-op.
        """
        if not path_exists(self.spark, self.raw.path):
            ensure_folder(self.spark, f"{self._bucket_marker}{city_buckets}")

    @property
    def keeps_history(self) -> bool:
        """Whether the raw table may contain superseded versions and rows without a key, alongside the current rows."""
        return path_exists(self.spark, self._history_marker)

    def keep_history(self) -> None:
        """Enable history in the raw table, at the cost of builds and loads having to select each key's current row."""
        ensure_folder(self.spark, self._history_marker)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage, deleted on application exit at the latest."""
        return cls(spark, create_scratch_folder(spark), f"tmp_{uuid.uuid4().hex[:12]}_")

    def table(
        self,
        name: str,
        columns: Columns,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return this warehouse's table for a name of the form ``namespace.table``."""
        path = f"{self.root}/{name.replace('.', '/')}"
        return Table(
            self.spark, self.prefix + name, path, columns, partition_by or {}, sort_by
        )

    def create(self) -> None:
        """Create the namespaces and the raw table if they do not exist. Existing rows are never modified."""
        for namespace in () if self._has_namespaces else NAMESPACES:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{namespace} LOCATION :path",
                args={"path": f"{self.root}/{namespace}"},
            )
        self._has_namespaces = True
        self.raw.finish_swap()
        if not self.spark.catalog.tableExists(self.raw.name):
            self.raw.register()

    @property
    def mart_tables(self) -> tuple[Table, Table, Table]:
        """The mart tables, in the field order of :class:`Marts`."""
        return self.dimension, self.facts, self.daily

    def read_marts(self) -> Marts:
        """Read the marts, or raise :class:`MartMissing` listing any that are not published."""
        if missing := [
            table.name for table in self.mart_tables if not table.is_published()
        ]:
            raise MartMissing(
                f"Not published under {self.root}: {', '.join(missing)}. Run the build job first."
            )
        return Marts(*(table.read() for table in self.mart_tables))
