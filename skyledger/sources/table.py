"""A Parquet table with an explicit schema and partition-level reads and overwrites."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from posixpath import dirname, relpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from skyledger.operators.splits import split_by_key_bitmap
from skyledger.schemas import Columns, cast_expressions, to_ddl
from skyledger.sources.files import ensure_folder, glob_paths, path_exists, rename
from skyledger.sources.scratch import create_small_dataframe


def partition_by_day(name: str, time: str) -> dict[str, str]:
    """Define a partition column ``name`` as the date of the column ``time``."""
    return {name: f"date({time})"}


def partition_by_month(name: str, time: str) -> dict[str, str]:
    """Define a partition column ``name`` as the column ``time`` truncated to the first day of the month."""
    return {name: f"trunc(date({time}), 'month')"}


def partition_by_hash(name: str, key: str, num_buckets: int) -> dict[str, str]:
    """Define a partition column ``name`` as the hash bucket of ``key``, or no column if there is only one bucket."""
    return {name: f"pmod(hash({key}), {num_buckets})"} if num_buckets > 1 else {}


PARTITION_BY_OBSERVATION_DATE = partition_by_day("observation_date", "observation_time")
PARTITION_BY_OBSERVATION_MONTH = partition_by_month(
    "observation_month", "observation_date"
)

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UncommittedPartitionError(RuntimeError):
    """A partition exists only in the staging folder of an interrupted write."""


@dataclass(frozen=True)
class Table:
    """A warehouse table. Concurrent writers are not supported.

    Attributes:
        spark: The session that reads the table.
        name: The catalog name used by :meth:`register`.
        path: The folder that holds the data files.
        columns: The schema for reads and writes; any other column is dropped.
        partition_by: Partition columns mapped to the SQL expressions that compute them. A partition column not in
            ``columns`` appears only in the folder names and the catalog.
        sort_by: The sort order within files, which improves compression and lets readers skip row groups.
    """

    spark: SparkSession
    name: str
    path: str
    columns: Columns
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def is_published(self) -> bool:
        """Return whether a :meth:`replace` has completed, based on the ``_SUCCESS`` marker."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def partition(self) -> Column:
        """Return each row's top-level partition value as a string."""
        return coalesce(
            F.expr(next(iter(self.partition_by.values()))).cast("string"),
            lit(_NULL_PARTITION),
        )

    def folder(self) -> Column:
        """The name of the innermost partition that a row belongs to, such as ``2025-01-01/city_bucket=3``."""
        _, *subpartitions = (
            F.expr(f"concat('{name}=', {expr})")
            for name, expr in self.partition_by.items()
        )
        return concat_ws("/", self.partition(), *subpartitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct top-level partitions in ``df``. The list grows with the date range, not the row count."""
        return [name for (name,) in df.select(self.partition()).distinct().collect()]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others. Empty if no data exists."""
        if partitions is None:
            folders = [self.path]
        else:
            folders = [
                f"{self.path}/{next(iter(self.partition_by))}={name}"
                for name in partitions
            ]
        existing_folders = [
            folder for folder in folders if path_exists(self.spark, folder)
        ]
        if not existing_folders:
            return create_small_dataframe(self.spark, [], self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_folders).select(*self.columns)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that small partitions produce few files and large ones are split across tasks.

        Every write does this unless ``arranged`` is set, meaning that each task already holds long runs of rows from
        few partitions, as when reading directly from a similarly partitioned table. Rebalancing only affects the
        number of output files.
        """
        return (
            self._with_partitions(df)
            .hint("rebalance", *self.partition_by)
            .select(*self.columns)
        )

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the whole table. ``df`` may read from the table if it is published.

        A published table stays in place until the new version is fully written to a sibling ``.spare`` folder. The
        two folders are then swapped, and the previous version remains in ``.spare`` until the next overwrite.
        """
        self.finish_swap()
        if self.is_published():
            self._swap_in(df, arranged)
        else:
            self._write(df, "overwrite", "static", arranged)

    def finish_swap(self) -> None:
        """Complete any pending folder swap started by :meth:`replace`."""
        if path_exists(self.spark, f"{self.path}.leaving"):
            if not path_exists(self.spark, self.path):
                rename(self.spark, f"{self.path}.spare", self.path)
            rename(self.spark, f"{self.path}.leaving", f"{self.path}.spare")

    def publish(self, df: DataFrame, arranged: bool = False) -> None:
        """:meth:`replace` the contents and :meth:`register` the table."""
        self.replace(df, arranged)
        self.register()

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Dynamically overwrite the partitions present in ``df``, which may read from those same partitions.

        Spark swaps the folders only after every task has succeeded, so failed or retried tasks are safe.
        """
        self._refuse_if_stranded()
        self._write(df, "overwrite", "dynamic", arranged)

    def replace_rows(
        self, df: DataFrame, scope: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Within ``partitions``, delete the existing rows that match ``scope`` on all its columns and insert ``df``."""
        candidates_df, unaffected_df = split_by_key_bitmap(
            self.read(partitions), scope.columns, scope
        )
        merged_df = candidates_df.join(scope, scope.columns, "left_anti").unionByName(
            df.select(*self.columns)
        )
        self.replace_partitions(
            self.arrange(merged_df).unionByName(unaffected_df), arranged=True
        )

    def remove_rows(self, key: Column, delete_keys_df: DataFrame) -> None:
        """Delete the rows whose ``key`` is in the single-column ``delete_keys_df``. Rows with a null key are kept.

        Only the affected partitions are rewritten. Dynamic overwrite cannot empty a partition, so if one would
        lose all its rows, the whole table is overwritten instead.
        """
        self.finish_swap()
        delete_keys_df = delete_keys_df.toDF("_unwanted")
        folder = self.folder() if self.partition_by else lit("")
        keys_df = (
            self.read().select(folder.alias("folder"), key.alias("key")).distinct()
        )
        key_counts = keys_df.join(
            delete_keys_df, F.expr("key = _unwanted"), "left"
        ).groupBy("folder")
        key_counts = key_counts.agg(
            count("_unwanted").alias("leaving"), count("*").alias("held")
        )
        if not (affected_partitions := key_counts.filter("leaving > 0").collect()):
            return

        def read_remaining_rows(folders: Sequence[str] | None = None) -> DataFrame:
            candidates_df, unaffected_df = split_by_key_bitmap(
                self.read(folders), [key], delete_keys_df
            )
            return self.arrange(
                candidates_df.join(delete_keys_df, key == col("_unwanted"), "left_anti")
            ).unionByName(unaffected_df)

        if self.partition_by and all(
            row.leaving < row.held for row in affected_partitions
        ):
            self.replace_partitions(
                read_remaining_rows([row.folder for row in affected_partitions]),
                arranged=True,
            )
        else:
            self._refuse_if_stranded()
            self._swap_in(read_remaining_rows(), arranged=True)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append", "static")

    def register(self, written_partitions: Sequence[str] | None = None) -> None:
        """Create the table in the session's catalog if needed, and sync its partition metadata.

        For a table that is already registered, passing ``written_partitions`` avoids listing all its folders.
        """
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            self._create()
            written_partitions = None
        if written_partitions:
            paths = (
                f"{next(iter(self.partition_by))}={name}" for name in written_partitions
            )
            partition_specs = " ".join(
                "PARTITION ({}')".format(path.replace("=", "='").replace("/", "', "))
                for path in paths
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        elif self.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        catalog.refreshTable(self.name)

    def _swap_in(self, df: DataFrame, arranged: bool) -> None:
        self._write(df, "overwrite", "static", arranged, f"{self.path}.spare")
        rename(self.spark, self.path, f"{self.path}.leaving")
        self.finish_swap()

    def _refuse_if_stranded(self) -> None:
        """Raise if a job died between deleting a partition and committing its replacement. Continuing would lose data."""
        for marker in glob_paths(self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"):
            for folder in glob_paths(
                self.spark, dirname(marker) + "/*=*" * len(self.partition_by)
            ):
                if not path_exists(
                    self.spark,
                    target := f"{self.path}/{relpath(folder, dirname(marker))}",
                ):
                    raise UncommittedPartitionError(
                        f"A write to {self.name} was cut short. Move {folder} to {target}."
                    )

    def _create(self) -> None:
        derived_exprs = [
            f"{expr} AS {name}"
            for name, expr in self.partition_by.items()
            if name not in self.columns
        ]
        columns = {
            **dict(
                self.read([]).selectExpr(*derived_exprs).dtypes if derived_exprs else ()
            ),
            **self.columns,
        }
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        ensure_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) USING parquet {partition_clause} LOCATION :path",
            args={"path": self.path},
        )

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        typed_df = df.selectExpr(*cast_expressions(self.columns))
        return typed_df.withColumns(
            {name: F.expr(expr) for name, expr in self.partition_by.items()}
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        arranged: bool = False,
        path: str | None = None,
    ) -> None:
        output_df = self._with_partitions(df if arranged else self.arrange(df))
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        writer = output_df.write.mode(mode).options(
            partitionOverwriteMode=overwrite_mode, compression="zstd"
        )
        writer.partitionBy(*self.partition_by).parquet(path or self.path)
