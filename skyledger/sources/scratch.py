"""Working storage that outlives executors, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import Columns, cast_expressions
from skyledger.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to every executor.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames that read them must not be used outside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and lets downstream reads prune columns.
    It also helps when joining an aggregate to skewed data: Spark sees its actual size and can split skewed
    keys, which it does not do when the aggregate feeds the join directly. Pass a ``folder`` created before a
    :func:`scratch_scope` to let the result outlive that scope.
    """
    path = f"{folder or create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Using Arrow gives Spark size statistics and avoids Python tasks."""
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table).selectExpr(*cast_expressions(columns))
