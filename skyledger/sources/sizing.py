"""Partition size tuning for weather tables.

Spark sizes partitions by compressed bytes. An hourly row takes about 12 bytes in Parquet but 200 in a sort, so with
Spark's defaults a single task would hold ten million rows.
"""

from pyspark.sql import SparkSession

from skyledger.sources.files import glob_paths, get_size_bytes

TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORED_BYTES_PER_PARTITION = 4 << 20


def configure_partition_sizes(spark: SparkSession, path: str) -> None:
    """Tune the session for the table at ``path``, so that a larger table gets more partitions rather than larger ones.

    :data:`TASK_SIZES` apply only to options the caller has not set, and the initial shuffle partition count is only
    ever increased. The settings remain on the session because Spark reads them at execution time.
    """
    for config_key, size in TASK_SIZES.items():
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, size)
    num_partitions = (
        sum(get_size_bytes(spark, match) for match in glob_paths(spark, path))
        // _STORED_BYTES_PER_PARTITION
    )
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS, num_partitions)
