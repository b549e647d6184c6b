"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and treated as a circular sequence of words. The mix is a
series of shards made of fixed-size blocks. Blocks are allocated to sources by highest quotient, which gives each shard
integer quotas and also keeps every prefix of the shards on target. A source fills its quotas with consecutive blocks,
starting from one chosen by the seed, so no word is repeated until a full epoch has been used.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from skyledger.llm.rows import WORD_PATTERN, sanitize_text
from skyledger.sources.scratch import materialize, create_small_dataframe

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Weights are set per source, so one total per source is collected to the driver. Exceeding this limit is an error.
MAX_SOURCES = 1_000_000

_SLICES_PER_SOURCE = 1024
_BLOCKS_IN_SMALLEST_TARGET = 100


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function that computes weights from the
    list of all sources, sorted by code point with null last. The mix targets ``volume`` times the corpus word count
    and uses no word more than ``max_epochs`` times. The block size starts at ``block_words`` and is halved until the
    smallest target can be met to within about one percent.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_words: int = 2**24
    seed: int = 0

    def weigh(self, sources: list[str | None]) -> np.ndarray:
        """Resolve and validate the weight of each source."""
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        weights = np.array(raw_weights, float)
        if (
            len(weights) != len(sources)
            or not (np.isfinite(weights) & (weights >= 0)).all()
        ):
            raise ValueError("Every source needs a finite weight of zero or more.")
        return weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``quotas`` holds the number of ``blocks`` that each ``source`` contributes to each ``shard``."""

    placed: DataFrame
    quotas: DataFrame
    block_words: int

    def amounts(self) -> DataFrame:
        """Return each row's passthrough columns, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        return _unpack_rows(self.placed, "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return the passthrough columns, with one row for each time a document is sampled.

        The first and last blocks split at most two documents per source; these are rounded to whole copies.
        """
        num_copies = expr("(2 * taken + size) DIV (2 * nullif(size, 0))").cast("int")
        return self.placed.select(
            "row", explode(array_repeat(lit(0), num_copies))
        ).select("row.*")

    def segments(self) -> DataFrame:
        """Return exact shard contents: the passthrough columns, ``shard``, ``first_word`` (0-based) and ``n_words``."""
        epoch = explode(sequence(lit(-1), expr("source_taken DIV source_size")))
        spans = self.placed.filter("taken > 0").withColumn("lap", epoch)
        spans = spans.withColumn("start", expr("place + lap * source_size"))
        spans = spans.filter("start + size > 0 AND start < source_taken")
        spans = spans.select(
            "row",
            "number",
            "start",
            "size",
            _range_join_bins("greatest(start, 0)", "start + size"),
        )
        quotas = self.quotas.select(
            "number", "shard", "low", "high", "stride", _range_join_bins("low", "high")
        )
        overlaps = spans.join(quotas, ["number", "cell"]).withColumns(
            {
                "first_word": expr("greatest(low - start, 0)"),
                "n_words": expr("least(high, start + size) - greatest(low, start)"),
            }
        )
        unique_overlaps = overlaps.filter(
            "n_words > 0 AND greatest(low, start) DIV stride = cell"
        )
        return _unpack_rows(unique_overlaps, "shard", "first_word", "n_words")


def _range_join_bins(start: str, stop: str) -> Column:
    """Explode a word range into the bins it overlaps, used as range join keys. Bin size is the source's mean quota."""
    return expr(
        f"explode(sequence(({start}) DIV stride, ({stop} - 1) DIV stride))"
    ).alias("cell")


def _unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def _collect_source_sizes(slices: DataFrame) -> tuple[list[str | None], np.ndarray]:
    totals = (
        slices.groupBy("key.source")
        .agg(F.sum("slice_size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them before weighing them."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    return [name for name, _ in totals], np.array(
        [size for _, size in totals], np.int64
    )


def _compute_shard_quotas(
    spark: SparkSession, votes: np.ndarray, caps: np.ndarray, house: int, per_shard: int
) -> DataFrame:
    """Allocate ``house`` blocks to sources in proportion to ``votes``, in shards of ``per_shard`` blocks.

    A shard's quotas are the difference between the cumulative allocations before and after that shard.
    """

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                before, after = (
                    apportion_sainte_lague(votes, min(end * per_shard, house), caps)
                    for end in (shard, shard + 1)
                )
                source_ids = np.flatnonzero(after > before)
                columns = [
                    np.full(len(source_ids), shard),
                    source_ids,
                    before[source_ids],
                    (after - before)[source_ids],
                ]
                yield pa.record_batch(
                    columns, ["shard", "number", "first_block", "blocks"]
                )

    schema = "shard bigint, number bigint, first_block bigint, blocks bigint"
    return materialize(
        spark.range(-(-house // per_shard)).mapInArrow(apportion, schema)
    )


def _with_circular_offsets(
    sized_docs: DataFrame, slices: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add each row's word offset from its source's starting block (``place``) and its sampled word count (``taken``).

    Prefix sums are computed within slices and across slice totals, so no window partition holds an entire source.
    """

    def exclusive_prefix_sum(size_col: str, window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    slice_start = exclusive_prefix_sum(
        "slice_size", Window.partitionBy("key").orderBy("slice")
    )
    slice_offsets = materialize(
        slices.withColumn("slice_start", slice_start).join(sources, "key")
    )
    offset_in_slice = exclusive_prefix_sum(
        "size", Window.partitionBy("key", "slice").orderBy("draw", "size")
    )
    doc_offsets = sized_docs.withColumn("in_slice", offset_in_slice).join(
        slice_offsets, ["key", "slice"]
    )
    epoch_size = greatest("source_size", lit(1))
    doc_offsets = doc_offsets.withColumns(
        {
            "place": pmod(
                col("slice_start") + col("in_slice") - col("ring_start"), epoch_size
            ),
            "laps": expr("source_taken DIV greatest(source_size, 1)"),
            "rest": col("source_taken") % epoch_size,
        }
    )
    partial_epoch_words = "greatest(least(place + size, rest) - place, 0)"
    wraparound_words = "greatest(least(place + size - source_size, rest), 0)"
    return doc_offsets.withColumn(
        "taken", expr(f"laps * size + {partial_epoch_words} + {wraparound_words}")
    )


def plan_mix(
    documents: DataFrame, config: MixConfig, carry: Sequence[str] = ("*",)
) -> MixPlan:
    """Plan a mix of ``doc_id``, ``text`` and ``source`` rows. Only the passthrough columns in ``carry`` are shuffled.

    Null or empty texts have size 0 and are never sampled; long texts may span blocks and shards. A null source is
    treated as its own source. Duplicate rows count as separate documents, and tied quotients go to the earlier source.
    The result is deterministic for the given rows and seed. A result column replaces a passthrough column of the same
    name. Empty input produces an empty mix.
    """
    spark = documents.sparkSession
    sized_docs = documents.select(
        struct(*carry).alias("row"),
        struct(col("source").cast("string").alias("source")).alias("key"),
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    sized_docs = materialize(sized_docs).withColumn(
        "slice", pmod("draw", lit(_SLICES_PER_SOURCE))
    )
    slices = materialize(
        sized_docs.groupBy("key", "slice").agg(F.sum("size").alias("slice_size"))
    )

    names, sizes = _collect_source_sizes(slices)
    targets = allocate_capped_shares(
        config.volume * sizes.sum(), config.weigh(names), config.max_epochs * sizes
    )
    block_size = config.block_words
    while block_size > 1 and block_size * _BLOCKS_IN_SMALLEST_TARGET > targets[
        targets > 0
    ].min(initial=np.inf):
        block_size //= 2
    caps = np.minimum(
        config.max_epochs * sizes // block_size,
        np.ceil(targets / block_size).astype(np.int64),
    )
    total_blocks = int(min(round(targets.sum() / block_size), caps.sum()))
    quotas = _compute_shard_quotas(
        spark, targets, caps, total_blocks, max(config.shard_words // block_size, 1)
    )

    schema = {
        "number": "bigint",
        "source": "string",
        "source_size": "bigint",
        "target": "double",
    }
    sources = create_small_dataframe(
        spark, list(zip(range(len(names)), names, sizes, targets, strict=True)), schema
    )
    allocations = quotas.groupBy("number").agg(
        F.sum("blocks").alias("seats"), ceil(avg("blocks") * block_size).alias("stride")
    )
    start_block = pmod(
        xxhash64(lit(config.seed), "source"), expr(f"source_size DIV {block_size} + 1")
    )
    sources = sources.join(allocations, "number", "left").withColumns(
        {
            "key": struct("source"),
            "source_taken": zeroifnull("seats") * block_size,
            "ring_start": start_block * block_size,
        }
    )
    word_bounds = {
        "low": col("first_block") * block_size,
        "high": (col("first_block") + col("blocks")) * block_size,
    }
    quotas = quotas.join(
        sources.select("number", "source", "stride"), "number"
    ).withColumns(word_bounds)
    return MixPlan(
        _with_circular_offsets(sized_docs, slices, sources), quotas, block_size
    )
