"""Approximate nearest neighbor search over the Voronoi cells of sampled pivots.

:func:`approximate_nearest` guarantees an error bound for every query, at O(N^1.5) cost. A query searches its
own cell first, and then only the cells whose boundary is close enough that they could hold a clearly better match.
:func:`nearest_in_pivot_tree` guarantees no error bound, but costs O(N log N).
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from skyledger.operators.ranking import top_n_per_key
from skyledger.sources.scratch import materialize

# Pivots are broadcast, so their number is capped. Past the cap, cells grow and are split into more shards.
_MAX_PIVOTS = 1 << 16
_ROWS_PER_SHARD = 50_000
_MAX_DISTANCES_PER_BATCH = 1 << 22


def _batch_slices(num_rows: int, num_columns: int) -> list[slice]:
    """Return row slices that bound the size of each batch of a matrix with ``num_columns`` columns."""
    batch_size = max(_MAX_DISTANCES_PER_BATCH // num_columns, 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ targets.T
        + (targets**2).sum(axis=1),
        0,
    )


def _find_nearest_indices(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest target. The point's own norm does not affect the ranking."""
    half_squared_norms = (targets**2).sum(axis=1) / 2
    batches = _batch_slices(len(points), len(targets))
    return np.concatenate(
        [
            (half_squared_norms - points[batch] @ targets.T).argmin(axis=1)
            for batch in batches
        ]
    )


def _find_cells_within_radius(
    points: np.ndarray, own_cells: np.ndarray, radii: np.ndarray, pivots: np.ndarray
) -> list[np.ndarray]:
    """For each point, return the other cells whose boundary with its own cell is closer than its radius."""
    cells = []
    for batch in _batch_slices(len(points), len(pivots)):
        sq_distances = _squared_distances(points[batch], pivots)
        own_cell = own_cells[batch, None]
        sq_distance_diffs = sq_distances - np.take_along_axis(
            sq_distances, own_cell, axis=1
        )
        pivot_distances = np.sqrt(_squared_distances(pivots[own_cells[batch]], pivots))
        is_within_radius = sq_distance_diffs < 2 * pivot_distances * radii[batch, None]
        np.put_along_axis(is_within_radius, own_cell, False, axis=1)
        cells.extend(np.flatnonzero(row) for row in is_within_radius)
    return cells


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _find_best_matches(
    queries: pa.Table, corpus: pa.Table, count: int, kept: Sequence[str]
) -> pa.Table:
    query_indices = np.empty(0, np.int64)
    match_indices = np.empty(0, np.int64)
    distances = np.empty(0)
    if queries.num_rows and corpus.num_rows:
        points, targets, count = (
            _to_vector_matrix(queries),
            _to_vector_matrix(corpus),
            min(count, corpus.num_rows),
        )
        distance_batches = (
            _squared_distances(points[batch], targets)
            for batch in _batch_slices(len(points), len(targets))
        )
        match_indices = np.concatenate(
            [
                sq_distances.argpartition(count - 1, axis=1)[:, :count].ravel()
                for sq_distances in distance_batches
            ]
        )
        query_indices = np.repeat(np.arange(len(points)), count)
        distances = np.linalg.norm(
            points[query_indices] - targets[match_indices], axis=1
        )
    matched_queries = queries.select(list(kept)).take(query_indices)
    return matched_queries.append_column(
        "match", corpus["id"].take(match_indices)
    ).append_column("distance", pa.array(distances))


def _search_cells(
    queries: DataFrame,
    corpus: DataFrame,
    rows_per_shard: int,
    count: int = 1,
    kept: Sequence[str] = ("id", "vector", "cell"),
) -> DataFrame:
    """Return each query's ``count`` nearest matches per shard of its ``cell``, with the query's ``kept`` columns.

    Both sides are sharded to bound the size of each task.
    """

    def count_shards(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / rows_per_shard).alias(f"{side}_shards")
        )

    shard_counts = materialize(
        count_shards(queries, "query").join(count_shards(corpus, "corpus"), "cell")
    )

    def group_by_shard_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(shard_counts, "cell")
            .withColumn(f"{side}_shard", pmod(xxhash64("id"), f"{side}_shards"))
            .withColumn(
                f"{other_side}_shard",
                explode(sequence(lit(0), col(f"{other_side}_shards") - 1)),
            )
            .select("id", "vector", "cell", "query_shard", "corpus_shard")
            .groupBy("cell", "query_shard", "corpus_shard")
        )

    match_fields = [
        StructField("match", corpus.schema["id"].dataType),
        StructField("distance", DoubleType()),
    ]
    schema = StructType([*queries.select(*kept).schema, *match_fields])
    cogrouped = group_by_shard_pair(queries, "query", "corpus").cogroup(
        group_by_shard_pair(corpus, "corpus", "query")
    )
    return cogrouped.applyInArrow(
        lambda query_shard, corpus_shard: _find_best_matches(
            query_shard, corpus_shard, count, kept
        ),
        schema,
    )


def approximate_nearest(
    queries: DataFrame,
    corpus: DataFrame,
    tolerance: float,
    rows_per_shard: int = _ROWS_PER_SHARD,
) -> DataFrame:
    """For each query ``id``, return an approximate nearest corpus id as ``match`` and their Euclidean ``distance``.

    Both inputs must have a unique ``id`` and a ``vector`` of doubles. The distance is at most ``tolerance`` times the
    true minimum, so a tolerance of 1 gives the exact result. An empty corpus returns no rows.
    """
    deduplicated_corpus = materialize(
        corpus.groupBy("vector").agg(F.min("id").alias("id"))
    )
    corpus_size = deduplicated_corpus.count()
    if not corpus_size:
        null_match = lit(None).cast(corpus.schema["id"].dataType)
        return queries.select(
            "id", null_match.alias("match"), lit(0.0).alias("distance")
        ).limit(0)
    sample = (
        deduplicated_corpus.orderBy(xxhash64("id"))
        .limit(min(math.isqrt(corpus_size), _MAX_PIVOTS))
        .select("vector")
    )
    pivots = queries.sparkSession.sparkContext.broadcast(
        _to_vector_matrix(sample.toArrow())
    )

    @pandas_udf("bigint")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(_find_nearest_indices(np.stack(vectors), pivots.value))

    @pandas_udf("array<bigint>")
    def find_candidate_cells(
        vectors: pd.Series, own_cells: pd.Series, radii: pd.Series
    ) -> pd.Series:
        return pd.Series(
            _find_cells_within_radius(
                np.stack(vectors), own_cells.to_numpy(), radii.to_numpy(), pivots.value
            )
        )

    indexed_corpus = materialize(
        deduplicated_corpus.withColumn("cell", assign_cell("vector"))
    )
    indexed_queries = materialize(queries.withColumn("cell", assign_cell("vector")))
    own_cell_matches = materialize(
        _search_cells(indexed_queries, indexed_corpus, rows_per_shard)
        .groupBy("id")
        .agg(F.min(struct("distance", "match", "vector", "cell")).alias("best"))
        .select("id", "best.*")
        .withColumn(
            "rivals",
            find_candidate_cells("vector", "cell", col("distance") / tolerance),
        )
    )
    other_cell_matches = _search_cells(
        own_cell_matches.select("id", "vector", explode("rivals").alias("cell")),
        indexed_corpus,
        rows_per_shard,
    )
    candidates = own_cell_matches.drop("rivals").unionByName(other_cell_matches)
    return (
        candidates.groupBy("id")
        .agg(F.min(struct("distance", "match")).alias("best"))
        .select("id", "best.*")
    )


def nearest_in_pivot_tree(
    queries: DataFrame, corpus: DataFrame, fan_out: int = 64, beam: int = 16
) -> DataFrame:
    """For each query ``id``, find a nearby corpus id (``match``) and their Euclidean ``distance`` by beam search.

    Each tree level is a sample of the corpus, ``fan_out`` times as large as the level above, and every row is assigned
    to its nearest pivot. A query descends through its ``beam`` nearest pivots, so it is compared with about
    ``beam * fan_out`` vectors per level, regardless of corpus size. A corpus no larger than that is searched exactly.
    """
    indexed_corpus = materialize(corpus.groupBy("vector").agg(F.min("id").alias("id")))
    corpus_size = indexed_corpus.count()
    queries = materialize(queries.select("id", "vector"))
    indexed_corpus, indexed_queries = (
        df.withColumn("cell", lit(0).cast("bigint")) for df in (indexed_corpus, queries)
    )
    assignment_columns = ["id", "vector", xxhash64("match").alias("cell")]
    height = (
        math.ceil(math.log(corpus_size, fan_out)) if corpus_size > beam * fan_out else 1
    )
    for level in reversed(range(1, height)):
        # A pivot is also a pivot on all lower levels, so every cell has at least one.
        is_pivot = pmod(xxhash64("id"), lit(fan_out**level)) == 0
        pivots = materialize(indexed_corpus.where(is_pivot))
        if pivots.isEmpty():
            continue
        # A query has up to beam * beam candidates, so drop its vector before ranking them.
        candidates = _search_cells(
            indexed_queries, pivots, _ROWS_PER_SHARD // beam, beam, ["id"]
        )
        top_candidates = top_n_per_key(
            candidates.withColumn("cell", xxhash64("match")),
            ["id"],
            ["distance", "cell"],
            beam,
        )
        query_cells = top_candidates.groupBy("id").agg(
            collect_list("cell").alias("cells")
        )
        indexed_queries = materialize(queries.join(query_cells, "id")).select(
            "id", "vector", explode("cells").alias("cell")
        )
        non_pivots = _search_cells(
            indexed_corpus.where(~is_pivot), pivots, _ROWS_PER_SHARD
        ).select(*assignment_columns)
        indexed_corpus = materialize(
            non_pivots.unionByName(pivots.withColumn("cell", xxhash64("id")))
        )
    best_match = F.min(struct("distance", "match")).alias("best")
    return (
        _search_cells(indexed_queries, indexed_corpus, _ROWS_PER_SHARD, kept=["id"])
        .groupBy("id")
        .agg(best_match)
        .select("id", "best.*")
    )
