"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest random rank that it is known to be connected to.
This shrinks any graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each task also computes local components within its slice of the edges, so when connected nodes have
similar ids, only connections across slices remain for the next iteration. Iteration stops when the remaining edges
fit in a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from skyledger.sources.scratch import materialize

_BATCHES_PER_SLICE = 200
_MAX_EDGES_PER_TASK = 500_000


def _find_slice_roots(
    sources: np.ndarray, targets: np.ndarray, seed: int
) -> pd.DataFrame:
    """Map each distinct source node to the lowest-ranked node in its component within this slice."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    rank_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    left, right = np.argsort(rank_order)[endpoint_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    source_ranks = np.unique(left)
    return pd.DataFrame(
        {
            "node": nodes[rank_order[source_ranks]],
            "root": nodes[rank_order[parent[source_ranks]]],
        }
    )


def _find_partition_roots(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    for slice_batches in batched(batches, _BATCHES_PER_SLICE):
        edges_pdf = pd.concat(slice_batches)
        yield _find_slice_roots(
            edges_pdf["a"].to_numpy(), edges_pdf["b"].to_numpy(), seed
        )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.unionByName(
        edges_df.select(col("b").alias("a"), col("a").alias("b"))
    )


def _find_final_roots(edges_df: DataFrame) -> DataFrame:
    """Return the final ``root`` of each ``node``. The caller must have checked that the graph fits in one task."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _find_partition_roots(iter([pd.concat(batches)]), seed=0)

    return (
        _symmetrize_edges(edges_df)
        .coalesce(1)
        .mapInPandas(find_roots, "node bigint, root bigint")
    )


def _find_contraction_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return the ``root`` that each ``node`` merges into.

    Range partitioning on both endpoints spreads even a high-degree node across many tasks.
    """
    partitioned_df = (
        _symmetrize_edges(edges_df)
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
    )
    local_roots_df = partitioned_df.mapInPandas(
        partial(_find_partition_roots, seed=seed), "node bigint, root bigint"
    )
    return local_roots_df.groupBy("node").agg(F.min("root").alias("root"))


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    for column in ("a", "b"):
        edges_df = (
            edges_df.join(roots_df.toDF(column, "root"), column)
            .drop(column)
            .withColumnRenamed("root", column)
        )
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_df.where("a != b").distinct()


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)


def with_component(
    df: DataFrame, node: str, edges_df: DataFrame, max_edges: int = _MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``, the id of the connected component that contains each row's ``node``.

    ``edges_df`` holds undirected edges in the bigint columns ``a`` and ``b``. An isolated node is its own component.
    The graph is contracted until at most ``max_edges`` edges remain, then resolved in a single task.
    """
    contractions = []
    remaining_df = materialize(edges_df.select("a", "b").where("a != b"))
    while (edge_count := remaining_df.count()) > max_edges:
        contractions.append(
            materialize(_find_contraction_roots(remaining_df, seed=len(contractions)))
        )
        remaining_df = materialize(_contract_edges(remaining_df, contractions[-1]))
    if edge_count:
        contractions.append(materialize(_find_final_roots(remaining_df)))

    labelled_df = df.withColumn("component", col(node))
    if not contractions:
        return labelled_df
    # Compose the contractions in reverse, starting with the smallest, so each is processed only once.
    roots_df = contractions.pop()
    while contractions:
        roots_df = _relabel(contractions.pop(), "root", roots_df)
    return _relabel(labelled_df, "component", roots_df)
