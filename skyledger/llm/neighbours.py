"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Spark sorts all distinct vectors along each curve using range partitioning. A query's candidates are the vectors in a
window around its position on each curve; these are reranked by exact distance and merged across curves.

The required window size depends on the data. If none is configured, it is calibrated by running a brute-force search
for a few probe vectors and choosing the smallest window that reaches the target recall. Clustered vectors need only
narrow windows. Unstructured vectors need a fixed fraction of the curve, which gives no speedup over brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    dense_rank,
    explode,
    expr,
    first,
    lit,
    lpad,
    percentile,
    sort_array,
    unhex,
    xxhash64,
)

from skyledger.llm.arrays import Ragged, iter_runs
from skyledger.llm.hilbert import Curves
from skyledger.llm.rows import bounded_sample
from skyledger.operators.ranking import top_n_per_key, with_global_row_number
from skyledger.sources.scratch import materialize

_QUERY_BATCH_SIZE = 512
_DOT_PRODUCT_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SearchConfig:
    """Hilbert index and search settings.

    The projections are fitted on at most ``sample_size`` vectors. ``window`` is the number of positions searched on
    each side of a query; if None, it is calibrated on at most ``probes`` vectors to reach ``recall``. Tasks load the
    curves in blocks of ``block_size`` vectors.
    """

    curves: int = 8
    dimensions: int = 16
    window: int | None = None
    recall: float = 0.98
    probes: int = 200
    sample_size: int = 2000
    block_size: int = 4096
    seed: int = 0


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``point`` (a 128-bit hash of the vector) for each valid row."""
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    hash_parts = [
        lpad(F.hex(xxhash64(lit(salt), "vector")), 16, "0") for salt in range(2)
    ]
    return valid_df.withColumn("point", unhex(concat(*hash_parts)))


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = Ragged.of_lists(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    matrix = np.zeros((len(rows), width), rows.values.dtype)
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidate_mask: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and exact distances for each query's ``count`` nearest candidates.

    Candidates are shortlisted with a matrix product, allowing for rounding error, and their distances are then
    computed directly. Ties are broken by ``ids``.
    """
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    squared_distances = np.where(
        candidate_mask, squared_norms - 2 * queries @ vectors.T, np.inf
    )
    kth = min(count, len(vectors)) - 1
    cutoffs = np.partition(
        squared_distances + squared_norms * _DOT_PRODUCT_TOLERANCE, kth, axis=1
    )[:, [kth]]
    results = []
    for query_idx, is_shortlisted in enumerate(
        candidate_mask
        & ~(squared_distances - squared_norms * _DOT_PRODUCT_TOLERANCE > cutoffs)
    ):
        shortlist = np.flatnonzero(is_shortlisted)
        distances = np.sqrt(
            np.square(vectors[shortlist] - queries[query_idx]).sum(axis=1)
        )
        top_k = np.lexsort((ids[shortlist], distances))[:count]
        results.append(
            (np.full(len(top_k), query_idx), shortlist[top_k], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _build_hilbert_index(
    points: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    """Add ``places``, each point's position on every curve as a 0-based offset into the concatenated curves."""
    sample = bounded_sample(points, col("point"), search.sample_size).toArrow()
    curves = Curves.fit(
        _to_matrix(sample["vector"], width),
        search.curves,
        search.dimensions,
        search.seed,
    )

    def compute_hilbert_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve_id, keys in enumerate(
                curves.keys(_to_matrix(batch["vector"], width))
            ):
                columns = [
                    batch["point"],
                    np.full(len(keys), curve_id),
                    Ragged.of_matrix(keys).to_binary(),
                ]
                yield pa.record_batch(
                    [*columns[:2], columns[2].cast(pa.binary())],
                    ["point", "curve", "key"],
                )

    keys = points.select("point", "vector").mapInArrow(
        compute_hilbert_keys, "point binary, curve bigint, key binary"
    )
    positions = with_global_row_number(keys, ["curve", "key", "point"]).groupBy("point")
    positions = positions.agg(
        sort_array(collect_list(col("position") - 1)).alias("places")
    )
    return materialize(points.join(positions, "point"))


def _calibrate_window(
    index: DataFrame, width: int, count: int, search: SearchConfig
) -> int:
    """Return the smallest window that reaches the target recall for the probes, counting neighbours on any curve."""
    sample = bounded_sample(index, col("places"), search.probes).toArrow()
    probes = _to_matrix(sample["vector"], width)
    probe_positions = _to_matrix(sample["places"], search.curves)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width)
            ids = batch["first_id"].to_numpy()
            positions = _to_matrix(batch["places"], search.curves)
            probe_idx, vector_idx, distances = _rerank(
                probes, vectors, ids, probe_positions[:, :1] != positions[:, 0], count
            )
            gaps = np.abs(probe_positions[probe_idx] - positions[vector_idx]).min(
                axis=1
            )
            yield pa.record_batch(
                [probe_idx, distances, ids[vector_idx], gaps],
                ["probe", "score", "first_id", "gap"],
            )

    schema = "probe bigint, score double, first_id bigint, gap bigint"
    candidates = index.filter("first_id IS NOT NULL").mapInArrow(
        search_brute_force, schema
    )
    true_neighbours = top_n_per_key(candidates, ["probe"], ["score", "first_id"], count)
    return (
        max(
            int(true_neighbours.agg(percentile("gap", search.recall)).first()[0] or 0),
            count,
        )
        + 1
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's vectors, which must arrive first, then stream any number of queries against them."""
    current_block, buffer = None, []
    for batch in batches:
        for start, stop in iter_runs(batch["turn"].to_numpy()):
            block, is_query = divmod(batch["turn"][start].as_py(), 2)
            if block != current_block:
                current_block, buffer = block, []
            if not is_query:
                buffer.append(batch[start:stop])
            elif buffer:
                candidates = pa.concat_batches(buffer)
                vectors = _to_matrix(candidates["vector"], width)
                ids = candidates["first_id"].to_numpy()
                positions = candidates["low"].to_numpy()
                for offset in range(start, stop, _QUERY_BATCH_SIZE):
                    queries = batch[offset : min(offset + _QUERY_BATCH_SIZE, stop)]
                    low, high = (
                        queries[bound].to_numpy()[:, None] for bound in ("low", "high")
                    )
                    in_window = (positions >= low) & (positions <= high)
                    query_idx, vector_idx, scores = _rerank(
                        _to_matrix(queries["vector"], width),
                        vectors,
                        ids,
                        in_window,
                        count,
                    )
                    columns = [
                        queries["point"].take(query_idx),
                        candidates["point"].take(vector_idx),
                        ids[vector_idx],
                        scores,
                    ]
                    yield pa.record_batch(
                        columns, ["query_point", "point", "first_id", "score"]
                    )


def _find_nearest_points(
    points: DataFrame, count: int, search: SearchConfig
) -> DataFrame:
    """Return the ``count`` nearest distinct vectors within the windows of each distinct query vector."""
    schema = "query_point binary, point binary, first_id bigint, score double"
    num_points, width = points.selectExpr("count(*)", "max(size(vector))").first()
    if not num_points:
        return points.sparkSession.createDataFrame([], schema)
    index = _build_hilbert_index(points, width, search)
    window = (
        _calibrate_window(index, width, count, search)
        if search.window is None
        else search.window
    )

    index_entries = index.withColumn("place", explode("places"))
    candidates = index_entries.filter("first_id IS NOT NULL").selectExpr(
        "*", "place AS low", "place AS high", "0 AS side"
    )
    queries = index_entries.filter("is_query").selectExpr(
        "*",
        f"place - least({window}, place % {num_points}) AS low",
        f"place + least({window}, {num_points} - 1 - place % {num_points}) AS high",
        "1 AS side",
    )
    blocks = expr(
        f"explode(sequence(low DIV {search.block_size}, high DIV {search.block_size}))"
    )
    block_rows = (
        candidates.unionByName(queries)
        .withColumn("block", blocks)
        .withColumn("turn", expr("2 * block + side"))
    )
    block_rows = block_rows.repartition("block").sortWithinPartitions("turn")
    search_blocks = partial(_search_blocks, width=width, count=count)
    matches = block_rows.select(
        "turn", "point", "first_id", "vector", "low", "high"
    ).mapInArrow(search_blocks, schema)
    rank = dense_rank().over(
        Window.partitionBy("query_point").orderBy("score", "first_id", "point")
    )
    return (
        matches.withColumn("rank", rank)
        .filter(col("rank") <= count)
        .drop("rank")
        .distinct()
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``count`` approximate neighbours per query: ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

    Reads only ``vec_id`` and ``embedding`` from each input. Rows are skipped if their id is null or their vector is
    null, zero or has a null or non-finite component; shorter vectors are zero-padded. Self-matches (same id and vector
    as the query) are excluded, and exact duplicate rows count once. Ties go to the smaller id. Identical vectors are
    deduplicated before sorting and searching. If either input is empty, so is the result.
    """
    candidates = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    points = candidates.unionByName(queries, allowMissingColumns=True).groupBy("point")
    points = points.agg(
        first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        (F.count("query_id") > 0).alias("is_query"),
    )
    # Fetch one extra neighbour, and one extra id per vector, because the self-match is filtered out below.
    nearest_points = materialize(
        _find_nearest_points(materialize(points), count + 1, search)
    )
    duplicate_rank = dense_rank().over(Window.partitionBy("point").orderBy("vec_id"))
    candidate_ids = (
        candidates.select("point", "vec_id", duplicate_rank.alias("copy"))
        .filter(col("copy") <= count + 1)
        .distinct()
    )
    query_ids = queries.selectExpr("query_id", "point AS query_point").distinct()
    pairs = nearest_points.join(materialize(candidate_ids), "point").join(
        query_ids, "query_point"
    )
    non_self_pairs = pairs.filter("vec_id != query_id OR point != query_point")
    ranked = top_n_per_key(
        non_self_pairs, ["query_id", "query_point"], ["score", "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
