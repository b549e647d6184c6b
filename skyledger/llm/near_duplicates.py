"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Two texts share an edge if their probability Jaccard similarity reaches the threshold, and clusters are the connected
components. Every pair that shares a band is accounted for without expanding any bucket into all of its pairs:

1. Texts with identical bags of shingles are deduplicated into one node.
2. Each bucket takes its best-connected node as leader, and all buckets with the same leader form a *star*. Verifying
   each member against its leader takes linear time and resolves nearly every group of duplicates.
3. A star that still spans several clusters may contain more edges. Members outside its largest cluster are compared
   with all of its members, in bounded-size tiles that emit only the edges that merge two clusters.
4. This is also linear as long as those members fit in one tile. Otherwise, members are first pruned if too little of
   their weight is in shingles shared with another cluster, which removes texts that only have a passage in common.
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
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from skyledger.llm.arrays import Ragged, iter_runs, splitmix64_hash
from skyledger.llm.probminhash import Bags
from skyledger.llm.rows import row_key, sanitize_text
from skyledger.llm.texts import get_chunk_bounds, chunked_udf
from skyledger.operators.components import with_component
from skyledger.operators.ranking import top_n_per_key
from skyledger.sources.scratch import materialize, create_scratch_folder, scratch_scope

_ROUNDING_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3

# Number of shingles per tile side. Short texts count as _MIN_SHINGLES, which also bounds the number of texts per tile.
_LEADER_TILE = 2**15
_REMAINDER_TILE = 2**17
_MIN_SHINGLES = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and LSH settings. Each band covers ``rows`` signature positions."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def miss_probability(self) -> float:
        """Return the probability that a pair exactly at the threshold shares no band (about 3e-6 by default)."""
        return (1 - self.threshold**self.rows) ** self.bands


def _compute_sketches(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    bags = Bags.of(texts, likeness.shingle_words)
    signatures = bags.signatures(likeness.bands * likeness.rows)
    position_hashes = splitmix64_hash(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    buckets = (
        position_hashes.reshape(len(texts), likeness.bands, likeness.rows)
        .sum(axis=2)
        .view(np.int64)
    )
    digests = (
        Ragged.of_matrix(bags.digests().view(np.uint8)).to_binary().cast(pa.binary())
    )
    sizes = pa.array(np.maximum(bags.shingles.lengths, _MIN_SHINGLES))
    columns = [digests, sizes, Ragged.of_matrix(buckets).to_lists()]
    return pa.StructArray.from_arrays(columns, ["digest", "size", "buckets"])


def _without_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the corpus is never broadcast and the plan stays stable."""
    return table.hint("merge")


def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` in a shared bucket, with that bucket's leader as its ``star``.

    The original of a group of edited copies falls in the largest buckets, so it is chosen as the leader.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        node_buckets.join(_without_broadcast(shared_buckets), "bucket").select(
            "bucket", "node", total_bucket_size.alias("company")
        )
    )
    leaders = top_n_per_key(
        members, ["bucket"], [desc("company"), "node"], 1
    ).selectExpr("bucket", "node AS star")
    return (
        members.join(materialize(leaders), "bucket").select("star", "node").distinct()
    )


def _find_tile_edges(
    bags: Bags, pivots: range, members: range, labels: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield verified edges between labels that form a spanning forest of the tile's pivot-to-member matches."""
    tile_labels = labels[pivots.start : members.stop]
    candidate_mask = bags.upper_bounds(pivots, members) >= threshold - _BOUND_TOLERANCE
    for pivot in np.flatnonzero(candidate_mask.any(axis=1)) + pivots.start:
        candidates = (
            np.flatnonzero(candidate_mask[pivot - pivots.start]) + members.start
        )
        while len(candidates := candidates[labels[candidates] != labels[pivot]]):
            member, candidates = candidates[0], candidates[1:]
            if bags.similarity(pivot, member) >= threshold - _ROUNDING_TOLERANCE:
                yield labels[pivot], labels[member]
                tile_labels[tile_labels == labels[member]] = labels[pivot]


def _find_verified_edges(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Compare the ``is_pivot`` rows of each ``star`` with its other rows and return edges between matching labels.

    Both sides of a star are hashed into blocks and each pair of blocks is a tile, so skewed stars span many tasks.
    """

    def verify_tiles(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("is_pivot", "descending")])
        bags = Bags.of(table["text"].combine_chunks(), likeness.shingle_words)
        labels = table["label"].to_numpy().copy()
        is_pivot = table["is_pivot"].to_numpy()
        edges = []
        for start, stop in iter_runs(table["tile"].to_numpy()):
            if start < (split := start + is_pivot[start:stop].sum()) < stop:
                edges += _find_tile_edges(
                    bags,
                    range(start, split),
                    range(split, stop),
                    labels,
                    likeness.threshold,
                )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    load = least(col("size") / tile_size, lit(1.0))
    star_loads = candidates.groupBy("star").agg(
        *(F.sum(when(col("is_pivot") == side, load)) for side in (True, False))
    )
    star_loads = materialize(star_loads.toDF("star", "pivots", "members").dropna())
    total_load = (
        star_loads.selectExpr(
            "sum(pivots * ceil(members) + members * ceil(pivots))"
        ).first()[0]
        or 0
    )

    own_block = expr("pmod(xxhash64(node), ceil(if(is_pivot, pivots, members)))")
    other_block = expr("explode(sequence(0L, ceil(if(is_pivot, members, pivots)) - 1))")
    tile_rows = candidates.join(star_loads, "star").join(
        _without_broadcast(texts), "node"
    )
    tile_rows = tile_rows.select(
        "*", own_block.alias("own"), other_block.alias("other")
    )
    tile_id = expr(
        "if(is_pivot, xxhash64(star, own, other), xxhash64(star, other, own))"
    )
    # Most tiles hold only two texts, so batch several tiles into each Python call.
    batch_id = pmod(tile_id, lit(int(total_load * tile_size / _LEADER_TILE) + 1))
    batched = tile_rows.select(
        batch_id.alias("bundle"), tile_id.alias("tile"), "is_pivot", "label", "text"
    )
    return batched.groupBy("bundle").applyInArrow(verify_tiles, "a bigint, b bigint")


def _filter_multi_label_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars that span multiple labels.

    ``is_minor`` flags members outside the star's largest cluster; ``is_crowded`` flags stars where they exceed a tile.
    """
    clusters_by_star = (
        members.groupBy("star", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("star")
    )
    stars = clusters_by_star.agg(
        expr("max_by(label, size) AS largest"), expr("sum(size) - max(size) AS rest")
    )
    flags = ["label != largest AS is_minor", f"rest > {_REMAINDER_TILE} AS is_crowded"]
    multi_label_members = members.join(materialize(stars.filter("rest > 0")), "star")
    return materialize(
        multi_label_members.selectExpr("star", "node", "size", "label", *flags)
    )


def _prune_by_similarity_bound(
    nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep nodes with enough weight in shingles shared with another label, which is an upper bound on similarity."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in get_chunk_bounds(batch["text"]):
                bags = Bags.of(batch["text"][start:stop], likeness.shingle_words)
                parent_rows = batch.select(["node", "label"]).take(
                    start + bags.shingles.owners()
                )
                columns = [
                    *parent_rows.columns,
                    bags.shingles.values.view(np.int64),
                    bags.weights,
                ]
                yield pa.record_batch(columns, ["node", "label", "shingle", "weight"])

    shingles = nodes.mapInArrow(
        explode_shingles, "node bigint, label bigint, shingle bigint, weight double"
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("is_shared"))
        .filter("is_shared")
    )
    shared_occurrences = shingles.join(
        _without_broadcast(materialize(shared_shingles.select("shingle"))),
        "shingle",
        "left_semi",
    )
    upper_bounds = shared_occurrences.groupBy("node").agg(
        F.sum("weight").alias("share")
    )
    return upper_bounds.filter(
        col("share") >= likeness.threshold - _BOUND_TOLERANCE
    ).select("node")


def _label_connected_components(
    documents: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a cluster ``label`` to each ``node`` that shares a bucket."""
    stars = materialize(_assign_bucket_leaders(nodes))
    candidate_nodes = _without_broadcast(
        nodes.join(stars, "node", "left_semi").select("key", "node", "size")
    )
    texts = documents.select(
        row_key().alias("key"), sanitize_text().alias("text")
    ).join(candidate_nodes, "key")
    texts = materialize(texts.select("node", "size", "text").dropDuplicates(["node"]))

    def merge_clusters(
        labelled: DataFrame, candidates: DataFrame, tile_size: int
    ) -> DataFrame:
        components = with_component(
            labelled,
            "label",
            _find_verified_edges(candidates, texts, likeness, tile_size),
        )
        return materialize(components.selectExpr("node", "size", "component AS label"))

    singletons = texts.selectExpr("node", "size", "node AS label")
    labels = merge_clusters(
        singletons,
        stars.join(singletons, "node").withColumn("is_pivot", expr("node = star")),
        _LEADER_TILE,
    )

    unresolved = _filter_multi_label_stars(
        materialize(stars.filter("node != star").join(labels, "node"))
    )
    if not (oversized := unresolved.filter("is_crowded")).isEmpty():
        eligible_nodes = _prune_by_similarity_bound(
            texts.join(oversized.select("node", "label").distinct(), "node"), likeness
        )
        pruned_stars = _filter_multi_label_stars(
            materialize(oversized.join(eligible_nodes, "node"))
        )
        unresolved = unresolved.filter("NOT is_crowded").unionByName(pruned_stars)
    if unresolved.isEmpty():
        return labels
    pivot_flags = expr("explode(if(is_minor, array(true, false), array(false)))")
    return merge_clusters(
        labels, unresolved.withColumn("is_pivot", pivot_flags), _REMAINDER_TILE
    )


def _compute_duplicate_clusters(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key`` with its cluster's ``first`` key and ``class_size``, and remove intermediate tables."""
    output_dir = create_scratch_folder(documents.sparkSession)
    with scratch_scope():
        sketch_udf = chunked_udf(
            partial(_compute_sketches, likeness=likeness),
            "digest binary, size bigint, buckets array<bigint>",
        )
        sketched = documents.select(
            row_key().alias("key"), sketch_udf(sanitize_text()).alias("sketch")
        )
        sketches = materialize(sketched.select("key", "sketch.*"))
        sketch_aggs = [first(name).alias(name) for name in ("size", "buckets")]
        nodes = sketches.groupBy("digest").agg(
            F.min("key").alias("key"), count("*").alias("copies"), *sketch_aggs
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

        labelled = nodes.join(
            _label_connected_components(documents, nodes, likeness), "node", "left"
        )
        labelled = materialize(
            labelled.selectExpr(
                "digest", "key", "copies", "coalesce(label, node) AS label"
            )
        )
        clusters = labelled.groupBy("label").agg(
            F.min("key").alias("first"), F.sum("copies").alias("class_size")
        )
        clusters_by_digest = labelled.select("digest", "label").join(
            materialize(clusters), "label"
        )
        return materialize(
            sketches.join(clusters_by_digest, "digest").select(
                "key", "first", "class_size"
            ),
            output_dir,
        )


def find_duplicate_clusters(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``).

    Reads only ``doc_id`` and the full ``text``. Matching ignores case and whitespace differences. Null texts and texts
    with no words form one cluster, and texts shorter than a shingle match only if equal. The similarity threshold is
    inclusive. Duplicate rows each produce an output row. Ids may be duplicated or null; ``class_id`` is null only if
    every id in the cluster is null. Empty input returns no rows.
    """
    return _compute_duplicate_clusters(documents, likeness).selectExpr(
        "key.doc_id", "first.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_duplicate_clusters` cluster, preserving all columns."""
    canonical_keys = _without_broadcast(
        _compute_duplicate_clusters(documents, likeness)
        .filter("key = first")
        .select("key")
    )
    canonical_rows = documents.select(
        row_key().alias("key"), struct("*").alias("row")
    ).join(canonical_keys, "key", "left_semi")
    return canonical_rows.dropDuplicates(["key"]).select("row.*")
