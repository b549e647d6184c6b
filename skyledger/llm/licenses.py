"""Detect license notices in documents using only built-in DataFrame functions.

Texts and notices are tokenized into lowercase three-word shingles. Each text is split into sliding windows with 50%
overlap and each notice into chunks of half a window, so a chunk that occurs in a text is fully contained in some
window. This gives a lower bound on their Jaccard similarity, which determines how many MinHash LSH bands are needed to
reach the target collision probability. Each collision locates a candidate region, which is verified by containment:
the fraction of the notice's shingles found there. Windows are joined to the index map-side, so texts are not shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm.license_notices import NOTICES, RESTRICTED, Notice
from skyledger.llm.rows import row_key, sanitize_text

_SHINGLE_WORDS = 3

# An index row takes about 100 bytes. Larger indexes fall back to a shuffle join.
_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class ScanConfig:
    """License scan settings. Windows hold ``2 * stride`` shingles; ``miss`` bounds the LSH false negative rate."""

    min_containment: float = 0.8
    stride: int = 4
    rows_per_band: int = 1
    miss: float = 0.001

    def bands(self, min_notice_shingles: int) -> int:
        """Return the number of bands needed for the shortest notice. Longer notices are missed far less often."""
        min_similarity = min(min_notice_shingles, self.stride) / (2 * self.stride)
        return math.ceil(
            math.log(self.miss) / math.log(1 - min_similarity**self.rows_per_band)
        )


def _with_shingles(df: DataFrame, *kept: Column | str) -> DataFrame:
    """Select the ``kept`` columns and add ``shingles``, the 64-bit hash of each word trigram."""
    words = regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{N}]+"), 0)
    hash_args = ", ".join(f"words[i + {offset}]" for offset in range(_SHINGLE_WORDS))
    shingles = f"transform(array_repeat(0, size(words) - {_SHINGLE_WORDS - 1}), (zero, i) -> xxhash64({hash_args}))"
    return (
        df.select(*kept, words.alias("words"))
        .withColumn("shingles", expr(shingles))
        .drop("words")
    )


def _explode_lsh_bands(
    df: DataFrame, size: int, config: ScanConfig, num_bands: int
) -> DataFrame:
    """Return one row per band for each window of ``size`` shingles, adding ``start``, ``window`` and ``bucket``.

    The last window is aligned to the end of the text. A text shorter than one window is padded with its last shingle.
    """
    last_start = f"greatest(size(shingles) - {size}, 0)"
    steps = f"if(size(shingles) > 0, sequence(0, {last_start} + {config.stride - 1}, {config.stride}), array())"
    windows = df.withColumn("step", explode(expr(steps))).withColumn(
        "start", expr(f"least(step, {last_start})")
    )
    shingle_cols = {
        f"member_{offset}": expr(
            f"coalesce(shingles[least(start + {offset}, size(shingles) - 1)], 0)"
        )
        for offset in range(size)
    }
    banded = windows.withColumns(shingle_cols).withColumn(
        "band", explode(lit(list(range(num_bands))))
    )
    minhashes = [
        least(
            *(xxhash64(lit(band_row), "band", name) for name in shingle_cols),
            lit(2**63 - 1),
        )
        for band_row in range(config.rows_per_band)
    ]
    return banded.select(
        *df.columns,
        "start",
        array(*shingle_cols).alias("window"),
        xxhash64(*minhashes).alias("bucket"),
    )


def _build_notice_templates(
    spark: SparkSession, notices: Sequence[Notice]
) -> DataFrame:
    notices_json = json.dumps(
        [
            {"notice": notice_id, **notice._asdict()}
            for notice_id, notice in enumerate(notices)
        ]
    )
    schema = "array<struct<notice: int, license: string, family: string, terms: string, text: string>>"
    notices_df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(notices_json), schema))
    )
    return _with_shingles(notices_df, "notice", "license", "family", "terms")


def _find_license_matches(
    documents: DataFrame, notices: Sequence[Notice], config: ScanConfig
) -> DataFrame:
    """Return the matching (``key``, ``license``) pairs, keeping those with the highest containment in each family."""
    templates = _build_notice_templates(documents.sparkSession, notices)
    min_shingles, total_shingles = templates.selectExpr(
        "min(size(array_distinct(shingles)))", "sum(size(shingles))"
    ).first()
    if not min_shingles:
        raise ValueError(
            f"A scan needs notices, each of at least {_SHINGLE_WORDS} words."
        )
    num_bands = config.bands(min_shingles)
    can_broadcast = (
        total_shingles / config.stride + len(notices)
    ) * num_bands <= _MAX_BROADCAST_ROWS

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return broadcast(df) if can_broadcast else df

    index = _explode_lsh_bands(templates, config.stride, config, num_bands).selectExpr(
        "bucket",
        "notice",
        "start AS offset",
        "array_distinct(window) AS piece",
        "size(shingles) AS length",
    )
    hits = _explode_lsh_bands(
        _with_shingles(documents, row_key().alias("key")),
        2 * config.stride,
        config,
        num_bands,
    )
    # At least one chunk has a containment as high as the whole notice, so hits on common phrases can be pruned early.
    hits = hits.join(broadcast_if_small(index), "bucket").filter(
        f"size(array_intersect(piece, window)) >= floor({config.min_containment} * size(piece))"
    )
    # Snap the notice's estimated start to a grid so that hits on the same occurrence can be deduplicated by region.
    margin = f"(length DIV 2 + {2 * config.stride})"
    region_start = f"greatest((floor((start - offset) / {margin}) - 1) * {margin}, 0)"
    region = f"slice(shingles, int({region_start}) + 1, int(length + 3 * {margin}))"
    regions = (
        hits.selectExpr("key", "notice", f"{region} AS region")
        .distinct()
        .join(broadcast_if_small(templates), "notice")
    )

    containment = F.max(
        expr("size(array_intersect(shingles, region)) / size(array_distinct(shingles))")
    )
    matches = regions.groupBy("key", "license", "family", "terms").agg(
        containment.alias("containment")
    )
    matches = matches.filter(col("containment") >= config.min_containment)
    max_containment = F.max("containment").over(Window.partitionBy("key", "family"))
    return matches.withColumn("best", max_containment).filter("containment = best")


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses`` sorted by name, ``containments`` and whether any ``is_restricted``.

    Reads only ``doc_id`` and the full ``text``. Matching ignores case, punctuation and line breaks. Null, empty and
    unlicensed texts get empty lists. Licenses that tie within a family are all returned. Duplicate rows each produce
    an output row, ids may be null, and empty input returns no rows.
    """
    sorted_matches = sort_array(collect_list(struct("license", "containment", "terms")))
    matches = (
        _find_license_matches(documents, notices, config)
        .groupBy("key")
        .agg(sorted_matches.alias("found"))
    )
    return (
        documents.select(row_key().alias("key"))
        .join(matches, "key", "left")
        .selectExpr(
            "key.doc_id",
            "coalesce(found.license, array()) AS licenses",
            "coalesce(found.containment, array()) AS containments",
            f"coalesce(array_contains(found.terms, '{RESTRICTED}'), false) AS is_restricted",
        )
    )
