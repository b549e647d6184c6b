"""Build a tree of URL path templates for each host, level by level, using only DataFrame functions.

Numbers and identifiers in a path are first normalized to ``{n}`` and ``{id}``. At each level, a node's rare children
become the wildcard ``*``, and children with statistically similar label distributions merge into a single branch,
written ``{first,...}``. Merged branches share their subtrees, so their label counts are pooled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from skyledger.sources.scratch import materialize

_IDENTIFIER_PATTERN = r"(?<=/)[0-9a-fA-F-]{16,}+(?=[/.]|$)"
_COUNTS = ("urls", "labelled", "bad")
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class TreeConfig:
    """Settings for building the template tree.

    A segment becomes a wildcard if it has fewer than ``min_urls`` URLs. A branch with at least ``min_labels`` labels
    can merge if its bad-label rate is within ``max_z`` standard errors of the pooled rate of siblings with the same
    majority label. Segments beyond ``max_depth`` collapse into the wildcard ``**``. ``smoothing`` is a pseudocount
    added to both classes of every template, so that a few bad pages do not produce an extreme rate.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    max_depth: int = 6
    smoothing: float = 1.0


def _split_path_segments(config: TreeConfig) -> Column:
    normalized_path = regexp_replace(
        regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalized_path, "/"), "")
    truncated = array_append(F.slice(segments, 1, config.max_depth), "**")
    return when(size(segments) > config.max_depth, truncated).otherwise(segments)


def _sum_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _extend_templates(paths: DataFrame, depth: int, config: TreeConfig) -> DataFrame:
    """Append the branch at ``depth`` to the template of each normalized path."""
    paths = paths.withColumn("segment", coalesce(get("segments", depth), lit("")))
    can_merge = f"segment != '' AND urls >= {config.min_urls} AND labelled >= {config.min_labels}"
    majority_label = expr(f"if({can_merge}, int(2 * bad > labelled), -1)")
    branches = materialize(
        _sum_counts(paths, [*_NODE_KEY, "segment"]).withColumn(
            "leaning", majority_label
        )
    )
    pooled = branches.groupBy(*_NODE_KEY, "leaning").agg(
        try_divide(F.sum("bad"), F.sum("labelled")).alias("rate"),
        F.min("segment").alias("first"),
        count("*").alias("siblings"),
    )
    is_within_max_z = f"pow(bad - labelled * rate, 2) <= {config.max_z**2} * labelled * rate * (1 - rate)"
    step = f"""CASE
        WHEN segment = '' THEN ''
        WHEN urls < {config.min_urls} THEN '/*'
        WHEN leaning >= 0 AND siblings > 1 AND {is_within_max_z} THEN concat('/{{', first, ',...}}')
        ELSE concat('/', segment)
    END"""
    steps = branches.join(materialize(pooled), [*_NODE_KEY, "leaning"]).selectExpr(
        *_NODE_KEY, "segment", f"{step} AS step"
    )
    extended = paths.join(steps, [*_NODE_KEY, "segment"]).withColumn(
        "template", concat("template", "step")
    )
    return materialize(extended.drop("segment", "step"))


def with_templates(
    df: DataFrame, is_bad: Column, config: TreeConfig = TreeConfig()
) -> DataFrame:
    """Add ``template`` and ``purity`` (the template's smoothed bad-label rate) to rows with ``host`` and ``path``.

    ``is_bad`` is null for unlabelled rows. The tree is built from counts per normalized path. Tables joined on a
    potentially skewed host are materialized first, so that Spark can broadcast small ones or split skewed partitions.
    """
    parsed = df.select(
        struct("*").alias("row"),
        "host",
        _split_path_segments(config).alias("segments"),
        is_bad.alias("label"),
    )
    counts = [
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
    ]
    paths = materialize(
        parsed.groupBy("host", "segments").agg(*counts).withColumn("template", lit(""))
    )
    for depth in range(paths.agg(F.max(size("segments"))).first()[0] or 0):
        paths = _extend_templates(paths, depth, config)

    purity = (col("bad") + config.smoothing) / (col("labelled") + 2 * config.smoothing)
    purities = materialize(
        _sum_counts(paths, _NODE_KEY).select(*_NODE_KEY, purity.alias("purity"))
    )
    leaves = materialize(
        paths.join(purities, _NODE_KEY).select("host", "segments", "template", "purity")
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("template", "purity")
    ]
    return parsed.join(leaves, ["host", "segments"]).select(
        *input_columns, "template", "purity"
    )
