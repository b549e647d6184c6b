"""Document quality filters with adaptive thresholds per language and source.

Two base rules apply to every document and reject it if it has fewer than 20 words, or over 30% of its words in
repeated n-grams. The remaining documents are summarized in quantile sketches, and a document is rejected when one of
its signals falls outside the Tukey fences for its language and source. This allows for symbol-heavy source code or
long German words. Unlike a percentile cutoff, these thresholds reject nothing from a source that has no outliers.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    size,
    struct,
    when,
)

from skyledger.llm import quantiles
from skyledger.llm.rows import sanitize_text
from skyledger.llm.texts import Words, chunked_udf
from skyledger.sources.scratch import materialize

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 8
_BASE_FAILED_EXPR = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS = (*_BASE_COUNTS, "n_lines", "n_upper_words", "n_letterless_words")


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as a ratio of counts. ``least_spread`` is an IQR floor for low-variance groups."""

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.6, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.04),
    Signal("upper_case", "try_divide(n_upper_words, n_words)", 0.06),
    Signal("letterless_words", "try_divide(n_letterless_words, n_words)", 0.06),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Outlier threshold settings. Thresholds lie ``reach`` interquartile ranges (IQRs) beyond the quartiles.

    A (language, source) group with fewer than ``min_documents`` falls back to language-level thresholds, then to
    corpus-level ones. If the corpus is also too small, only the base rules apply.
    """

    reach: float = 4.0
    min_documents: int = 30


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngrams = words.shingles(_REPEAT_NGRAM_SIZE)
    text_indices = ngrams.owners()
    repeated = np.flatnonzero(
        pd.Series(ngrams.values + text_indices.astype(np.uint64)).duplicated(keep=False)
    )
    # To avoid double counting, each repeated n-gram adds only the words that do not overlap the previous one.
    ngram_starts = repeated + text_indices[repeated] * _REPEAT_NGRAM_SIZE
    new_word_counts = np.minimum(
        np.diff(ngram_starts, prepend=-_REPEAT_NGRAM_SIZE), _REPEAT_NGRAM_SIZE
    )
    return np.bincount(text_indices[repeated], new_word_counts, len(ngrams)).astype(
        np.int64
    )


def _count(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text_lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": words.numbers.lengths,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(words.vocabulary, _SYMBOL)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in text_lines],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in text_lines],
        "n_upper_words": words.totals(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.totals(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in _COUNTS], _COUNTS
    )


def _compute_metrics(documents: DataFrame, passthrough: Column) -> DataFrame:
    count_udf = chunked_udf(_count, ", ".join(f"{name} bigint" for name in _COUNTS))
    # Mark the UDF nondeterministic so predicate pushdown does not duplicate the call in each filter.
    count_udf = count_udf.asNondeterministic()
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    counts = documents.select(
        passthrough.alias("row"),
        *group_cols,
        count_udf(sanitize_text()).alias("counts"),
    )
    return counts.select("row", "lang", "source", "counts.*").withColumn(
        "base_failed", expr(_BASE_FAILED_EXPR)
    )


def _join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    right = right.withColumnsRenamed({key: f"other_{key}" for key in join_keys})
    conditions = [col(key).eqNullSafe(col(f"other_{key}")) for key in join_keys]
    return left.join(right, conditions, "left").drop(
        *(f"other_{key}" for key in join_keys)
    )


def _compute_thresholds(metrics: DataFrame, config: ThresholdConfig) -> DataFrame:
    """Return one row per language and source, with a struct of ``low`` and ``high`` thresholds for each signal."""
    ratios = [expr(signal.ratio).alias(signal.name) for signal in SIGNALS]
    values = metrics.where("NOT base_failed").select("lang", "source", *ratios)
    keys = ["signal", "lang", "source"]
    sketches = materialize(
        quantiles.sketch(
            values.unpivot(["lang", "source"], None, "signal", "value"), keys, "value"
        )
    )

    def estimate_quartiles(name: str, by: list[str]) -> DataFrame:
        stats = quantiles.estimate_quantiles(
            quantiles.merge(sketches, by), by, {"lower": 0.25, "upper": 0.75}
        )
        return stats.select(
            *by,
            when(col("count") >= config.min_documents, struct("lower", "upper")).alias(
                name
            ),
        )

    def build_bounds(signal: Signal) -> Column:
        quartiles = coalesce("of_source", "of_language", "of_corpus")
        q1, q3 = (
            F.max(when(col("signal") == signal.name, quartiles[field]))
            for field in ("lower", "upper")
        )
        margin = config.reach * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    level_quartiles = estimate_quartiles("of_source", keys)
    for name, by in (("of_language", keys[:2]), ("of_corpus", keys[:1])):
        level_quartiles = _join_null_safe(
            level_quartiles, estimate_quartiles(name, by), by
        )
    return level_quartiles.groupBy("lang", "source").agg(*map(build_bounds, SIGNALS))


def _apply_thresholds(metrics: DataFrame, config: ThresholdConfig) -> DataFrame:
    # Spark broadcasts the materialized thresholds if they are small, and otherwise splits skewed join partitions.
    joined = _join_null_safe(
        metrics, materialize(_compute_thresholds(metrics, config)), ["lang", "source"]
    )
    outlier_checks = [
        when(
            ~expr(signal.ratio).between(col(signal.name).low, col(signal.name).high),
            signal.name,
        )
        for signal in SIGNALS
    ]
    outliers = when(col("base_failed"), array()).otherwise(
        array_compact(array(*outlier_checks))
    )
    passed = ~col("base_failed") & (size(outliers) == 0)
    return joined.select(
        "row",
        *_BASE_COUNTS,
        "base_failed",
        passed.alias("kept"),
        outliers.alias("outliers"),
    )


def compute_quality_thresholds(
    documents: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the thresholds :func:`evaluate_quality` would apply, one row per language and source, for review."""
    return _compute_thresholds(_compute_metrics(documents, struct("doc_id")), config)


def evaluate_quality(
    documents: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``outliers`` (signal names) for each row.

    Only ``doc_id``, ``text``, ``lang`` and ``source`` are read. A null or empty text has no words and fails the base
    rules; long texts are not truncated. A null language or source forms its own group. Duplicate rows are counted and
    evaluated individually. Thresholds are inclusive. Empty input returns no rows.
    """
    evaluated = _apply_thresholds(
        materialize(_compute_metrics(documents, struct("doc_id"))), config
    )
    return evaluated.select("row.doc_id", *evaluated.columns[1:])


def filter_by_quality(
    documents: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns regardless of their names.

    Metrics are computed twice, for the sketches and for the filter, which is cheaper than storing or shuffling texts.
    """
    return (
        _apply_thresholds(_compute_metrics(documents, struct("*")), config)
        .where("kept")
        .select("row.*")
    )
