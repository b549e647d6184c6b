"""Test quality metrics against brute force, sketches against exact quantiles, and adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import quantiles, queries
from skyledger.llm.quality import (
    filter_by_quality,
    compute_quality_thresholds,
    evaluate_quality,
)
from skyledger.sources.scratch import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    documents_from_texts,
    generate_text,
    stored,
    load_document_texts,
    with_conflicting_columns,
    words_of,
)


def expected_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_symbol_heavy_text(seed):
    return generate_text(seed).replace(" ", "# ")


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(1000))
    rows = [(index % 7, value) for index, value in enumerate([*values.tolist(), None])]
    rows = create_small_dataframe(
        spark, rows, {"part": "int", "value": "double"}
    ).selectExpr("*", "'all' AS name")
    merged_df = quantiles.merge(
        quantiles.sketch(rows, ["name", "part"], "value"), ["name"]
    )
    assert_same_rows(merged_df, quantiles.sketch(rows, ["name"], "value"))
    _, count, *estimates = quantiles.estimate_quantiles(
        merged_df, ["name"], {"a": 0.1, "b": 0.5, "c": 0.99, "d": 1.0}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99, 1.0], method="inverted_cdf")
    assert count == 4000 and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_base_metrics_for_edge_case_rows_in_corpus_too_small_for_thresholds(spark):
    phrase = generate_text("phrase", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 300_000),
        generate_text(0, 19),
        generate_text(0, 20),
        "a " * 7,
        "a " * 8,
        "a " * 9,
        "a " * 9,
    ]
    texts += [
        f"{phrase} {generate_text(1, filler_length)} {phrase}"
        for filler_length in (69, 70)
    ]
    texts += ["x\n \nx\n \nx \nx\r\nx", generate_symbol_heavy_text(2)]
    rows = [
        document(None if index % 5 == 0 else index // 2, text, None, None)
        for index, text in enumerate(texts)
    ]
    expected = [
        (
            doc_id,
            *expected_quality_metrics(text),
            not expected_quality_metrics(text)[-1],
            [],
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        evaluate_quality(with_conflicting_columns(documents(spark, rows))), expected
    )


def test_outlier_thresholds_adapt_per_source(spark, many_partitions):
    valid_rows = [
        document(seed, generate_text(seed), "en", "web") for seed in range(300)
    ]
    valid_rows += [
        document(seed, generate_symbol_heavy_text(seed), "en", "code")
        for seed in range(300, 340)
    ]
    valid_rows += [
        document(seed, generate_text(seed).upper(), None, None)
        for seed in range(340, 380)
    ]
    valid_rows += [
        document(380, generate_text(380).upper(), None, "tiny"),
        document(381, generate_text(381), "xx", "tiny"),
        valid_rows[0],
    ]
    outliers = {
        document(400, generate_symbol_heavy_text(400), "en", "web"): "symbols",
        document(401, generate_symbol_heavy_text(401), "en", "tiny"): "symbols",
        document(402, generate_text(402).upper(), "xx", "tiny"): "upper_case",
        document(
            403, generate_text(403).replace(" ", "verylongending "), "en", "web"
        ): "word_length",
        document(
            404, generate_text(404).replace(" ", " 12345 "), "en", "web"
        ): "letterless_words",
    }
    df = with_conflicting_columns(
        documents(spark, [*valid_rows, *outliers, document(405, None)])
    )
    rejected_df = evaluate_quality(df).filter("NOT kept").select("doc_id", "outliers")
    assert_same_rows(
        rejected_df,
        [*((row[0], [signal]) for row, signal in outliers.items()), (405, [])],
    )
    assert_same_rows(
        filter_by_quality(df), with_conflicting_columns(documents(spark, valid_rows))
    )
    thresholds = {
        (row.lang, row.source): row.symbols.high
        for row in compute_quality_thresholds(df).collect()
    }
    assert (
        thresholds["en", "web"]
        == thresholds["en", "tiny"]
        < 0.5
        < thresholds["en", "code"]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(documents_from_texts(spark, [])).collect()
        == filter_by_quality(documents_from_texts(spark, [])).collect()
        == []
    )


def test_query_matches_reference_metrics_and_quality_labels(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.document_quality(spark, data_dir).collect()
    }
    expected = [
        (doc_id, *expected_quality_metrics(text))
        for doc_id, text in load_document_texts(data_dir).items()
    ]
    assert_same_rows((row[:7] for row in rows_by_id.values()), expected)
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in stored(data_dir, "labels").to_pylist()
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality and not row.base_failed
            ]
        )
        >= 0.99
    )
    assert np.mean([row.kept for quality, row in labelled_rows if not quality]) <= 0.05
