"""Test PII patterns against reference regexes, and the random field against exact inference and held-out examples.

All names, addresses, numbers and secrets in this file are synthetic test data.
"""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.pii.examples import generate_synthetic_examples
from skyledger.llm.pii.field import Graph, RandomField
from skyledger.llm.pii.patterns import KINDS, find_pattern_spans
from skyledger.llm.pii.tagger import Tagger, mask_personal_data, with_personal_data
from skyledger.llm.pii.tokens import Tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_text,
    load_document_texts,
    with_conflicting_columns,
)


def is_valid_card_number(digits):
    weighted_digits = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(map(int, weighted_digits)) % 10 == 0


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: is_valid_card_number(re.findall("[0-9]", candidate)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= len(re.findall("[0-9]", candidate)) <= 15,
    ),
}


def expected_pii_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger():
    return Tagger.fit(
        generate_synthetic_examples(
            [generate_text(seed, 90) for seed in range(600)], 600, seed=0
        )
    )


def extract_tagged_spans(tagger, text):
    return [
        (span.kind, text[span.start : span.end])
        for span in tagger.tag(pa.array([text])).get(0, [])
    ]


def test_patterns_match_reference_on_random_texts():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@...+-_  (a😀٣",
        "b.c",
        "1",
        "07",
        "255",
        "256",
        "0000",
        "4111",
        ".1.2",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(24)))
        assert [span[:3] for span in find_pattern_spans(text)] == expected_pii_spans(
            text
        ), text
        seen_kinds.update(kind for kind, *_ in expected_pii_spans(text))
    assert seen_kinds == set(PII_RULES)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "@a.", "+1(", "0" * 5000 + "."]
)
def test_patterns_handle_long_repetitive_texts(unit):
    assert (
        find_pattern_spans(unit * (300_000 // len(unit)) + " x@y.example")[-1].kind
        == "email"
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    field = RandomField(
        np.random.default_rng(0).normal(size=(3, 5)).astype(np.float32),
        np.float32([0.7, 1.2]),
    )
    labellings = np.array(list(product(range(3), repeat=5)))
    for edges, tolerance in (
        ([(0, 1), (1, 2), (1, 3), (3, 4)], 1e-5),
        ([(0, 1), (1, 2), (2, 3), (0, 3)], 0.03),
    ):
        endpoints = np.array(edges).T
        edge_kinds = np.array([0, 1, 0, 1])
        labels_agree = labellings[:, endpoints[0]] == labellings[:, endpoints[1]]
        potentials = np.exp(
            field.weights[labellings, np.arange(5)].sum(axis=1)
            + labels_agree @ field.agreement[edge_kinds]
        )
        node_beliefs, edge_beliefs = field.beliefs(
            Graph(
                np.arange(5)[None], np.ones((1, 5), np.float32), endpoints, edge_kinds
            )
        )
        exact_marginals = (
            np.array([potentials @ (labellings == label) for label in range(3)])
            / potentials.sum()
        )
        assert node_beliefs == pytest.approx(exact_marginals, abs=tolerance)
        assert edge_beliefs == pytest.approx(
            potentials @ labels_agree / potentials.sum(), abs=tolerance
        )


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [generate_text(("held out", seed), 200) for seed in range(300)], 300, seed=1
    )
    tokens = Tokens.of(pa.array([text for text, _ in examples]))
    true_labels = tokens.labels({row: spans for row, (_, spans) in enumerate(examples)})
    predicted_labels = tokens.labels(tagger.tag(tokens.texts))
    for label in range(1, len(KINDS) + 1):
        true_positives = np.sum((true_labels == label) & (predicted_labels == label))
        assert true_positives >= 0.85 * np.sum(
            predicted_labels == label
        ) and true_positives >= 0.9 * np.sum(true_labels == label)


def test_skip_edges_propagate_labels_to_distant_repeated_and_similar_words(tagger):
    gap = generate_text("gap", 2000).lower()
    text = f"then Okafor left Lagos {gap} we met Dr. Okafor in Lagos, who paid with 4111111111111111 {gap} and 1111 too"
    direct_spans = [("name", "Okafor"), ("card", "4111111111111111")]
    assert extract_tagged_spans(tagger, text) == [
        ("name", "Okafor"),
        *direct_spans,
        ("card", "1111"),
    ]
    linear_chain_field = replace(
        tagger.field, agreement=tagger.field.agreement * np.float32([1, 0, 0])
    )
    assert (
        extract_tagged_spans(replace(tagger, field=linear_chain_field), text)
        == direct_spans
    )


def test_random_field_detects_pii_missed_by_patterns_without_false_positives(tagger):
    text = '😀 call 202-555-0143 or write to ada[at]mail.example with token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" soon'
    assert [kind for kind, _ in extract_tagged_spans(tagger, text)] == [
        "phone",
        "email",
        "secret",
    ]
    assert (
        extract_tagged_spans(tagger, text)[2][1] == "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    )
    news_text = "In 2019 the Royal Society sold 12,500 copies of version 3.1 in Paris."
    for non_pii_text in (news_text, "Paris " * 500, generate_text(1, 5000)):
        assert extract_tagged_spans(tagger, non_pii_text) == []


def test_tags_and_masks_edge_case_rows(spark, tagger):
    long_text = generate_text("long", 200_000)
    cases = [(text, text, 0) for text in EDGE_CASE_TEXTS] + [
        *[("é😀 a@b.example, 192.0.2.1", "é😀 [EMAIL], [IP]", 2)] * 2,
        ("at +378282246310005 now", "at [PHONE] now", 2),
        (f"{long_text} end@far.example", f"{long_text} [EMAIL]", 1),
    ]
    df = with_conflicting_columns(
        documents_from_texts(spark, (text for text, _, _ in cases))
    )
    masked_df = mask_personal_data(df, tagger)
    assert masked_df.columns == df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"), enumerate(text for _, text, _ in cases)
    )
    span_counts_df = with_personal_data(df, tagger).selectExpr("doc_id", "size(spans)")
    assert_same_rows(span_counts_df, enumerate(count for _, _, count in cases))


def test_tagger_trains_on_empty_corpus(spark):
    tagger = Tagger.for_corpus(documents(spark, []))
    assert extract_tagged_spans(tagger, "so my name is Ada Quill") == [
        ("name", "Ada Quill")
    ]
    assert with_personal_data(documents(spark, []), tagger).collect() == []


def test_query_reports_reference_spans_with_few_false_positives(spark, data_dir):
    texts = load_document_texts(data_dir)
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in expected_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        assert ("secret" in spans) == ('token = "' in texts[doc_id].lower())
        assert re.search("[0-9]", texts[doc_id]) or not spans
