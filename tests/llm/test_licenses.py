"""Test license scanning against injected notices and brute-force containment scores."""

import random
import re

import pytest

from skyledger.llm import licenses, queries
from skyledger.llm.license_notices import NOTICES, PERMISSIVE, Notice
from skyledger.llm.licenses import ScanConfig, scan_licenses
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    documents_from_texts,
    generate_text,
    load_document_texts,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def find_licenses_brute_force(text):
    doc_shingles = shingles(text)
    containments = {
        notice: len(shingles(notice.text) & doc_shingles) / len(shingles(notice.text))
        for notice in NOTICES
    }
    matches = {notice: score for notice, score in containments.items() if score >= 0.8}
    family_scores = {
        notice: [
            score for other, score in matches.items() if other.family == notice.family
        ]
        for notice in matches
    }
    return dict(
        sorted(
            (notice.license, score)
            for notice, score in matches.items()
            if score == max(family_scores[notice])
        )
    )


def assert_agrees_with_brute_force(result_df, texts):
    actual = {
        row.doc_id: dict(zip(row.licenses, row.containments, strict=True))
        for row in result_df.collect()
    }
    assert actual == {
        doc_id: find_licenses_brute_force(text) for doc_id, text in texts.items()
    }
    return actual


def test_band_count_meets_target_collision_probability_even_for_three_word_notices():
    for config in (ScanConfig(), ScanConfig(rows_per_band=2, miss=1e-6)):
        for min_shingles, similarity in ((1, 1 / 8), (2, 2 / 8), (50, 4 / 8)):
            assert (1 - similarity**config.rows_per_band) ** config.bands(
                min_shingles
            ) <= config.miss


def test_detects_notices_at_every_offset_and_after_edits(spark):
    rng, texts = random.Random(0), []
    for notice in NOTICES:
        texts += [
            f"{generate_text(notice, offset)} {notice.text.upper()}\n{generate_text(offset, 3 * offset)}"
            for offset in range(9)
        ]
    num_verbatim = len(texts)
    for notice in NOTICES:
        for num_edits in (1, 1, 2, 3):
            words = notice.text.split()
            for index in rng.sample(range(len(words)), num_edits):
                words[index] = rng.choice(("", "other", f"{words[index]} and also"))
            texts.append(
                f"{generate_text(len(texts), rng.randrange(90))} {' '.join(words)} {generate_text(num_edits, 40)}"
            )
    matches = assert_agrees_with_brute_force(
        scan_licenses(documents_from_texts(spark, texts)), dict(enumerate(texts))
    )
    assert all(
        list(matches[doc_id]) == [NOTICES[doc_id // 9].license]
        for doc_id in range(num_verbatim)
    )
    assert {bool(matches[doc_id]) for doc_id in range(num_verbatim, len(texts))} == {
        True,
        False,
    }


def test_handles_edge_case_rows_scattered_fragments_and_dual_licenses(spark):
    rows = [
        (1, f"{generate_text('long', 200_000)} All\nrights -- reserved"),
        (
            2,
            f"under the Apache License Version {generate_text(0, 300)} License, Version 2.0",
        ),
        *[(3, "CC BY 4.0 or CC BY-SA 4.0, and the code under the MIT license")] * 2,
        (3, "none here"),
        (None, "under the MIT License " * 500),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    expected = [
        (1, ["LicenseRef-All-Rights-Reserved"], True),
        *[(3, ["CC-BY-4.0", "CC-BY-SA-4.0", "MIT"], False)] * 2,
        (None, ["MIT"], False),
        *(
            (doc_id, [], False)
            for doc_id in (2, 3, *range(10, 10 + len(EDGE_CASE_TEXTS)))
        ),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, (document(*row) for row in rows)))
    )
    assert_same_rows(result_df.drop("containments"), expected)


def test_matches_custom_notices_without_broadcast_and_rejects_short_notices(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "_MAX_BROADCAST_ROWS", 0)
    df = documents_from_texts(
        spark, ["you may do what you like with it", "you may not"]
    )
    result_df = scan_licenses(
        df,
        [Notice("Own", "Own", PERMISSIVE, "do what you like with it")],
        ScanConfig(rows_per_band=2),
    )
    assert_same_rows(result_df.select("doc_id", "licenses"), [(0, ["Own"]), (1, [])])
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(df, [Notice("Own", "Own", PERMISSIVE, "public domain")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result_df)
    )
    assert any(
        assert_agrees_with_brute_force(
            result_df, load_document_texts(data_dir)
        ).values()
    )
