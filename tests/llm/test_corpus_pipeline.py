"""Test the corpus pipeline stages individually and end to end."""

import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    document,
    documents,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_output_reflects_all_stages(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id) for doc_id in range(120)}
    # The email address is synthetic test data.
    clean_texts[0] += " mail ada@lovelace.example today"
    low_quality_texts = [
        None,
        "too short",
        "again and " * 100,
        generate_text("junk").replace(" ", "$$$ "),
    ]
    duplicate_texts = [
        clean_texts[3],
        clean_texts[6].upper().lower(),
        f"{clean_texts[9]} and a footer",
    ]
    rows = [
        document(doc_id, text, source="abc"[doc_id % 3])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        document(doc_id, text, source="a")
        for doc_id, text in enumerate([*low_quality_texts, *duplicate_texts], 200)
    ]
    with_conflicting_columns(documents(spark, rows + rows[:5])).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    assert all(row.restores_text for row in result)
    assert all(
        reference_tokenizer.decode(row.ids)
        == re.sub(r"\S+@\S+", "[EMAIL]", clean_texts[row.doc_id])
        for row in result
    )
    # The word budget equals 180 documents. Source a is capped at twice its 40, and b and c split the rest 2:1.
    counts_by_source = Counter("abc"[row.doc_id % 3] for row in result)
    assert [counts_by_source[source] for source in "abc"] == pytest.approx(
        [80, 200 / 3, 100 / 3], abs=1
    )


@pytest.mark.parametrize(
    "name, count",
    [
        ("quality_rules", 4),
        ("near_duplicates", 10),
        ("personal_data", 15),
        ("sentence_pieces", 15),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, count):
    rows = [
        document(doc_id, text, None, None)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text("long", 100_000)]
        )
    ]
    result_df = STAGES[name](
        spark,
        with_conflicting_columns(
            documents(spark, rows + [document(None, generate_text(0))] * 3)
        ),
        "",
    )
    assert len(result_df.collect()) == count


def test_mixing_stage_handles_edge_case_rows(spark):
    rows = [
        document(1, None),
        document(2, ""),
        *[document(None, generate_text(0), None, None)] * 10,
    ]
    mixed_rows = STAGES["source_mix"](
        spark, with_conflicting_columns(documents(spark, rows)), ""
    ).collect()
    assert set(map(tuple, mixed_rows)) == {rows[-1]} and len(
        mixed_rows
    ) == pytest.approx(15, abs=1)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, name):
    result_df = STAGES[name](spark, with_conflicting_columns(documents(spark, [])), "")
    assert result_df.collect() == []
    assert name == "sentence_pieces" or result_df.dtypes == list(
        DOCUMENT_SCHEMA.items()
    )
