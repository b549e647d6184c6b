"""Test the trie and Viterbi search against brute force, and verify lossless round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from skyledger.llm import queries
from skyledger.llm.trie import DoubleArrayTrie
from skyledger.llm.unigram import PieceModel, decoded, with_piece_ids
from skyledger.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_text,
    load_document_texts,
    tokenizer_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def test_trie_matches_brute_force_search():
    rng = random.Random(0)
    alphabet = b"\0\1ab\xfe\xff"
    keys = {
        bytes(rng.choices(alphabet, k=rng.randint(1, 5))): key_id
        for key_id in range(600)
    }
    data = bytes(rng.choices(alphabet + b"z", k=400))
    limits = np.minimum(np.arange(400) // 50 * 50 + 50, 400)
    match_batches = DoubleArrayTrie.of(keys).matches(
        np.frombuffer(data, np.uint8), np.arange(400), limits
    )
    spans = (
        (start, stop)
        for start in range(400)
        for stop in range(start + 1, limits[start] + 1)
    )
    expected = [
        (start, stop, keys[data[start:stop]])
        for start, stop in spans
        if data[start:stop] in keys
    ]
    assert (
        sorted(match for batch in match_batches for match in zip(*batch, strict=True))
        == expected
    )


def test_scores_are_log_probabilities(model):
    assert np.exp(model.scores[:-1][model.scores[:-1] < 0]).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_viterbi_finds_highest_scoring_segmentation(model, library):
    pieces = {
        library.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in range(259, len(library))
    }

    def enumerate_segmentations(word):
        if not word:
            yield 0.0, []
        for size in range(1, len(word) + 1):
            if word[:size] in pieces:
                score, ids = model.scores[pieces[word[:size]]], [pieces[word[:size]]]
            elif size == 1:
                score, ids = model.scores[-1], [3 + byte for byte in word[0].encode()]
            else:
                continue
            yield from (
                (score + suffix_score, ids + suffix_ids)
                for suffix_score, suffix_ids in enumerate_segmentations(word[size:])
            )

    rng = random.Random(0)
    words = [
        " information",
        "    the",
        *("".join(rng.choices(" thearinsé\n𓀀▁語", k=9)) for _ in range(300)),
    ]
    for word, ids in zip(
        words, model.segment(pa.array(words)).to_lists().to_pylist(), strict=True
    ):
        candidates = list(enumerate_segmentations(word))
        assert (max(candidates)[0], ids) in candidates


def build_unigram_model_proto(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model with byte fallback and no normalization as a SentencePiece protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    unigram_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    return b"".join([*pieces, unigram_fallback_spec, keep_whitespace_spec])


@pytest.mark.parametrize("inner", ["abé", "abé▁"])
def test_unigram_ids_match_sentencepiece(tmp_path, inner):
    rng = random.Random(0)
    model_path = tmp_path / "unigram.model"
    pieces = (
        rng.choice("abé▁") + "".join(rng.choices(inner, k=rng.randrange(4)))
        for _ in range(90)
    )
    model_path.write_bytes(
        build_unigram_model_proto(
            {text: -rng.randrange(9, 80) / 8 for text in pieces if text != "é"}
        )
    )
    texts = [
        "".join(rng.choices("aabbé  語\n", k=rng.randrange(40))) for _ in range(2000)
    ]
    model = PieceModel.load(str(model_path))
    actual = (
        model.encode(pa.array(texts), WordCache(model.segment)).to_lists().to_pylist()
    )
    assert actual == SentencePieceProcessor(model_file=str(model_path)).encode(texts)


def test_edge_case_texts_round_trip_with_both_decoders(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 300_000), "twice", "twice"]
    encoded_df = with_piece_ids(
        with_conflicting_columns(documents_from_texts(spark, texts)), model
    )
    rows = sorted(
        encoded_df.select(
            "doc_id", "ids", decoded(col("ids"), model).alias("decoded"), "row"
        ).collect()
    )
    assert (
        [row.decoded for row in rows]
        == [library.decode(row.ids) for row in rows]
        == [text or "" for text in texts]
    )
    assert rows[0].ids == rows[1].ids == [] and {row.row for row in rows} == {"mine"}
    assert library.id_to_piece(rows[-1].ids) == ["▁twice"]


def test_decoding_handles_sentencepiece_ids_and_invalid_ids(spark, model, library):
    text = "Two  spaces,\na line and 𓀀"
    cases = [
        ([1, *library.encode(text), 2], text),
        (None, ""),
        ([0, None, -5, 10**6], "⁇  ⁇  ⁇  ⁇ "),
    ]
    cases += [([258], "\ufffd")]
    df = spark.createDataFrame(cases, "ids array<int>, expected string").coalesce(1)
    assert (
        df.select(decoded(col("ids"), model)).collect()
        == df.select("expected").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.verified_piece_ids(documents(spark, [])).collect() == []


def test_query_round_trips_documents_and_never_scores_below_greedy_bpe(
    spark, data_dir, model, library
):
    texts = load_document_texts(data_dir)
    rows = queries.sentence_piece_ids(spark, data_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == texts
    assert all(row.restores_text and row.n_tokens == len(row.ids) for row in rows)
    for row in rows:
        assert (
            model.scores[row.ids].sum()
            >= model.scores[library.encode(texts[row.doc_id])].sum()
        )
