"""Test that sequential and random-access reads from the token store exactly match the tokenizer output."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from skyledger.llm import addressable_codes, queries, word_cache
from skyledger.llm.addressable_codes import DirectlyAddressableCodes
from skyledger.llm.byte_pairs import BytePairEncoder
from skyledger.llm.token_store import Shard, TokenStore
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    generate_text,
    load_document_texts,
    tokenizer_path,
    with_conflicting_columns,
)

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_token_ids(texts, tokenizer_file=BPE_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [0, 1, 9, 16, 32])
def test_addressable_codes_round_trip_with_random_access(count, bits):
    rng = np.random.default_rng(count + bits)
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    codes = DirectlyAddressableCodes(addressable_codes.encode(values))
    indices = rng.permutation(count)
    assert len(codes) == count
    assert (codes.at(indices) == values[indices]).all()
    assert (codes.between(count // 3, count) == values[count // 3 :]).all()
    with pytest.raises(IndexError):
        codes.at([count])


def test_addressable_codes_use_under_16_bits_per_token():
    ids = np.concatenate(reference_token_ids([generate_text(0, 20_000)]))
    assert addressable_codes.encode(ids).nbytes < 0.9 * 2 * len(ids)


@pytest.mark.parametrize("name", [BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_on_random_texts_with_cache_eviction(
    name, monkeypatch
):
    monkeypatch.setattr(word_cache, "_SLOTS", 64)
    rng = random.Random(0)
    encoder = BytePairEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    fragments = [*"    \n\tast'.!1\u00a0\u3000\u2003é<\x1c\x85ж😀\0", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [
        f"{'a' * length}{suffix}"
        for length in range(19, 28)
        for suffix in ("", "b", "c", "\0")
    ] * 3 + [""] * 60
    encoded_batches = [
        encoder.encode(pa.array(texts[start : start + 30]))
        for start in range(0, len(texts), 30)
    ]
    assert [
        ids for batch in encoded_batches for ids in batch.to_lists().to_pylist()
    ] == reference_token_ids(texts, name)


def test_store_preserves_order_of_edge_case_rows_across_shards_and_tasks(
    spark, tmp_path, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 400_000),
        *(generate_text(seed) for seed in range(40)),
    ]
    sorted_rows = [
        (None, "no id"),
        *enumerate(texts, -3),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    store = TokenStore(spark, str(tmp_path / "a store"))
    df = with_conflicting_columns(
        documents(spark, (document(*row, None, None) for row in reversed(sorted_rows)))
    )
    store.write(df, tokenizer_path(BPE_TOKENIZER_FILE), end_id=2, shard_tokens=100)

    sequences = [
        [*ids, 2] for ids in reference_token_ids(text for _, text in sorted_rows)
    ]
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    expected = [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(
            sorted_rows, offsets, sequences, strict=False
        )
    ]
    assert sorted(tuples(store.documents()), key=lambda row: row[1]) == expected
    assert store.shards().count() > 3

    stream = np.concatenate(sequences).tolist()
    valid_positions = [
        0,
        0,
        len(stream) - 1,
        *random.Random(0).sample(range(len(stream)), 300),
    ]
    positions_df = spark.createDataFrame(
        zip([*valid_positions, -1, len(stream), None]), "position bigint"
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, stream[position]) for position in valid_positions],
    )


def test_store_reads_only_files_listed_in_manifest(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    df = documents(spark, [document(1, "kept")])
    store.write(df, tokenizer_path(BPE_TOKENIZER_FILE), end_id=2)
    # Simulate an orphan file left by a failed task.
    (tmp_path / "shards" / "spare.dac").write_bytes(b"not a shard file")
    assert store.documents().count() == 1
    with pytest.raises(ValueError, match="not a token shard"):
        Shard(str(tmp_path / "shards" / "spare.dac"))
    with pytest.raises(AnalysisException):
        store.write(df, tokenizer_path(BPE_TOKENIZER_FILE), end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer_path(BPE_TOKENIZER_FILE), end_id=2)
    assert store.documents().collect() == []


def test_query_reports_offset_length_and_checksum_per_document(
    spark, data_dir, many_partitions
):
    texts = dict(sorted(load_document_texts(data_dir).items()))
    expected = []
    offset = 0
    for doc_id, ids in zip(texts, reference_token_ids(texts.values()), strict=True):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    result_df = queries.stored_token_ids(spark, data_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_same_rows(result_df, expected)
