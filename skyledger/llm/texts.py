"""Text processing in Python workers: bounded-size chunking, word splitting and shingling."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from skyledger.llm.arrays import Ragged, lengths_to_offsets, iter_runs, splitmix64_hash

_CHUNK_SIZE = 2**20


def get_chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges that split a string or list array into chunks.

    Each chunk holds up to about a million bytes or elements, not counting its first row.
    """
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return iter_runs(
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _CHUNK_SIZE
    )


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` in small chunks, so working memory is independent of batch size."""

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in get_chunk_bounds(batch):
                yield func(batch[start:stop])

    return apply_in_chunks


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker.

    The result is cached in a broadcast variable, which the worker retains between tasks.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``vocabulary`` holds the distinct words and ``numbers`` each text's word indices."""

    vocabulary: pa.Array
    numbers: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        ]
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    def totals(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return self.numbers.sums(
            word_values.to_numpy(zero_copy_only=False)[self.numbers.values]
        )

    def shingles(self, width: int) -> Ragged:
        """Return a 64-bit hash of each ``width``-word shingle. A shorter text yields one shingle of all its words."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        lengths = self.numbers.lengths
        pad_positions = np.repeat(
            self.numbers.offsets[1:], np.maximum(width - lengths, 0)
        )
        padded = np.insert(word_hashes[self.numbers.values], pad_positions, 0)
        n_windows = max(len(padded) - width + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset, multiplier in enumerate(
            splitmix64_hash(np.arange(1, width + 1, dtype=np.uint64)) | 1
        ):
            hashes += padded[offset : offset + n_windows] * multiplier
        counts = np.maximum(lengths - width + 1, 1)
        starts = np.arange(counts.sum()) + np.repeat(
            np.arange(len(counts)) * (width - 1), counts
        )
        return Ragged(splitmix64_hash(hashes[starts]), lengths_to_offsets(counts))
