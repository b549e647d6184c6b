"""Storage for a corpus as a single stream of token ids, in binary shard files with random access to any token.

A store is a directory with ``shards/*.dac`` and a Parquet ``manifest``. A shard holds, in little-endian 64-bit words:
a magic number, the document count, the document ids, a null flag per id, the token offsets (each document's start,
plus the end of the last), and the tokens as directly addressable codes.

Each task attempt writes to unique file names, and only files listed in the manifest, which Spark commits, belong to
the store. A failed or retried task can therefore leave an orphaned file, but never a corrupt or partial store.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, spark_partition_id, xxhash64

from skyledger.llm import addressable_codes
from skyledger.llm.addressable_codes import WORD_TYPE, DirectlyAddressableCodes
from skyledger.llm.arrays import Ragged, lengths_to_offsets, iter_runs
from skyledger.llm.byte_pairs import BytePairEncoder
from skyledger.llm.rows import sanitize_text
from skyledger.llm.texts import get_chunk_bounds, cache_per_worker
from skyledger.sources.files import absolute_path, ensure_folder
from skyledger.sources.scratch import materialize, create_small_dataframe

_MAGIC = b"SKYDAC01"
_MANIFEST_SCHEMA = (
    "file string, part int, start_in_part bigint, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_BATCH = 2**17
_TOKENS_PER_CELL = 2**22


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file" or not rest:
        return fs.LocalFileSystem(use_mmap=True), "/" + (rest or path).lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


class Shard:
    """Reader for a shard file. Local or mounted files are memory-mapped, so a lookup reads only the pages it needs."""

    def __init__(self, path: str):
        file_system, fs_path = _resolve_filesystem(path)
        with file_system.open_input_file(fs_path) as file:
            words = np.frombuffer(file.read_buffer(), WORD_TYPE)
        if words[:1].tobytes() != _MAGIC:
            raise ValueError(f"{path} is not a token shard.")
        n_documents = int(words[1])
        ids, is_null, offsets, codes = np.split(
            words[2:], [n_documents, 2 * n_documents, 3 * n_documents + 1]
        )
        self._ids = ids.view("<i8")
        self._is_null = is_null
        self.offsets = offsets.view("<i8")
        self.tokens = DirectlyAddressableCodes(codes)

    def documents(self, start: int, stop: int) -> tuple[pa.Array, Ragged]:
        """Return the ids and tokens of the shard's documents in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        tokens = Ragged(
            self.tokens.between(offsets[0], offsets[-1]).view(np.int32),
            offsets - offsets[0],
        )
        return (
            pa.array(self._ids[start:stop], mask=self._is_null[start:stop] > 0),
            tokens,
        )


def _write_shard(path: str, doc_ids: pa.Array, tokens: Ragged) -> None:
    header = [[len(tokens)], doc_ids.fill_null(0), doc_ids.is_null(), tokens.offsets]
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_output_stream(fs_path) as file:
        file.write(_MAGIC)
        file.write(np.concatenate(header, dtype="<i8").tobytes())
        file.write(addressable_codes.encode(tokens.values).tobytes())


def _tokenize_into_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], BytePairEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, Ragged]]:
    doc_ids, chunks = [], []
    for batch in batches:
        for start, stop in get_chunk_bounds(batch["text"]):
            ids = encoder().encode(batch["text"][start:stop])
            chunks.append(
                Ragged(
                    np.insert(ids.values, ids.offsets[1:], end_id),
                    lengths_to_offsets(ids.lengths + 1),
                )
            )
            # Copy the ids, since a slice would keep the whole batch of texts in memory.
            doc_ids.append(batch["doc_id"].take(np.arange(start, stop)))
            if sum(len(chunk.values) for chunk in chunks) >= shard_tokens:
                yield pa.concat_arrays(doc_ids), Ragged.stack(chunks)
                doc_ids, chunks = [], []
    if chunks:
        yield pa.concat_arrays(doc_ids), Ragged.stack(chunks)


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, **encoding
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, tokens in _tokenize_into_shards(batches, **encoding):
        name = f"{doc_ids[0].as_py() or 0:020d}-{uuid.uuid4().hex}.dac"
        _write_shard(f"{folder}/shards/{name}", doc_ids, tokens)
        entry = {
            "file": name,
            "start_in_part": offset,
            "n_documents": len(tokens),
            "n_tokens": len(tokens.values),
        }
        yield pa.RecordBatch.from_pylist([entry])
        offset += len(tokens.values)


def _read_documents(
    batches: Iterable[pa.RecordBatch], as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard(entry["path"])
        for start, stop in iter_runs(shard.offsets[1:] // _TOKENS_PER_BATCH):
            doc_ids, tokens = shard.documents(start, stop)
            ids = (
                tokens.to_binary().cast(pa.binary()) if as_bytes else tokens.to_lists()
            )
            global_offsets = entry["start"] + shard.offsets[start:stop]
            yield pa.record_batch(
                [doc_ids, global_offsets, ids], ["doc_id", "start", "ids"]
            )


def _read_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_offsets = batch["start"].to_numpy()
        positions = batch["position"].to_numpy()
        for start, stop in iter_runs(shard_offsets):
            ids = Shard(batch["path"][start].as_py()).tokens.at(
                positions[start:stop] - shard_offsets[start]
            )
            yield pa.record_batch(
                [positions[start:stop], ids.view(np.int32)], ["position", "id"]
            )


@dataclass(frozen=True)
class TokenStore:
    """A sharded token store. ``folder`` must be accessible from every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 2**21,
    ) -> None:
        """Tokenize each ``text`` without truncation, append ``end_id``, and store the ids sorted by ``doc_id``.

        A null or empty text yields only ``end_id``. A document is never split, so shards may exceed ``shard_tokens``.
        Null ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are
        ignored. Empty input produces an empty store. Writing fails if the store already exists.
        """
        folder = absolute_path(self.spark, self.folder)
        ensure_folder(self.spark, f"{folder}/shards")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = cache_per_worker(self.spark, partial(BytePairEncoder, tokenizer_json))
        df = documents.select(col("doc_id").cast("bigint"), "text")
        # The input partition id is the final tiebreaker, so range partitioning can split heavily duplicated rows.
        ordered = df.select(
            "*", xxhash64("text").alias("tie"), spark_partition_id().alias("origin")
        )
        ordered = ordered.orderBy("doc_id", "tie", "origin")
        manifest = ordered.select("doc_id", sanitize_text().alias("text")).mapInArrow(
            partial(
                _write_partition,
                folder=folder,
                encoder=encoder,
                end_id=end_id,
                shard_tokens=shard_tokens,
            ),
            "file string, start_in_part bigint, n_documents bigint, n_tokens bigint",
        )
        manifest.withColumn("part", spark_partition_id()).write.parquet(
            f"{folder}/manifest"
        )

    def shards(self) -> DataFrame:
        """Return each shard's ``path``, ``start`` offset in the token stream, ``n_documents`` and ``n_tokens``."""
        folder = absolute_path(self.spark, self.folder)
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )
        totals = sorted(manifest.groupBy("part").sum("n_tokens").collect())
        starts = zip(
            [part for part, _ in totals],
            lengths_to_offsets([total for _, total in totals])[:-1],
            strict=True,
        )
        partition_offsets = create_small_dataframe(
            self.spark, list(starts), {"part": "int", "part_start": "bigint"}
        )
        return manifest.join(partition_offsets, "part").select(
            concat(lit(f"{folder}/shards/"), "file").alias("path"),
            (col("part_start") + col("start_in_part")).alias("start"),
            "n_documents",
            "n_tokens",
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each stored document's ``doc_id``, ``start`` offset in the token stream, and token ``ids``.

        The ids are an array, or packed little-endian 32-bit integers if ``as_bytes`` is true.
        """
        shards = self.shards().select("path", "start")
        n_partitions = max(
            shards.count() // 4, self.spark.sparkContext.defaultParallelism
        )
        schema = (
            f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
        )
        return shards.repartition(n_partitions).mapInArrow(
            partial(_read_documents, as_bytes=as_bytes), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token ``id`` at each ``position`` in the stream. Null and out-of-range positions are dropped."""
        bin_expr = f"explode(sequence(start DIV {_TOKENS_PER_CELL}, (start + n_tokens - 1) DIV {_TOKENS_PER_CELL}))"
        shards = materialize(self.shards().withColumn("cell", expr(bin_expr)))
        lookups = positions.selectExpr(
            "bigint(position) AS position", f"position DIV {_TOKENS_PER_CELL} AS cell"
        )
        matched = lookups.join(shards, "cell").filter(
            "position >= start AND position < start + n_tokens"
        )
        by_shard = (
            matched.select("path", "start", "position")
            .hint("rebalance", "start")
            .sortWithinPartitions("start")
        )
        return by_shard.mapInArrow(_read_positions, "position bigint, id int")
