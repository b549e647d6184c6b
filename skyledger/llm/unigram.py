"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A double-array trie finds all candidate pieces at each character, and the Viterbi algorithm picks the sequence with the
highest sum of log scores. Out-of-vocabulary characters fall back to byte pieces. A space is prepended to the text, and
spaces match the whitespace marker. Texts are not normalized, and a literal marker in the input is encoded as bytes, so
the round trip is lossless.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import Ragged, lengths_to_offsets, iter_runs
from skyledger.llm.rows import sanitize_text
from skyledger.llm.texts import chunked_udf, cache_per_worker
from skyledger.llm.trie import DoubleArrayTrie
from skyledger.llm.word_cache import WordCache

# SentencePiece's conventions: the whitespace marker, the text of the unknown piece and the penalty for using it.
_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
_UNKNOWN_PENALTY = 10.0

_FALLBACK = -1


def _to_log_scores(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert a BPE model's integer merge ranks to log scores using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum()).astype(np.float32)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``scores`` has one entry per id, plus a final entry for byte fallback."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: Ragged
    byte_ids: np.ndarray
    unknown_id: int
    spans_words: bool

    @classmethod
    def load(cls, model_path: str) -> "PieceModel":
        """Load a SentencePiece model with byte fallback. Executors need neither the model file nor the library."""
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte pieces to fall back on.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(piece_id).replace(_MARKER, " ").encode(): piece_id
            for piece_id in ids
        }

        scores = np.zeros(len(model) + 1)
        scores[ids] = _to_log_scores(np.array(model.get_score(ids)))
        scores[_FALLBACK] = scores.min() - _UNKNOWN_PENALTY
        surfaces = {piece_id: piece for piece, piece_id in pieces.items()} | {
            model.unk_id(): _UNKNOWN_TEXT.encode()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surface_bytes = Ragged.of_bytes(
            pa.array([surfaces.get(piece_id, b"") for piece_id in range(len(model))])
        )
        spans_words = any(re.search(b"[^ ] ", piece) for piece in pieces)
        return cls(
            DoubleArrayTrie.of(pieces),
            scores,
            surface_bytes,
            np.int32(byte_ids),
            model.unk_id(),
            spans_words,
        )

    def _lattice(self, words: Ragged) -> list[np.ndarray]:
        """Return the starts, stops and ids of all matching pieces, plus a fallback per out-of-vocabulary character."""
        starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        character_stop = np.zeros(len(words.values), np.int64)
        character_stop[starts] = np.append(starts[1:], len(words.values))
        edges = list(
            self.trie.matches(
                words.values, starts, words.offsets[words.owners()[starts] + 1]
            )
        )
        for start, stop, _ in edges:
            character_stop[start[character_stop[start] == stop]] = 0
        oov_starts = np.flatnonzero(character_stop)
        edges.append(
            (
                oov_starts,
                character_stop[oov_starts],
                np.full(len(oov_starts), _FALLBACK, np.int32),
            )
        )
        return [np.concatenate(column) for column in zip(*edges, strict=True)]

    def segment(self, word_bytes: pa.Array) -> Ragged:
        """Return the highest-scoring piece ids for each non-empty word, breaking ties by longest piece.

        Every path passes through the boundaries that no piece spans, so the segments between them are independent and
        the Viterbi search is vectorized across them.
        """
        words = Ragged.of_bytes(word_bytes)
        starts, stops, ids = self._lattice(words)
        max_stops = np.zeros(len(words.values) + 1, np.int64)
        np.maximum.at(max_stops, starts + 1, stops)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_stops) == np.arange(len(max_stops))
        )
        depths = starts - np.repeat(boundaries[:-1], np.diff(boundaries))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )

        best_scores = np.full(len(words.values) + 1, -np.inf)
        backpointers = np.zeros(len(best_scores), np.int64)
        for low, high in iter_runs(depths[order]):
            edges = order[low:high]
            path_scores = self.scores[ids[edges]] + (
                best_scores[starts[edges]] if low else 0.0
            )
            better = np.flatnonzero(path_scores > best_scores[stops[edges]])
            best_scores[stops[edges[better]]], backpointers[stops[edges[better]]] = (
                path_scores[better],
                edges[better],
            )

        is_piece_end = np.zeros(len(best_scores), bool)
        positions = boundaries[1:]
        while len(positions):
            is_piece_end[positions] = True
            edges = backpointers[positions]
            positions = starts[edges[depths[edges] > 0]]
        path = backpointers[is_piece_end]

        id_at_byte = np.repeat(ids[path], stops[path] - starts[path])
        emit_mask = id_at_byte == _FALLBACK
        id_at_byte[emit_mask] = self.byte_ids[words.values[emit_mask]]
        emit_mask[starts[path]] = True
        return Ragged(
            id_at_byte[emit_mask], lengths_to_offsets(emit_mask)[words.offsets]
        )

    def encode(self, texts: pa.Array, cache: WordCache) -> Ragged:
        """Encode each text into piece ids. ``cache`` must wrap :meth:`segment`."""
        text_bytes = Ragged.of_bytes(texts)
        has_text = text_bytes.lengths > 0
        prefixed = np.insert(
            text_bytes.values, text_bytes.offsets[:-1][has_text], ord(" ")
        )
        is_space = prefixed == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1) & (not self.spans_words)
        return cache.encode(
            Ragged(prefixed, lengths_to_offsets(text_bytes.lengths + has_text)),
            is_word_start,
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of piece ids into text."""
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self.surfaces))
        pieces = self.surfaces.take(
            np.where(in_vocabulary, ids.values, self.unknown_id).astype(np.int64)
        )
        texts = pieces.joined(ids.offsets).to_binary().to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )


def with_piece_ids(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the piece ids of each untruncated ``text``, and the round-trip check ``restores_text``.

    No shuffle is required. A null or empty text has no ids. Duplicate rows are preserved, empty input returns no rows,
    and existing columns with the output names are overwritten.
    """
    get_cache = cache_per_worker(
        documents.sparkSession, lambda: WordCache(model.segment)
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, get_cache())
        return pa.StructArray.from_arrays(
            [ids.to_lists(), pc.equal(model.decode(ids), texts)], ["ids", "is_exact"]
        )

    encoded = chunked_udf(encode, "ids array<int>, is_exact boolean")(sanitize_text())
    return documents.withColumns(
        {"ids": encoded.ids, "restores_text": encoded.is_exact}
    )


def decoded(ids: Column, model: PieceModel) -> Column:
    """Decode a column of piece id arrays into text. A null array decodes to an empty string.

    Control ids are dropped, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 becomes
    replacement characters.
    """
    return chunked_udf(
        lambda id_lists: model.decode(Ragged.of_lists(id_lists)), "string"
    )(ids)
