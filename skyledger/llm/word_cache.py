"""A cache of token ids for recently seen words, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import Ragged, lengths_to_offsets, splitmix64_hash

_SLOTS = 2**20
_KEY_BYTES = 24
_IDS_PER_SLOT = 9


class WordCache:
    """A 64 MB direct-mapped cache around a function that encodes binary words into token ids.

    Each word hashes to a single slot and evicts any existing entry. Words too long for a slot are not cached.
    """

    def __init__(self, encode_words: Callable[[pa.Array], Ragged]):
        self._encode_words = encode_words
        self._keys = np.zeros((_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_SLOTS, _IDS_PER_SLOT + 1), np.int32)

    def encode(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Encode each text, given as bytes, into token ids. Words start at each text start and each flagged byte."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return ids.joined(np.searchsorted(boundaries, texts.offsets))

    def _look_up(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(words)
        keys = _to_fixed_width(word_bytes, _KEY_BYTES - 1).view(np.uint64)
        slots = (
            reduce(
                lambda acc, part: splitmix64_hash(acc + part), keys.T, np.uint64(0)
            ).view(np.int64)
            % _SLOTS
        )
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        entries = self._ids.take(slots[is_hit], axis=0)
        cached_ids = Ragged(
            entries[np.arange(_IDS_PER_SLOT + 1) < entries[:, -1:]],
            lengths_to_offsets(entries[:, -1]),
        )
        if is_hit.all():
            return cached_ids

        misses = np.flatnonzero(~is_hit)
        new_ids = self._encode_words(words.take(misses))
        cacheable = np.flatnonzero(
            (word_bytes.lengths[misses] < _KEY_BYTES)
            & (new_ids.lengths <= _IDS_PER_SLOT)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._keys[target_slots] = keys[misses[cacheable[first_indices]]]
        self._ids[target_slots] = _to_fixed_width(new_ids, _IDS_PER_SLOT)[
            cacheable[first_indices]
        ]
        result_indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached_ids) + (~is_hit).cumsum()) - 1
        )
        return Ragged.stack([cached_ids, new_ids]).take(result_indices)


def _to_fixed_width(rows: Ragged, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` values and append its original length, capped at ``width + 1``."""
    lengths = np.minimum(rows.lengths, width + 1)
    matrix = sliding_window_view(np.pad(rows.values, (0, width + 1)), width + 1)[
        rows.offsets[:-1]
    ]
    matrix[np.arange(width + 1) >= lengths[:, None]] = 0
    matrix[:, -1] = lengths
    return matrix
