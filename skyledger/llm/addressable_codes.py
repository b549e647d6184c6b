"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, level 1
the second chunk of those that need one, and so on. A level's bitmap flags the values that continue, and a value's rank
(the number of set bits before it) is its index in the next level. A rank directory stores the rank every 512 bits.

The layout uses little-endian 64-bit words: the number of levels; each level's chunk width and count; then each
level's packed chunks and, except for the last level, its bitmap and rank directory.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets

WORD_TYPE = np.dtype("<u8")

_CHUNK_BATCH_SIZE = 2**16
_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming over each level's start bit."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {bits: (0.0, [])}
    for low in reversed(range(bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                count * (high - low + _BITS_PER_FLAG * (high < bits)) + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, bits + 1)
        )
    return best[0][1]


def _bitmap_word_count(count: int) -> int:
    """Return the bitmap size in words, padded to whole rank blocks and allowing a rank query at the end position."""
    return (count // (64 * _WORDS_PER_RANK) + 1) * _WORDS_PER_RANK


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 chunks into ``width`` words."""
    words = np.zeros((_bitmap_word_count(len(chunks)), width), WORD_TYPE)
    word_indices, shifts = np.divmod(np.arange(64, dtype=np.uint64) * width, 64)
    word_starts = np.searchsorted(word_indices, np.arange(width))
    straddling = np.flatnonzero(shifts + width > 64)
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        batch = chunks[start : start + _CHUNK_BATCH_SIZE].astype(np.uint64)
        lanes = np.pad(batch, (0, -len(batch) % 64)).reshape(-1, 64)
        batch_words = words[start // 64 :][: len(lanes)]
        batch_words[:] = np.bitwise_or.reduceat(lanes << shifts, word_starts, axis=1)
        batch_words[:, word_indices[straddling] + 1] |= lanes[:, straddling] >> (
            64 - shifts[straddling]
        )
    return words.ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit integers as directly addressable codes in an array of 64-bit words."""
    values = values.astype(np.uint32)
    widths = _find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            flags = np.pad(
                has_next_chunk, (0, 64 * _bitmap_word_count(len(values)) - len(values))
            )
            bitmap = np.packbits(flags, bitorder="little").view(WORD_TYPE)
            sections += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[
                    :-1:_WORDS_PER_RANK
                ].astype(WORD_TYPE),
            ]
            values = values[np.flatnonzero(has_next_chunk)] >> width
    return np.concatenate([np.array(header, WORD_TYPE), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        # An 8-byte read starting at a chunk's first byte always covers the whole chunk.
        data = self.packed.view(np.uint8)
        unaligned_words = np.ndarray(len(data) - 7, WORD_TYPE, data, strides=1)
        bit_offsets = indices * self.width
        byte_offsets = np.minimum(bit_offsets >> 3, len(unaligned_words) - 1)
        shifted = unaligned_words[byte_offsets] >> (
            bit_offsets - 8 * byte_offsets
        ).view(np.uint64)
        return shifted.astype(np.uint32) & ((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        words = indices >> 6
        mask = (np.uint64(1) << (indices & 63).view(np.uint64)) - 1
        ranks = self.directory[words // _WORDS_PER_RANK].astype(
            np.int64
        ) + np.bitwise_count(self.bitmap[words] & mask)
        for offset in range(1, _WORDS_PER_RANK):
            ranks += np.bitwise_count(self.bitmap[words - offset]) * (
                words % _WORDS_PER_RANK >= offset
            )
        return ranks


class DirectlyAddressableCodes:
    """Zero-copy reader for the output of :func:`encode`, which may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        depth = int(words[0])
        header = words[1 : 1 + 2 * depth].reshape(depth, 2).tolist()
        remaining = words[1 + 2 * depth :]
        self._count = header[0][1]
        self._levels = []
        for level, (width, count) in enumerate(header, 1):
            num_groups = _bitmap_word_count(count)
            bitmap_size = num_groups if level < depth else 0
            *sections, remaining = np.split(
                remaining,
                np.cumsum(
                    [num_groups * width, bitmap_size, bitmap_size // _WORDS_PER_RANK]
                ),
            )
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at ``indices``. Each costs one chunk read and one rank query per level."""
        return self._read(np.asarray(indices, np.int64), are_consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``, using only one rank query per level."""
        return self._read(np.arange(start, stop), are_consecutive=True)

    def _read(
        self, indices: np.ndarray, are_consecutive: bool, depth: int = 0
    ) -> np.ndarray:
        if (
            depth == 0
            and len(indices)
            and not 0 <= indices.min() <= indices.max() < len(self)
        ):
            raise IndexError(f"There are only {len(self)} numbers.")
        level = self._levels[depth]
        values = level.chunks(indices)
        if len(level.bitmap) and len(
            continued := np.flatnonzero(level.continues(indices))
        ):
            ranks = (
                level.rank(indices[:1]) + np.arange(len(continued))
                if are_consecutive
                else level.rank(indices[continued])
            )
            values[continued] |= (
                self._read(ranks, are_consecutive, depth + 1) << level.width
            )
        return values
