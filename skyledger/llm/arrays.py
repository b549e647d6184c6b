"""NumPy helpers for vectorized row processing within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the finalizer and constants of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of each string."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from numeric Arrow lists. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array from the rows of a two-dimensional array."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays along the row axis."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row. Expects one integer weight per value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def joined(self, boundaries: np.ndarray) -> "Ragged":
        """Merge each range of rows ``boundaries[i]:boundaries[i + 1]`` into a single row."""
        return Ragged(self.values, self.offsets[boundaries])

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
