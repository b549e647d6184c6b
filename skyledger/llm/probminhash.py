"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import Ragged, lengths_to_offsets, splitmix64_hash
from skyledger.llm.texts import Words

_MAX_BURST = 64
_COLUMN_BATCH_SIZE = 2048


def _iter_dense_column_blocks(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple
) -> Iterator[np.ndarray]:
    """Yield a sparse matrix as dense column blocks, ignoring entries with a negative column index."""
    order = np.argsort(columns)
    rows = rows[order]
    columns = columns[order]
    values = values[order]
    for start in range(0, shape[1], _COLUMN_BATCH_SIZE):
        block = np.zeros(
            (shape[0], min(_COLUMN_BATCH_SIZE, shape[1] - start)), np.float32
        )
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        block[rows[entries], columns[entries] - start] = values[entries]
        yield block


@dataclass(frozen=True)
class Bags:
    """Each text's distinct lower-case shingles, with ``weights`` normalized to sum to 1 per text.

    A shingle that occurs n times gets the sublinear weight 1 + ln n, so repetition counts but one repeated line cannot
    dominate a text. For texts without repeated shingles, the similarity equals the standard Jaccard index.
    """

    shingles: Ragged
    counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build a shingle bag per text. No bag is empty: a text with fewer than ``width`` words yields one shingle."""
        all_shingles = Words.of(pc.utf8_lower(texts)).shingles(width)
        codes, _ = pd.factorize(
            all_shingles.values + all_shingles.owners().astype(np.uint64)
        )
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        shingles = Ragged(
            all_shingles.values[is_first],
            lengths_to_offsets(all_shingles.sums(is_first)),
        )
        counts = np.bincount(codes)
        weights = 1 + np.log(counts)
        return cls(
            shingles,
            counts,
            weights
            / np.add.reduceat(weights, shingles.offsets[:-1])[shingles.owners()],
        )

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each text's bag as two 64-bit hashes."""
        hashes = splitmix64_hash(self.shingles.values + self.counts.astype(np.uint64))
        return np.stack(
            [
                np.add.reduceat(terms, self.shingles.offsets[:-1])
                for terms in (hashes, splitmix64_hash(hashes))
            ],
            1,
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``size`` shingles per text.

        Two signatures match at each position with a probability equal to the similarity of their texts.

        Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register,
        which keeps the earliest shingle. Sampling stops for a shingle once it can no longer update any register.
        """
        min_arrivals = np.full(len(self.shingles) * size, np.inf)
        signatures = np.zeros(len(min_arrivals), np.uint64)
        seeds = self.shingles.values
        row_ids = self.shingles.owners()
        rates = self.weights
        last_arrivals = np.zeros(len(seeds))
        draw_count = 0
        while len(seeds):
            batch_size = min(draw_count // 2 + 1, _MAX_BURST)
            draws = splitmix64_hash(
                seeds
                + splitmix64_hash(
                    np.arange(draw_count, draw_count + batch_size, dtype=np.uint64) + 1
                )[:, None]
            )
            wait_times = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
            arrivals = (last_arrivals + np.cumsum(wait_times, axis=0) / rates).ravel()
            registers = (
                row_ids * size + ((draws.view(np.int64) & 0xFFFFFF) * size >> 24)
            ).ravel()
            np.minimum.at(min_arrivals, registers, arrivals)
            min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
            signatures[registers[min_indices]] = seeds[min_indices % len(seeds)]

            last_arrivals = arrivals[-len(seeds) :]
            draw_count = draw_count + batch_size
            active = np.flatnonzero(
                last_arrivals < min_arrivals.reshape(-1, size).max(axis=1)[row_ids]
            )
            seeds = seeds[active]
            row_ids = row_ids[active]
            rates = rates[active]
            last_arrivals = last_arrivals[active]
        return signatures.reshape(-1, size)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of two texts.

        This is the sum over shared shingles i of 1 / sum_j max(xj/xi, yj/yi).
        """
        _, left_idx, right_idx = np.intersect1d(
            self.shingles[left], self.shingles[right], True, return_indices=True
        )
        x = self.weights[self.shingles.offsets[left] + left_idx]
        y = self.weights[self.shingles.offsets[right] + right_idx]
        # After sorting by x/y, the maximum is y's term for all earlier shingles and x's term for the rest.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(
                1 / ((1 - np.cumsum(x) + x) / x + (1 - y.sum() + np.cumsum(y) - y) / y)
            )
        )

    def upper_bounds(self, left_rows: range, right_rows: range) -> np.ndarray:
        """Return a matrix of upper bounds on the similarities between two ranges of texts, up to float32 rounding.

        If the shared shingles account for fractions a and b of two texts' weight, the bound is ab / (a + b - ab).
        """
        offsets = self.shingles.offsets
        spans = [
            slice(offsets[rows.start], offsets[rows.stop])
            for rows in (left_rows, right_rows)
        ]
        shared = pd.Index(
            np.intersect1d(
                *(pd.unique(self.shingles.values[span]) for span in spans), True
            )
        )
        block_iters = []
        for rows, span in zip((left_rows, right_rows), spans, strict=True):
            row_ids = np.repeat(
                np.arange(len(rows)), np.diff(offsets[rows.start : rows.stop + 1])
            )
            columns = shared.get_indexer(self.shingles.values[span])
            block_iters.append(
                _iter_dense_column_blocks(
                    row_ids, columns, self.weights[span], (len(rows), len(shared))
                )
            )

        a, b = np.zeros((2, len(left_rows), len(right_rows)), np.float32)
        for x, y in zip(*block_iters, strict=True):
            a += x @ np.sign(y).T
            b += np.sign(x) @ y.T
        return a * b / np.maximum(a + b - a * b, np.finfo(np.float32).tiny)
