"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Vectors are grouped into blocks, and the index stores each common term's maximum weight per block.
These maxima, plus scores accumulated first from the rare terms' short posting lists, give an upper
bound on any score in a block. Queries skip blocks that cannot change their top-k matches (Ding and
Suel, 2011; Mallia, Suel and Tonellotto, 2024). Queries in a batch scan blocks together by
descending upper bound, so each block's common terms are scored in one matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

from barolake.llm.arrays import expand_ranges, offsets_of

BLOCK_SIZE = 64

# Each match is packed into one integer that ranks by similarity, with ties going to the lower row.
_ROW_BITS = 22
_ROW_MASK = (1 << _ROW_BITS) - 1
_SCALE = float(1 << 40)
# A term is common if it occurs in more than 1/factor of the vectors. Only affects performance.
_COMMON_TERM_FACTOR = 16
# Approximate size of a batch's similarity matrix (queries x indexed vectors).
_BATCH_CELLS = 1 << 22


class Vectors(NamedTuple):
    """CSR sparse vectors with unique terms per row. Row ``r`` is ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def unit(
        cls, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int
    ) -> "Vectors":
        """Build ``size`` L2-normalized vectors from positive entries sorted by row."""
        norms = np.sqrt(np.bincount(rows, weights**2, size))
        return cls(
            offsets_of(np.bincount(rows, minlength=size)), terms, weights / norms[rows]
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1


class BlockMaxIndex:
    """Inverted index that stores common terms in dense blocks and rare terms in posting lists."""

    def __init__(self, vectors: Vectors, n_terms: int):
        if vectors.size > _ROW_MASK:
            raise ValueError(f"An index holds at most {_ROW_MASK} vectors")
        self._blocks = vectors.size // BLOCK_SIZE + 1
        doc_freqs = np.bincount(vectors.terms, minlength=n_terms)
        is_common = doc_freqs * _COMMON_TERM_FACTOR > vectors.size
        self._columns = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        self._offsets = offsets_of(np.where(is_common, 0, doc_freqs))
        self._rows = np.empty(self._offsets[-1], np.min_scalar_type(vectors.size))
        self._weights = np.empty(self._offsets[-1])
        self._tiles = np.zeros((self._blocks, is_common.sum(), BLOCK_SIZE))

        # Insert one vector at a time to avoid a second copy of the postings.
        write_offsets = self._offsets[:-1].copy()
        for row in range(vectors.size):
            self._tiles[row // BLOCK_SIZE, :, row % BLOCK_SIZE], terms, weights = (
                self._split(vectors, row)
            )
            self._rows[write_offsets[terms]], self._weights[write_offsets[terms]] = (
                row,
                weights,
            )
            write_offsets[terms] += 1
        self._maxima = self._tiles.max(axis=2)

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and cosine similarities of each query's top ``k`` matches, best first.

        Ties are broken by the lower row index. A similarity of 0 means no match.
        """
        top_k = np.zeros((queries.size, k), np.int64)
        batch_size = max(_BATCH_CELLS // (self._blocks * BLOCK_SIZE), 1)
        for batch in np.array_split(
            np.arange(queries.size), queries.size // batch_size + 1
        ):
            top_k[batch] = self._search(queries, batch, k)
        top_k = -np.sort(-top_k, axis=1)
        similarities = (top_k >> _ROW_BITS) / _SCALE
        return (
            np.where(similarities > 0, _ROW_MASK - (top_k & _ROW_MASK), 0),
            similarities,
        )

    def _search(self, queries: Vectors, batch: np.ndarray, k: int) -> np.ndarray:
        common_weights = np.empty((len(batch), self._tiles.shape[1]))
        rare_scores = np.empty((self._blocks, len(batch), BLOCK_SIZE))
        upper_bounds = np.empty((self._blocks, len(batch)))
        for query_idx, row in enumerate(batch):
            common_weights[query_idx], terms, weights = self._split(queries, row)
            rare_scores[:, query_idx] = query_scores = self._rare_sums(terms, weights)
            upper_bounds[:, query_idx] = query_scores.max(axis=1)
        upper_bounds += self._maxima @ common_weights.T

        top_k = np.zeros((len(batch), k), np.int64)
        for block in np.argsort(-upper_bounds.max(axis=1, initial=0)):
            # ``np.partition`` leaves the k-th best match in the first column.
            thresholds = (top_k[:, 0] >> _ROW_BITS) / _SCALE
            active = np.flatnonzero(
                upper_bounds[block] > np.maximum(thresholds - 1e-9, 0)
            )
            if len(active):
                matches = self._matches(
                    common_weights[active], rare_scores[block, active], block
                )
                candidates = np.hstack([top_k[active], matches])
                top_k[active] = np.partition(candidates, BLOCK_SIZE, axis=1)[
                    :, BLOCK_SIZE:
                ]
        return top_k

    def _split(self, vectors: Vectors, row: int) -> tuple[np.ndarray, ...]:
        """Split a vector into dense common-term weights, rare terms and rare-term weights."""
        row_slice = slice(*vectors.offsets[row : row + 2])
        terms = vectors.terms[row_slice]
        weights = vectors.weights[row_slice]
        columns = self._columns[terms]
        common_weights = np.zeros(self._tiles.shape[1])
        is_rare = columns < 0
        common_weights[columns[~is_rare]] = weights[~is_rare]
        return common_weights, terms[is_rare], weights[is_rare]

    def _rare_sums(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a query's rare-term contribution to its similarity with each vector, by block."""
        term_idx, postings = expand_ranges(
            self._offsets[terms], self._offsets[terms + 1]
        )
        products = weights[term_idx] * self._weights[postings]
        return np.bincount(
            self._rows[postings], products, self._blocks * BLOCK_SIZE
        ).reshape(-1, BLOCK_SIZE)

    def _matches(
        self, common_weights: np.ndarray, rare_scores: np.ndarray, block: int
    ) -> np.ndarray:
        """Score queries against every vector in a block and return the packed matches."""
        similarities = common_weights @ self._tiles[block] + rare_scores
        rows = block * BLOCK_SIZE + np.arange(BLOCK_SIZE)
        return np.rint(similarities * _SCALE).astype(np.int64) << _ROW_BITS | (
            _ROW_MASK - rows
        )
