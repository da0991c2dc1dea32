"""LSH forest: MinHash signatures indexed in prefix tries (Bawa, Condie and Ganesan, 2005)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, substring, xxhash64

from barolake.llm.arrays import combine_hashes, mix64, run_offsets
from barolake.llm.words import WordSpans

_DIGIT_DTYPE = np.dtype("<u2")
# Shingle hashes are permuted in chunks of this size so that they stay in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries, each indexing a text by a path of ``height`` MinHash values.

    Two texts agree on each digit of a path with probability equal to their Jaccard similarity.
    """

    shingle_words: int = 5
    trees: int = 32
    height: int = 8

    def __post_init__(self):
        if not 1 <= self.trees <= 63:
            raise ValueError("A forest has 1 to 63 trees")

    def recall(self, similarity, depth: int):
        """Return the probability that a pair shares a ``depth``-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle.

        A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
        """
        words = WordSpans(texts)
        hashes = words.ngram_hashes(self.shingle_words)
        is_shingle_start = words.remaining >= self.shingle_words
        for n_words in set(words.counts.tolist()) & set(range(1, self.shingle_words)):
            starts = words.first[:-1][words.counts == n_words]
            hashes[starts] = combine_hashes(
                *(words.hashes[starts + i] for i in range(n_words))
            )
            is_shingle_start[starts] = True
        return words.text_of[is_shingle_start], hashes[is_shingle_start]

    def shingle_sets(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (text index, shingle id) pairs, sorted by id, and each id's hash."""
        text_indices, hashes = self.shingles(texts)
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        pair_keys = np.sort(shingle_ids * len(texts) + text_indices)
        shingle_ids, text_indices = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], len(texts)
        )
        return text_indices, shingle_ids, unique_hashes

    def sign(self, texts: list[bytes]) -> list:
        """Compute each text's shingle count and MinHash signature (its concatenated paths)."""
        text_indices, hashes = self.shingles(texts)
        seeds = np.arange(1, self.trees * self.height + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(seeds), len(texts)), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(hashes), _CHUNK_SIZE):
            values = hashes[start : start + _CHUNK_SIZE].astype(np.uint32)
            run_starts = run_offsets(text_indices[start : start + _CHUNK_SIZE])[:-1]
            minima = [
                np.minimum.reduceat(values * factor, run_starts)
                for factor in multipliers
            ]
            chunk_texts = text_indices[start + run_starts]
            min_hashes[:, chunk_texts] = np.minimum(min_hashes[:, chunk_texts], minima)
        signatures = [row.tobytes() for row in min_hashes.T.astype(_DIGIT_DTYPE)]
        return [np.bincount(text_indices, minlength=len(texts)), signatures]

    def node_key(self, signature_col: str, tree_col: str, depth: int) -> Column:
        """Return the key of the node at ``depth`` on a signature's path through one tree."""
        start = col(tree_col) * (self.height * _DIGIT_DTYPE.itemsize) + 1
        return xxhash64(
            tree_col, substring(signature_col, start, depth * _DIGIT_DTYPE.itemsize)
        )


class SortedTries:
    """Signature paths, sorted so that the leaves under any node are contiguous."""

    def __init__(self, forest: LSHForest, signatures: list[bytes]):
        paths = np.frombuffer(b"".join(signatures), _DIGIT_DTYPE).reshape(
            -1, forest.trees, forest.height
        )
        self._order = np.lexsort(paths.T[::-1])
        sorted_paths = np.take_along_axis(
            paths.swapaxes(0, 1), self._order[:, :, None], axis=1
        )
        same_prefix = np.logical_and.accumulate(
            sorted_paths[:, 1:] == sorted_paths[:, :-1], axis=2
        )
        self._shared_digits = same_prefix.sum(axis=2)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the node id at ``depth`` for each signature and tree."""
        node_ids = np.zeros(self._order.shape, np.int32)
        sorted_ids = np.cumsum(self._shared_digits < depth, axis=1)
        np.put_along_axis(node_ids, self._order[:, 1:], sorted_ids, axis=1)
        return np.ascontiguousarray(node_ids.T)
