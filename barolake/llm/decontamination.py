"""Detect benchmark contamination in training documents.

Each window with the same word count as a benchmark item is scored by the exact weighted Jaccard
similarity of their word shingles. A matching window can miss only a small fraction of the item's
weight, so it must overlap any set of item shingles that weighs more than that. Indexing one such set
per item therefore finds all matching windows (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
A document shorter than an item is treated as a single window. Case and punctuation are ignored.
The benchmark is broadcast in size-bounded blocks, so documents are never shuffled. The block size
does not affect the results.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    log,
    map_from_entries,
    sort_array,
    struct,
    xxhash64,
)

from barolake.llm.arrays import expand_ranges, offsets_of
from barolake.llm.frames import flat_map, text_bytes, unique_column_name
from barolake.llm.simhash import fingerprint
from barolake.llm.words import WordSpans, normalize_text
from barolake.operators.joins import join_aggregate
from barolake.session import empty, set_aside

MATCHES_SCHEMA = (
    "doc_id long, text_hash long, item_id long, start long, length long, distance int, "
    "similarity double"
)

# Candidate windows in one text: (item index in its block, first window start, last window start).
Span = tuple[int, int, int]

# Size of an item's index entries, counted towards the block size in addition to its text.
_ITEM_OVERHEAD_BYTES = 500
# Tolerance for comparing similarities, since cumulative sums introduce rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the benchmark block size for each pass over the corpus.

    Every window scoring at least ``min_similarity``, which must be positive, is detected.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    block_bytes: int = 2_000_000


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's best window for every item (``item_id``, ``text``) it contains.

    ``start`` and ``length`` are in words, ignoring punctuation, and ties go to the earliest window.
    Shingles common to several benchmark items, such as those of a shared prompt, are down-weighted.
    Items and documents that are null or shorter than a shingle never match. Items are deduplicated,
    but documents are not. ``distance`` is the Hamming distance between the SimHashes of the window
    and the item, computed with the same weights.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select("doc_id", "text", xxhash64("text").alias("text_hash"))

    def match_block(items: list[Row]) -> DataFrame:
        broadcast_block = spark.sparkContext.broadcast(_BenchmarkBlock(items, config))
        input_cols = "doc_id", "text_hash"
        return flat_map(
            texts_df,
            lambda *columns: broadcast_block.value.matches(*columns),
            MATCHES_SCHEMA,
            *input_cols,
        )

    match_dfs = map(
        match_block,
        _blocks(_add_shingle_weights(benchmark_df, config), config.block_bytes),
    )
    return reduce(DataFrame.union, match_dfs, empty(spark, MATCHES_SCHEMA))


def mark_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matches to every row of ``docs_df``.

    Rows with duplicate or null IDs are distinguished by their text hash.
    """
    join_key = unique_column_name(docs_df, "row_key")
    match = struct("item_id", "start", "length", "distance", "similarity")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, config)
        .groupBy(struct("doc_id", "text_hash").alias(join_key))
        .agg(sort_array(collect_set(match)).alias("leaks"))
    )
    key_cols = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    keyed_df = docs_df.drop("leaks").withColumn(join_key, struct(*key_cols))
    return (
        join_aggregate(keyed_df, set_aside(leaks_df), [join_key])
        .withColumn("contaminated", isnotnull("leaks"))
        .withColumn("leaks", coalesce("leaks", array()))
        .drop(join_key)
    )


def _add_shingle_weights(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Deduplicate items and add a ``weights`` map for the shingles shared with other items."""
    items_df = benchmark_df.select("item_id", text_bytes().alias("text")).distinct()
    items_df = items_df.withColumn("item", xxhash64("item_id", "text"))
    explode_shingles = partial(_distinct_shingles, shingle_words=config.shingle_words)
    shingles_df = set_aside(
        flat_map(items_df, explode_shingles, "item long, shingle long", "item")
    )
    shared_shingles_df = shingles_df.groupBy("shingle").count().filter("count > 1")
    weight_entry = struct("shingle", 1 / (1 + log("count")))
    weights_df = (
        join_aggregate(shingles_df, shared_shingles_df, ["shingle"], "inner")
        .groupBy("item")
        .agg(map_from_entries(collect_list(weight_entry)).alias("weights"))
    )
    return items_df.join(weights_df, "item", "left")


def _distinct_shingles(texts: list[bytes], keys: pa.Array, shingle_words: int) -> list:
    words = WordSpans([normalize_text(text) for text in texts])
    starts, hashes = words.ngrams(shingle_words)
    text_indices, shingles = np.unique(
        [words.text_of[starts], hashes.view(np.int64)], axis=1
    )
    return [keys.take(text_indices), shingles]


def _blocks(items_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield items in blocks of at most ``block_bytes``. An oversized item gets its own block."""
    block, used_bytes = [], 0
    for item in items_df.orderBy("item_id", "text").toLocalIterator():
        item_bytes = len(item.text) + _ITEM_OVERHEAD_BYTES
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append(item)
        used_bytes += item_bytes
    if block:
        yield block


class _BenchmarkBlock:
    """A block of benchmark items with their shingles, shingle weights and inverted index."""

    def __init__(self, items: list[Row], config: MatchConfig):
        words = WordSpans([normalize_text(bytes(item.text)) for item in items])
        starts, hashes = words.ngrams(config.shingle_words)
        sizes = words.count_by_text(starts)
        shingles_by_item = [
            shingles for shingles in np.split(hashes, np.cumsum(sizes)) if len(shingles)
        ]
        self._matching = config
        self._ids = [
            item.item_id for item, size in zip(items, sizes, strict=True) if size
        ]
        self._sizes = sizes[sizes > 0].tolist()
        self._bags = list(map(_count_shingles, shingles_by_item))
        self._weights = dict(
            pair for item in items for pair in (item.weights or {}).items()
        )
        self._prints = [
            fingerprint(shingles, self._weigh(shingles))
            for shingles in shingles_by_item
        ]
        self._totals = [self._weigh(shingles).sum() for shingles in shingles_by_item]
        self._distinct = [
            np.unique(shingles, return_counts=True) for shingles in shingles_by_item
        ]

        probes = [self._probes(*distinct) for distinct in self._distinct]
        keys = np.concatenate([hashes[:0], *probes])
        item_indices = np.repeat(np.arange(len(probes)), list(map(len, probes)))
        self._keys, counts = np.unique(keys, return_counts=True)
        self._owners = item_indices[np.argsort(keys)]
        self._offsets = offsets_of(counts)

    def matches(
        self, texts: list[bytes], doc_ids: pa.Array, text_hashes: pa.Array
    ) -> list:
        """Return the matches for a batch of documents as :data:`MATCHES_SCHEMA` columns."""
        words = WordSpans([normalize_text(text) for text in texts])
        best_matches = {}
        shingle_overlap = self._matching.shingle_words - 1
        shingles = words.ngram_hashes(self._matching.shingle_words)
        for item_idx, first_start, last_start in self._stretches(words, shingles):
            text_idx = words.text_of[first_start]
            window_size = min(
                self._sizes[item_idx], words.counts[text_idx] - shingle_overlap
            )
            scores = self._sliding_similarities(
                shingles[first_start : last_start + window_size], window_size, item_idx
            )
            if scores.max() < self._matching.min_similarity - _EPSILON:
                continue
            start = first_start + np.argmax(scores >= scores.max() - _EPSILON)
            window = shingles[start : start + window_size]
            similarity = self._similarity(window, item_idx)
            prev_best = best_matches.get((text_idx, item_idx))
            if (
                similarity > prev_best[-1]
                if prev_best
                else similarity >= self._matching.min_similarity
            ):
                word_span = start - words.first[text_idx], window_size + shingle_overlap
                diff_bits = (
                    fingerprint(window, self._weigh(window)) ^ self._prints[item_idx]
                )
                best_matches[text_idx, item_idx] = (
                    self._ids[item_idx],
                    *word_span,
                    diff_bits.bit_count(),
                    similarity,
                )
        row_indices = pa.array([text_idx for text_idx, _ in best_matches], pa.int64())
        match_cols = (
            [match[field_idx] for match in best_matches.values()]
            for field_idx in range(5)
        )
        return [doc_ids.take(row_indices), text_hashes.take(row_indices), *match_cols]

    def _probes(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Select enough of an item's rarest shingles that any matching window must contain one."""
        weights = self._weigh(shingles)
        order = np.argsort(-weights, kind="stable")
        cumulative_weights = np.cumsum((weights * counts)[order])
        max_missing_weight = (
            1 - self._matching.min_similarity + _EPSILON
        ) * cumulative_weights[-1]
        return shingles[
            order[
                : np.searchsorted(cumulative_weights, max_missing_weight, "right") + 1
            ]
        ]

    def _stretches(self, words: WordSpans, shingles: np.ndarray) -> Iterator[Span]:
        """Yield spans covering all windows with a probe shingle, ordered by start for each item."""
        shingle_overlap = self._matching.shingle_words - 1
        key_indices = (
            pc.index_in(shingles, pa.array(self._keys)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(
            (key_indices >= 0) & (words.remaining > shingle_overlap)
        )
        positions = positions[np.argsort(key_indices[positions])]
        matched_indices, counts = np.unique(key_indices[positions], return_counts=True)
        hits_by_probe = np.split(positions, np.cumsum(counts))
        hits_by_item = defaultdict(list)
        probe_indices, posting_indices = expand_ranges(
            self._offsets[matched_indices], self._offsets[matched_indices + 1]
        )
        for probe_idx, item_idx in zip(
            probe_indices.tolist(), self._owners[posting_indices].tolist(), strict=True
        ):
            hits_by_item[item_idx].append(hits_by_probe[probe_idx])

        for item_idx, hit_arrays in hits_by_item.items():
            hits = np.sort(np.concatenate(hit_arrays))
            window_size = self._sizes[item_idx]
            text_indices = words.text_of[hits]
            first_starts = np.maximum(hits - window_size + 1, words.first[text_indices])
            last_starts = np.clip(
                words.first[text_indices + 1] - shingle_overlap - window_size,
                first_starts,
                hits,
            )
            is_boundary = (np.diff(text_indices) > 0) | (
                first_starts[1:] > last_starts[:-1] + window_size
            )
            for begin, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(hits)]
            ):
                yield item_idx, first_starts[begin], last_starts[end - 1]

    def _sliding_similarities(
        self, shingles: np.ndarray, window_size: int, item_idx: int
    ) -> np.ndarray:
        """Compute an item's similarity to every sliding window of ``window_size`` shingles."""
        item_shingles, counts = self._distinct[item_idx]
        positions = np.argsort(shingles, kind="stable")
        sorted_shingles = shingles[positions]
        weights = self._weigh(shingles)
        n_windows = len(shingles) - window_size + 1
        lookup_indices = np.searchsorted(item_shingles, sorted_shingles) % len(
            item_shingles
        )
        counts_in_item = np.where(
            item_shingles[lookup_indices] == sorted_shingles, counts[lookup_indices], 0
        )

        # Multiset intersection: count each shingle at most as often as it occurs in the item.
        lag_indices = np.arange(len(shingles)) - counts_in_item
        exceeds_count = lag_indices >= np.searchsorted(sorted_shingles, sorted_shingles)
        min_starts = np.where(
            exceeds_count, positions.take(lag_indices, mode="clip") + 1, 0
        )
        added_weights = np.bincount(
            np.maximum(min_starts, positions - window_size + 1),
            weights[positions],
            n_windows,
        )
        prefix_sums = np.cumsum(np.append(0, weights))
        intersection = np.cumsum(added_weights[:n_windows]) - prefix_sums[:n_windows]
        return intersection / (
            prefix_sums[window_size:]
            - prefix_sums[:-window_size]
            + self._totals[item_idx]
            - intersection
        )

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        return np.array(
            [self._weights.get(key, 1.0) for key in shingles.view(np.int64).tolist()]
        )

    def _similarity(self, window: np.ndarray, item_idx: int) -> float:
        def sum_weights(counts: Counter) -> float:
            return math.fsum(
                self._weights.get(key, 1) * count for key, count in counts.items()
            )

        window_counts = _count_shingles(window)
        item_counts = self._bags[item_idx]
        return sum_weights(window_counts & item_counts) / sum_weights(
            window_counts | item_counts
        )


def _count_shingles(shingles: np.ndarray) -> Counter:
    """Count shingle occurrences, keyed by signed 64-bit hash to match Spark's long type."""
    return Counter(shingles.view(np.int64).tolist())
