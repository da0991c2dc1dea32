"""Substring deduplication using a compacted De Bruijn graph of the corpus.

Every k-gram of words is an edge from its first k - 1 words to its last k - 1 words, so a document
is a walk through the graph. An edge is a junction if it has multiple distinct predecessors or
successors. Splitting the walks at junctions yields non-branching paths, and each distinct edge
belongs to exactly one distinct path. A single row can therefore represent all edges of a path,
regardless of its length (Minkin, Pham and Medvedev, "TwoPaCo", 2017).

1. Consecutive edges that share a minimizer are shuffled as one row. Junctions can occur only where
   a minimizer appears in multiple contexts, so only those edges are shuffled individually.
2. The junctions are joined back to the documents to compact each walk into paths.
3. The words at each path's source position are hashed with SHA-256. A path is a duplicate only if
   an earlier one has the same digest, so edge hash collisions never cause a word to be removed.
"""

from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from barolake.llm.arrays import (
    combine_hashes,
    range_coverage_mask,
    offsets_of,
    run_offsets,
)
from barolake.llm.frames import annotate, flat_map, materialize, unique_column_name
from barolake.llm.words import WordSpans
from barolake.operators.joins import join_aggregate

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, minimizer_words: int = 6
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Words are split on ASCII whitespace
    and compared without normalization. Every row is returned, with ``text`` set to the remaining
    words joined by spaces, plus ``n_words``, ``n_removed`` and ``repeats``. ``repeats`` lists the
    removed spans in zero-based word offsets, each with the location of its first occurrence.
    ``minimizer_words`` affects only performance.

    Null texts are treated as empty. Rows that share an id are compared by start offset alone, so
    duplicate rows get identical results. Rows with a null id are excluded from matching: they lose
    no words and cause no removals in other rows.
    """
    key_col = unique_column_name(docs, "row_key")
    matches_col = unique_column_name(docs, "marks")
    keyed_df = docs.withColumn(key_col, xxhash64("doc_id", "text"))
    kernel_kwargs = {"window": window, "minimizer_words": min(minimizer_words, window)}

    def collect_by_document(df: DataFrame, column: Column | str) -> DataFrame:
        return df.groupBy(col("row_key").alias(key_col)).agg(
            collect_set(column).alias(matches_col)
        )

    def join_and_flat_map(
        matches_df: DataFrame, kernel: partial, schema: str
    ) -> DataFrame:
        return flat_map(
            join_aggregate(keyed_df, matches_df, [key_col]),
            kernel,
            schema,
            key_col,
            "doc_id",
            matches_col,
        )

    minimizers_df = flat_map(
        keyed_df,
        partial(_group_by_minimizer, **kernel_kwargs),
        "row_key long, minimizer long, context long",
        key_col,
    )
    multi_context_df = (
        minimizers_df.groupBy("minimizer")
        .agg(_has_multiple_values("context"))
        .filter("context")
    )
    candidates_df = join_aggregate(
        minimizers_df, multi_context_df.select("minimizer"), ["minimizer"], "left_semi"
    )
    edges_df = join_and_flat_map(
        materialize(collect_by_document(candidates_df, "minimizer")),
        partial(_find_candidate_edges, **kernel_kwargs),
        "row_key long, edge long, entry long, exit long",
    )

    junctions_df = (
        edges_df.groupBy("edge")
        .agg(_has_multiple_values("entry"), _has_multiple_values("exit"))
        .filter("entry OR exit")
    )
    doc_junctions_df = join_aggregate(
        edges_df.select("row_key", "edge"), junctions_df, ["edge"], "inner"
    )
    paths_df = join_and_flat_map(
        collect_by_document(doc_junctions_df, struct("edge", "entry", "exit")),
        partial(_split_at_junctions, window=window),
        "row_key long, doc_id long, start long, length long, digest binary",
    )

    duplicates_df = _later_occurrences(paths_df.filter("doc_id IS NOT NULL"))
    span_struct = struct("start", "length", "source_doc_id", "source_start", "doc_id")
    doc_spans = F.filter(matches_col, lambda span: span.doc_id == col("doc_id"))
    sorted_spans = sort_array(
        transform(doc_spans, lambda span: span.dropFields("doc_id"))
    )
    annotated_df = join_aggregate(
        keyed_df, collect_by_document(duplicates_df, span_struct), [key_col]
    )
    annotated_df = annotated_df.withColumn(
        "repeats", coalesce(sorted_spans, array())
    ).drop(key_col, matches_col)
    return annotate(
        annotated_df,
        _remove_duplicate_spans,
        "text string, n_words long, n_removed long",
        "repeats",
    )


def _has_multiple_values(column: str) -> Column:
    return (F.min(column) != F.max(column)).alias(column)


def _later_occurrences(paths_df: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each path, with the location of the first."""
    first_occurrences_df = (
        paths_df.groupBy("digest")
        .agg(F.min(struct("doc_id", "start")).alias("source"), count("*").alias("seen"))
        .filter("seen > 1")
        .selectExpr(
            "digest", "source.doc_id AS source_doc_id", "source.start AS source_start"
        )
    )
    matched_df = join_aggregate(paths_df, first_occurrences_df, ["digest"], "inner")
    return matched_df.filter("doc_id != source_doc_id OR start != source_start")


class _Walks:
    """The graph edges of a batch of texts in document order, with their neighbouring words."""

    def __init__(self, texts: list[bytes], window: int):
        self.words, self.window = WordSpans(texts), window
        self.starts, self.edges = self.words.ngrams(window)
        self.text_of = self.words.text_of[self.starts]
        self.opens_text = self.starts == self.words.first[self.text_of]

    def neighbours(self, edge_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the words before and after the given edges; 0 at text boundaries."""
        starts = self.starts[edge_indices]
        hashes = self.words.hashes
        has_next = self.words.remaining[starts] > self.window
        prev_hashes = hashes[starts - 1] * ~self.opens_text[edge_indices]
        return prev_hashes, hashes.take(starts + self.window, mode="clip") * has_next

    def minimizers(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each edge's minimizer, its lowest-hashing word n-gram."""
        hashes = self.words.ngram_hashes(ngram_size)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        ngrams_per_edge = self.window - ngram_size + 1
        while width < ngrams_per_edge:
            step = min(width, ngrams_per_edge - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions = (rolling_min[self.starts] & _POSITION_MASK).view(np.int64)
        return positions, hashes[positions].view(np.int64)


def _group_by_minimizer(
    texts: list[bytes], keys: pa.Array, window: int, minimizer_words: int
) -> list:
    """Group consecutive edges by minimizer and hash each group's words and two adjacent words."""
    walks = _Walks(texts, window)
    positions, minimizers = walks.minimizers(minimizer_words)
    offsets = run_offsets(positions)
    first, last = offsets[:-1], offsets[1:] - 1
    prev_hashes = walks.neighbours(first)[0]
    next_hashes = walks.neighbours(last)[1]
    context_hashes = combine_hashes(
        prev_hashes, walks.edges[first], walks.edges[last], next_hashes, last - first
    )
    return _distinct(
        keys.to_numpy()[walks.text_of[first]], minimizers[first], context_hashes
    )


def _find_candidate_edges(
    texts: list[bytes],
    keys: pa.Array,
    _ids: pa.Array,
    contested: pa.ListArray,
    window: int,
    minimizer_words: int,
) -> list:
    """Return edges whose minimizer occurs in multiple contexts, with their adjacent word hashes."""
    walks = _Walks(texts, window)
    _, minimizers = walks.minimizers(minimizer_words)
    offsets = run_offsets(minimizers)
    is_candidate = np.isin(minimizers[offsets[:-1]], contested.flatten().to_numpy())
    edge_indices = np.flatnonzero(np.repeat(is_candidate, np.diff(offsets)))
    row_keys = keys.to_numpy()[walks.text_of[edge_indices]]
    return _distinct(
        row_keys, walks.edges[edge_indices], *walks.neighbours(edge_indices)
    )


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    """Deduplicate the rows of the given hash columns. Repetitive texts produce many duplicates."""
    row_hashes = combine_hashes(*columns)
    order = np.argsort(row_hashes)
    unique_indices = np.sort(order[run_offsets(row_hashes[order])[:-1]])
    return [column[unique_indices].view(np.int64) for column in columns]


def _split_at_junctions(
    texts: list[bytes],
    keys: pa.Array,
    ids: pa.Array,
    junctions: pa.ListArray,
    window: int,
) -> list:
    """Split each walk into paths at the junctions and compute a digest of each path's words."""
    walks = _Walks(texts, window)
    flat_junctions = junctions.flatten()
    junction_indices = pc.index_in(
        walks.edges.view(np.int64), flat_junctions.field("edge")
    )
    is_merge, is_branch = (
        flat_junctions.field(side)
        .take(junction_indices)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        for side in ("entry", "exit")
    )
    is_boundary = np.append(walks.opens_text | is_merge, True)
    is_boundary[1:] |= is_branch
    path_offsets = np.flatnonzero(is_boundary)
    text_indices = walks.text_of[path_offsets[:-1]]
    starts = walks.starts[path_offsets[:-1]]
    lengths = np.diff(path_offsets) + window - 1

    joined, offsets = walks.words.joined()
    bounds = zip(
        offsets[starts].tolist(), offsets[starts + lengths].tolist(), strict=True
    )
    digests = [sha256(joined[start:stop]).digest()[:16] for start, stop in bounds]
    return [
        keys.take(text_indices),
        ids.take(text_indices),
        starts - walks.words.first[text_indices],
        lengths,
        digests,
    ]


def _remove_duplicate_spans(texts: list[bytes], repeats: pa.ListArray) -> list:
    """Remove duplicate spans and return the texts with their original and removed word counts."""
    words, spans = WordSpans(texts), repeats.flatten()
    text_starts = np.repeat(words.first[:-1], repeats.value_lengths().to_numpy())
    starts = text_starts + spans.field("start").to_numpy()
    keep_mask = ~range_coverage_mask(
        starts, starts + spans.field("length").to_numpy(), len(words)
    )
    n_retained = words.count_by_text(keep_mask)
    joined, offsets = words.joined(keep_mask)
    bounds = pairwise(offsets[offsets_of(n_retained)].tolist())
    deduplicated_texts = [
        joined[start:stop][:-1].decode(errors="replace") for start, stop in bounds
    ]
    return [deduplicated_texts, words.counts, words.counts - n_retained]
