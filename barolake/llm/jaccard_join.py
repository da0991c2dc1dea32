"""Self-join documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Exact duplicates are collapsed, and each distinct text is indexed in an :class:`LSHForest`.
2. Texts that share a path prefix become candidates. The prefix is shortened until a pair at the
   threshold is found with the target recall, regardless of other matches in the corpus.
3. Candidates are verified on their shingle sets without materializing pairs as rows. Each text is
   shuffled to the hubs of its nodes, each hub's texts are split into bounded blocks, and one task
   compares two blocks. It returns each text's match count and one edge that preserves connectivity.

Pages generated from one template would cause skewed nodes, so dense groups are pruned first,
without losing any matches; see :mod:`barolake.llm.crowds`.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barolake.functions.columns import alias_columns
from barolake.llm.arrays import offsets_of, run_offsets
from barolake.llm.crowds import DenseTextGroups
from barolake.llm.frames import annotate, materialize, text_bytes, unique_column_name
from barolake.llm.lsh_forest import LSHForest, SortedTries
from barolake.operators.components import connected_components
from barolake.operators.joins import join_aggregate
from barolake.session import set_aside

_VERIFIED_SCHEMA = (
    "digest binary, anchor binary, links long, "
    "partners array<struct<doc_id: long, similarity: double>>"
)
# Short texts count as this many shingles when sizing blocks, which also bounds texts per block.
_MIN_WEIGHT = 1_000
_SHINGLES_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, target recall and per-task block size for the search.

    ``keep_pairs`` stores every match for :meth:`JaccardJoin.pairs`. The number of pairs can be
    quadratic in the size of a near-duplicate group; all other storage is linear in the documents.
    """

    threshold: float = 0.8
    target_recall: float = 0.99999
    forest: LSHForest = LSHForest()
    block_shingles: int = 500_000
    keep_pairs: bool = False

    @property
    def depth(self) -> int:
        """The longest prefix length that meets the target recall at or above the threshold."""
        for depth in range(self.forest.height, 1, -1):
            if self.forest.recall(self.threshold, depth) >= self.target_recall:
                return depth
        return 1


class JaccardJoin:
    """Match all rows whose shingle sets have a Jaccard similarity at or above the threshold.

    Words are split on ASCII whitespace and are not normalized. Identical texts always match,
    including null and empty ones; other texts without words match nothing. Every row counts as a
    document, even if its id is null or duplicated. The search runs eagerly on construction.
    """

    def __init__(self, docs: DataFrame, config: SearchConfig = SearchConfig()):
        self._docs, self._search = docs, config
        rows = docs.select(
            col("doc_id").cast("long"), _text_digest().alias("digest"), "text"
        )
        signatures = annotate(
            rows, config.forest.sign, "shingles long, signature binary"
        )
        self._rows = set_aside(signatures.drop("text"))
        candidates = materialize(self._contenders(rows))
        if config.keep_pairs or candidates.where("crowded").isEmpty():
            self._verified = materialize(self._verify(candidates))
        else:
            groups = DenseTextGroups(candidates, config.forest, config.threshold)
            self._verified = groups.with_all_members(
                materialize(self._verify(groups.thinned()))
            )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each input row.

        A class is a connected component of the match graph, identified by its minimum id.
        ``n_links`` is the number of other rows this row matches, including exact duplicates.
        ``copy_of`` is the minimum id among rows with identical text.
        """
        rows = join_aggregate(
            self._rows.select("doc_id", "digest"), self._texts, ["digest"]
        )
        return rows.select("doc_id", "class_id", "n_links", "copy_of")

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts once, as ``copy_of`` ids and similarity."""
        if not self._search.keep_pairs:
            raise ValueError("Pairs are stored only by a search with keep_pairs=True")
        matches = self._verified.join(self._texts.select("digest", "copy_of"), "digest")
        return matches.select("copy_of", inline("partners")).selectExpr(
            "least(copy_of, doc_id) AS left_id",
            "greatest(copy_of, doc_id) AS right_id",
            "similarity",
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping the full row with the minimum id in each class."""
        key_col = unique_column_name(self._docs, "row_key")
        row_key = struct(
            col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
        )
        representatives = self._texts.where("leads").select(
            struct(col("copy_of").alias("doc_id"), "digest").alias(key_col)
        )
        rows = self._docs.withColumn(key_col, row_key).dropDuplicates([key_col])
        return rows.join(representatives, key_col, "left_semi").drop(key_col)

    @cached_property
    def _texts(self) -> DataFrame:
        """Each distinct text with its class, match count and class-representative flag."""
        edges = self._verified.selectExpr("digest AS a", "anchor AS b")
        components = connected_components(edges).withColumnRenamed("node", "digest")
        match_counts = self._verified.groupBy("digest").agg(
            F.sum("links").alias("links")
        )
        duplicate_stats = self._rows.groupBy("digest").agg(*_duplicate_aggregates())
        matched = duplicate_stats.join(match_counts, "digest").join(
            components, "digest"
        )
        first = F.min(struct(isnull("copy_of"), "copy_of", "digest")).alias("first")
        grouped = join_aggregate(
            matched, matched.groupBy("component").agg(first), ["component"]
        )
        texts = duplicate_stats.join(
            grouped.select("digest", "links", "first"), "digest", "left"
        )
        return materialize(
            texts.selectExpr(
                "digest",
                "copy_of",
                "coalesce(first.copy_of, copy_of) AS class_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(first.digest = digest, true) AS leads",
            )
        )

    def _contenders(self, rows: DataFrame) -> DataFrame:
        """Return the candidates: distinct texts that share a node at the search depth."""
        texts = (
            self._rows.where("shingles > 0")
            .groupBy("digest", "shingles", "signature")
            .agg(*_duplicate_aggregates())
        )
        leaves = self._leaves(texts).select("node", "copy_of")
        shared = leaves.groupBy("node").count().where("count > 1")
        is_dense = (F.max("count") * _MIN_WEIGHT > self._search.block_shingles).alias(
            "crowded"
        )
        ids = (
            join_aggregate(leaves, shared, ["node"], "inner")
            .groupBy("copy_of")
            .agg(is_dense)
        )
        candidates = materialize(join_aggregate(texts, ids, ["copy_of"], "inner"))
        contents = rows.select(
            "digest", *alias_columns(copy_of="doc_id", text=text_bytes())
        )
        return join_aggregate(
            contents, candidates, ["digest", "copy_of"], "inner"
        ).dropDuplicates(["digest"])

    def _leaves(self, texts: DataFrame) -> DataFrame:
        forest = self._search.forest
        tree_index = explode(sequence(lit(0), lit(forest.trees - 1)))
        node_key = forest.node_key("signature", "tree", self._search.depth)
        return texts.withColumn("tree", tree_index).withColumn("node", node_key)

    def _verify(self, texts: DataFrame) -> DataFrame:
        """Verify the candidate pairs that share a node at the search depth.

        A node's hub is its text with the minimum hash. The nodes of a near-duplicate group have
        few distinct hubs, so each text is shuffled to a few hubs rather than once per tree.
        """
        config = self._search
        schema = StructType.fromDDL(_VERIFIED_SCHEMA)
        leaves = self._leaves(texts).select("node", "tree", "digest", "shingles")
        hubs = leaves.groupBy("node").agg(
            *alias_columns(hub=F.min(xxhash64("digest")), n=count("*"))
        )
        members = (
            join_aggregate(leaves, hubs.where("n > 1"), ["node"], "inner")
            .groupBy("hub", "digest", "shingles")
            .agg(expr("bit_or(shiftleft(1L, tree)) AS trees"))
        )
        weight = F.sum(greatest("shingles", lit(_MIN_WEIGHT)))
        n_blocks = least(ceil(weight / config.block_shingles), count("*")).alias(
            "blocks"
        )
        tiles = (
            join_aggregate(members, members.groupBy("hub").agg(n_blocks), ["hub"])
            .join(texts.drop("shingles"), "digest")
            .withColumn("block", expr("pmod(xxhash64(digest, hub), blocks)"))
            .withColumn("other", expr("explode(sequence(0L, blocks - 1))"))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
        )
        arrow_schema = to_arrow_schema(schema)
        return tiles.groupBy("hub", "low", "high").applyInArrow(
            lambda tile: pa.table(_verify_tile(tile, config), schema=arrow_schema),
            schema,
        )


def _text_digest() -> Column:
    return substring(unhex(sha2(text_bytes(), 256)), 1, 16)


def _duplicate_aggregates() -> tuple[Column, Column]:
    return F.min("doc_id").alias("copy_of"), count("*").alias("copies")


def _verify_tile(tile: pa.Table, config: SearchConfig) -> list:
    """Compare two blocks, or one with itself, and return the :data:`_VERIFIED_SCHEMA` columns."""
    left, right = _find_candidate_pairs(tile, config.forest, config.depth)
    if not len(left):
        return [[]] * 4
    similarities = _jaccard_similarities(
        tile["text"].to_pylist(), config.forest, left, right
    )
    is_match = similarities >= config.threshold
    left = left[is_match]
    right = right[is_match]
    similarities = similarities[is_match]

    copies = tile["copies"].to_numpy()
    n_rows = len(tile)
    n_matches = np.bincount(left, copies[right], n_rows) + np.bincount(
        right, copies[left], n_rows
    )
    rows = np.flatnonzero(n_matches)
    neighbors = [None] * len(rows)
    if config.keep_pairs:
        ids = tile["copy_of"].combine_chunks().take(right)
        entries = pa.StructArray.from_arrays(
            [ids, similarities], ["doc_id", "similarity"]
        )
        neighbors = pa.ListArray.from_arrays(
            np.searchsorted(left, np.append(rows, n_rows)), entries
        )
    digests = tile["digest"]
    roots = _find_component_roots(left, right, n_rows)[rows]
    counts = n_matches[rows].astype(np.int64)
    return [digests.take(rows), digests.take(roots), counts, neighbors]


def _find_candidate_pairs(
    tile: pa.Table, forest: LSHForest, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose first shared node belongs to this hub, so each is verified once."""
    tries = SortedTries(forest, tile["signature"].to_pylist())
    blocks = tile["block"].to_numpy()
    low, high = (tile[side][0].as_py() for side in ("low", "high"))
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    nodes = tries.nodes(depth)
    same_node = nodes[rows, None] == nodes[None, columns]
    owned_by_hub = tile["trees"].to_numpy()[rows, None] >> same_node.argmax(axis=2) & 1
    is_candidate = same_node.any(axis=2) & (owned_by_hub == 1)
    row, column = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return rows[row], columns[column]


def _jaccard_similarities(
    texts: list[bytes], forest: LSHForest, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of the given pairs from incidence matrix products."""
    text_indices, shingle_ids, _ = forest.shingle_sets(texts)
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    is_shared = np.bincount(shingle_ids) > 1
    columns = offsets_of(is_shared)[shingle_ids][is_shared[shingle_ids]]
    text_indices = text_indices[is_shared[shingle_ids]]
    intersection_sizes = np.zeros(len(left))
    bounds = run_offsets(columns // _SHINGLES_PER_PRODUCT)
    for start, stop in pairwise(bounds):
        chunk_columns = columns[start:stop] - columns[start]
        incidence = np.zeros((len(texts), chunk_columns[-1] + 1), np.float32)
        incidence[text_indices[start:stop], chunk_columns] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    roots = np.arange(n_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots
