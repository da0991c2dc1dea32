"""Lossless pruning of dense groups of similar texts before a similarity join.

A shingle unique to one text can contribute to a union but never to an intersection. A text with too
low a fraction of shared shingles therefore has no matches, as with pages that share only
boilerplate. Texts with the same size and shared shingles, such as copies that differ in a date, are
equally similar to every other text, so one representative can replace the whole group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from barolake.functions.columns import alias_columns
from barolake.llm.frames import flat_map, materialize
from barolake.llm.lsh_forest import LSHForest
from barolake.operators.joins import join_aggregate

_GROUP_KEY = ["size", "shared", "checksum"]


class DenseTextGroups:
    """Groups of equivalent ``crowded`` rows in ``texts_df`` (``digest``, ``text``, ``copies``)."""

    def __init__(self, texts_df: DataFrame, forest: LSHForest, threshold: float):
        def compute_doc_frequencies(texts: list[bytes]) -> list:
            _, shingle_indices, hashes = forest.shingle_sets(texts)
            return [hashes.view(np.int64), np.bincount(shingle_indices)]

        def explode_shingles(
            texts: list[bytes], digests: pa.Array, copies: pa.Array
        ) -> list:
            text_indices, shingle_indices, hashes = forest.shingle_sets(texts)
            return [
                hashes.view(np.int64)[shingle_indices],
                digests.take(text_indices),
                copies.take(text_indices),
            ]

        partial_counts_df = flat_map(
            texts_df, compute_doc_frequencies, "shingle long, holders long"
        )
        frequencies_df = partial_counts_df.groupBy("shingle").agg(
            F.sum("holders").alias("holders")
        )
        schema = "shingle long, digest binary, copies long"
        shingles_df = flat_map(
            texts_df.filter("crowded"), explode_shingles, schema, "digest", "copies"
        )
        checksum = expr("bit_xor(nvl2(holders, shingle, 0))")
        signatures_df = materialize(
            join_aggregate(
                shingles_df, frequencies_df.filter("holders > 1"), ["shingle"]
            )
            .groupBy("digest", "copies")
            .agg(
                *alias_columns(
                    size=count("*"), shared=count("holders"), checksum=checksum
                )
            )
            .filter(col("shared") / col("size") >= threshold)
        )
        groups_df = signatures_df.groupBy(*_GROUP_KEY).agg(
            *alias_columns(anchor=F.min("digest"), rows=F.sum("copies"))
        )
        meets_threshold = expr("shared / (2 * size - shared)") >= threshold
        intra_group_links = (
            when(meets_threshold, expr("rows - copies"))
            .otherwise(0)
            .alias("inner_links")
        )
        members_df = join_aggregate(signatures_df, groups_df, _GROUP_KEY).select(
            "digest", "anchor", "rows", intra_group_links
        )
        self._texts = texts_df
        self._members = materialize(members_df)

    def thinned(self) -> DataFrame:
        """Return the texts not flagged ``crowded``, plus one representative per group.

        A representative's ``copies`` is the total for its group.
        """
        group_counts_df = self._members.filter("digest = anchor").selectExpr(
            "digest", "rows AS copies"
        )
        representatives_df = (
            self._texts.filter("crowded").drop("copies").join(group_counts_df, "digest")
        )
        return materialize(
            self._texts.filter("NOT crowded").unionByName(representatives_df)
        )

    def with_all_members(self, verified_df: DataFrame) -> DataFrame:
        """Propagate ``links`` and ``anchor`` edges from representatives to all group members."""
        link_counts_df = verified_df.groupBy(col("digest").alias("anchor")).agg(
            F.sum("links").alias("links")
        )
        links_expr = "inner_links + if(digest = anchor, 0, coalesce(links, 0)) AS links"
        members_df = join_aggregate(
            self._members, link_counts_df, ["anchor"]
        ).selectExpr("digest", "anchor", links_expr)
        return verified_df.unionByName(
            members_df.filter("links > 0"), allowMissingColumns=True
        )
