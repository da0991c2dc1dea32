"""Skew-aware joins that let adaptive query execution (AQE) split hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from barolake.session import checkpoint

# Approximate row count at which a key is considered hot. Hot keys are detected by sampling and only
# affect the join strategy, so missing one hurts performance but never changes the result.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
_HOT_KEY_SAMPLE_ROWS = 20

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**18


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``keys``, to a DataFrame aggregated by those keys.

    Spark splits a skewed join partition only when both sides come directly from a shuffle, which is
    not the case for an aggregate already partitioned by the join keys. A null-safe join partitions
    by expressions derived from the keys, forcing a separate shuffle of the smaller, aggregated side.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        aggregated.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def split_by_key_bitmap(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may occur in ``lookup`` and definite non-matches.

    The lookup key hashes are broadcast as a bounded bitmap (a single-hash Bloom filter), so ``df``
    is not shuffled. Only the first result needs an exact join; its false positive rate grows as the
    bitmap fills up.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    joined = df.join(
        broadcast(checkpoint(bitmap)), word_index == col("sieve_word"), "left"
    )
    is_candidate = coalesce("sieve_bits", lit(0)).bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        joined.filter(condition).drop(*bitmap.columns)
        for condition in (is_candidate, ~is_candidate)
    )
    return candidates, unmatched


def skewed_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join on keys that may be skewed on either side, adding a ``matched`` flag.

    Spark can split skewed partitions only on the left side of a left join. Keys that are hot on the
    right are guaranteed to match, so they use an inner join, which can be split on both sides.
    """
    keys = list(keys)
    hot_key_counts = _find_hot_keys(right.select(*keys), hot_key_rows)
    hot_keys = hot_key_counts.take(MAX_HOT_KEYS)

    right = right.withColumn("matched", lit(True))
    if not hot_keys:
        return left.join(right, keys, "left").fillna(False, "matched")

    hot_keys_df = broadcast(
        right.sparkSession.createDataFrame(hot_keys, hot_key_counts.schema)
    )

    def join_subset(filter_join_type: str, how: str) -> DataFrame:
        return left.join(hot_keys_df, keys, filter_join_type).join(
            right.join(hot_keys_df, keys, filter_join_type), keys, how
        )

    return (
        join_subset("left_anti", "left")
        .fillna(False, "matched")
        .union(join_subset("left_semi", "inner"))
    )


def aggregate_with_single_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
    by_range: bool = False,
) -> DataFrame:
    """Apply ``aggregate`` with one shuffle for all its groupings, which must include ``keys``.

    Rows with hot keys skip the repartition so they still benefit from map-side partial aggregation.
    ``by_range`` uses range partitioning to co-locate adjacent keys and produce fewer output files.
    """
    key_hash = xxhash64(*keys)
    hot_keys = _find_hot_keys(df.select(key_hash.alias("code")), hot_key_rows).take(
        MAX_HOT_KEYS
    )
    is_hot = key_hash.isin([row.code for row in hot_keys])
    non_skewed = df.filter(~is_hot) if hot_keys else df
    aggregated = aggregate(
        non_skewed.repartitionByRange(*keys)
        if by_range
        else non_skewed.repartition(*keys)
    )
    return aggregated.union(aggregate(df.filter(is_hot))) if hot_keys else aggregated


def _find_hot_keys(keys_df: DataFrame, hot_key_rows: int) -> DataFrame:
    sample = keys_df.sample(min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_key_rows), seed=0)
    hot_key_counts = (
        sample.groupBy(*keys_df.columns)
        .count()
        .filter(f"count >= {_HOT_KEY_SAMPLE_ROWS}")
    )
    return hot_key_counts.orderBy(desc("count"))
