"""Pack documents into training sequences using first-fit decreasing bin packing.

:func:`tokenize_and_chunk` splits documents into token chunks, :func:`pack_chunks` assigns the
chunks to sequences and :func:`assemble_sequences` concatenates their token ids.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barolake.llm.frames import flat_map, configure_python_tasks, unique_column_name
from barolake.llm.token_ids import ID_BYTES, TokenEncoder, pack_ids
from barolake.session import set_aside


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split only where the ids exceed ``capacity``.

    ``tokenizer_json`` is the content of a tokenizer file. Each chunk has ``doc_id``, ``start``,
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty
    text yields one chunk containing only ``end_id``. Duplicate rows and rows with a null id are
    chunked like any other.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(TokenEncoder(tokenizer_json))

    def chunk_batch(texts: list[bytes], doc_ids: pa.Array) -> list:
        chunks = []
        for doc_id, ids in zip(
            doc_ids.to_pylist(), encoder_bc.value.encode_all(texts), strict=True
        ):
            ids += pack_ids([end_id])
            n_tokens = len(ids) // ID_BYTES
            for start in range(0, n_tokens, capacity):
                chunk_bytes = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                chunks.append(
                    (doc_id, start, len(chunk_bytes) // ID_BYTES, n_tokens, chunk_bytes)
                )
        return list(zip(*chunks, strict=True))

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return flat_map(docs, chunk_batch, schema, "doc_id")


def pack_chunks(
    chunks: DataFrame, capacity: int, group_size: int = 8_192, seed: int = 0
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each chunk of 1 to ``capacity`` tokens.

    Chunks are hash-partitioned into groups of about ``group_size``, which are packed independently.
    Only a document's last chunk can share a sequence. The hash is taken over a persisted row id,
    so repeated ids and duplicate rows cannot skew a group, and task retries are deterministic.
    Chunks of equal length are packed in stored order. All other columns are preserved.
    """
    configure_python_tasks(chunks.sparkSession)
    row_id_col = unique_column_name(chunks, "number")
    group_col = unique_column_name(chunks, "group")
    chunks = chunks.drop("sequence_id", "offset")
    stored = set_aside(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    n_groups = max(1, math.ceil(stored.count() / group_size))

    def pack_group(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table, [("length", "descending"), (row_id_col, "ascending")]
        )
        placements = first_fit(table["length"].take(order).to_pylist(), capacity)
        bins, offsets = np.array(placements)[np.argsort(order)].T
        table = table.append_column(
            "sequence_id", pa.array(bins * n_groups + key[0].as_py())
        )
        return table.append_column("offset", pa.array(offsets)).drop_columns(
            [row_id_col, group_col]
        )

    null_long = lit(None).cast("long")
    schema = (
        stored.drop(row_id_col)
        .withColumns({"sequence_id": null_long, "offset": null_long})
        .schema
    )
    bucketed = stored.withColumn(
        group_col, pmod(xxhash64(lit(seed), row_id_col), lit(n_groups))
    )
    return bucketed.groupBy(group_col).applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one row per sequence, with ``ids``, ``n_tokens`` (before padding) and ``documents``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_chunks.alias("documents"),
    )
    padded = rpad("ids", capacity * ID_BYTES, lit(pack_ids([pad_id])))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item to the first bin that fits it, and return the (bin, offset) pairs.

    The bins are the leaves of a tournament tree, in which each node stores the maximum free space
    in its subtree. The first fitting bin is found by descending left whenever possible.
    """
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"A piece must hold 1 to {capacity} tokens")
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - n_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements
