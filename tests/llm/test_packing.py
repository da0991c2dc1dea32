"""Test that packed sequences contain every token exactly once, with little padding."""

import struct
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barolake.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    pack_chunks,
)
from barolake.llm.token_ids import TokenEncoder, pack_ids
from barolake.llm.vocabulary import BoundedCache, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text, add_conflicting_columns
from tests.support import rows

WORD_BPE_JSON = read_tokenizer("word_bpe_49k.json")
FRAGMENTS = [*"aZéÉß'sl1.,!<| \n\t ́\x1fΣİ日🌧", "<|endoftext|>", "the", "'ll", "ing"]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 20"):
        first_fit([3, 21], 20)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = TokenEncoder(read_tokenizer(name), remembered_words=50)
    reference = Tokenizer.from_str(read_tokenizer(name))

    @settings(deadline=None, max_examples=1_000)
    @given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
    def assert_matches_reference(content):
        expected = reference.encode(content, add_special_tokens=False).ids
        assert encoder.encode(content.encode()) == pack_ids(expected)

    assert_matches_reference()


def test_batch_encoding_matches_per_text_encoding():
    encoder = TokenEncoder(WORD_BPE_JSON, remembered_words=50)
    reference = Tokenizer.from_str(WORD_BPE_JSON)
    fragments = st.sampled_from(
        [*FRAGMENTS, *';:")*#$%&ÞÿÀ\r\v\f', " The", "<|ENDOFTEXT|>"]
    )

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(fragments).map("".join), max_size=6))
    def assert_matches_reference(contents):
        expected = [
            pack_ids(reference.encode(c, add_special_tokens=False).ids)
            for c in contents
        ]
        assert (
            encoder.encode_all([content.encode() for content in contents]) == expected
        )

    assert_matches_reference()


def test_word_cache_is_bounded():
    class Uppercaser:
        def shout(self, word: str) -> str:
            return word.upper()

    uppercaser = Uppercaser()
    cache = BoundedCache(uppercaser.shout, capacity=8)
    assert [cache[f"w{n}"] for n in range(100)] == [f"W{n}" for n in range(100)]
    assert (
        cache["x" * 1_000]
        and len(cache) <= 8
        and "w0" in cache
        and "x" * 1_000 not in cache
    )


def test_documents_round_trip_through_packed_sequences(spark):
    corpus = [(n, text(n, n * 7 % 150)) for n in range(400)]
    chunks = tokenize_and_chunk(
        documents(spark, corpus), WORD_BPE_JSON, capacity=200, end_id=1
    )
    sequences = assemble_sequences(
        pack_chunks(chunks, 200, group_size=300), 200, pad_id=0
    ).collect()

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = struct.unpack(f"<{len(sequence.ids) // 4}I", sequence.ids)
        n_tokens = 0
        for offset, doc_id, start, length in sequence.documents:
            assert offset == n_tokens
            chunks_by_doc[doc_id][start], n_tokens = (
                ids[offset : offset + length],
                n_tokens + length,
            )
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 200) and not any(
            ids[n_tokens:]
        )
    reference = Tokenizer.from_str(WORD_BPE_JSON)
    for doc_id, content in corpus:
        reassembled = [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ]
        assert reassembled == [
            *reference.encode(content, add_special_tokens=False).ids,
            1,
        ]
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 200 * len(
        sequences
    )


def test_distributes_duplicate_rows_across_groups(spark):
    chunks = spark.range(2_000).selectExpr(
        "7L AS doc_id", "1L AS length", "'extra' AS group"
    )
    packed = pack_chunks(chunks, 2_048, group_size=100)
    sizes = rows(packed.groupBy("sequence_id", "group").count(), "count")
    assert len(sizes) == 20 and max(sizes) < (150,)


def test_packs_edge_case_rows(spark):
    chunks = tokenize_and_chunk(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        WORD_BPE_JSON,
        2_048,
        end_id=1,
    )
    packed = pack_chunks(chunks, 2_048).drop("ids").collect()
    first_chunks = [chunk for chunk in packed if chunk.start == 0]
    assert len(first_chunks) == len(EDGE_CASE_ROWS)
    assert sum(chunk.length for chunk in packed) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )
    assert {
        chunk.doc_tokens for chunk in first_chunks if chunk.doc_id in (901, 902, 903)
    } == {1}
