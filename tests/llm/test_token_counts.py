"""Tests that stored prefix token counts match tokenizing each prefix from scratch."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barolake.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    prefix_table,
    truncate_to_budget,
)
from barolake.llm.vocabulary import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text, add_conflicting_columns
from tests.support import sort_nulls_first, rows

BYTE_BPE_JSON = read_tokenizer("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_str(BYTE_BPE_JSON)
COUNTER = PrefixCounter(BYTE_BPE_JSON, remembered_words=2_000)
FRAGMENTS = [
    *"aZé'''lrves1.,!-<|    \n\n\t \u0085᠎　́\x1c\x1f日🌧",
    *("<|endoftext|>", " the", "'ll", "'re", "ational", "----------"),
]


def count(content: str) -> int:
    return len(REFERENCE_TOKENIZER.encode(content, add_special_tokens=False))


@settings(deadline=None, max_examples=3_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join) | st.text())
@example("we'll  see\n\n  it's!<|endoftext|> <|endoftext|>\n")
@example("\n\na")
@example("!\x1f\x1f! \x1f \x1c")
def test_prefix_counts_match_reference_tokenizer(content):
    expected = [count(content[:length]) for length in range(len(content) + 1)]
    assert prefix_table(COUNTER.steps(content)).tolist() == expected


def test_token_count_can_decrease_as_word_is_completed():
    assert min(memoryview(COUNTER.steps(" international")).cast("b")) < 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(read_tokenizer("word_bpe_49k.json"))


def test_stored_counts_support_truncation_to_different_budget(spark, tmp_path):
    corpus = [(n, f"{text(n, n)} 🌧 international déjà vu") for n in range(12)] + [
        (12, None)
    ]
    count_prefix_tokens(documents(spark, corpus), BYTE_BPE_JSON, 1_024).write.parquet(
        f"{tmp_path}/t"
    )
    truncated = rows(
        truncate_to_budget(spark.read.parquet(f"{tmp_path}/t"), 14),
        "doc_id",
        "text",
        "n_tokens",
    )
    for (_, original), (_, prefix, n_tokens) in zip(
        corpus[:-1], truncated, strict=False
    ):
        max_length = max(
            n for n in range(len(original) + 1) if count(original[:n]) <= 14
        )
        assert (prefix, n_tokens) == (original[:max_length], count(prefix))
    assert truncated[-1] == (12, None, 0)


def test_counts_tokens_in_edge_case_rows(spark):
    counted = count_prefix_tokens(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), BYTE_BPE_JSON, 1_024
    )
    expected = sort_nulls_first(
        (doc_id, count(content or "")) for doc_id, content in EDGE_CASE_ROWS
    )
    assert rows(counted, "doc_id", "n_tokens") == expected
