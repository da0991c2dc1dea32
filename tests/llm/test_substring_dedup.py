"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from barolake.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    text,
    add_conflicting_columns,
)
from tests.support import sort_nulls_first, rows


def brute_force_dedup(corpus: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, content in sorted(corpus):
        words, removed = content.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, deduped_text, len(words), len(removed)))
    return results


@pytest.mark.parametrize(
    ("alphabet", "window", "minimizer"), [("ab", 9, 3), ("abcdef", 4, 6)]
)
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, alphabet, window, minimizer
):
    rng = random.Random(window)
    corpus = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(40)))) for n in range(60)
    ]
    deduped = deduplicate_substrings(documents(spark, corpus), window, minimizer)
    assert rows(deduped, "doc_id", "text", "n_words", "n_removed") == brute_force_dedup(
        corpus, window
    )


def test_deduplicates_copies_edits_and_shared_passages(spark):
    original, passage = text(1, 300), text(2, 60)
    corpus = [
        (5, original),
        (9, original.replace(" ", "\n ")),
        *((10 + n, replace_words(original, n * 7, 299 - n)) for n in range(30)),
        *(
            (50 + n, f"{text(50 + n, n)} {passage} {text(90 + n, 25)}")
            for n in range(30)
        ),
        (-3, " ".join(passage.split()[10:29])),
        (100, "again " * 500),
        (101, f"{text(101, 31)} " * 9),
    ]
    deduped = deduplicate_substrings(documents(spark, corpus))
    assert rows(deduped, "doc_id", "text", "n_words", "n_removed") == brute_force_dedup(
        corpus, 20
    )


def test_long_duplicate_is_reported_as_one_span_with_source(spark):
    passage = text(1, 5_000)
    corpus = [(1, f"a b c {passage} d"), (2, f"e {passage} f g")]
    repeats = dict(
        rows(deduplicate_substrings(documents(spark, corpus)), "doc_id", "repeats")
    )
    assert repeats == {1: [], 2: [(1, 5_000, 1, 3)]}


def test_edge_case_rows_retain_all_words(spark):
    corpus = [*EDGE_CASE_ROWS, (None, text(906, 40)), (911, text(908, 40))]
    deduped = deduplicate_substrings(add_conflicting_columns(documents(spark, corpus)))
    expected = [
        (n, b" ".join((t or "").encode().split()).decode(), 0, "extra")
        for n, t in corpus
    ]
    assert rows(deduped, "doc_id", "text", "n_removed", "marks") == sort_nulls_first(
        expected
    )
