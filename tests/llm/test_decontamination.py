"""Test Hamming search completeness and detection of injected benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from barolake.llm.decontamination import MatchConfig, find_leaks, mark_leaks
from barolake.llm.simhash import HammingIndex, fingerprint, window_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    text,
    add_conflicting_columns,
)
from tests.support import rows

HASHES = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
BENCHMARK_ITEMS = [
    (n, text(5_000 + n, n_words))
    for n, n_words in enumerate([5, 14, 15, 37, 37, 64, 300])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_leaks(
    corpus: list[tuple], items: list[tuple], min_similarity: float
) -> list[tuple]:
    def get_shingles(content: str) -> list[tuple]:
        words = content.split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def sum_weights(counts: Counter) -> float:
        return math.fsum(
            1 / (1 + math.log(item_frequencies[shingle] or 1)) * n
            for shingle, n in counts.items()
        )

    item_frequencies = Counter(
        shingle for _, item in items for shingle in set(get_shingles(item))
    )
    leaks = []
    for doc_id, content in corpus:
        for item_id, item in items:
            doc_shingles, item_shingles = get_shingles(content), Counter(
                get_shingles(item)
            )
            size = min(len(doc_shingles), item_shingles.total())
            windows = (
                Counter(doc_shingles[i : i + size])
                for i in range(len(doc_shingles) - size + 1)
            )
            scores = [
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles)
                for window in windows
            ]
            if (best_score := max(scores)) >= min_similarity:
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        scores.index(best_score),
                        size + 4,
                        pytest.approx(best_score),
                    )
                )
    return leaks


def test_sliding_fingerprints_match_per_window_fingerprints():
    sizes = [1, 2, 3, 4, 7, 8, 31, 33, 200, 400]
    for size, fingerprints in zip(
        sizes, window_fingerprints(HASHES, [*sizes, 401]), strict=True
    ):
        assert fingerprints.tolist() == [
            fingerprint(HASHES[i : i + size]) for i in range(401 - size)
        ]


@pytest.mark.parametrize("radius", [0, 2, 5, 11])
def test_finds_all_fingerprints_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    sizes = rng.choice([9, 20, 21], 200)
    starts = rng.integers(0, 350, 200)
    noise = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 14]) for n in range(200)
    ]
    fingerprints = np.array(
        [
            fingerprint(HASHES[start : start + size])
            for start, size in zip(starts, sizes)
        ]
    )
    fingerprints ^= np.array(noise, np.uint64)

    windows = dict(zip([9, 20, 21], window_fingerprints(HASHES, [9, 20, 21])))
    expected = {
        (start, entry, distance)
        for entry, size in enumerate(sizes)
        for start, distance in enumerate(
            np.bitwise_count(windows[size] ^ fingerprints[entry]).tolist()
        )
        if distance <= radius
    }
    assert (
        expected
        and HammingIndex(fingerprints, sizes, radius).search(HASHES) == expected
    )


@pytest.mark.parametrize("block_bytes", [2_000_000, 2_000])
def test_detects_injected_items_at_any_offset(spark, block_bytes):
    corpus = [
        (n, f"{text(n, n * 2_730)} {item.upper()}!") for n, item in BENCHMARK_ITEMS
    ]
    corpus += [(100 + n, text(100 + n, 400)) for n in range(50)]
    config = MatchConfig(block_bytes=block_bytes)
    leaks = find_leaks(documents(spark, corpus), benchmark(spark), config)
    assert rows(leaks.drop("text_hash")) == [
        (n, n, n * 2_730, len(item.split()), 0, 1.0) for n, item in BENCHMARK_ITEMS
    ]


def test_detects_lightly_edited_items_but_not_fragments(spark):
    long_item = BENCHMARK_ITEMS[6][1]
    short_item_words = BENCHMARK_ITEMS[3][1].split()
    corpus = [
        (1, f"start {replace_words(long_item, 150)} end"),
        (2, replace_words(long_item, *range(0, 300, 20))),
        (3, " ".join([text(3, 50), *short_item_words[:20]])),
        (4, " ".join([*short_item_words[20:], text(4, 50)])),
    ]
    leaks = find_leaks(
        documents(spark, corpus, 1).sortWithinPartitions("doc_id"), benchmark(spark)
    )
    assert rows(leaks, "doc_id", "item_id", "similarity") == [
        (1, 6, pytest.approx(291 / 301))
    ]


def test_detects_all_matches_at_similarity_threshold(spark):
    items = [(n, text(6_000 + n, 49)) for n in range(200)]
    corpus = [
        (n, f"{text(n, n)} {replace_words(item, 5 + n % 39)} {text(n, n % 3)}")
        for n, item in items
    ]
    leaks = find_leaks(documents(spark, corpus), benchmark(spark, items))
    assert rows(leaks, "doc_id", "item_id", "start", "similarity") == [
        (n, n, n, 0.8) for n in range(200)
    ]


@pytest.mark.parametrize("least", [0.3, 0.8, 1.0])
def test_edited_item_leaks_match_brute_force(spark, least):
    # The items and their corrupted copies are synthetic test data.
    rng, corpus = random.Random(0), []
    items = [(n, f"{text(1, n % 3 * 12)} {text(10 + n, 6 + 9 * n)}") for n in range(7)]
    items += [(7, f"{text(2, 6)} " * 8), (8, " ".join(rng.choices("ab", k=50)))]
    for n in range(90):
        item = items[n % len(items)][1]
        variants = [
            replace_words(item, *rng.sample(range(60), rng.randint(0, 3)))
            for _ in range(2)
        ]
        parts = [
            text(100 + n, n % 4 * 5),
            variants[0],
            text(200 + n, n % 5),
            *variants[1:] * (n % 2),
        ]
        corpus.append((n, " ".join(" ".join(parts).split()[n % 8 == 0 :])))
    config = MatchConfig(min_similarity=least)
    leaks = find_leaks(documents(spark, corpus), benchmark(spark, items), config)
    expected = brute_force_leaks(corpus, items, least)
    assert expected and rows(leaks.drop("text_hash", "distance")) == expected


def test_detects_item_with_different_prompt(spark):
    items = benchmark(
        spark, [(n, f"{text(1, 60)} {text(10 + n, 320)}") for n in range(60)]
    )
    corpus = [(n, f"{text(2, 60 * (n % 2))} {text(10 + n, 320)}") for n in range(60)]
    leaks = find_leaks(documents(spark, corpus), items)
    assert rows(leaks, "doc_id", "item_id") == [(n, n) for n in range(60)]


def test_weighted_fingerprint_matches_repeated_hashes():
    weights = np.arange(1, 10)
    assert fingerprint(HASHES[:9], weights / 4) == fingerprint(
        np.repeat(HASHES[:9], weights)
    )


def test_document_shorter_than_item_is_compared_in_full(spark):
    words = BENCHMARK_ITEMS[6][1].split()
    corpus = [
        (1, " ".join(words[:290])),
        (2, " ".join(words[5:-5])),
        (3, " ".join(words[:200])),
    ]
    leaks = find_leaks(
        documents(spark, [*corpus, (4, text(4, 290))], 1), benchmark(spark)
    )
    assert rows(leaks, "doc_id", "item_id", "start", "length", "similarity") == [
        (doc_id, 6, 0, 290, pytest.approx(286 / 296)) for doc_id in (1, 2)
    ]


@pytest.mark.parametrize("block_bytes", [2_000_000, 2_000])
def test_weights_use_item_frequencies_across_all_blocks(spark, block_bytes):
    items = [(n, f"{text(1, 104)} {text(10 + n, 200)}") for n in range(3)]
    corpus = documents(spark, [(1, replace_words(items[2][1], 250))])
    leaks = find_leaks(
        corpus, benchmark(spark, items), MatchConfig(block_bytes=block_bytes)
    )
    total_weight = 100 / (1 + np.log(3)) + 200
    assert rows(leaks, "item_id", "similarity") == [
        (2, pytest.approx((total_weight - 5) / (total_weight + 5)))
    ]


def test_shared_prompt_alone_is_not_a_leak(spark):
    prompt = text(1, 200)
    items = benchmark(spark, [(n, f"{prompt} {text(10 + n, 10)}") for n in range(60)])
    corpus = [(1, f"{prompt} {text(2, 10)}"), (2, f"{prompt} {text(17, 10)}")]
    assert rows(find_leaks(documents(spark, corpus), items), "doc_id", "item_id") == [
        (2, 7)
    ]


def test_handles_edge_case_rows_and_items(spark):
    items = [(1, None), (2, ""), (3, "one"), (4, text(907, 40)), (4, text(907, 40))]
    items.append((None, text(908, 40)))
    flagged = mark_leaks(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        benchmark(spark, items),
    )
    assert flagged.count() == len(EDGE_CASE_ROWS)
    contaminated = rows(flagged.filter("contaminated"), "doc_id", "leaks.item_id")
    assert contaminated == [(None, [None]), (906, [4])]


@pytest.mark.parametrize("items", [[], [(1, "too short")]])
def test_flags_nothing_without_usable_benchmark_items(spark, items):
    flagged = mark_leaks(documents(spark, [(1, text(1, 30))]), benchmark(spark, items))
    assert rows(flagged, "contaminated", "leaks") == [(False, [])]
