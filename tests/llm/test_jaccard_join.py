"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from barolake.llm.jaccard_join import JaccardJoin, SearchConfig
from barolake.llm.lsh_forest import LSHForest, SortedTries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_words,
    text,
    add_conflicting_columns,
)
from tests.support import sort_nulls_first, rows


def brute_force_similar_pairs(corpus: list[tuple]) -> list[tuple]:
    def get_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingle_sets = {
        doc_id: get_shingles(content.split()) for doc_id, content in sorted(corpus)
    }
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def get_expected_clusters(corpus: list[tuple], pairs: list[tuple]) -> list[tuple]:
    cluster_ids = {doc_id: doc_id for doc_id, _ in corpus}
    while any(cluster_ids[a] != cluster_ids[b] for a, b, _ in pairs):
        for a, b, _ in pairs:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return [
        (n, cluster_id, sum(n in pair[:2] for pair in pairs), n)
        for n, cluster_id in cluster_ids.items()
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    words = generate_words(0, 904)
    _, signatures = LSHForest(trees=63, height=60).sign(
        [" ".join(part).encode() for part in (words[:604], words[300:])]
    )
    first, second = (np.frombuffer(signature, np.uint16) for signature in signatures)
    assert np.mean(first == second) == pytest.approx(1 / 3, abs=0.03)


def test_trie_nodes_group_paths_by_prefix():
    paths = np.random.default_rng(0).integers(0, 2, (30, 3, 4)).astype("<u2")
    tries = SortedTries(
        LSHForest(trees=3, height=4), [path.tobytes() for path in paths]
    )
    for depth in range(1, 5):
        nodes = tries.nodes(depth)
        prefixes = paths[:, :, :depth]
        assert (
            (nodes[:, None] == nodes) == (prefixes[:, None] == prefixes).all(axis=3)
        ).all()


def test_prefix_depth_decreases_to_meet_target_recall():
    depths = [
        SearchConfig(target_recall=target).depth for target in (0.99, 0.9999, 0.99999)
    ]
    assert depths == [8, 6, 5]


def test_finds_pair_at_threshold_despite_near_duplicate_cluster(spark):
    def has_shared_path(pair: tuple[str, str]) -> bool:
        _, signatures = forest.sign([content.encode() for content in pair])
        first, second = SortedTries(forest, list(signatures)).nodes(forest.height)
        return (first == second).any()

    forest = LSHForest()
    candidates = ((text(n, 14), text(n, 12)) for n in range(10, 10_000))
    corpus = list(
        enumerate(next(pair for pair in candidates if not has_shared_path(pair)))
    )
    corpus += [(10 + n, f"{text(1, 400)} stamp{n}") for n in range(40)]
    expected_pairs = brute_force_similar_pairs(corpus)
    assert (0, 1, 0.8) in expected_pairs
    assert rows(
        JaccardJoin(documents(spark, corpus)).classes()
    ) == get_expected_clusters(corpus, expected_pairs)


def test_matches_brute_force_for_dense_cluster_chain_and_singletons(spark):
    rng = random.Random(0)
    original = text(1, 150)
    chain_words = generate_words(2, 700)
    corpus = [
        (n, replace_words(original, n, *rng.sample(range(150), n % 3)))
        for n in range(120)
    ]
    corpus += [(200 + n, " ".join(chain_words[n * 15 :][:200])) for n in range(30)]
    corpus += [(300 + n, f"{text(3, 60)} {text(300 + n, 30)}") for n in range(40)]
    corpus += [
        (400, text(4, 14)),
        (401, text(4, 12)),
        (402, "so short"),
        (403, "so\nshort"),
    ]
    expected_pairs = brute_force_similar_pairs(corpus)
    assert (400, 401, 0.8) in expected_pairs

    join = JaccardJoin(
        documents(spark, corpus), SearchConfig(block_shingles=16_000, keep_pairs=True)
    )
    assert rows(join.pairs()) == expected_pairs
    assert rows(join.classes()) == get_expected_clusters(corpus, expected_pairs)


def test_pruning_dense_clusters_preserves_all_pairs(spark):
    original = text(1, 150)
    corpus = [(n, f"{original} {text(1_000 + n, 8 + n % 4 * 12)}") for n in range(160)]
    corpus += [
        (200 + n, f"stamp{n} {replace_words(original, n % 9 * 15, n % 2)}")
        for n in range(90)
    ]
    corpus += [(300 + n, f"{text(2, 100)} {text(300 + n, 15)}") for n in range(60)]
    join = JaccardJoin(documents(spark, corpus), SearchConfig(block_shingles=16_000))
    assert rows(join.classes()) == get_expected_clusters(
        corpus, brute_force_similar_pairs(corpus)
    )


def test_counts_one_billion_pairs_from_single_template(spark):
    pages = spark.range(45_000).selectExpr(
        "id AS doc_id", f"'{text(1, 40)} ' || id AS text"
    )
    cluster_sizes = JaccardJoin(pages).classes().groupBy("class_id", "n_links").count()
    assert rows(cluster_sizes) == [(0, 44_999, 45_000)]


def test_handles_duplicates_and_edge_case_rows(spark):
    original = text(1, 100)
    corpus = [(n, original) for n in range(10, 500)] + [
        (5, replace_words(original, 0)),
        (None, original),
    ]
    docs = add_conflicting_columns(documents(spark, corpus + EDGE_CASE_ROWS))
    join = JaccardJoin(docs)

    expected = [(doc_id, 5, 491) for doc_id, _ in corpus]
    expected += [
        (901, 901, 2),
        (902, 901, 2),
        (None, 901, 2),
        (906, 906, 1),
        (906, 906, 1),
    ]
    expected += [(n, n, 0) for n in (903, 904, 905, 906, None, 909, 910)]
    assert rows(join.classes(), "doc_id", "class_id", "n_links") == sort_nulls_first(
        expected
    )

    deduplicated = join.one_per_class()
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == [
        (n,) for n in (None, 5, 901, 903, 904, 905, 906, 906, 909, 910)
    ]
    with pytest.raises(ValueError, match="keep_pairs"):
        join.pairs()
