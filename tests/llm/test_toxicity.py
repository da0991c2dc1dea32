"""Tests for exact block-max search and k-NN toxicity scoring of unseen text."""

import random

import numpy as np
import pytest

from barolake.llm.block_max import BLOCK_SIZE, BlockMaxIndex, Vectors
from barolake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import rows

# Synthetic placeholders for toxic words.
TOXIC_WORDS = "grelk snorv blarg fnord zudge quab".split()


def make_comment(doc_id: int) -> str:
    """Generate comment text. Every fifth comment contains toxic words."""
    words = generate_words(doc_id, 60)
    rng = random.Random(-doc_id)
    if doc_id % 5 == 0:
        words[5], words[30] = rng.choice(TOXIC_WORDS).upper() + "!", rng.choice(
            TOXIC_WORDS
        )
    return " ".join(words)


def to_sparse_vectors(dense: np.ndarray) -> Vectors:
    indices = np.nonzero(dense)
    return Vectors.unit(*indices, dense[indices], len(dense))


def test_index_matches_brute_force_search():
    rng = np.random.default_rng(0)
    vectors, queries = (rng.choice(3, (n, 40), p=[0.94, 0.03, 0.03]) for n in (900, 80))
    neighbours, cosines = BlockMaxIndex(to_sparse_vectors(vectors), 40).nearest(
        to_sparse_vectors(queries), 7
    )

    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    exact = np.round(queries @ vectors.T / np.maximum(norms, 1), 9)
    top_k = np.argsort(-exact, axis=1, kind="stable")[:, :7]
    assert np.allclose(cosines, np.take_along_axis(exact, top_k, axis=1))
    assert (neighbours == top_k)[cosines > 0].all()


def test_cosine_is_exact_with_rare_and_common_terms():
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1, 301)
    vectors, queries = (
        rng.random((n, 300)) * (rng.random((n, 300)) < term_probs) for n in (9000, 600)
    )
    neighbours, cosines = BlockMaxIndex(to_sparse_vectors(vectors), 300).nearest(
        to_sparse_vectors(queries), 7
    )

    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    exact = queries @ vectors.T / norms
    assert np.allclose(cosines, -np.sort(-exact, axis=1)[:, :7])
    assert np.allclose(cosines, np.take_along_axis(exact, neighbours, axis=1))


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    vectors = np.ones((50 * BLOCK_SIZE, 2))
    vectors[:, 1] = np.arange(len(vectors))
    index = BlockMaxIndex(to_sparse_vectors(vectors), 2)
    calls = []
    original_matches = index._matches
    monkeypatch.setattr(
        index, "_matches", lambda *args: calls.append(args) or original_matches(*args)
    )
    assert index.nearest(to_sparse_vectors(np.array([[1.0, 0]])), 3)[0].tolist() == [
        [0, 1, 2]
    ]
    assert len(calls) == 1


@pytest.fixture(scope="module")
def model(spark):
    docs = add_conflicting_columns(
        documents(spark, [(n, make_comment(n)) for n in range(400)] + EDGE_CASE_ROWS)
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (901, 0),
        (906, 0),
        (77_777, 1),
    ]
    return fit_toxicity(
        docs,
        spark.createDataFrame(label_rows + edge_case_labels, "doc_id long, label int"),
    )


def test_scores_unseen_texts_with_evidence(spark, model):
    scored = score_toxicity(
        documents(spark, [(n, make_comment(n)) for n in range(1000, 1200)]), model
    )
    results = rows(scored, "doc_id", "score", "evidence")
    assert np.mean([(score >= 0.5) == (n % 5 == 0) for n, score, _ in results]) >= 0.98
    assert np.mean([score for _, score, _ in results]) == pytest.approx(0.2, abs=0.03)
    for _, _, evidence in results[::5]:
        similarities = [neighbour.similarity for neighbour in evidence]
        assert similarities == sorted(similarities, reverse=True)
        assert (evidence[0].example_id % 5, evidence[0].label) == (0, 1)


def test_non_toxic_texts_have_neighbours(spark, model):
    docs = documents(spark, [(n, make_comment(n)) for n in range(1001, 1005)])
    results = rows(score_toxicity(docs, model), "score", "evidence")
    assert all(score < 0.5 and len(evidence) == 30 for score, evidence in results)
    assert len({score for score, _ in results}) == 4


def test_unique_term_retrieves_its_training_example(spark):
    # Append a unique synthetic term to each comment.
    corpus = [(n, f"{make_comment(n)} vrug{n}") for n in range(1_200)]
    labels = spark.range(1_200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS label")
    model = fit_toxicity(documents(spark, corpus), labels)
    scored = score_toxicity(
        documents(spark, [(n, f"vrug{n}") for n in range(1_200)]), model
    )
    assert rows(scored, "doc_id", "evidence.example_id") == [
        (n, [n]) for n in range(1_200)
    ]
    scores = np.array([score for _, score in rows(scored, "doc_id", "score")]).reshape(
        -1, 5
    )
    assert scores[:, 0].min() > scores[:, 1:].max()


def test_edge_case_rows_have_low_scores(spark, model):
    scored = rows(
        score_toxicity(
            add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
        ),
        "score",
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.5 for (score,) in scored
    )


def test_empty_labels_produce_neutral_score_and_no_evidence(spark):
    docs = documents(spark, [(1, make_comment(5)), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert rows(score_toxicity(docs, model), "score", "evidence") == [(0.5, [])] * 2
