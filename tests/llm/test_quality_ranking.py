"""Tests that pairwise ranking generalizes to unseen text and quantile thresholds are exact."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from barolake.llm.quality_ranking import (
    StrengthDistribution,
    fit_ranking,
    preferences_from_labels,
    quality_score,
    rank,
)
from barolake.llm.training import bounded_sample, fit_logistic, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import rows


def make_page(doc_id: int) -> str:
    """Generate page text. Three in every eight pages are low quality, each with its own defect."""
    words = generate_words(doc_id, 30 + doc_id % 170)
    low_quality = {
        0: " | ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(words[:3] * 30),
    }
    return low_quality.get(doc_id % 8, " ".join(words) + ".")


def labels(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, label int")


@pytest.fixture(scope="module")
def weights(spark):
    label_rows = [(n, int(n % 8 > 2)) for n in range(240)]
    label_rows += [(0, 1), (3, 1), (4, None), (None, 0), (906, 1), (77_777, 0)]
    docs = add_conflicting_columns(
        documents(spark, [(n, make_page(n)) for n in range(240)] + EDGE_CASE_ROWS)
    )
    return fit_ranking(docs, preferences_from_labels(labels(spark, label_rows)))


def test_fit_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    signs = np.where(rng.random(20_000) < sigmoid(differences @ true_weights), 1, -1)
    fitted = fit_logistic(differences * signs[:, None], np.ones(20_000), ridge=0.01)
    assert fitted == pytest.approx(true_weights, abs=0.08)


def test_ranks_unseen_pages_by_quality(spark, weights):
    ranked = rank(
        documents(spark, [(n, make_page(n)) for n in range(1_000, 1_400)]), weights
    )
    partial_labels = labels(spark, [(n, int(n % 8 > 2)) for n in range(1_000, 1_200)])
    distribution = StrengthDistribution(ranked, partial_labels)
    assert distribution.best_share() == pytest.approx(3 / 8, abs=0.01)
    score = quality_score(col("strength"), distribution.quantile(3 / 8), 0.7)
    assert rows(ranked.filter(score >= 0.7), "doc_id") == [
        (n,) for n in range(1_000, 1_400) if n % 8 > 2
    ]


def test_quantiles_do_not_split_ties(spark):
    strengths = enumerate([-5.0, 1.0, 1.0, 1.0, 9.0])
    ranked = spark.createDataFrame(strengths, "doc_id long, strength double")
    distribution = StrengthDistribution(ranked, labels(spark, [(4, 1)]))
    cutoffs = map(distribution.quantile, (0, 0.2, 0.5, 0.8, 1))
    assert [ranked.filter(col("strength") < cutoff).count() for cutoff in cutoffs] == [
        0,
        1,
        1,
        4,
        5,
    ]
    assert distribution.best_share() == 0


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    samples = [rows(bounded_sample(spark.range(0, 50_000, 1, n), 100)) for n in (1, 7)]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


def test_single_class_labels_produce_zero_weights(spark):
    docs = documents(spark, [(3, make_page(3)), (4, make_page(4))])
    assert not fit_ranking(
        docs, preferences_from_labels(labels(spark, [(3, 1), (4, 1)]))
    ).any()


def test_edge_case_rows_have_finite_strength(spark, weights):
    ranked = rows(
        rank(add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), weights),
        "doc_id",
        "strength",
    )
    assert (
        len(ranked) == len(EDGE_CASE_ROWS)
        and np.isfinite([value for _, value in ranked]).all()
    )
    assert dict(ranked)[901] == dict(ranked)[902] == 0
