"""Test exact document metrics and host filtering by smoothed failure rate."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from barolake.llm.host_rules import apply_host_rules, fit_beta_prior, extract_host
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text, add_conflicting_columns
from tests.support import rows


def test_computes_metrics_for_short_text(spark):
    content = "a b c d é#\n\n \n \na b c d é#\n<x> y z"
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert rows(
        apply_host_rules(documents(spark, [(1, content, "h")])), *metric_columns
    ) == [(12, 18, 4, 1, 10, True)]


def test_drops_passing_pages_from_spam_host_but_not_small_host(spark):
    page_counts = {"spam": (10, 190), "small": (1, 2), None: (1, 50)}
    page_counts |= {f"host{n}": (95, 5) for n in range(150)}
    pages = [
        (content, host)
        for host, (n_passing, n_failing) in page_counts.items()
        for content in [text(0, 12)] * n_passing + ["too short"] * n_failing
    ]
    result = apply_host_rules(
        documents(spark, [(n, *row) for n, row in enumerate(pages)])
    )
    dropped_by_host = (
        result.filter("NOT kept AND NOT base_failed").groupBy("host").count()
    )
    assert rows(dropped_by_host) == [("spam", 10)]
    assert result.filter("kept AND base_failed").isEmpty()


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5_000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    hosts = spark.createDataFrame(counts, "host_documents long, host_failures long")
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    docs = documents(
        spark, [(1, "", "https://WWW.Site.example:8/a?b"), (2, "", "no address")]
    )
    result = apply_host_rules(docs, extract_host(col("source")))
    assert rows(result, "doc_id", "host") == [(1, "site.example"), (2, None)]


def test_evaluates_every_edge_case_row(spark):
    result = apply_host_rules(add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    assert result.count() == len(EDGE_CASE_ROWS)
    assert rows(result.filter("kept"), "doc_id") == [
        (None,),
        (906,),
        (906,),
        (906,),
        (910,),
    ]
