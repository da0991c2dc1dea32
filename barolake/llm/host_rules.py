"""Document quality rules and host-level filtering based on document failure rates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
)

from barolake.llm.arrays import range_coverage_mask
from barolake.llm.frames import annotate
from barolake.llm.words import WordSpans
from barolake.operators.joins import join_aggregate
from barolake.session import set_aside

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Whitespace and UTF-8 continuation bytes, excluded because they do not start a word character.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Minimum and maximum prior weight, as a pseudo-count of documents. If hosts vary no more than
# expected by chance, the uncapped estimate is infinite and no host could deviate from the mean.
_PRIOR_WEIGHT_BOUNDS = 2.0, 1_000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_host_failure_rate: float = 0.5


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def apply_host_rules(
    docs_df: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``host``, quality metrics and pass/fail flags for each input row.

    ``base_failed`` flags text that is too short or too repetitive; null text counts as too short.
    ``host_failure_rate`` is the host's fraction of failed rows, smoothed with a beta prior fitted to
    all hosts so that a few bad pages do not get a small host rejected. ``kept`` is true when both
    the document and its host pass. Rows are not deduplicated. Rows with a null host are subject only
    to the document checks.
    """
    input_df = docs_df.select(
        "doc_id", "text", (col(host) if isinstance(host, str) else host)
    )
    metrics_df = annotate(
        input_df.toDF("doc_id", "text", "host"), _compute_text_metrics, METRICS_SCHEMA
    ).drop("text")
    is_low_quality = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    checked_df = set_aside(metrics_df.withColumn("base_failed", is_low_quality))

    host_stats_df = (
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if("base_failed").alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats_df)
    smoothed_rate = (col("host_failures") + alpha) / (
        col("host_documents") + alpha + beta
    )
    is_host_rejected = coalesce(
        col("host_failure_rate") > thresholds.max_host_failure_rate, lit(False)
    )
    return (
        join_aggregate(
            checked_df,
            host_stats_df.withColumn("host_failure_rate", smoothed_rate),
            ["host"],
        )
        .withColumn("host_rejected", is_host_rejected)
        .withColumn("kept", expr("NOT (base_failed OR host_rejected)"))
    )


def fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior for the hosts' true failure rates using the method of moments.

    Only the variance in observed rates that is not explained by binomial noise is used
    (Kleinman, "Proportions with extraneous variance", 1973).
    """
    n_hosts, n_docs, n_failures, sum_squared_sizes, weighted_sum_squared_rates = (
        host_stats_df.selectExpr(
            "count(*)",
            "sum(host_documents)",
            "sum(host_failures)",
            "sum(pow(host_documents, 2))",
            "sum(pow(host_failures, 2) / host_documents)",
        ).first()
    )
    if not n_hosts:
        return 1.0, 1.0
    mean, (min_weight, prior_weight) = n_failures / n_docs, _PRIOR_WEIGHT_BOUNDS
    bernoulli_variance = mean * (1 - mean)
    excess_variation = (
        weighted_sum_squared_rates
        - n_failures * mean
        - bernoulli_variance * (n_hosts - 1)
    )
    max_excess_variation = bernoulli_variance * (
        n_docs - sum_squared_sizes / n_docs - (n_hosts - 1)
    )
    if excess_variation > 0 and max_excess_variation > 0:
        prior_weight = min(
            max(max_excess_variation / excess_variation - 1, min_weight), prior_weight
        )
    return mean * prior_weight, (1 - mean) * prior_weight


def _compute_text_metrics(texts: list[bytes]) -> list:
    words = WordSpans(texts)
    repeat_starts = words.repeated_ngrams(REPEAT_WINDOW)
    return [
        words.counts,
        [len(text.translate(None, _IGNORED_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        words.count_by_text(
            range_coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
            )
        ),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
