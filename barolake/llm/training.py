"""Shared training utilities: label cleaning, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 40
_MAX_NEWTON_STEPS = 100
_BATCH_ROWS = 2_048


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    int_labels = labels.select("doc_id", col("label").cast("int"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows.

    A map-side filter drops most excess rows, so only about twice the sample size is sorted.
    """
    bucket = pmod(xxhash64(*df.columns), lit(_HASH_BUCKETS))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(bucket < fraction * _HASH_BUCKETS).orderBy(bucket).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps and return the weights."""
    # Process rows in batches to avoid copying the whole feature matrix.
    splits = range(_BATCH_ROWS, len(targets), _BATCH_ROWS)
    batches = list(
        zip(np.split(features, splits), np.split(targets, splits), strict=True)
    )

    def loss(weights: np.ndarray) -> float:
        logits = np.concatenate([x_batch @ weights for x_batch, _ in batches])
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for x_batch, y_batch in batches:
            probabilities = sigmoid(x_batch @ weights)
            gradient += x_batch.T @ (probabilities - y_batch)
            hessian += (x_batch.T * (probabilities * (1 - probabilities))) @ x_batch
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
