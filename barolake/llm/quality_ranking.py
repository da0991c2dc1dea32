"""A quality classifier trained on pairwise preferences between documents.

In the Bradley-Terry model, document A is preferred to document B with probability
``sigmoid(strength_a - strength_b)``. Strength is linear in the text features, so fitting reduces
to logistic regression on feature differences. Strengths have no natural zero, so the acceptance
threshold is set at a quantile of the corpus.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, floor

from barolake.llm.arrays import offsets_of
from barolake.llm.frames import annotate
from barolake.llm.training import bounded_sample, fit_logistic, clean_labels
from barolake.llm.words import WordSpans
from barolake.operators.joins import join_aggregate

# Strengths are binned at this width and clipped to this limit, so that the
# histogram of any corpus has at most 65,537 rows.
_BIN_WIDTH = 1 / 256
_MAX_STRENGTH = 128
_QUANTILES = np.linspace(0, 1, 10_001)

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, "\n", *string.punctuation)
_CHARACTER_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _CHARACTER_CLASSES] for byte in range(256)],
    float,
)
_LONG_WORD_LENGTH = 16
_REPEAT_SIZES = 2, 5
# Added to the word count in ratio denominators to damp the features of very short texts.
_SMOOTHING_WORDS = 5


def preferences_from_labels(
    labels: DataFrame, max_documents: int = 20_000, pairs_per_doc: int = 3
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs in which label 1 is preferred to label 0.

    Each of up to ``max_documents`` labelled documents is randomly paired with the opposite class
    at least ``pairs_per_doc`` times. Null and conflicting labels are ignored. No pairs are returned
    if only one class is present.
    """
    sample = bounded_sample(clean_labels(labels), max_documents).toArrow()
    ids = sample["doc_id"].to_numpy().astype(np.int64)
    label_values = sample["label"].to_numpy()
    ids_by_class = ids[label_values == 1], ids[label_values == 0]
    n_pairs = (
        pairs_per_doc * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(0)
    columns = [rng.permutation(np.resize(doc_ids, n_pairs)) for doc_ids in ids_by_class]
    return labels.sparkSession.createDataFrame(
        pa.table(columns, ["winner_id", "loser_id"])
    )


def fit_ranking(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 60_000,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit Bradley-Terry feature weights on up to ``max_pairs`` preference pairs.

    Pairs with an id missing from ``docs`` are ignored, and only one row is used per id.
    With no pairs, all weights are 0 and all documents tie.
    """
    pairs = bounded_sample(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    )
    pairs = np.column_stack([column.to_numpy() for column in pairs.toArrow().columns])
    paired_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    paired_docs = docs.select("doc_id", "text").join(broadcast(paired_ids), "doc_id")
    featurized = annotate(paired_docs, _feature_lists, "row array<float>")
    table = featurized.groupBy("doc_id").agg(F.max("row").alias("row")).toArrow()

    ids = table["doc_id"].to_numpy()
    n_features = text_features([b""]).shape[1]
    features = pc.list_flatten(table["row"]).to_numpy().reshape(-1, n_features)
    order = np.argsort(ids)
    pair_rows = order[
        np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)], sorter=order)
    ]
    diff_iter = (features[winner] - features[loser] for winner, loser in pair_rows)
    differences = np.fromiter(diff_iter, (np.float32, n_features), len(pair_rows))
    return fit_logistic(differences, np.ones(len(pair_rows)), l2_penalty)


def rank(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``strength`` column computed from the text alone. Null and empty texts score 0."""

    def compute_strengths(texts: list[bytes]) -> list:
        raw_strengths = np.sum(text_features(texts) * weights, axis=1)
        return [np.clip(raw_strengths, -_MAX_STRENGTH, _MAX_STRENGTH)]

    return annotate(docs, compute_strengths, "strength double")


class StrengthDistribution:
    """A histogram of strengths over a ranked corpus, with positive and negative label counts."""

    def __init__(self, ranked: DataFrame, labels: DataFrame):
        labelled = join_aggregate(
            ranked.select("doc_id", "strength"), clean_labels(labels), ["doc_id"]
        )
        counts = count("*"), count_if(col("label") == 1), count_if(col("label") == 0)
        histogram = labelled.groupBy(
            floor(col("strength") / _BIN_WIDTH).alias("bin")
        ).agg(*counts)
        bins, *totals = (
            column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
        )
        self._documents, self._good, self._bad = map(offsets_of, totals)
        # Place cutoffs midway between non-empty bins so that tied documents are never split.
        midpoints = (bins[:-1] + 1 + bins[1:]) / 2
        cutoffs = (
            np.concatenate([bins[:1] - 1, midpoints, bins[-1:] + 2])
            if len(bins)
            else np.zeros(1)
        )
        self._cuts = cutoffs * _BIN_WIDTH

    def quantile(self, fraction: float) -> float:
        """Return the highest cutoff with at most ``fraction`` of all documents below it."""
        return float(self._cuts[self._place(fraction)])

    def best_share(self) -> float:
        """Return the rejection fraction that misclassifies the fewest labelled documents."""
        if not self._bad[-1]:
            return 0.0
        cutoff_indices = self._place(_QUANTILES)
        errors = self._good[cutoff_indices] + self._bad[-1] - self._bad[cutoff_indices]
        best_fractions = _QUANTILES[errors == errors.min()]
        return float(best_fractions[len(best_fractions) // 2])

    def _place(self, fraction):
        return (
            np.searchsorted(
                self._documents, fraction * self._documents[-1], side="right"
            )
            - 1
        )


def quality_score(strength: Column, cutoff: float, score_at_cutoff: float) -> Column:
    """Apply a sigmoid to ``strength``, shifted so that ``cutoff`` maps to ``score_at_cutoff``."""
    logit = strength - cutoff + math.log(score_at_cutoff / (1 - score_at_cutoff))
    return 1 / (1 + exp(-logit))


def _feature_lists(texts: list[bytes]) -> list:
    return [list(text_features(texts).astype(np.float32))]


def text_features(texts: list[bytes]) -> np.ndarray:
    """Compute character class, word length, repetition and word count features for each text."""
    words = WordSpans(texts)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    smoothed_size = byte_counts.sum(axis=1, keepdims=True) + 6 * _SMOOTHING_WORDS
    bins = (
        words.text_of * _LONG_WORD_LENGTH
        + np.minimum(words.lengths, _LONG_WORD_LENGTH)
        - 1
    )
    length_counts = np.bincount(bins, minlength=len(texts) * _LONG_WORD_LENGTH).reshape(
        -1, _LONG_WORD_LENGTH
    )
    adjacent_repeats = np.flatnonzero(
        (np.diff(words.hashes) == 0) & (words.remaining[:-1] > 1)
    )
    repeats = map(
        words.count_by_text,
        [adjacent_repeats, *map(words.repeated_ngrams, _REPEAT_SIZES)],
    )
    word_ratios = np.column_stack([length_counts, *repeats]) / (
        words.counts[:, None] + _SMOOTHING_WORDS
    )
    char_ratios = byte_counts @ _CHARACTER_CLASS_MATRIX / smoothed_size
    return np.column_stack(
        [char_ratios, np.sqrt(char_ratios), word_ratios, np.log1p(words.counts) / 10]
    )
