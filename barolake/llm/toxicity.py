"""Toxicity scoring with similarity-weighted k-nearest-neighbour (k-NN) voting.

The TF-IDF vocabulary covers every word in the labelled examples, and cosine similarities are exact.
Toxicity depends on a few words that topic words would otherwise dominate, so each term is also
weighted by its smoothed lift: the expected ratio of its frequency in toxic and clean texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from barolake.llm.arrays import offsets_of
from barolake.llm.block_max import BlockMaxIndex, Vectors
from barolake.llm.frames import annotate, flat_map, materialize
from barolake.llm.training import bounded_sample, fit_logistic, sigmoid, clean_labels
from barolake.llm.words import WordSpans, normalize_text

# Prior odds that a term is a toxicity marker, and the assumed ratio of a marker's frequency in
# toxic texts to its frequency in clean texts.
_MARKER_PRIOR_ODDS = 0.005
_MARKER_LIFT = 100

SCORES_SCHEMA = "score double, evidence array<struct<example_id: long, label: int, similarity: double>>"

# Added to each text's word count, so that very short texts count as weak evidence.
_SMOOTHING_WORDS = 20
_NUM_FOLDS = 5
_NUM_FEATURES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples and the calibration weights that map their votes to a probability."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    examples: "_Counts"
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray
    base_rate: float

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The k-NN index, built lazily as it is several times larger than the broadcast counts."""
        return self.examples.indexed(self.term_weights)


class _Counts(NamedTuple):
    """A sparse document-term count matrix in CSR format, plus each text's total word count."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def take(self, mask: np.ndarray) -> "_Counts":
        """Return the rows selected by a boolean mask."""
        lengths = np.diff(self.offsets)
        entry_mask = np.repeat(mask, lengths)
        offsets = offsets_of(lengths[mask])
        return _Counts(
            offsets, self.terms[entry_mask], self.counts[entry_mask], self.n_words[mask]
        )

    def weighed(self, term_weights: np.ndarray) -> tuple[Vectors, np.ndarray]:
        """Apply term weights and return the L2-normalised vectors and their original norms."""
        weights = term_weights[self.terms]
        norms = np.zeros(len(self.n_words))
        weights *= self.counts
        for row, vector in enumerate(np.split(weights, self.offsets[1:])[:-1]):
            norms[row] = np.linalg.norm(vector)
            vector /= norms[row] or 1
        return Vectors(self.offsets, self.terms, weights), norms

    def indexed(self, term_weights: np.ndarray) -> BlockMaxIndex:
        """Build a block-max index over the weighted, normalised vectors."""
        return BlockMaxIndex(self.weighed(term_weights)[0], len(term_weights))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, neighbours: int = 30, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents labelled in ``labels`` (doc_id, label).

    The vocabulary contains every distinct word in the examples, regardless of corpus size.
    Document frequencies are computed over all of ``docs``. Examples are deduplicated by text. Null
    and conflicting labels are ignored; with no labels, every score is 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples)
    terms = flat_map(examples, _distinct_terms, "term long").distinct()
    vocabulary = np.sort(terms.toArrow()["term"].to_numpy())
    idf = _compute_idf(docs, vocabulary)
    ids, example_labels, counts = _collect_example_counts(examples, vocabulary)

    n_toxic = example_labels.sum()
    n_total = len(example_labels)
    targets = np.where(
        example_labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_total - n_toxic + 2)
    )
    features = _compute_out_of_fold_votes(
        docs.sparkSession, counts, example_labels, idf, neighbours
    )
    calibration = fit_logistic(features, targets, ridge=0.1)
    base_rate = (n_toxic + 1) / (n_total + 2)
    weights = idf * _compute_term_lifts(counts, example_labels, len(idf))
    return ToxicityModel(
        vocabulary,
        weights,
        counts,
        ids,
        example_labels,
        neighbours,
        calibration,
        base_rate,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``evidence``, the nearest labelled examples.

    Each row is scored from its text alone, without a shuffle. A text with no in-vocabulary terms,
    such as a null or empty one, gets empty evidence and the base rate as its score. Ties between
    examples are broken by index order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, lambda texts: _score_texts(broadcast_model.value, texts), SCORES_SCHEMA
    )


def _score_texts(model: ToxicityModel, texts: list[bytes]) -> list:
    counts = _term_counts(model.vocabulary, texts)
    vectors, norms = counts.weighed(model.term_weights)
    indices, similarities = model.index.nearest(vectors, model.neighbours)
    is_match = similarities > 0
    labels = _get_neighbour_labels(indices, similarities, model.labels)
    matches = pa.StructArray.from_arrays(
        [
            model.example_ids[indices[is_match]],
            labels[is_match],
            similarities[is_match],
        ],
        ["example_id", "label", "similarity"],
    )
    evidence = pa.ListArray.from_arrays(offsets_of(is_match.sum(axis=1)), matches)
    scores = sigmoid(
        _compute_vote_features(labels, similarities, norms, counts.n_words)
        @ model.calibration
    )
    return [np.where(is_match.any(axis=1), scores, model.base_rate), evidence]


def _get_neighbour_labels(
    indices: np.ndarray, similarities: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    neighbour_labels = np.zeros(indices.shape, np.int32)
    neighbour_labels[similarities > 0] = labels[indices[similarities > 0]]
    return neighbour_labels


def _compute_vote_features(
    labels: np.ndarray, similarities: np.ndarray, norms: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build calibration features from the votes for each label, weighted by cosine similarity.

    Cosine similarity does not show whether a match comes from one word in ten or in ten thousand,
    so interaction terms also scale the votes by the vector's norm relative to its word count.
    """
    votes = np.log1p(
        [np.sum(similarities * (labels == label), axis=1) for label in (1, 0)]
    )
    scaled_norms = np.log1p(norms / np.sqrt(n_words + _SMOOTHING_WORDS))
    return np.column_stack([np.ones(len(labels)), *votes, *(votes * scaled_norms)])


def _compute_out_of_fold_votes(
    spark: SparkSession,
    counts: _Counts,
    labels: np.ndarray,
    idf: np.ndarray,
    neighbours: int,
) -> np.ndarray:
    """Compute each example's vote features using only neighbours and lifts from the other folds."""
    broadcast_data = spark.sparkContext.broadcast((counts, labels, idf))

    def compute_fold_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, labels, idf = broadcast_data.value
        for fold in (fold for batch in batches for fold in batch[0].to_pylist()):
            is_held_out = np.arange(len(labels)) % _NUM_FOLDS == fold
            train_counts = counts.take(~is_held_out)
            weights = idf * _compute_term_lifts(
                train_counts, labels[~is_held_out], len(idf)
            )
            vectors, norms = counts.take(is_held_out).weighed(weights)
            indices, similarities = train_counts.indexed(weights).nearest(
                vectors, neighbours
            )
            neighbour_labels = _get_neighbour_labels(
                indices, similarities, labels[~is_held_out]
            )
            features = _compute_vote_features(
                neighbour_labels, similarities, norms, counts.n_words[is_held_out]
            )
            feature_array = pa.array(features.tolist(), pa.list_(pa.float64()))
            yield pa.record_batch(
                [np.flatnonzero(is_held_out), feature_array], ["example", "votes"]
            )

    folds = spark.range(_NUM_FOLDS, numPartitions=_NUM_FOLDS)
    table = (
        folds.mapInArrow(compute_fold_features, "example long, votes array<double>")
        .toArrow()
        .sort_by("example")
    )
    broadcast_data.destroy()
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, _NUM_FEATURES)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = bounded_sample(clean_labels(labels), max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    unique_docs = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    first_doc = F.min(struct(col("doc_id").cast("long").alias("doc_id"), "label"))
    return materialize(
        unique_docs.groupBy("text")
        .agg(first_doc.alias("first"))
        .select("first.*", "text")
    )


def _collect_example_counts(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, _Counts]:
    """Collect the ids, labels and term counts of the examples to the driver."""
    schema = "terms array<int>, counts array<int>, n_words long"
    counts_df = annotate(examples, partial(_bags, vocabulary), schema).drop("text")
    # Sort by most frequent term so that similar examples share blocks, keeping index bounds tight.
    top_term = expr("get(terms, int(array_position(counts, array_max(counts))) - 1)")
    table = counts_df.withColumn("commonest", top_term).toArrow()
    table = table.sort_by([("commonest", "ascending"), ("doc_id", "ascending")])
    offsets = offsets_of(pc.list_value_length(table["terms"]).to_numpy())
    terms, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    ids, labels, n_words = (
        table[name].to_numpy() for name in ("doc_id", "label", "n_words")
    )
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return ids, labels, _Counts(offsets, terms, counts, n_words)


def _compute_term_lifts(
    counts: _Counts, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each term's expected lift: at least 1 if it occurs in any example, otherwise 0.

    By Bayes' rule, each toxic example containing the term raises the posterior odds that it is a
    toxicity marker, and each clean one lowers them.
    """
    doc_freq = np.bincount(counts.terms, minlength=n_terms)
    toxic_freq = np.bincount(counts.take(labels == 1).terms, minlength=n_terms)
    mean_lift = 1 + (_MARKER_LIFT - 1) * labels.sum() / max(len(labels), 1)
    log_odds = (
        np.log(_MARKER_PRIOR_ODDS)
        + toxic_freq * np.log(_MARKER_LIFT)
        - doc_freq * np.log(mean_lift)
    )
    return np.where(doc_freq > 0, 1 + (_MARKER_LIFT - 1) * sigmoid(log_odds), 0)


def _distinct_terms(texts: list[bytes]) -> list:
    return [
        pc.unique(
            WordSpans([normalize_text(text) for text in texts]).hashes.view(np.int64)
        )
    ]


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed IDF, using a sentinel term to count all documents."""

    def count_doc_frequencies(texts: list[bytes]) -> list:
        terms, counts = np.unique(
            _term_counts(vocabulary, texts).terms, return_counts=True
        )
        return [np.append(terms, len(vocabulary)), np.append(counts, len(texts))]

    totals = (
        flat_map(docs, count_doc_frequencies, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    doc_freq = np.zeros(len(vocabulary) + 1)
    doc_freq[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _term_counts(vocabulary: np.ndarray, texts: list[bytes]) -> _Counts:
    words = WordSpans([normalize_text(text) for text in texts])
    hashes, inverse = np.unique(words.hashes.view(np.int64), return_inverse=True)
    term_ids = np.searchsorted(vocabulary, hashes)
    in_vocab = (np.searchsorted(vocabulary, hashes, "right") > term_ids)[inverse]
    rows, terms, counts = _count_row_term_pairs(
        words.text_of[in_vocab], term_ids[inverse[in_vocab]]
    )
    return _Counts(
        offsets_of(np.bincount(rows, minlength=len(texts))), terms, counts, words.counts
    )


def _count_row_term_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _bags(vocabulary: np.ndarray, texts: list[bytes]) -> list:
    offsets, *flat_arrays, n_words = _term_counts(vocabulary, texts)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in flat_arrays
    )
    return [*list_arrays, n_words]
