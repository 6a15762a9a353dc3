"""Text quality classifier based on NBSVM (Wang and Manning, "Baselines and bigrams", 2012).

Each text is represented as a set of hashed token n-grams and word-shape n-grams; shapes generalise to unseen words.
Each binary feature is scaled by the naive Bayes log-count ratio of the two classes, and a linear hinge-loss model
is fitted to the scaled vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.corpus import map_texts
from ratemart.llm.tokens import RaggedArray, hash_ngrams, hash_strings, tokenize
from ratemart.llm.training import fit_logistic, labelled_sample, sigmoid
from ratemart.session import materialize

FEATURE_BITS = 21
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)
_REPEATED = np.uint64(2**32)


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose logit is `bias` plus the dot product of `weights` and a text's L2-normalised `ratios`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, features: RaggedArray) -> np.ndarray:
        scaled = self.ratios[features.values].astype(float)
        norms = np.sqrt(features.with_values(scaled**2).reduce(np.add))
        dot_products = features.with_values(
            scaled * self.weights[features.values]
        ).reduce(np.add)
        return self.bias + dot_products / np.where(norms > 0, norms, 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality` score from 0 to 1 for each full `text`. Scores of 0.5 or more are classified as good.

    Null text scores the same as empty text, which has a single dedicated feature. All rows are kept, including
    duplicates and null ids, and an existing `quality` column is overwritten. No shuffle is needed, and the broadcast
    model is 16 MiB regardless of corpus size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(broadcast_model.value.logits(ngram_features(texts))))

    return docs.withColumn("quality", map_texts(docs.sparkSession, score, "double"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_indicators: int = 2**24,
    cost: float = 10.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Fit on a sample of at most `max_examples` labelled documents with at most `max_indicators` n-grams in total.

    `labels` has `doc_id` and `label` columns (see `labelled_sample`). `cost` is the penalty for margin violations
    (the SVM's C), and `smoothing` is added to every count. With examples of only one class, the model always
    predicts that class. With no examples, every text scores 0.5.
    """
    hashed = map_texts(
        docs.sparkSession, lambda texts: ngram_features(texts).to_arrow(), "array<int>"
    )
    sample = materialize(
        labelled_sample(docs, labels, max_examples).select(
            "draw", "label", hashed.alias("features")
        )
    )
    examples = _collect_examples(sample, max_indicators)
    features = RaggedArray.from_arrow(examples["features"])
    is_positive = examples["label"].to_numpy() == 1

    ratios = log_count_ratios(features, is_positive, smoothing)
    vectors = features.with_values(ratios[features.values])
    for vector in vectors:
        vector /= np.linalg.norm(vector) or 1
    weights, bias = dual_coordinate_descent(
        features, vectors, np.where(is_positive, 1.0, -1.0), len(ratios), cost
    )

    margins = np.array(
        [bias + weights[columns] @ vector for columns, vector in zip(features, vectors)]
    )
    slope = max(
        fit_logistic(margins[:, None], is_positive, prior=np.array([2.0]), ridge=10.0)[
            0
        ],
        1.0,
    )
    return QualityModel(ratios, (slope * weights).astype(np.float32), slope * bias)


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct feature indices. A newline is appended so every text has at least one token."""
    tokens = tokenize(
        pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    )
    vocabulary = tokens.vocabulary
    word_hashes = hash_strings(tokens.lower_vocabulary)
    predicates = (
        pc.utf8_is_digit,
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_alnum,
    )
    shape_masks = [
        predicate(vocabulary).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    words = tokens.look_up(word_hashes)
    shapes = tokens.look_up(
        np.select(
            shape_masks, np.arange(1, len(predicates) + 1, dtype=np.uint64), word_hashes
        )
    )

    is_repeat = np.zeros(len(words.values) + 1, bool)
    is_repeat[1:-1] = words.values[1:] == words.values[:-1]
    is_repeat[words.offsets] = False
    shapes.values[is_repeat[:-1]] += _REPEATED

    ngram_specs = [(words, n) for n in _WORD_ORDERS] + [
        (shapes, n) for n in _SHAPE_ORDERS
    ]
    columns = [
        (hash_ngrams(hashes, n).values >> 64 - FEATURE_BITS).astype(np.int32)
        for hashes, n in ngram_specs
    ]
    return RaggedArray(
        np.column_stack(columns).ravel(), words.offsets * len(ngram_specs)
    ).distinct()


def log_count_ratios(
    features: RaggedArray, is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in positive versus negative examples.

    `smoothing` is scaled by class size so that rarity alone carries no signal: unseen features get a log ratio of 0.
    """
    positive_mask = np.repeat(is_positive, features.lengths)
    counts = np.zeros((2, 2**FEATURE_BITS))
    np.add.at(counts[0], features.values[positive_mask], 1.0)
    np.add.at(counts[1], features.values[~positive_mask], 1.0)
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    positive_freqs, negative_freqs = counts / totals + smoothing / totals.min()
    return np.log(positive_freqs / negative_freqs).astype(np.float32)


def dual_coordinate_descent(
    columns: RaggedArray,
    vectors: RaggedArray,
    labels: np.ndarray,
    width: int,
    cost: float,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimise half their squared L2 norm plus `cost` times the total hinge loss.

    Each step optimises one example's dual variable within [0, cost]. Examples that stay at a bound are skipped until
    the active set converges (shrinking). Stops when a full pass finds no projected gradient above `tolerance`.
    """
    examples = [
        (cols, row, label, float(row @ row) + 1)
        for cols, row, label in zip(columns, vectors, labels.tolist())
    ]
    weights = np.zeros(width)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active_indices = all_indices = range(len(examples))
    for _ in range(1000):
        updated_indices, max_violation = [], 0.0
        for i in rng.permutation(active_indices).tolist():
            cols, row, label, curvature = examples[i]
            gradient = label * (float(weights.take(cols) @ row) + bias) - 1
            delta = min(max(alphas[i] - gradient / curvature, 0.0), cost) - alphas[i]
            if delta:
                alphas[i] += delta
                weights[cols] += delta * label * row
                bias += delta * label
                updated_indices.append(i)
                max_violation = max(max_violation, abs(delta) * curvature)
        if max_violation <= tolerance and active_indices is all_indices:
            break
        active_indices = updated_indices if max_violation > tolerance else all_indices
    return weights, bias


def _collect_examples(sample: DataFrame, max_indicators: int) -> pa.Table:
    sizes = (
        sample.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    draws_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_indicators
    ]
    capped_sample = (
        sample.filter(F.col("draw") < int(draws_over_limit[0]))
        if len(draws_over_limit)
        else sample
    )
    return capped_sample.toArrow().sort_by("draw")
