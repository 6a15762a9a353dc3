"""Shared classifier training utilities: bounded sampling of labelled texts and logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate selecting the third of ids held out for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` documents by hash, returning `draw` (a unique key), `label` and `text`.

    `labels` has `doc_id` and `label` columns. Ids are excluded if they are null, have no document, or lack a
    consistent label of 0 or 1. If an id has multiple texts, the one that sorts first is used.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
    )
    # Downsample to about twice the limit first, so the final top-N stays small regardless of the number of tasks.
    fraction = min(1.0, (2 * max_examples + 100) / max(valid_labels.count(), 1))
    candidates = valid_labels.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(max_examples))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with an L2 penalty that shrinks coefficients towards `prior`."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (np.logaddexp(0, logits) - labels * logits).sum() + ridge / 2 * (
            (coefficients - prior) ** 2
        ).sum()

    coefficients = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + ridge * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
