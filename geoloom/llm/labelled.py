"""What the text classifiers share: a bounded sample and a fitted probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.storage import staged

#: Classifiers learn from at most about so many labelled rows.
LABELLED_ROWS = 20_000


def bounded_sample(labelled: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """About ``limit`` rows of (text, label), the same on every run; all if there are fewer."""
    labelled = labelled.where("label is not null")
    share = limit / max(1, labelled.select("label").count())
    place = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000))
    return labelled.where(place < int(1_000_000 * share)) if share < 1 else labelled


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS, seed: int = 0) -> DataFrame:
    """(text, label) of about ``limit`` documents, from (doc_id, text) and (doc_id, label).

    The bounded sample of labels goes to the documents, so that no text is shuffled.
    """
    labels = labels.where("label is not null")
    share = limit / max(1, labels.count())
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    sample = labels.where(place < int(1_000_000 * share)) if share < 1 else labels
    return staged(documents.join(F.broadcast(sample), "doc_id").select("text", "label"), "labelled")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method.

    With one class only, or no rows, the weights are 0 and the intercept follows
    the smoothed share of label 1.
    """
    x = np.column_stack([features, np.ones(len(labels))])
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
        weights -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -500, 500)))
