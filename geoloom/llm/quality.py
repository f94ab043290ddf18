"""Text quality by a support vector machine over naive Bayes features.

Texts are read as sequences of word shapes: letter case, digits, punctuation and
whether a word repeats the one before. Every n-gram of up to three shapes that a
text holds is an indicator, scaled by the log ratio of its counts in both
classes, and a linear hinge-loss model is fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.labelled import LABELLED_ROWS, bounded_sample, fit_logistic, probability

#: N-grams are numbered by hash.
FEATURES = 1 << 16
#: Passes of the descent, and the most that one row may weigh.
PASSES, MOST = 20, 1.0
#: Word shapes and n-grams remembered in each task.
REMEMBERED = 400_000

LETTERS = re.compile(r"[^\W\d_]+")
RUNS = ((re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1"))


def word_shape(word: str) -> str:
    """``A`` for runs of capitals, ``a`` for other letters, ``0`` for digits; marks stay."""
    word = LETTERS.sub(lambda run: "A" if len(run[0]) > 1 and run[0].isupper() else "a", word)
    for pattern, short in RUNS:
        word = pattern.sub(short, word)
    return word[:8]


class ShapeGrams:
    """Numbers of the distinct shape n-grams of a text."""

    def __init__(self):
        self.shapes: dict[str, str] = {}
        self.numbers: dict[tuple, int] = {}

    def shape(self, word: str) -> str:
        known = self.shapes.get(word)
        if known is None:
            if len(self.shapes) >= REMEMBERED:
                self.shapes.clear()
            known = self.shapes[word] = word_shape(word)
        return known

    def number(self, gram: tuple) -> int:
        known = self.numbers.get(gram)
        if known is None:
            if len(self.numbers) >= REMEMBERED:
                self.numbers.clear()
            known = self.numbers[gram] = zlib.crc32("\0".join(gram).encode()) % FEATURES
        return known

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        shapes = ["", *["=" if w == v else self.shape(w) for v, w in zip(["", *words], words)], ""]
        grams = {*zip(shapes), *zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:])}
        return np.array(sorted({self.number(g) for g in grams}), np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float
    scale: np.ndarray

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / np.sqrt(max(1, len(r))) + self.intercept for r in rows])

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return probability(self.margins(rows).reshape(-1, 1), self.scale)


def count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed share in texts of label 1 and 0."""
    shares = []
    for label in (1, 0):
        own = [r for r, y in zip(rows, labels) if y == label]
        counts = 1 + np.bincount(np.concatenate([*own, np.zeros(0, np.int32)]), minlength=FEATURES)
        shares.append(np.log(counts / (len(own) + 2)))
    return shares[0] - shares[1]


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, seed: int) -> tuple[np.ndarray, float]:
    """Weights and intercept of the hinge-loss model, one row's dual variable at a time.

    Rows are scaled to a length that does not grow with the text.
    """
    weights, intercept, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    values = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    lengths = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + intercept) - 1
            new = min(max(duals[i] - slope / lengths[i], 0.0), MOST)
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                intercept += step
                duals[i] = new
    return weights, intercept


def fit_quality(labelled: DataFrame, limit: int = LABELLED_ROWS, seed: int = 0) -> QualityModel:
    """Learn from (text, label) rows, label 1 for good; about ``limit`` rows are used.

    One row in five only serves to turn margins into probabilities. Null labels
    are left out and null texts count as empty. Without rows of both classes the
    model gives every text the same score.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = ShapeGrams()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "grams": [grams(t) for t in batch["text"]]})

    sample = bounded_sample(labelled, limit, seed).select("text", F.col("label").cast("int"))
    found = sample.mapInPandas(measure, "label int, grams array<int>").collect()
    found.sort(key=lambda r: (r["label"], r["grams"]))
    rows = [np.array(r["grams"], np.int32) for r in found]
    labels = np.array([r["label"] for r in found], int)
    apart = np.arange(len(rows)) % 5 == 4
    learned = [r for r, a in zip(rows, apart) if not a]
    ratios = count_ratios(learned, labels[~apart])
    weights, intercept = descend(learned, 2 * labels[~apart] - 1, ratios, seed)
    model = QualityModel(weights * ratios, intercept, np.zeros(2))
    margins = model.margins([r for r, a in zip(rows, apart) if a]).reshape(-1, 1)
    model.scale = fit_logistic(margins, labels[apart].astype(float), ridge=0.01)
    return model


def score_quality(rows: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``rows`` with the probability that their text is good; null and empty texts have one too."""
    shipped = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams = ShapeGrams()
        for texts in batches:
            yield pd.Series(shipped.value.scores([grams(t) for t in texts]), dtype=float)

    return rows.withColumn(into, score(F.col(text)))
