"""A text quality classifier learned from preference pairs (Bradley-Terry model).

Every document gets a strength ``w . features(text)``. A pair of a good and a
bad document says that the first is preferred; the weights minimise the
logistic loss on the difference of the pair's features. The strength at the
quantile that equals the share of bad documents is the cutoff, and strengths
are mapped to scores from 0 to 1 so that this cutoff scores ``THRESHOLD``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlake.llm.stages import bound_batches
from marketlake.llm.texts import word_hashes

# Score from which on a document is predicted to be good.
THRESHOLD = 0.3

# Labelled documents that the model is fitted on at most; the choice is by hash.
MAX_TRAINING_DOCS = 12_000

# Preference pairs drawn from them.
TRAINING_PAIRS = 60_000

# Characters with a class of their own; each string is one class.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!", "?", "#*$%&|<>", "-_'\"():;/")
_CLASS_COUNT = len(_CLASSES) + 2  # other ASCII characters, and bytes beyond ASCII
_CLASS_OF = np.full(256, _CLASS_COUNT - 1, np.int64)
_CLASS_OF[:128] = _CLASS_COUNT - 2
for _number, _chars in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _chars]] = _number

FEATURE_COUNT = _CLASS_COUNT * (_CLASS_COUNT + 1) + 5


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of character classes and of neighbouring classes, repetition, and length of one text."""
    text = text or b""
    out = np.zeros(FEATURE_COUNT, np.float32)
    if not text:
        return out
    classes = _CLASS_OF[np.frombuffer(text, np.uint8)]
    out[:_CLASS_COUNT] = np.bincount(classes, minlength=_CLASS_COUNT) / len(text)
    pairs = classes[:-1] * _CLASS_COUNT + classes[1:]
    out[_CLASS_COUNT:-5] = np.bincount(pairs, minlength=_CLASS_COUNT**2) / len(text)
    words, lines = text.split(), text.split(b"\n")
    out[-5] = np.log1p(len(text)) / 10
    out[-4] = len(set(words)) / max(1, len(words))
    out[-3] = len(set(lines)) / len(lines)
    out[-2] = len(text) / max(1, len(words)) / 20
    out[-1] = np.log1p(len(lines)) / 10
    np.sqrt(out[:-5], out=out[:-5])
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, the strength at the cutoff and the spread of the strengths."""

    weights: np.ndarray
    cutoff: float
    spread: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of feature rows; the cutoff scores ``THRESHOLD``."""
        shifted = (features @ self.weights - self.cutoff) / self.spread + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = TRAINING_PAIRS, penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit the model on feature rows and their labels by Newton steps on the pairwise logistic loss.

    Without both labels there is no preference: all weights are 0 and every
    document scores ``THRESHOLD``.
    """
    width = features.shape[1] if features.ndim == 2 else FEATURE_COUNT
    weights = np.zeros(width)
    if not good.any() or good.all():
        return QualityModel(weights, 0.0, 1.0)
    features = features.astype(np.float64)
    draw = np.random.default_rng(seed)
    preferred, other = draw.choice(np.flatnonzero(good), pairs), draw.choice(np.flatnonzero(~good), pairs)
    gap = features[preferred] - features[other]
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = penalty * weights - gap.T @ lost / pairs
        curve = (gap * (lost * (1 - lost))[:, None]).T @ gap / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    strengths = features @ weights
    cutoff = float(np.quantile(strengths, 1 - good.mean()))
    return QualityModel(weights, cutoff, max(float(strengths.std()) / 4, 1e-9))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit on the labelled documents: ``labels`` holds doc_id and good (boolean).

    At most ``max_docs`` labels, chosen by hash, are used; that bound also
    makes them small enough to broadcast to the scan of ``docs``. Labels that
    are null or have no document are ignored.
    """
    chosen = (
        labels.filter(F.col("good").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    texts = bound_batches(docs).select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def measure(batches):
        for batch in batches:
            rows = [text_features(text).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"features": rows, "good": batch["good"]})

    rows = texts.mapInPandas(measure, "features binary, good boolean").collect()
    rows.sort()
    features = np.array([np.frombuffer(row.features, np.float32) for row in rows])
    return fit_preferences(features, np.array([row.good for row in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with score (double) and predicted (1 from ``THRESHOLD`` on, else 0).

    Only the text enters the score; null counts as empty, and an empty text
    has a score too. Every row is kept; columns of the same names are replaced.
    """

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores(np.array([text_features(text) for text in texts])))

    scored = bound_batches(docs).withColumn("score", score(F.col("text").cast("binary")))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
