"""Document quality scores learned from preference pairs.

A Bradley-Terry model gives every document a worth ``w . x`` over surface features of
its text, so that P(a is preferred to b) = sigmoid(w . (x_a - x_b)). Pairs of a
labelled good and a labelled poor document are the preferences; ``w`` minimises the
logistic loss on their feature differences. Only differences of worth carry meaning,
so the cut is a quantile: as large a share of the labelled documents falls below it
as is labelled poor. Worths are reported as a score between 0 and 1 that has the cut
at ``CUT_SCORE``.

At most ``MAX_LABELLED`` labelled documents are used to fit (those with the smallest
hash of their id); scoring reads every text whole. Null texts score like empty ones.
Without a labelled good and a labelled poor document every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns
from voltaframe.llm.word_hashes import SPACE_SEPARATED, text_arrays, window_hashes

MAX_LABELLED = 20_000
PAIRS = 200_000
# Pairs whose features are in memory at once.
COMPARED_TOGETHER = 10_000
CUT_SCORE = 0.3
RIDGE = 1e-3

# Bytes that are counted together; each class gives its share of the text.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",",
    b"!?",
    b"|",
    b"#*$%&",
    b"<>{}[]()=/\\_~^+@",
    b":;\"'`-",
]


def features(data: np.ndarray) -> np.ndarray:
    """Surface features of a text; all are shares or logarithms, so length alone says little."""
    counts = np.bincount(data, minlength=256)
    size = max(len(data), 1)
    shares = [counts[list(c)].sum() / size for c in BYTE_CLASSES]
    starts, ends = SPACE_SEPARATED.bounds(data)
    words = SPACE_SEPARATED.hashes(data, starts, ends)
    n = max(len(words), 1)
    lengths = ends - starts
    repeats = np.unique(words, return_counts=True)[1] if len(words) else np.zeros(1)
    windows = window_hashes(words, 4)
    lines = np.flatnonzero(data == 10)
    out = [
        np.log1p(len(words)),
        lengths.sum() / n / 10,
        float((lengths > 12).sum()) / n,
        float((lengths < 3).sum()) / n,
        len(repeats) / n,
        repeats.max() / n,
        1 - len(np.unique(windows)) / max(len(windows), 1),
        np.log1p(len(words) / (len(lines) + 1)),
        float(len(words) < 20),
        float(len(words) < 50),
    ]
    ratios = np.array([*shares, *out], np.float64)
    return np.concatenate([ratios, np.sqrt(ratios), ratios > 0, [1.0]])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the worth at which documents are cut."""

    weights: np.ndarray
    cut: float
    scale: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 with the cut at CUT_SCORE."""
        worth = np.clip((x @ self.weights - self.cut) / self.scale, -30, 30)
        return 1 / (1 + np.exp(-worth) * (1 - CUT_SCORE) / CUT_SCORE)


def fit_preferences(x: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel | None:
    """Fit the model on documents with a boolean label."""
    better, worse = x[good], x[~good]
    if not len(better) or not len(worse):
        return None
    rng = np.random.default_rng(seed)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    n = min(PAIRS, 50 * max(len(better), len(worse)))
    first, second = rng.integers(len(better), size=n), rng.integers(len(worse), size=n)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        gradient, curvature = -RIDGE * w, RIDGE * np.eye(len(w))
        for low in range(0, n, COMPARED_TOGETHER):
            block = slice(low, low + COMPARED_TOGETHER)
            pairs = (better[first[block]] - worse[second[block]]) / spread
            p = 1 / (1 + np.exp(np.clip(pairs @ w, -30, 30)))
            gradient += pairs.T @ p / n
            curvature += (pairs * (p * (1 - p))[:, None]).T @ pairs / n
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w = w / spread
    worth = x @ w
    return QualityModel(w, float(np.quantile(worth, 1 - good.mean())), float(max(1.0, worth.std() / 4)))


def _feature_column(docs: DataFrame, text: str) -> DataFrame:
    def start() -> Compute:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            return [pa.array([features(t) for t in text_arrays(column)], pa.list_(pa.float64()))]

        return compute

    return add_columns(docs, StructType([StructField("features", ArrayType(DoubleType()))]), start)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text") -> QualityModel | None:
    """Fit on labelled documents; rows of ``labels`` without a label are ignored."""
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.max(label).cast("boolean").alias("good"))
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(MAX_LABELLED)
    )
    rows = docs.select(id_column, text).join(F.broadcast(chosen), id_column)
    sample = _feature_column(rows, text).select(id_column, "good", "features").toArrow().sort_by(id_column)
    if not len(sample):
        return None
    x = np.stack(sample["features"].to_numpy())
    return fit_preferences(x, sample["good"].to_numpy().astype(bool))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score of each text; documents at or above CUT_SCORE pass the cut."""

    def start() -> Compute:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            if model is None:
                return [pa.array([0.5] * len(column), pa.float64())]
            x = [features(t) for t in text_arrays(column)]
            return [pa.array(model.scores(np.stack(x)) if x else [], pa.float64())]

        return compute

    return add_columns(docs, StructType([StructField(score, DoubleType())]), start)
