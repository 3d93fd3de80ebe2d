"""A quality classifier for documents: a generalised additive model with
pairwise interactions.

Every feature is cut into bins. Boosting goes round the features and fits a
shallow tree on each in turn, so that the model is one lookup table per
feature; the pairs of features that explain most of what remains get a table
over both. A score is the sum of looked-up values, computed for whole batches
by adding table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled documents that the model is fitted on, at most; those with the
#: smallest hashes of their id are taken.
TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 120
PAIRS = 4
PAIR_ROUNDS = 40
RATE = 0.2
PENALTY = 1.0

FEATURES = ("log_words", "word_length", "distinct_words", "repeated_next", "upper_words", "capital_words",
            "marks_per_word", "symbol_share", "bar_share", "exclamation_share", "digit_share",
            "line_words", "repeated_lines", "end_marks", "short_words")


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text; a null or blank one has zeros."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split("\n") if line.strip()]
    count = text.count
    letters = sum(map(len, words))
    symbols = sum(map(count, "#*$%&<>@^~=+"))
    stops, commas, bars, shouts = count("."), count(","), count("|"), count("!")
    return [
        np.log1p(n), letters / n, len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n,
        (stops + commas) / n, symbols / n, bars / n, shouts / n,
        sum(map(count, "0123456789")) / letters,
        n / len(lines), 1 - len(set(lines)) / len(lines), (stops + shouts + count("?")) / len(lines),
        sum(len(w) < 3 for w in words) / n,
    ]


def features(text: Column | str) -> Column:
    """The measures of :func:`text_features` as ``array<double>``."""
    @F.arrow_udf("array<double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))
    return of_texts(text)


@dataclass
class AdditiveModel:
    """Bin borders and lookup tables; a pair's table is indexed by both bins."""
    borders: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, x[:, k], side="right") for k, b in enumerate(self.borders)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for i, j, table in self.pairs:
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _halves(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins in two."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    worth = lambda a, b: a * a / (b + PENALTY)
    gain = worth(g[:-1], h[:-1]) + worth(g[-1] - g[:-1], h[-1] - h[:-1]) - worth(g[-1], h[-1])
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def shallow_tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of ``depth`` cuts along one feature."""
    gain, cut = _halves(grad, hess) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(grad), grad.sum() / (hess.sum() + PENALTY))
    return np.concatenate([shallow_tree(grad[:cut], hess[:cut], depth - 1),
                           shallow_tree(grad[cut:], hess[cut:], depth - 1)])


def pair_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a grid of bins in four."""
    def corners(a: np.ndarray) -> np.ndarray:
        c = a.cumsum(0).cumsum(1)
        top, left, all_ = c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        inner = c[:-1, :-1]
        return np.stack([inner, top - inner, left - inner, all_ - top - left + inner])
    if min(grad.shape) < 2:
        return 0.0, np.zeros_like(grad)
    g, h = corners(grad), corners(hess)
    gain = (g * g / (h + PENALTY)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = g[:, i, j] / (h[:, i, j] + PENALTY)
    out = np.empty_like(grad)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the model to features and 0/1 labels.

    Without rows every score is 0.5; with one label, near that label.
    """
    if not len(x):
        return AdditiveModel([np.empty(0)] * len(FEATURES))
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    model = AdditiveModel(borders, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    bins, sizes = model.bins(x), [len(b) + 1 for b in borders]
    model.tables = [np.zeros(n) for n in sizes]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, n in enumerate(sizes):
            grad, hess = slopes()
            step = RATE * shallow_tree(np.bincount(bins[:, k], grad, n), np.bincount(bins[:, k], hess, n))
            model.tables[k] += step
            total += step[bins[:, k]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        grad, hess = slopes()
        cell, shape = bins[:, i] * sizes[j] + bins[:, j], (sizes[i], sizes[j])
        return pair_tree(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (grad, hess)))

    every = [(i, j) for i in range(len(sizes)) for j in range(i)]
    best = sorted(every, key=lambda p: -grid(*p)[0])[:PAIRS]
    model.pairs = [(i, j, np.zeros((sizes[i], sizes[j]))) for i, j in best]
    for _ in range(PAIR_ROUNDS):
        for i, j, table in model.pairs:
            step = RATE * grid(i, j)[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def train(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to documents (``doc_id, text``) with ``labels``
    (``doc_id, label`` of 0 or 1; others are ignored).

    Only the features of at most ``training_rows`` labelled documents reach
    the driver. Their labels, no more than that, are sent to every task, so texts
    are not shuffled. Repeated ids count as often as they match.
    """
    chosen = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
            .select("doc_id", "label", features("text").alias("x"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label", "x").limit(training_rows).toPandas())
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["label"].to_numpy(float))


def score(text: Column | str, model: AdditiveModel) -> Column:
    """Probability (0 to 1) that a text has label 1; null counts as empty."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        x = np.array([text_features(t.as_py()) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pa.array(model.score(x))
    return scores(text)
