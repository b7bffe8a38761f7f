"""Document quality by a generalised additive model with pairwise interactions.

Each document is described by a few numbers (length, symbols, repeats, function words).
Every number is cut into quantile bins and owns a lookup table of one value per bin; the
strongest pairs of numbers own a table over their coarser bins. Training cycles over the
features, fitting one shallow tree at a time to the current gradient and adding its leaf
values to that feature's table. A score is the logistic of a sum of looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparkwright.llm.labelled import TRAINING_ROWS, held_out, training_documents
from sparkwright.llm.words import ALL_STOP_WORDS
from sparkwright.sources.tables import read_table

FEATURES = ["words", "word_length", "longest_word", "distinct_words", "repeated_words", "stop_words", "lines",
            "distinct_lines", "symbols", "punctuation", "digits", "capitals", "shouts", "bars", "ended_lines"]
BINS = 32
PAIR_BINS = 8
PAIRS = 5
ROUNDS = 120
PAIR_ROUNDS = 40
LEARNING_RATE = 0.15
LEAF_CUTS = 2
RIDGE = 5.0
THRESHOLD = 0.5

_SYMBOLS = [i for i, c in enumerate(map(chr, range(128))) if c in "#$%&*+/<=>@\\^_`{|}~[]"]
_PUNCTUATION = [ord(c) for c in ".,;:!?'\"()-"]


def features(text: str | None) -> list[float]:
    """The numbers of ``FEATURES`` for one whole text; an empty text has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    count = len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    chars = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    size = max(1, len(text))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=count)
    return [
        float(count), float(lengths.mean()), float(lengths.max()),
        # Vocabulary grows slower than text, so distinct words are set against a power of the count.
        len(set(words)) / count ** 0.8,
        sum(map(eq, words, words[1:])) / count,
        sum(map(ALL_STOP_WORDS.__contains__, words)) / count,
        float(len(lines)), len(set(lines)) / len(lines),
        chars[_SYMBOLS].sum() / size, chars[_PUNCTUATION].sum() / size, chars[48:58].sum() / size,
        chars[65:91].sum() / size, chars[33] / size, chars[124] / size,
        sum(line.rstrip()[-1] in ".!?" for line in lines) / len(lines),
    ]


def feature_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([features(t) for t in texts], dtype=np.float64).reshape(len(texts), len(FEATURES))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; an untrained model gives 0.5 everywhere."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j])]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + RIDGE)


def _tree(gradient: np.ndarray, weight: np.ndarray, cuts: int = LEAF_CUTS) -> np.ndarray:
    """Leaf values per bin of a greedy tree over ordered bins with at most ``cuts`` splits."""
    bounds = [0, len(gradient)]
    g, w = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]
    for _ in range(cuts):
        best = (1e-9, None)
        for low, high in zip(bounds, bounds[1:]):
            at = np.arange(low + 1, high)
            if len(at):
                gains = (_gain(g[at] - g[low], w[at] - w[low]) + _gain(g[high] - g[at], w[high] - w[at])
                         - _gain(g[high] - g[low], w[high] - w[low]))
                best = max(best, (float(gains.max()), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    values = np.empty(len(gradient))
    for low, high in zip(bounds, bounds[1:]):
        values[low:high] = (g[high] - g[low]) / (w[high] - w[low] + RIDGE)
    return values


def _cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a two-way grid into four quadrants: its gain and the values per cell."""
    g, w = np.pad(gradient, ((1, 0), (1, 0))).cumsum(0).cumsum(1), np.pad(weight, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
    quads = [(g, w), (g[-1:] - g, w[-1:] - w), (g[:, -1:] - g, w[:, -1:] - w),
             (g[-1, -1] - g[-1:] - g[:, -1:] + g, w[-1, -1] - w[-1:] - w[:, -1:] + w)]
    gains = sum(_gain(*quad) for quad in quads)[1:-1, 1:-1]
    if not gains.size:
        return 0.0, np.zeros_like(gradient)
    r, c = np.unravel_index(gains.argmax(), gains.shape)
    leaf = [quad[0][r + 1, c + 1] / (quad[1][r + 1, c + 1] + RIDGE) for quad in quads]
    values = np.empty_like(gradient)
    values[:r + 1, :c + 1], values[r + 1:, :c + 1], values[:r + 1, c + 1:], values[r + 1:, c + 1:] = leaf
    return float(gains[r, c]), values


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Boost main effects cyclically, then the ``pairs`` strongest interactions on what is left."""
    if not len(y):
        return AdditiveModel()
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), [_edges(c, BINS) for c in x.T], [],
                          [_edges(c, PAIR_BINS) for c in x.T])
    total = np.full(len(y), model.intercept)
    bins = [np.searchsorted(edges, column) for edges, column in zip(model.edges, x.T)]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    for _ in range(rounds):
        for table, own in zip(model.tables, bins):
            p = 1 / (1 + np.exp(-total))
            step = LEARNING_RATE * _tree(np.bincount(own, y - p, len(table)), np.bincount(own, p * (1 - p), len(table)))
            table += step
            total += step[own]
    coarse = [np.searchsorted(edges, column) for edges, column in zip(model.coarse, x.T)]

    def grid(i: int, j: int) -> tuple[np.ndarray, tuple[float, np.ndarray]]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        p = 1 / (1 + np.exp(-total))
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return cell, _cross(*sums)

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda pair: -grid(*pair)[1][0])[:pairs]
    for _ in range(PAIR_ROUNDS):
        for pair in ranked:
            cell, (_, values) = grid(*pair)
            model.pairs[pair] = model.pairs.get(pair, 0) + LEARNING_RATE * values
            total += LEARNING_RATE * values.ravel()[cell]
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most about ``max_rows`` labelled documents, of which only the numbers reach the driver."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(feature_matrix(batch["text"])), "label": batch["label"]})

    rows = (training_documents(docs, labels, "quality", max_rows)
            .mapInPandas(describe, "x array<double>, label int").toPandas())
    # One order for every run, whatever partition answered first.
    data = np.array([[*x, label] for x, label in zip(rows["x"], rows["label"])]).reshape(-1, len(FEATURES) + 1)
    data = data[np.lexsort(data.T)]
    return fit(data[:, :-1], data[:, -1])


def with_score(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with the chance of good quality of each whole text; null texts count as empty."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(feature_matrix(texts)))

    return docs.withColumn(name, F.pandas_udf(score, DoubleType())("text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and decision of every document, with the fold that training left out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels"))
    return with_score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                          (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``, columns unchanged."""
    name = "_quality_score"
    while name in docs.columns:
        name += "_"
    return with_score(docs, train(docs, labels), name).where(F.col(name) >= threshold).select(docs.columns)
