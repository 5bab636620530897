"""Score text quality with a generalised additive model with pairwise interactions.

A text is described by a dozen measures of its whole content.  Cyclic
boosting visits the measures in turn and fits one shallow tree each time,
adding its leaf values to that measure's lookup table; pairs of measures
that explain what is left get tables of their own.  A score is then the sum
of a few looked-up numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.texts import map_texts

FEATURES = ["log_length", "word_length", "distinct_words", "repeated_words", "distinct_lines", "upper", "digits",
            "spaces", "stops", "marks", "symbols", "non_ascii", "line_length"]
_UPPER, _DIGITS = np.arange(65, 91), np.arange(48, 58)
_STOPS = np.frombuffer(b".,;:'-", np.uint8)
_MARKS = np.frombuffer(b"!?|*#$%&@~^=+<>{}[]\\/_", np.uint8)


def measures(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all 0 for an empty one."""
    n = len(text)
    if not n:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n_words, letters = max(len(words), 1), max(int(counts[65:91].sum() + counts[97:123].sum()), 1)
    marks = counts[_MARKS].sum()
    return [float(np.log1p(n)), (n - counts[32] - counts[10]) / n_words, len(set(words)) / n_words ** 0.8,
            sum(map(eq, words, words[1:])) / n_words, len(set(lines)) / len(lines), counts[_UPPER].sum() / letters,
            counts[_DIGITS].sum() / n, counts[32] / n, counts[_STOPS].sum() / n_words, marks / n_words,
            counts[_MARKS].max() / n_words, counts[128:].sum() / n, float(np.log1p(n / len(lines)))]


@dataclass
class AdditiveModel:
    """Lookup tables per measure and per pair of measures.

    ``cuts[i]`` are the bin edges of measure i; ``tables[i]`` its values per
    bin; ``pairs`` maps two measures to a table over both bins.
    """

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(c, rows[:, i], side="right") for i, c in enumerate(self.cuts)]
        total = np.full(len(rows), self.intercept)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, penalty: float) -> tuple[np.ndarray, float]:
    """Values per bin of the best shallow tree over ordered bins, and its gain.

    Splits the segment with the largest gain until there are ``leaves``.
    """
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def best(lo: int, hi: int) -> tuple[float, int, int, int]:
        if hi - lo < 2:
            return 0.0, lo, lo, hi
        at = np.arange(lo + 1, hi)
        gain = ((g[at] - g[lo]) ** 2 / (w[at] - w[lo] + penalty) + (g[hi] - g[at]) ** 2 / (w[hi] - w[at] + penalty)
                - (g[hi] - g[lo]) ** 2 / (w[hi] - w[lo] + penalty))
        k = int(gain.argmax())
        return float(gain[k]), int(at[k]), lo, hi

    parts, total = [best(0, len(gradient))], 0.0
    while len(parts) < leaves:
        gain, at, lo, hi = top = max(parts)
        if gain <= 1e-9:
            break
        parts.remove(top)
        parts += [best(lo, at), best(at, hi)]
        total += gain
    values = np.zeros(len(gradient))
    for _, _, lo, hi in parts:
        values[lo:hi] = (g[hi] - g[lo]) / (w[hi] - w[lo] + penalty)
    return values, total


def fit_additive(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_bins: int = 48,
                 n_pairs: int = 6, leaves: int = 3, penalty: float = 2.0) -> AdditiveModel:
    """Fit the model to measures and 0/1 labels by cyclic boosting of the log loss.

    Without both labels there is nothing to learn: the intercept says 1 for
    every text unless all labels are 0.
    """
    n_features = rows.shape[1]
    positive = labels.mean() if len(labels) else 1.0
    if positive in (0.0, 1.0):
        return AdditiveModel(30.0 if positive else -30.0, [np.empty(0)] * n_features, [np.zeros(1)] * n_features, {})
    cuts = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, n_bins + 1)[1:-1])) for i in range(n_features)]
    bins = [np.searchsorted(c, rows[:, i], side="right") for i, c in enumerate(cuts)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    intercept = float(np.log(positive / (1 - positive)))
    raw = np.full(len(labels), intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-raw))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, b in enumerate(bins):
            g, w = residual()
            size = len(tables[i])
            step = rate * _tree(np.bincount(b, g, size), np.bincount(b, w, size), leaves, penalty)[0]
            tables[i] += step
            raw += step[b]

    def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
        """The best cut of the first measure with a cut of the second on each side."""
        g, w = residual()
        shape = len(tables[i]), len(tables[j])
        cell = bins[i] * shape[1] + bins[j]
        grid = np.bincount(cell, g, shape[0] * shape[1]).reshape(shape)
        load = np.bincount(cell, w, shape[0] * shape[1]).reshape(shape)
        first, _ = _tree(grid.sum(1), load.sum(1), 2, penalty)
        values, total = np.zeros(shape), 0.0
        for side in np.unique(first):
            rows_of = first == side
            part, gain = _tree(grid[rows_of].sum(0), load[rows_of].sum(0), 2, penalty)
            values[rows_of] = part
            total += gain
        return values, total

    strongest = sorted(combinations(range(n_features), 2), key=lambda p: -pair_tree(*p)[1])[:n_pairs]
    pairs = {p: np.zeros((len(tables[p[0]]), len(tables[p[1]]))) for p in strongest}
    for _ in range(rounds // 3):
        for (i, j), table in pairs.items():
            step = rate * pair_tree(i, j)[0]
            table += step
            raw += step[bins[i], bins[j]]
    return AdditiveModel(intercept, cuts, tables, pairs)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, measures) of every row."""
    return map_texts(docs, id_col, text_col, [T.StructField("measures", T.ArrayType(T.DoubleType(), False))],
                     lambda texts: [[measures(t) for t in texts]], binary=True)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", max_rows: int = 20_000) -> AdditiveModel:
    """Learn from the labelled documents among ``docs``.

    At most ``max_rows`` labelled rows are used, those whose ids hash
    lowest, so the sample is the same in every run; their measures are what
    the driver collects.  Rows with a null id or label teach nothing.
    """
    chosen = (labels.select(labels[id_col].alias("_id"), labels[label_col].cast("double").alias("_label"))
              .where("_id IS NOT NULL AND _label IS NOT NULL")
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    taught = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text")).join(F.broadcast(chosen), "_id")
    found = (map_texts(taught.withColumn("_key", F.struct("_id", "_label")), "_key", "_text",
                       [T.StructField("measures", T.ArrayType(T.DoubleType(), False))],
                       lambda texts: [[measures(t) for t in texts]], binary=True)
             .select("doc_id._id", "doc_id._label", "measures").toPandas().sort_values("_id", kind="stable"))
    rows = np.array(found["measures"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_additive(rows, (found["_label"].to_numpy(dtype=float) >= 0.5).astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row; 1 means that the text looks like the documents labelled 1.

    Repeated rows get equal scores; empty and null texts are scored by
    their measures, which are all 0.
    """
    return map_texts(docs, id_col, text_col, [T.StructField("score", T.DoubleType(), False)],
                     lambda texts: [model.score(np.array([measures(t) for t in texts]).reshape(-1, len(FEATURES))).tolist()],
                     binary=True)


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` whose texts score at least ``threshold``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t or b"") for t in texts]).reshape(-1, len(FEATURES))))

    return docs.where(score(docs[text_col].cast("string").cast("binary")) >= threshold)
