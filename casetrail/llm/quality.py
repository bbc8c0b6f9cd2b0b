"""A text quality classifier that stays readable: a sum of lookup tables.

The model is a generalised additive model with pairwise interactions. Each
feature is cut into bins. Shallow trees, grown on one feature at a time in turn,
are added up into one table per feature; then trees over the pairs of features
that explain most of what is left go into two-way tables. A score is the sum of
the table entries of a document's bins, put through the logistic function.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.llm.columns import with_batch_columns
from casetrail.llm.wordhash import SPACE_SEPARATORS, split_words, text_buffer

#: Labelled rows used for fitting, at most; chosen by a hash of doc_id.
MAX_TRAINING_ROWS = 20_000

_KINDS = {
    "upper": range(65, 91), "digit": range(48, 58), "symbol": [c for c in b"#$%&*+/<=>@[\\]^_`{|}~"],
    "stop": b".,;:", "shout": b"!?", "line": b"\n", "control": [*range(0, 9), *range(14, 32), 127], "non_ascii": range(128, 256),
}
FEATURES = (*_KINDS, "log_words", "word_length", "long_words", "repeated_next", "distinct")


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; all 0 for a null or empty text."""
    data, offsets = text_buffer(column)
    words = split_words(data, offsets, SPACE_SEPARATORS)
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.diff(words.first)
    at_least_one = np.maximum(n_words, 1)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

    columns = []
    for kind in _KINDS.values():
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(per_text(table[data], offsets) / n_bytes)
    lengths = words.ends - words.starts
    text = np.repeat(np.arange(len(n_words)), n_words)
    same_text = text[1:] == text[:-1]
    repeated = np.concatenate(([False], (words.hashes[1:] == words.hashes[:-1]) & same_text))[: len(text)]
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
    columns += [np.log1p(n_words), per_text(lengths, words.first) / at_least_one, per_text(lengths > 20, words.first) / at_least_one,
                per_text(repeated, words.first) / at_least_one, per_text(fresh, words.first) / at_least_one]
    return np.column_stack(columns).astype(np.float64)


class AdditiveModel(NamedTuple):
    """Bin edges and score tables; ``score`` needs nothing else."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(self.edges)]
        total = np.full(len(features), self.intercept)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for a, b, table in self.pairs:
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, int]:
    """Gain and place of the best cut of binned gradient sums."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    if not len(left_g):
        return 0.0, 0
    gain = left_g**2 / (left_w + smooth) + (total_g - left_g) ** 2 / (total_w - left_w + smooth) - total_g**2 / (total_w + smooth)
    return float(gain.max()), int(gain.argmax()) + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float, depth: int = 2) -> np.ndarray:
    """A tree over one feature's bins, as the value it gives each bin."""
    gain, cut = _best_cut(gradient, weight, smooth)
    if depth == 0 or gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + smooth))
    return np.concatenate([_shallow_tree(gradient[s], weight[s], smooth, depth - 1) for s in (slice(0, cut), slice(cut, None))])


def _side_gains(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """For each row of sums, what the best cut of its columns explains."""
    left_g, left_w = np.cumsum(gradient, 1), np.cumsum(weight, 1)
    right_g, right_w = left_g[:, -1:] - left_g, left_w[:, -1:] - left_w
    return (left_g**2 / (left_w + smooth) + right_g**2 / (right_w + smooth)).max(1)


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The cut of one feature that is best once the other is cut on each side; the gain and each cell's value."""
    best = (0.0, np.zeros_like(gradient))
    for axis in (0, 1):
        g, w = (gradient, weight) if axis == 0 else (gradient.T, weight.T)
        upper_g, upper_w = np.cumsum(g, 0), np.cumsum(w, 0)
        gains = _side_gains(upper_g, upper_w, smooth) + _side_gains(upper_g[-1] - upper_g, upper_w[-1] - upper_w, smooth)
        cut = int(gains.argmax()) + 1
        if gains.max() > best[0]:
            value = np.zeros_like(g)
            for side in (slice(0, cut), slice(cut, None)):
                value[side] = _shallow_tree(g[side].sum(0), w[side].sum(0), smooth, 1)
            best = (float(gains.max()), value if axis == 0 else value.T)
    return best


def fit_additive_model(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pair_rounds: int = 40,
                       n_pairs: int = 6, rate: float = 0.15, smooth: float = 5.0) -> AdditiveModel:
    """Fit by cyclic boosting: each round adds one small tree per feature, in turn."""
    labels = labels.astype(float)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
    intercept = float(np.log(share / (1 - share)))
    n_features = features.shape[1]
    if not len(labels):
        return AdditiveModel(intercept, [np.empty(0)] * n_features, [np.zeros(1)] * n_features, [])
    edges = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for own, table in zip(binned, tables):
            gradient, weight = slopes()
            step = rate * _shallow_tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)), smooth)
            table += step
            total += step[own]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(tables[a]), len(tables[b]))
        cell = binned[a] * shape[1] + binned[b]
        gradient, weight = slopes()
        return cell, *(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight))

    gains = {(a, b): _pair_tree(*cells(a, b)[1:], smooth)[0] for a, b in combinations(range(n_features), 2)}
    pairs = [(a, b, np.zeros((len(tables[a]), len(tables[b])))) for a, b in sorted(gains, key=gains.get, reverse=True)[:n_pairs]]
    for _ in range(pair_rounds):
        for a, b, table in pairs:
            cell, gradient, weight = cells(a, b)
            step = rate * _pair_tree(gradient, weight, smooth)[1]
            table += step
            total += step.ravel()[cell]
    return AdditiveModel(intercept, edges, tables, pairs)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on ``labels`` (doc_id, quality) and the texts of ``documents``.

    At most ``max_rows`` labelled rows are used, the first by a hash of their
    id; rows with a null label or id are left out, and of repeated ids every
    row counts. Without labelled documents every score is 0.5.
    """
    # The bound also makes the broadcast safe.
    chosen = labels.select("doc_id", "quality").na.drop().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def features(part: pa.RecordBatch) -> list:
        return [list(text_features(part.column("text")))]

    field = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = with_batch_columns(texts, ["text"], field, features).select("features", "quality").toArrow()
    table = np.array(rows.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(table, np.asarray(rows.column("quality"), float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without words. Input columns
    of the same names are replaced.
    """
    fields = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def score(part: pa.RecordBatch) -> list:
        scores = shared.value.score(text_features(part.column("text")))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_batch_columns(documents, ["text"], fields, score)
