"""Toxicity by a chain of linear classifiers over the words of a text.

The categories are predicted one after another; each model also sees the
probabilities of the earlier ones. Those come, for the training rows, from
models that did not train on the row, so that a later model learns how far an
earlier one can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlestar.llm.shingles import words

BITS = 18
"""Words and their first letters are hashed to so many bits."""
STEM = 4
SELECTED = 2048
"""So many features at most, those that differ most between the classes, enter a model."""
DIFFERENCE = 10.0
"""Least squared difference, in units of its variance, of a feature that enters a model."""
FOLDS = 3
SAMPLE = 20_000
"""About so many labelled documents are trained on, at most."""


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Which hashed words and stems each text has."""
    top = np.uint64(64 - BITS)
    for whole, stems in zip(words(column), words(column, STEM), strict=True):
        yield np.unique(np.concatenate([whole >> top, (~stems) >> top])).astype(np.int32)


@dataclass
class Model:
    """Weights of the hashed features, of the earlier probabilities, and the constant."""

    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def of(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        sums = np.array([self.weights[x].sum() for x in rows])
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.constant, -30, 30)))


def _fit(rows: list[np.ndarray], earlier: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> Model:
    """Logistic regression by full-batch gradient steps, each weight with its own rate."""
    owner, feature = np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate(rows)
    size = 1 << BITS
    positive, total = np.bincount(feature, y[owner], size), np.bincount(feature, minlength=size)
    expected = total * y.mean()
    differ = (positive - expected) ** 2 / (expected * (1 - y.mean()) + 1)
    kept = np.sort(np.argsort(-differ, kind="stable")[:SELECTED])
    kept = kept[differ[kept] >= DIFFERENCE]
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    inside = place[feature] >= 0
    owner, feature = owner[inside], place[feature[inside]]
    w, v, c = np.zeros(len(kept)), np.zeros(earlier.shape[1]), np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))
    seen = np.full(len(kept) + len(v) + 1, 1e-12)
    for _ in range(steps):
        z = np.bincount(owner, w[feature], len(y)) + earlier @ v + c
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        slope = np.concatenate([np.bincount(feature, error[owner], len(w)) + penalty * w, earlier.T @ error + penalty * v, [error.sum()]])
        seen += slope**2
        move = 0.5 * slope / np.sqrt(seen)
        w, v, c = w - move[: len(w)], v - move[len(w) : -1], c - move[-1]
    weights = np.zeros(size)
    weights[kept] = w
    return Model(weights, v, float(c))


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array(list(_features(batch.column("_text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_y"), found], ["_id", "_y", "found"])


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> list[Model]:
    """Train on the documents in ``labels``, which has one 0/1 column per category.

    Labels that are null or have no document take no part. Of more than ``sample``
    labels, about that many are drawn by a hash of the id; only their features
    come to the driver. Returns no models where nothing is labelled.
    """
    labels = labels.dropna(subset=[id_col, *categories]).select(
        F.col(id_col).alias("_id"), F.array(*(F.col(c).cast("double") for c in categories)).alias("_y")
    )
    share = sample / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    # The drawn labels are few, by the bound above: small enough for every task.
    known = texts.join(F.broadcast(drawn), "_id").select("_id", "_y", "_text")
    known = known.mapInArrow(_with_features, "_id long, _y array<double>, found array<int>").toArrow().sort_by("_id")
    if not known.num_rows:
        return []
    rows, y = [x.values.to_numpy() for x in known["found"]], np.array(known["_y"].to_pylist())
    fold = np.random.default_rng(0).integers(0, FOLDS, len(rows))
    models, earlier = [], np.zeros((len(rows), 0))
    for n in range(len(categories)):
        models.append(_fit(rows, earlier, y[:, n]))
        if n + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for k in range(FOLDS):
                train, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                model = _fit([rows[i] for i in train], earlier[train], y[train, n]) if train.size else models[-1]
                unseen[own] = model.of([rows[i] for i in own], earlier[own])
            earlier = np.column_stack([earlier, unseen])
    return models


def _scored(models: list[Model]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = list(_features(batch.column(1))), np.zeros((batch.num_rows, 0))
            for model in models:
                found = np.column_stack([found, model.of(rows, found)])
            found = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(models)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["_id", "_p"])

    return run


def score(docs: DataFrame, models: list[Model], categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and one probability per category, named after it, for every row.

    A null or empty text is scored as one without words. Without models all
    probabilities are null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    if models:
        rows = rows.mapInArrow(_scored(models), "_id long, _p array<double>")
    else:
        rows = rows.select("_id", F.array(*[F.lit(None).cast("double")] * len(categories)).alias("_p"))
    return rows.select(F.col("_id").alias(id_col), *(F.col("_p")[n].alias(c) for n, c in enumerate(categories)))
