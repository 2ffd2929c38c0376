"""Toxicity scores from a chain of linear models.

The judgements of a labels table are predicted one after another. Each model sees the
words of a text and the probabilities that the models before it gave. For training,
those probabilities come from models that did not see the text (out of fold), so a
later model learns how far it can trust them on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import lists, prefer_small_batches
from logtally.llm.words import PUNCTUATION, WHITE_SPACE, SpanHasher, find_words, text_runs
from logtally.shipping import ship_by_value

ship_by_value(__name__)

PREFIX_BYTES = (5, 7)
"""Besides whole words, features are word beginnings of these lengths, for inflected and joined words."""


def word_features(texts: pa.Array, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """Sorted distinct features of every text, in order; a word that comes again is one more."""
    for run in text_runs(texts):
        words = find_words(run, WHITE_SPACE + PUNCTUATION)
        kinds = [hasher(run.data, words.starts, words.ends)]
        kinds += [hasher(run.data, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n)
                  for n in PREFIX_BYTES]
        features = (np.stack(kinds, axis=1) >> np.uint64(33)).astype(np.int32)
        for low, high in zip(words.rows[:-1], words.rows[1:], strict=True):
            distinct, times = np.unique(features[low:high], return_counts=True)
            yield np.union1d(distinct, distinct[times > 1] ^ AGAIN)


AGAIN = np.int32(1 << 30)

SCORED_TOGETHER = 500
"""Texts whose features are held at a time."""


class LinearModel(NamedTuple):
    """Logistic regression on the presence of some features and on given probabilities."""

    features: np.ndarray
    weights: np.ndarray

    @staticmethod
    def inputs(features: np.ndarray, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        table = np.zeros((len(texts), len(features) + earlier.shape[1] + 1))
        for row, text in zip(table, texts, strict=True):
            if len(text):
                at = np.minimum(np.searchsorted(text, features), len(text) - 1)
                row[:len(features)] = text[at] == features
        table[:, len(features):-1] = earlier
        table[:, -1] = 1
        return table

    @classmethod
    def fit(cls, texts: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, width: int,
            penalty: float = 1.0, steps: int = 12) -> LinearModel:
        """Keeps the ``width`` features that tell most about the labels, then fits by Newton's method."""
        features = _telling_features(texts, labels, width)
        x = cls.inputs(features, texts, earlier)
        ridge = np.full(x.shape[1], penalty)
        ridge[-1] = 1e-3
        weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - labels) + ridge * weights
            bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(bend, slope)
            weights -= step
            if np.abs(step).max() < 1e-4:
                break
        return cls(features, weights)

    def probabilities(self, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        margins = self.inputs(self.features, texts, earlier) @ self.weights
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _telling_features(texts: list[np.ndarray], labels: np.ndarray, width: int) -> np.ndarray:
    """Features of three texts or more with the largest likelihood-ratio statistic."""
    lengths = [len(t) for t in texts]
    features, where = np.unique(np.concatenate([*texts, np.empty(0, np.int32)]), return_inverse=True)
    on = np.bincount(where, np.repeat(labels.astype(float), lengths), len(features))
    total = np.bincount(where, minlength=len(features))
    n_on, n = max(1, labels.sum()), max(1, len(labels))
    gain = np.zeros(len(features))
    for seen, size, others in ((on, n_on, total), (total - on, max(1, n - n_on), total)):
        for count, expected in ((seen, others * size / n), (size - seen, (n - others) * size / n)):
            gain += np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0)
    gain[total < 3] = 0
    best = np.argsort(-gain, kind="stable")[:width]
    return np.sort(features[best[gain[best] > 0]])


class ClassifierChain(NamedTuple):
    """One model for each category, in order."""

    models: list[LinearModel]

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray, width: int, folds: int) -> ClassifierChain:
        """``labels`` has a column of 0 and 1 for each category; row order decides the folds."""
        fold = np.arange(len(texts)) % folds
        models, earlier = [], np.empty((len(texts), 0))
        for category in range(labels.shape[1]):
            target = labels[:, category]
            models.append(LinearModel.fit(texts, earlier, target, width))
            if category + 1 < labels.shape[1]:
                unseen = np.empty(len(texts))
                for k in range(folds):
                    rest, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                    model = LinearModel.fit([texts[i] for i in rest], earlier[rest], target[rest], width)
                    unseen[held] = model.probabilities([texts[i] for i in held], earlier[held])
                earlier = np.column_stack([earlier, unseen])
        return cls(models)

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        earlier = np.empty((len(texts), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.probabilities(texts, earlier)])
        return earlier


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        found = list(word_features(batch.column(0), hasher))
        yield pa.RecordBatch.from_arrays(
            [lists(np.concatenate([*found, np.empty(0, np.int32)]), list(map(len, found))), batch.column(1)],
            ["features", "labels"])


def toxicity_model(docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_col: str = "doc_id",
                   text_col: str = "text", most: int = 4000, width: int = 256, folds: int = 3) -> ClassifierChain:
    """Trains a chain on labelled documents.

    ``categories`` names each category, in chain order, with a condition on the labels
    table. At most ``most`` labelled documents are used, picked by a hash of their id.
    """
    flags = F.array(*(F.expr(f"coalesce(int({condition}), 0)") for condition in categories.values()))
    picked = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), flags.alias("labels")).orderBy(
        F.xxhash64("id"), "labels").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    rows = texts.orderBy(F.xxhash64("id")).select("text", "labels").mapInArrow(
        _feature_lists, "features array<int>, labels array<int>").toArrow()
    features = [f.values.to_numpy() for f in rows["features"]]
    return ClassifierChain.fit(features, np.array(rows["labels"].to_pylist(), float).reshape(-1, len(categories)),
                               width, folds)


CATEGORIES = {"poor": "quality = 0", "toxic": "toxic = 1"}
"""Judgements of the labels table; toxicity comes last, so it sees whether a text is junk."""


def toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None, id_col: str = "doc_id",
             text_col: str = "text", threshold: float = 0.5, most: int = 4000) -> DataFrame:
    """All columns of ``docs`` with ``scores`` and ``toxic``.

    ``scores`` has the probability of every category in chain order; ``toxic`` is true
    where that of the last one is above ``threshold``. Columns of these names are
    replaced. A null text counts as empty, repeated rows score alike, and without any
    labelled document nothing is toxic.
    """
    prefer_small_batches(docs.sparkSession)
    chain = docs.sparkSession.sparkContext.broadcast(
        toxicity_model(docs, labels, categories or CATEGORIES, id_col, text_col, most))

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for texts in columns:
            found = [np.empty((0, len(chain.value.models)))]
            for at in range(0, len(texts), SCORED_TOGETHER):
                found.append(chain.value.probabilities(list(word_features(texts[at:at + SCORED_TOGETHER], hasher))))
            found = np.concatenate(found)
            yield lists(found.ravel(), [found.shape[1]] * len(texts))

    return docs.withColumn("scores", F.arrow_udf(score, "array<double>")(text_col)).withColumn(
        "toxic", F.element_at("scores", -1) > threshold)
