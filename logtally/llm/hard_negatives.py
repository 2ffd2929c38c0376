"""Hard negatives: rows of another label that score just below an anchor's positives.

The anchors are taken in groups of bounded size, and every group is searched for in all
rows, which stay where they are. A task indexes its rows by dimension, without those that
the norms of what is left of a row and of an anchor show to be worth less than the least
score asked for. Scores add up over the indexed dimensions, rows that cannot reach that
score any more are dropped, and the rest of the others' dimensions follows. The search
starts right below the top of each window of scores and goes lower until it is full. What
the tasks find is small, and Spark merges it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.tables import stored
from logtally.shipping import ship_by_value

ship_by_value(__name__)

GROUP = 10_000
"""Anchors sent to all tasks at once."""

ROWS, ANCHORS = 8192, 256
"""Rows and anchors whose scores are held at once."""

STRIPE = 8
"""Dimensions that share a posting list."""

SHARES = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
"""How far down its window a search goes, step by step."""


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Whole numbers ``floor(scale * x)``; short vectors end in zeros, long ones are cut to ``width``."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    inside = place < width
    out[row[inside], place[inside]] = np.floor(scale * vectors.flatten().to_numpy()[inside])
    return out


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of every vector without its first 0, 1, 2 ... stripes."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STRIPE), axis=1)
    rests = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([rests, np.zeros((len(vectors), 1))]))


class Index:
    """Rows by stripes of dimensions, for anchors that ask for scores from ``least`` on."""

    def __init__(self, rows: np.ndarray, rests: np.ndarray, anchor_rests: np.ndarray, least: float):
        enough = rests * anchor_rests.max(axis=0) + 1 >= least
        depth = np.where(enough.all(axis=1), enough.shape[1] - 1, enough.argmin(axis=1))
        self.order = np.argsort(-depth, kind="stable")
        self.depth, self.rows, self.rests = depth[self.order], rows[self.order], rests[self.order]

    def scores(self, anchors: np.ndarray, anchor_rests: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Score of every anchor and row, minus infinity where it is surely under the anchor's ``least``."""
        total = np.zeros((len(anchors), len(self.rows)), anchors.dtype)
        stripes = range(0, anchors.shape[1], STRIPE)
        held = [int(np.searchsorted(-self.depth, -n, "left")) for n in range(len(stripes))]
        for first, many in zip(stripes, held):
            part = slice(first, first + STRIPE)
            total[:, :many] += anchors[:, part] @ self.rows[:many, part].T
        possible = total + anchor_rests[:, self.depth] * self.rests[np.arange(len(self.depth)), self.depth] + 1 >= least[:, None]
        open_rows = possible.any(axis=0)
        for first, many in zip(stripes, held):
            rest = many + np.flatnonzero(open_rows[many:])
            if len(rest):
                part = slice(first, first + STRIPE)
                total[:, rest] += anchors[:, part] @ self.rows[rest, part].T
        out = np.empty_like(total)
        out[:, self.order] = np.where(possible, total, -np.inf)
        return out


class Anchors(NamedTuple):
    """A group of anchors; each has windows of scores from ``floors`` to ``tops``, both included."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tops: np.ndarray
    floors: np.ndarray


class Windows:
    """The best ``most`` rows found so far in every window of every anchor."""

    def __init__(self, anchors: Anchors, most: int, same_label: bool):
        self.anchors, self.most, self.same_label = anchors, most, same_label
        self.rests = rest_norms(anchors.vectors)
        shape = (*anchors.tops.shape, most)
        self.scores, self.ids = np.full(shape, -np.inf), np.zeros(shape, np.int64)
        self.reached = np.full(anchors.tops.shape, np.inf)

    def _take(self, window: int, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merges found rows into one window of their anchors; higher scores first, then lower ids."""
        touched = np.unique(anchor)
        old = np.repeat(touched, self.most)
        anchor = np.concatenate([old, anchor])
        ids = np.concatenate([self.ids[touched, window].ravel(), ids])
        scores = np.concatenate([self.scores[touched, window].ravel(), scores])
        order = np.lexsort((ids, -scores, anchor))
        anchor = anchor[order]
        place = np.arange(len(order)) - np.searchsorted(anchor, anchor)
        first = place < self.most
        order, anchor, place = order[first], anchor[first], place[first]
        self.scores[anchor, window, place], self.ids[anchor, window, place] = scores[order], ids[order]

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Takes what belongs into the windows from a block of rows."""
        rests = rest_norms(rows)
        highest = rests[:, 0].max() * self.rests[:, :1] + 1
        tops, floors = np.minimum(self.anchors.tops, highest), np.maximum(self.anchors.floors, -highest)
        for first in range(0, len(self.anchors.ids), ANCHORS):
            part = np.arange(first, min(first + ANCHORS, len(self.anchors.ids)))
            above = tops[part] + 1
            for share in SHARES:
                worst = self.scores[part, :, -1]
                low = np.maximum(np.where(worst > -np.inf, worst, np.ceil(tops[part] - share * (tops[part] - floors[part]))),
                                 floors[part])
                asked = (low < above) & (floors[part] <= tops[part])
                wanted = asked.any(axis=1)
                if not wanted.any():
                    break
                least = np.where(asked, low, np.inf).min(axis=1)
                self._search(part[wanted], low[wanted], above[wanted], least[wanted], ids, labels, rows, rests)
                above = np.minimum(above, low)

    def _search(self, part, low, above, least, ids, labels, rows, rests) -> None:
        own = self.rests[part]
        exact = np.float32 if own[:, 0].max() * rests[:, 0].max() < 1 << 23 else np.float64
        scores = Index(rows.astype(exact), rests, own, least.min()).scores(
            self.anchors.vectors[part].astype(exact), own, least)
        fits = ((self.anchors.labels[part][:, None] == labels) == self.same_label) & (self.anchors.ids[part][:, None] != ids)
        scores = np.where(fits, scores, -np.inf)
        for window in range(low.shape[1]):
            anchor, row = np.nonzero((scores >= low[:, window, None]) & (scores < above[:, window, None]))
            if len(anchor):
                self._take(window, part[anchor], ids[row], scores[anchor, row].astype(float))

    def found(self) -> pa.RecordBatch:
        """``(anchor, window, id, score)`` with the anchors' numbers in the group."""
        anchor, window, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.astype(np.int32)), pa.array(window.astype(np.int32)), pa.array(self.ids[anchor, window, place]),
             pa.array(self.scores[anchor, window, place].astype(np.int64))], ["anchor", "window", "id", "score"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of several batches together, about ``ROWS`` at a time."""
    held, count = [], 0
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            held.append(batch.slice(first, ROWS))
            count += len(held[-1])
            if count >= ROWS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def best_in_windows(rows: DataFrame, anchors: Anchors, most: int, same_label: bool, scale: float) -> DataFrame:
    """The best ``most`` of all rows in each window: ``(anchor, window, id, score, place)``, places from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(anchors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(Anchors(*shared.value), most, same_label)
        for block in _blocks(batches):
            ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
            vectors = matrix(block.column("vector").combine_chunks(), windows.anchors.vectors.shape[1], scale)
            windows.search(ids, labels, vectors)
        yield windows.found()

    found = rows.mapInArrow(search, "anchor int, window int, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: float = 256) -> DataFrame:
    """For the rows that meet the condition ``anchors``: near rows of another label, for each positive.

    Scores are inner products of the whole numbers ``floor(scale * x)``, exact up to 2**53. The positives of an anchor are the
    ``positives`` other rows of its label that score highest. The negatives of a positive are the first
    ``negatives`` rows of other labels that score at most as high as it, but at least ``percent`` percent of it.
    Among equal scores the lower id comes first. Returns ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)``, with ranks from 1; there are fewer rows where fewer rows fit.

    Rows with a null id, label or vector and those with a null or non-finite component take no
    part. A component that a vector lacks counts as 0. Rows that repeat an id are rows of their own, but never partners of
    an anchor with the same id.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull()
    clean = rows.where(known & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), vector.alias("vector"),
        anchors.alias("is_anchor"))
    chosen, others = clean.where("is_anchor").drop("is_anchor"), clean.drop("is_anchor")
    groups = 1 + chosen.count() // GROUP
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], shape)
    for group in range(groups):
        table = chosen.where(F.pmod(F.xxhash64("id", "vector"), F.lit(groups)) == group).toArrow()
        if not len(table):
            continue
        vectors = table["vector"].combine_chunks()
        width = max(1, int(vectors.value_lengths().to_numpy().max()))
        own = Anchors(table["id"].to_numpy(), table["label"].to_numpy(), matrix(vectors, width, scale),
                      np.full((len(table), 1), np.inf), np.full((len(table), 1), -np.inf))
        near = best_in_windows(others, own, positives, True, scale).toArrow()
        at = near["anchor"].to_numpy(), near["place"].to_numpy() - 1
        tops = np.full((len(table), positives), -1, np.int64)
        tops[at] = near["score"].to_numpy()
        missing = np.ones(tops.shape, bool)
        missing[at] = False
        floors = np.where(missing, tops + 1, -(-percent * tops // 100))
        found = best_in_windows(others, own._replace(tops=tops.astype(float), floors=floors.astype(float)), negatives, False, scale)
        pairs = spark.createDataFrame(pa.table({
            "anchor": near["anchor"], "anchor_id": pa.array(own.ids[at[0]]), "window": pa.array(at[1].astype(np.int32)),
            "positive_id": near["id"], "positive_score": near["score"]}))
        result = result.union(stored(found.join(pairs, ["anchor", "window"]).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    return result
