"""Benchmark passages inside training texts, found with spaced seeds.

A seed is a hash of the words at fixed places of a window; the places between them
are ignored, so a changed word there does not hide the passage. Seeds of texts and of
benchmark items are joined, and every hit is checked word by word along its diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import hash_bits, lists, may_hold, prefer_small_batches, stored
from logtally.llm.words import PUNCTUATION, WHITE_SPACE, SpanHasher, find_words, join_hashes, text_runs
from logtally.shipping import ship_by_value

ship_by_value(__name__)

MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7), (0, 1, 4, 7, 8))
"""Places of the compared words in each seed's window."""

MARGIN = 32
"""Words kept on either side of a hit for the check around it."""


def _word_hashes(texts: pa.Array, hasher: SpanHasher) -> Iterator[np.ndarray]:
    for run in text_runs(texts):
        words = find_words(run, WHITE_SPACE + PUNCTUATION)
        hashes = hasher(run.data, words.starts, words.ends)
        for low, high in zip(words.rows[:-1], words.rows[1:], strict=True):
            yield hashes[low:high]


def _seeds(hashes: np.ndarray, masks) -> Iterator[tuple[int, np.ndarray]]:
    for number, places in enumerate(masks):
        yield number, join_hashes(hashes, list(places)) ^ np.uint64(number)


def _item_words(masks):
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            words = list(_word_hashes(batch.column(1), hasher))
            seeds = [np.concatenate([s for _, s in _seeds(w, masks)]) for w in words]
            places = [np.concatenate([np.arange(len(s)) for _, s in _seeds(w, masks)]) for w in words]
            join = lambda parts: np.concatenate([*parts, np.empty(0, np.uint64)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists(join(words), list(map(len, words))),
                 lists(join(seeds), list(map(len, seeds))), lists(join(places), list(map(len, places)))],
                ["item", "item_words", "seeds", "places"])
    return items


def _hit_regions(masks, listed: np.ndarray, margin: int):
    """Regions of every text around windows whose seed may be one of an item."""
    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            rows, firsts, words, seeds, places = [], [], [], [], []
            at = 0
            for run in text_runs(batch.column(1)):
                found = find_words(run, WHITE_SPACE + PUNCTUATION)
                hashes = hasher(run.data, found.starts, found.ends)
                hits = []
                for _, seed in _seeds(hashes, masks):
                    place = np.flatnonzero(may_hold(listed, seed))
                    hits.append((place, seed[place]))
                place = np.concatenate([p for p, _ in hits])
                seed = np.concatenate([s for _, s in hits])
                order = np.argsort(place, kind="stable")
                place, seed = place[order], seed[order]
                row = np.searchsorted(found.rows, place, "right") - 1
                cuts = np.flatnonzero((np.diff(place) > margin) | (np.diff(row) > 0)) + 1
                for low, high in zip([0, *cuts], [*cuts, len(place)], strict=True):
                    if low == high:
                        continue
                    first = max(found.rows[row[low]], place[low] - margin)
                    last = min(found.rows[row[low] + 1], place[high - 1] + margin)
                    rows.append(at + row[low])
                    firsts.append(first - found.rows[row[low]])
                    words.append(hashes[first:last])
                    seeds.append(seed[low:high])
                    places.append(place[low:high] - first)
                at += len(run.offsets) - 1
            join = lambda parts: np.concatenate([*parts, np.empty(0, np.uint64)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(firsts, pa.int64()),
                 lists(join(words), list(map(len, words))), lists(join(seeds), list(map(len, seeds))),
                 lists(join(places), list(map(len, places)))], ["id", "first", "words", "seeds", "places"])
    return regions


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int, percent: int) -> tuple[int, int, int]:
    """``(matches, start, end)`` of the aligned stretch with most matches, at least ``percent`` of them equal.

    Word ``i`` of the item lies against word ``i + shift`` of the text.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    same = item[low:high] == text[low + shift:high + shift]
    score = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    gain = score - np.minimum.accumulate(score)
    end = int(gain.argmax())
    start = int(score[:end + 1].argmin())
    return int(same[start:end].sum()), low + shift + start, low + shift + end


def _check(least: int, percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, counts, starts, ends = [], [], [], []
            columns = [batch.column(name) for name in ("words", "item_words", "shift", "first")]
            for i, (words, item, shift, first) in enumerate(zip(*columns, strict=True)):
                item = item.values.to_numpy()
                count, start, end = best_stretch(words.values.to_numpy(), item, shift.as_py(), percent)
                if count >= min(least, len(item) * percent / 100):
                    keep.append(i)
                    counts.append(count)
                    starts.append(first.as_py() + start)
                    ends.append(first.as_py() + end)
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("item"), pa.array(counts, pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["id", "item", "matches", "start", "end"])
    return check


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", least: int = 12,
                       percent: int = 70, masks=MASKS, margin: int = MARGIN, filter_bits: int = 23) -> DataFrame:
    """Benchmark items that occur in texts, also with some words changed.

    Returns ``(doc_id, item_id, n_matches, first_word, last_word)``, one row for each
    text and item: the equal words of the longest overlap and the words of the text it
    spans (from 0, end exclusive). An overlap has at least ``percent`` percent equal
    words and ``least`` of them (for shorter items, ``percent`` percent of the item).
    Words are separated by ASCII white space and punctuation and compared in lower case.

    Null, empty and clean texts have no row, nor have rows with a null id. Repeated rows
    count once. Items with fewer words than the shortest seed window cannot be told from
    common phrases and are never reported. Executors hold ``2**filter_bits`` bits of seeds;
    with many more seeds than that the filter passes more hits, and the join still decides.
    """
    prefer_small_batches(docs.sparkSession)
    items = stored(benchmark.select(F.col(item_col).cast("long").alias("item"), F.lower(item_text_col).alias("text"))
                   .where("item IS NOT NULL AND text IS NOT NULL")
                   .mapInArrow(_item_words(masks), "item long, item_words array<long>, seeds array<long>, places array<long>"),
                   "items")
    item_seeds = items.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place")).distinct()
    listed = hash_bits("seed", filter_bits, item_seeds)
    regions = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text")).where("id IS NOT NULL")
        .mapInArrow(_hit_regions(masks, listed, margin),
                    "id long, first long, words array<long>, seeds array<long>, places array<long>"), "regions")
    hits = regions.select("id", "first", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "id", "first", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    lines = hits.join(item_seeds, "seed").select(
        "id", "first", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    checked = (lines.join(regions.select("id", "first", "words"), ["id", "first"])
               .join(items.select("item", "item_words"), "item")
               .mapInArrow(_check(least, percent), "id long, item long, matches long, start long, end long"))
    best = checked.groupBy("id", "item").agg(F.max_by(F.struct("matches", "start", "end"), F.struct(
        "matches", -F.col("start"))).alias("best"))
    return best.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"),
                       F.col("best.matches").alias("n_matches"), F.col("best.start").alias("first_word"),
                       F.col("best.end").alias("last_word"))
