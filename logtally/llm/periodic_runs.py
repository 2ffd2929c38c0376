"""Runs: stretches of a text in which the same few words come again and again.

Two equal stretches that differ in the word before and in the word behind are a maximal
pair. If they lie much closer together than they are long, they overlap, and both together
are a whole run whose period is their distance; nothing has to be extended. All maximal
pairs come out of the tree of LCP intervals, built from the sorted suffixes bottom-up. An
interval holds the places of one repeated stretch in order, each with the word to its left.
Children are joined the smaller into the larger, and only neighbours are compared: a run of
the smallest period never has another place of its stretch between the two.

Few texts repeat anything that closely. The others are told apart by their hashed stretches
of a few words and are not sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.llm.words import SpanHasher, find_words, join_hashes, text_runs
from logtally.shipping import ship_by_value

ship_by_value(__name__)


def close_repeats(hashes: np.ndarray, rows: np.ndarray, seed: int, times: int) -> np.ndarray:
    """Numbers of the texts that may hold a run; ``rows`` are the bounds of texts.

    Inside a run with period q every stretch of ``seed`` words comes again within q words,
    and at least ``(times - 1) * q - seed + 1`` such stretches start one after the other.
    """
    seeds = join_hashes(hashes, list(range(seed)))
    order = np.argsort(seeds, kind="stable")
    text = np.searchsorted(rows, order, "right")
    again = (seeds[order[1:]] == seeds[order[:-1]]) & (text[1:] == text[:-1])
    places, gaps = order[:-1][again], np.diff(order)[again]
    order = np.argsort(places)
    places, gaps = places[order], gaps[order]
    while len(places):
        first = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1]))
        lengths = np.diff(np.append(first, len(places)))
        close = (times - 1) * gaps <= np.repeat(lengths, lengths) + seed - 1
        if close.all():
            break
        places, gaps = places[close], gaps[close]
    return np.unique(np.searchsorted(rows, places, "right")) - 1


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length they are compared at.

    The last word has to be unlike all others.
    """
    order = np.argsort(words, kind="stable")
    rank = np.empty(len(words), np.int64)
    new = np.concatenate([[True], np.diff(words[order]) != 0])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    tied = order[~(new & np.append(new[1:], True))]
    length = 1
    while len(tied):
        keys = rank[tied] * len(words) + rank[tied + length]
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        group, at = rank[tied], np.arange(len(tied))
        head = np.concatenate([[True], np.diff(group) != 0])
        slot = group + at - np.maximum.accumulate(np.where(head, at, 0))
        new = np.concatenate([[True], np.diff(keys) != 0])
        order[slot] = tied
        rank[tied] = np.maximum.accumulate(np.where(new, slot, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def common_lengths(words: list[int], order: list[int]) -> list[int]:
    """Equal words at the start of every sorted suffix and the one before it."""
    before, lengths = [-1] * len(order), [0] * len(order)
    for low, high in zip(order, order[1:]):
        before[high] = low
    length = 0
    for at, other in enumerate(before):
        if other < 0:
            length = 0
            continue
        while words[at + length] == words[other + length]:
            length += 1
        lengths[at] = length
        length -= length > 0
    return [lengths[at] for at in order]


def maximal_runs(words: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of a list of word numbers, in order.

    Every text in the list ends with a number that comes nowhere else in it.
    """
    order = sorted_suffixes(words).tolist()
    text = words.tolist()
    found: dict[tuple[int, int], int] = {}

    def join(places: list[int], more: list[int], length: int) -> list[int]:
        """Places of two children of an interval whose suffixes have ``length`` words in common."""
        if len(places) < len(more):
            places, more = more, places
        farthest = length // (times - 1)
        spots = [bisect_left(places, place) for place in more]
        for place, spot in zip(more, spots):
            for other in places[max(0, spot - 1):spot + 1]:
                start, period = min(place, other), abs(place - other)
                if (period <= farthest and length + period >= least
                        and (not start or text[start - 1] != text[start + period - 1])):
                    run = start, length + period
                    found[run] = min(period, found.get(run, period))
        if spots[0] == len(places):
            places += more
        elif len(more) == 1:
            places.insert(spots[0], more[0])
        else:
            places += more
            places.sort()
        return places

    shortest = least - least // times
    intervals: list[tuple[int, list[int]]] = []
    child: list[int] = []
    for place, length in zip([*order, -1], [*common_lengths(text, order), 0]):
        while intervals and intervals[-1][0] > length:
            depth, places = intervals.pop()
            child = join(places, child, depth)
        if length >= shortest:
            if intervals and intervals[-1][0] == length:
                child = join(intervals.pop()[1], child, length)
            intervals.append((length, child))
        child = [place]
    return sorted((*run, period) for run, period in found.items())


def word_runs(data: list[bytes], least: int, times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of one list of words."""
    numbers: dict[bytes, int] = {}
    coded = [numbers.setdefault(word, len(numbers)) for word in data]
    return maximal_runs(np.array([*coded, len(numbers)]), least, times)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that lie in no run or only in the first period of runs."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(text: Column | str, least: int = 6, times: int = 4) -> Column:
    """Runs of every text, and the text without them: ``struct<runs, collapsed>``.

    A run is a stretch of at least ``least`` words (5 or more) that repeats its first ``period`` words, the
    fewest it can, at least ``times`` times (3 or more), the last time perhaps in part, and that no
    neighbouring word extends. ``runs`` has the number of the first word (from 0), the length
    and the period of each in words, by start, then period. ``collapsed`` keeps of every run its first period,
    with one space between words. Words are separated by ASCII white space and compared as
    they are. Null, empty and blank texts have no runs and an empty ``collapsed``. A very
    long text is worked on as a whole, in memory that grows with its length.
    """
    if least < 5 or times < 3:
        raise ValueError("runs have at least 5 words and 3 periods")
    seed = least - least // times

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher(fold_case=False)
        for texts in columns:
            runs, counts, collapsed = [], [], []
            for run in text_runs(texts):
                words = find_words(run)
                close = set(close_repeats(hasher(run.data, words.starts, words.ends), words.rows, seed, times).tolist())
                data, offsets = run.data.tobytes(), run.offsets.tolist()
                for row, (low, high) in enumerate(zip(offsets, offsets[1:])):
                    each = data[low:high].split()
                    found = word_runs(each, least, times) if row in close else []
                    runs += found
                    counts.append(len(found))
                    collapsed.append(b" ".join(without_repeats(each, found)))
            values = np.array(runs, np.int64).reshape(-1, 3)
            parts = pa.StructArray.from_arrays([pa.array(values[:, k].copy()) for k in range(3)], ["start", "length", "period"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, parts), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["runs", "collapsed"])

    return F.arrow_udf(find, "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")(text)
