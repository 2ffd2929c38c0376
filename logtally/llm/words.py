"""Words of whole Arrow text columns, found and hashed with numpy.

The functions work on the UTF-8 bytes of many texts at once, so a task spends no
Python step per word. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logtally.shipping import ship_by_value

ship_by_value(__name__)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

SLICE_BYTES = 1 << 20
"""Texts are handled in runs of rows of about this many bytes; one longer text is a run of its own."""

STEP = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values += np.uint64(STEP)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class TextRun(NamedTuple):
    """Consecutive rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_runs(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextRun]:
    """Splits a text column into runs of whole rows; null counts as the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield TextRun(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


class Words(NamedTuple):
    """Byte spans of the words of a run; row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(run: TextRun, separators: bytes = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators, none across two rows."""
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    gap = gap[run.data]
    before, after = np.ones(len(gap), bool), np.ones(len(gap), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    inner = run.offsets[(run.offsets > 0) & (run.offsets < len(gap))]
    before[inner], after[inner - 1] = True, True
    starts = np.flatnonzero(before & ~gap)
    return Words(starts, np.flatnonzero(after & ~gap) + 1, np.searchsorted(starts, run.offsets))


class SpanHasher:
    """64-bit hashes of byte spans, equal for equal bytes; with ``fold_case``, A-Z count as a-z."""

    def __init__(self, fold_case: bool = True):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.codes = mix(codes)
        self.powers = self.inverses = np.empty(0, np.uint64)

    def _reach(self, length: int) -> None:
        if len(self.powers) < length:
            base = STEP - STEP % 8 + 5
            self.powers = np.cumprod(np.full(length, base, np.uint64))
            self.inverses = np.cumprod(np.full(length, pow(base, -1, 1 << 64), np.uint64))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[starts[i]:ends[i]]``; both arrays ascend."""
        out, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            low = int(starts[at])
            to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
            high = int(ends[to - 1])
            self._reach(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.codes[data[low:high]] * self.powers[:high - low], out=sums[1:])
            begin = starts[at:to] - low
            out[at:to] = (sums[ends[at:to] - low] - sums[begin]) * self.inverses[begin]
            at = to
        return mix(out)


def join_hashes(hashes: np.ndarray, places: list[int]) -> np.ndarray:
    """For every window, one hash of the word hashes at ``places`` from its start."""
    windows = max(0, len(hashes) - max(places))
    total = np.zeros(windows, np.uint64)
    for place in places:
        total *= np.uint64(STEP | 1)
        total += hashes[place:place + windows]
    return mix(total)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    return np.unique(join_hashes(hashes, list(range(min(length, len(hashes))))))
