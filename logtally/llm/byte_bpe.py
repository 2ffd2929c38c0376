"""Byte-level BPE encoding and decoding of text columns.

Every piece of a text is merged by its own segment tree: leaf ``i`` holds the rank of
the pair that starts at byte position ``i`` and the root the lowest rank, the leftmost
among equals. A merge changes the leaves of the merged pair and its live neighbours, so
a piece of n bytes takes O(n log n) steps. Pieces repeat, so a task keeps their ids.
"""

from __future__ import annotations

import base64
import functools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import lists, prefer_small_batches
from logtally.shipping import ship_by_value

ship_by_value(__name__)

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


# Letters and numbers that came with Unicode 16.0, first and last code point of each range.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA)]


def _category(letter: str, new: list[tuple[int, int]]) -> str:
    """Character-class ranges of all code points in a Unicode general category.

    Python's own tables may be older than Unicode 16.0, so what that added is given in ``new``.
    """
    added = {code for first, last in new for code in range(first, last + 1)}
    codes = [c for c in range(0x110000) if unicodedata.category(chr(c))[0] == letter or c in added]
    firsts = [c for c, before in zip(codes, [-2, *codes], strict=False) if c != before + 1]
    lasts = [c for c, after in zip(codes, [*codes[1:], -2], strict=True) if c + 1 != after]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts, lasts, strict=True))


@functools.cache
def split_pattern() -> str:
    """Pieces that byte-level vocabularies of this family encode one by one.

    These are contractions, words, numbers and runs of other characters, each with a
    space before it, and white space, without its last character if a word follows.
    The classes are spelled out because ``re`` has none for Unicode categories.
    """
    letter, number = _category("L", NEW_LETTERS), _category("N", NEW_NUMBERS)
    return (f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{WHITE}{letter}{number}]+"
            f"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


CACHED_PIECES = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes with given ranks; ``pattern`` cuts a text into pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.split = ranks, re.compile(pattern).findall
        self.of_byte = [ranks[bytes([b])] for b in range(256)]
        self.none = max(ranks.values()) + 1
        self.pairs = {ranks[token[:i]] * self.none + ranks[token[i:]]: rank for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes | None] = {}

    def _merge(self, piece: bytes) -> bytes:
        """Merges one piece; ``tree[size + i]`` is the rank and place of the pair at byte ``i``."""
        end, rank_of, none = len(piece), self.pairs.get, self.none
        size = 1 << (end - 1).bit_length()
        ids = [self.of_byte[b] for b in piece]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        highest = none * size
        tree = [highest] * (2 * size)
        for i in range(end - 1):
            tree[size + i] = rank_of(ids[i] * none + ids[i + 1], none) * size + i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        while tree[1] < highest:
            rank, at = divmod(tree[1], size)
            right = after[at]
            ahead = after[at] = after[right]
            ids[at], ids[right] = rank, -1
            changed = [(right, highest), (at, highest)]
            if ahead < end:
                before[ahead] = at
                changed[1] = (at, rank_of(rank * none + ids[ahead], none) * size + at)
            if (behind := before[at]) >= 0:
                changed.append((behind, rank_of(ids[behind] * none + rank, none) * size + behind))
            for leaf, value in changed:
                node = size + leaf
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    value = value if value < other else other
                    if tree[node] == value:
                        break
                    tree[node] = value
        return b"".join([i.to_bytes(4, "little") for i in ids if i >= 0])

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece, kept with the spaced words if it is one."""
        spaced = len(piece) > 1 and piece[0] == " " and not piece[1].isspace()
        known, name = (self.spaced, piece[1:]) if spaced else (self.pieces, piece)
        coded = known.get(name)
        if coded is None:
            data = piece.encode()
            rank = self.ranks.get(data)
            coded = known[name] = self._merge(data) if rank is None else rank.to_bytes(4, "little")
        return coded

    def _encode_spaced(self, word: str) -> bytes | None:
        """Ids of a space and the word behind it; None if the words around it decide how it is cut."""
        if word.isalpha():
            return self._encode_piece(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return b"".join(map(self._encode_piece, self.split(" " + word)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        No piece goes on after a single space between two words, so such words are looked
        up one by one; a text with wider gaps is cut into pieces as a whole.
        """
        if len(self.pieces) + len(self.spaced) > CACHED_PIECES:
            self.pieces.clear()
            self.spaced.clear()
        first, *words = text.split(" ")
        spaced = self.spaced
        for word in set(words).difference(spaced):
            spaced[word] = self._encode_spaced(word)
        coded = list(map(spaced.__getitem__, words))
        if None in coded or first[-1:].isspace() or not first:
            return b"".join(map(self._encode_piece, self.split(text)))
        return b"".join([*map(self._encode_piece, self.split(first)), *coded])


class Decoder:
    """Bytes of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array(list(map(len, tokens)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        begins = np.cumsum(lengths) - lengths
        return self.data[np.repeat(self.starts[ids] - begins, lengths) + np.arange(lengths.sum())].tobytes()


def _shared(spark: SparkSession, ranks_path: str, pattern: str | None = None):
    """Functions that give a task the encoder and decoder for a rank file.

    They are made inside the broadcast value, which a Python worker keeps from task to task,
    so that the pieces it has met stay known.
    """
    prefer_small_batches(spark)
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})
    pattern = pattern or split_pattern()

    def once(name: str, make):
        if name not in shared.value:
            shared.value[name] = make(shared.value["ranks"])
        return shared.value[name]

    return (lambda: once("encoder", lambda ranks: BytePairEncoder(ranks, pattern))), lambda: once("decoder", Decoder)


def encoder(spark: SparkSession, ranks_path: str, pattern: str | None = None):
    """Column function from a text to the array of its token ids.

    ``pattern`` cuts texts into pieces, by default ``split_pattern()``. Special tokens are
    ordinary text. Null and empty texts give an empty array.
    """
    get_encoder, _ = _shared(spark, ranks_path, pattern)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = get_encoder()
        for texts in columns:
            coded = [bpe.encode(text.as_py() or "") for text in texts]
            yield lists(np.frombuffer(b"".join(coded), "<i4"), [len(one) // 4 for one in coded])

    return F.arrow_udf(encode, "array<int>")


def decoder(spark: SparkSession, ranks_path: str):
    """Column function from an array of token ids to the bytes they stand for; null gives null."""
    _, get_decoder = _shared(spark, ranks_path)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = get_decoder()
        for ids in columns:
            yield pa.array([None if one.values is None else tokens.decode(one.values.to_numpy()) for one in ids],
                           pa.binary())

    return F.arrow_udf(decode, "binary")


def round_trip_digests(spark: SparkSession, ranks_path: str, pattern: str | None = None):
    """Column function from a text to ``struct<n_tokens, ids_sha256, decoded_sha256>``.

    The text is encoded and its ids decoded again in one step, which only the digests leave:
    of the ids as little-endian unsigned 32-bit integers, and of the decoded bytes, both in lower-case hex.
    """
    get_encoder, get_decoder = _shared(spark, ranks_path, pattern)

    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from hashlib import sha256
        bpe, tokens = get_encoder(), get_decoder()
        for texts in columns:
            rows = []
            for text in texts:
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids) // 4, sha256(ids).hexdigest(),
                             sha256(tokens.decode(np.frombuffer(ids, "<i4"))).hexdigest()))
            yield pa.StructArray.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
