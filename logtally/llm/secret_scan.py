"""Secrets in texts, also below layers of encoding.

A text is scanned as it is; then its URL escapes, Unicode escapes, base64 runs and
compressed base64 runs are replaced by what they stand for, and the new text is scanned
and unwrapped in turn, until nothing changes or a text comes back. Spans found below the
surface are mapped to the code points of the original text that encode them. Base64 may
be wrapped over lines of one width, or be a part of a path.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.shipping import ship_by_value

ship_by_value(__name__)

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

ENCODED = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+|(?:\\u[0-9A-Fa-f]{4})+|\\x[0-7][0-9A-Fa-f]"
                     r"|[A-Za-z0-9+/_-]{16,}={0,2}")

WRAPPED = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
SHORTEST = 16

UNPACKED_CHARS = 64 << 20
"""Compressed data that unpacks to more than this is scanned in pieces of this length."""

OVERLAP = 1 << 20
PIECE_BYTES = 1 << 20

PACKED = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj),
          (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\0", lzma.LZMADecompressor))

SPANS = "spans array<struct<kind:string,start:int,end:int,depth:int>>, n_packed int"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def surface_spans(text: str) -> list[Span]:
    """Secrets in a text as it stands, leftmost and without overlap within a kind."""
    found = []
    if ":" in text or "=" in text:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class Plain(NamedTuple):
    """What ``text[start:end]`` stands for; of ``large`` data only its secrets."""

    start: int
    end: int
    text: str
    large: bool = False


def _unpacked(data: bytes) -> Iterator[bytes]:
    """All members of compressed data, in pieces; of damaged or cut data, what comes before."""
    while start := next((start for magic, start in PACKED if data.startswith(magic)), None):
        member, rest = start(), data
        while not member.eof:
            try:
                piece = member.decompress(rest, PIECE_BYTES)
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                return
            rest = getattr(member, "unconsumed_tail", b"")
            if piece:
                yield piece
            elif not rest:
                return
        data = member.unused_data


def _secrets(text: str) -> list[str]:
    return [text[span.start:span.end] for span, _ in scan(text)[0]]


def _legible(text: str) -> bool:
    """Whether at most one character, or one in eight, is no text: a few control codes or foreign bytes are."""
    if text.isprintable():
        return "\ufffd" not in text or text.count("\ufffd") <= max(1, len(text) // 8)
    return sum(c == "\ufffd" or not (c.isprintable() or c.isspace()) for c in text) <= max(1, len(text) // 8)


def _decoded(run: str) -> tuple[str, bool] | None:
    """The text that base64 stands for, and whether it is too large to keep more than its secrets."""
    core = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(core + "=" * (-len(core) % 4))
        if not data.startswith(tuple(magic for magic, _ in PACKED)):
            text, found, large = data.decode("utf-8", "replace"), [], False
            if not _legible(text):
                return None
        else:
            decoder, text, found, large = codecs.getincrementaldecoder("utf-8")("replace"), "", [], False
            for piece in _unpacked(data):
                text += decoder.decode(piece)
                if len(text) > UNPACKED_CHARS:
                    found, text, large = found + _secrets(text), text[-OVERLAP:], True
    except binascii.Error:
        return None
    if large:
        return "\n".join(found + _secrets(text)), True
    return (text, False) if text else None


def _may_decode(run: str) -> bool:
    """Whether the first bytes of base64 look like text or compressed data."""
    data = base64.b64decode(run[:SHORTEST].replace("-", "+").replace("_", "/"))
    if data.startswith(tuple(magic for magic, _ in PACKED)):
        return True
    return _legible(codecs.getincrementaldecoder("utf-8")("replace").decode(data))


def _base64(text: str, start: int, end: int) -> Plain | None:
    """The first part of a run that is base64: all of it, or what follows or lies between signs of a path."""
    if plain := _decoded(text[start:end]):
        return Plain(start, end, *plain)
    cuts = [m.end() for m in re.compile("[/_-]").finditer(text, start, end)]
    for begin, stop in zip([start, *cuts], [*(cut - 1 for cut in cuts), end], strict=True):
        if end - begin >= SHORTEST and _may_decode(text[begin:begin + SHORTEST]):
            for last in dict.fromkeys((end, stop)):
                if last - begin >= SHORTEST and (plain := _decoded(text[begin:last])):
                    return Plain(begin, last, *plain)
    return None


def _wrapped(text: str, start: int, end: int) -> tuple[Plain | None, int]:
    """Base64 that goes on over lines of one width, the last of which may be shorter; and where they end."""
    lines, ends = [text[start:end]], [end]
    while len(lines[-1]) == len(lines[0]) and lines[-1][-1] != "=" and (line := WRAPPED.match(text, ends[-1])):
        if len(line[1]) > len(lines[0]):
            break
        lines.append(line[1])
        ends.append(line.end())
    for number in (len(lines), len(lines) - 1):
        if number > 1 and _may_decode(lines[0]) and (plain := _decoded("".join(lines[:number]))):
            return Plain(start, ends[number - 1], *plain), ends[-1]
    return None, ends[-1]


def _escaped(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    if run[1] == "x":
        return chr(int(run[2:], 16))
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _encoded(text: str) -> Iterator[Plain]:
    """Encoded parts of a text, in order."""
    at = tried = 0
    while run := ENCODED.search(text, at):
        start, at = run.span()
        if run[0][0] in "%\\":
            yield Plain(start, at, _escaped(run[0]))
            continue
        plain = None
        if start >= tried:
            plain, tried = _wrapped(text, start, at)
        if plain := plain or _base64(text, start, at):
            at = plain.end
            yield plain


class Layer(NamedTuple):
    """A text unwrapped once, and where its parts come from in the text above it.

    From code point ``starts[i]`` on, the text comes from ``sources[i]``; a part with
    ``widths[i]`` above 0 stands for that many code points as a whole.
    """

    text: str
    starts: list[int]
    sources: list[int]
    widths: list[int]

    def above(self, span: Span) -> Span:
        first, last = bisect_right(self.starts, span.start) - 1, bisect_right(self.starts, span.end - 1) - 1
        start = self.sources[first] + (0 if self.widths[first] else span.start - self.starts[first])
        end = self.sources[last] + (self.widths[last] or span.end - self.starts[last])
        return Span(start, span.kind, end)


def unwrap(text: str) -> tuple[Layer | None, int]:
    """The next layer, or None if nothing in the text is encoded; and the runs scanned in pieces."""
    parts, starts, sources, widths = [], [0], [0], [0]
    at = length = packed = 0
    for start, end, plain, large in _encoded(text):
        packed += large
        if plain in ("", text[start:end]):
            continue
        parts += [text[at:start], plain]
        length += start - at
        at = end
        starts += [length, length + len(plain)]
        length += len(plain)
        sources += [start, at]
        widths += [at - start, 0]
    return (Layer("".join([*parts, text[at:]]), starts, sources, widths) if parts else None), packed


class Cover:
    """Tells whether a span lies within one of its kind that was added before."""

    def __init__(self, spans: list[Span]):
        self.starts: list[list[int]] = [[] for _ in KINDS]
        self.ends: list[list[int]] = [[] for _ in KINDS]
        for span in sorted(spans):
            self.starts[span.kind].append(span.start)
            self.ends[span.kind].append(max([span.end, *self.ends[span.kind][-1:]]))

    def holds(self, span: Span) -> bool:
        at = bisect_right(self.starts[span.kind], span.start)
        return at > 0 and self.ends[span.kind][at - 1] >= span.end


def scan(text: str) -> tuple[list[tuple[Span, int]], int]:
    """All spans with the depth they were found at (0: the surface), in order; and the runs scanned in pieces."""
    found = {span: 0 for span in surface_spans(text)}
    layers: list[Layer] = []
    seen, (layer, packed) = {text}, unwrap(text)
    while layer and layer.text not in seen:
        seen.add(layer.text)
        layers.append(layer)
        cover, reached = Cover(list(found)), [-1] * len(KINDS)
        for span in sorted(surface_spans(layer.text)):
            for each in reversed(layers):
                span = each.above(span)
            if span.end > reached[span.kind] and not cover.holds(span):  # spans of a layer come in order
                found[span] = len(layers)
                reached[span.kind] = span.end
        layer, more = unwrap(layer.text)
        packed = max(packed, more)
    return sorted(found.items()), packed


def secret_spans(text: Column | str) -> Column:
    """Spans of secrets in every text: ``struct<spans, n_packed>``.

    Spans have a kind, start and end in code points (end exclusive) and the depth of
    encoding they were found at, 0 for the text itself; they are ordered by start, then
    kind. A span below the surface is left out where one of its kind covers it already.
    ``n_packed`` counts compressed runs so large that they were scanned in pieces. Null and empty
    texts have no spans.
    """
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])
        shape = pa.struct([("spans", pa.list_(kind)), ("n_packed", pa.int32())])
        for texts in columns:
            rows = []
            for found, packed in (scan(one.as_py() or "") for one in texts):
                rows.append({"n_packed": packed, "spans": [
                    {"kind": KINDS[s.kind], "start": s.start, "end": s.end, "depth": depth} for s, depth in found]})
            yield pa.array(rows, shape)

    return F.arrow_udf(spans, f"struct<{SPANS.replace(' array', ':array').replace(' int', ':int')}>")(text)


def redacted(text: Column | str, mark: str = "[secret]") -> Column:
    """Every text with its secrets replaced by ``mark``; null stays null."""
    def redact(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([None if one is None else _without(one, mark) for one in texts.to_pylist()], pa.string())

    return F.arrow_udf(redact, "string")(text)


def _without(text: str, mark: str) -> str:
    parts, at = [], 0
    for span, _ in scan(text)[0]:
        if span.start >= at:
            parts += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
