"""The viewer's wire frame: a two-byte big-endian length, then Java modified UTF-8.

This is what ``DataOutputStream.writeUTF`` sends and ``readUTF`` reads. Modified
UTF-8 equals UTF-8 except that U+0000 is written as ``C0 80`` and characters above
U+FFFF as their two UTF-16 surrogates, three bytes each. Spark has no codec for
it, so encoding and decoding run as vectorised pandas UDFs; everything after
decoding (message parsing, folding, scaling) is Spark SQL.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.shipping import ship_by_value

ship_by_value(__name__)

MAX_BODY = 65535
"""Largest body a two-byte length can announce."""

_SUPPLEMENTARY = re.compile("[\U00010000-\U0010FFFF]")


def _to_surrogates(match: re.Match) -> str:
    cp = ord(match.group(0)) - 0x10000
    return chr(0xD800 + (cp >> 10)) + chr(0xDC00 + (cp & 0x3FF))


def modified_utf8(text: str) -> bytes:
    """Encode text as Java modified UTF-8 (the body of a frame)."""
    if text.isascii() and "\x00" not in text:
        return text.encode("ascii")
    split = _SUPPLEMENTARY.sub(_to_surrogates, text)
    return split.encode("utf-8", "surrogatepass").replace(b"\x00", b"\xc0\x80")


def encode_frame(text: str) -> bytes:
    """Length-prefixed frame of one message; longer than 65535 bytes is an error."""
    body = modified_utf8(text)
    if len(body) > MAX_BODY:
        raise ValueError(f"message of {len(body)} bytes does not fit a frame")
    return len(body).to_bytes(2, "big") + body


def decode_frame(frame: bytes | None) -> str | None:
    """Message text of a frame, or None when the frame is unusable.

    Usable means the announced length equals the bytes that follow and those
    bytes are exactly what ``writeUTF`` produces for some text: re-encoding the
    result gives the frame back. Lone surrogates cannot be carried as text and
    make the frame unusable.
    """
    if frame is None or len(frame) < 2:
        return None
    frame = bytes(frame)
    body = frame[2:]
    if int.from_bytes(frame[:2], "big") != len(body):
        return None
    if b"\x00" in body:
        return None
    if body.isascii():
        return body.decode("ascii")
    try:
        text = body.replace(b"\xc0\x80", b"\x00").decode("utf-8", "surrogatepass")
        text = text.encode("utf-16-le", "surrogatepass").decode("utf-16-le")
    except UnicodeError:
        return None
    return text if modified_utf8(text) == body else None


@F.pandas_udf(T.StringType())
def decode_frame_udf(frames: pd.Series) -> pd.Series:
    """Vectorised ``decode_frame``: message text, null for unusable frames."""
    return frames.map(decode_frame)


@F.pandas_udf(T.BinaryType())
def encode_frame_udf(messages: pd.Series) -> pd.Series:
    """Vectorised ``encode_frame`` over a column of messages."""
    return messages.map(lambda m: None if m is None else encode_frame(m))
