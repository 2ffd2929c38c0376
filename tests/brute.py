"""Plain-Python versions of the decoding and extraction rules, for comparisons."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pyarrow.parquet as pq

# Java's \s is ASCII white space only and its '.' stops at these line terminators.
JAVA_WS = " \t\n\x0b\f\r"
JAVA_DOT = "[^\n\r\u0085\u2028\u2029]"
LEVEL = re.compile(r"\[([^\]" + JAVA_WS + r"]+)[" + JAVA_WS + r"]*\](" + JAVA_DOT + "*)")


def rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def key_of(line: str | None) -> str | None:
    if line is None:
        return None
    m = LEVEL.search(line)
    return m.group(1) if m else None


def file_lines(path: str, content: bytes) -> list[str] | None:
    """Lines of a landed file, [] for an ignored one, None for a bad one."""
    if path.rsplit("/", 1)[1][:1] in "._":
        return []
    data = content
    if path.endswith(".gz"):
        if not content:
            return None
        try:
            data = gzip.decompress(content)
        except Exception:
            return None
    text = data.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def landed(tables: str):
    out = []
    for f in rows(tables, "landed_files"):
        ignored = f["path"].rsplit("/", 1)[1][:1] in "._"
        out.append((f, ignored, None if ignored else file_lines(f["path"], f["content"])))
    return out


def valid_utf8(data: bytes) -> bool:
    try:
        data.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def topic_lines(tables: str, topic: str | None = "app-logs") -> list[tuple]:
    out = []
    for r in rows(tables, "topic_records"):
        if (topic is None or r["topic"] == topic) and r["value"] is not None:
            out.append((r["topic"], r["partition"], r["offset"], r["value"].decode("utf-8", "replace")))
    return out


def totals(lines) -> Counter:
    return Counter(k for k in (key_of(line) for line in lines) if k is not None)
