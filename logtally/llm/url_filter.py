"""Allow and block verdicts for URLs: host and path rules, then a list of URLs.

The listed URLs set bits of a blocked Bloom filter: one 64-bit block for each URL, at
most ``2**block_bits`` blocks in all, so the filter can be sent to every task however long
the list is. URLs that pass are possible hits and are joined with the list itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACKING = r"(?:^|&)(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?(?=&|$)"

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group), F.lit(""))


def url_host(url: Column | str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(_part(url, 1), CAPITALS, SMALL)


def url_path(url: Column | str) -> Column:
    """From the host up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Host without ``www.``, path without final slashes, and query without tracking parameters."""
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), TRACKING, ""), "^&", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.rtrim(url_path(url), F.lit("/")),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _block_and_bits(url: Column | str, block_bits: int) -> tuple[Column, Column]:
    """The block of a URL and its four bits within it."""
    value = F.xxhash64(url)
    bits = F.lit(0).cast("long")
    for k in range(4):
        place = F.shiftright(value, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.shiftrightunsigned(value, 64 - block_bits), bits


def url_verdicts(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
                 url_col: str = "url", listed_col: str = "url", block_bits: int = 16) -> DataFrame:
    """``(page_id, host, path, rule, verdict, listed)`` for every page.

    The longest fitting rule gives the verdict, ``block`` before ``allow`` between equals;
    without one, a URL is blocked if the list has it in canonical form. ``rule`` is the
    rule's host and path, null without one; ``listed`` is null where a rule decided. Null
    URLs and those without ``://`` have an empty host and path and are allowed. Null and
    repeated entries of the list change nothing; repeated pages have a row each.
    """
    host, path, rule, verdict = F.col("host"), F.col("path"), F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"),
                          canonical_url(url_col).alias("canonical")).withColumns({"rule": rule, "verdict": verdict})

    entries = listed.select(canonical_url(listed_col).alias("canonical")).where("canonical <> ''").distinct()
    block, bits = _block_and_bits("canonical", block_bits)
    blocks = entries.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("set"))
    open_urls = judged.where("verdict IS NULL").withColumns({"block": block, "bits": bits}).join(
        F.broadcast(blocks), "block", "left").withColumn("possible", F.expr("coalesce((set & bits) = bits, false)"))
    hits = open_urls.where("possible").join(entries.withColumn("listed", F.lit(True)), "canonical", "left")
    result = ["page_id", "host", "path", "rule", "verdict", "listed"]
    answer = {"listed": F.coalesce("listed", F.lit(False)),
              "verdict": F.when(F.col("listed"), "block").otherwise("allow")}
    return (judged.where("verdict IS NOT NULL").withColumn("listed", F.lit(None).cast("boolean")).select(result)
            .union(hits.withColumns(answer).select(result))
            .union(open_urls.where("NOT possible").withColumns(
                {"listed": F.lit(False), "verdict": F.lit("allow")}).select(result)))
