"""Stored tables kept current by merging batches, safe to re-run.

A stored table lives in one folder as successive versions, one per applied
batch: ``<order>_<batch key>``. Applying a batch writes the merged table as the
next version, which counts once it is complete. A re-run lists the complete
versions, resumes from the last one and skips batches already applied; a version
that a stopped run left half written is written again. Each version is read back from storage, which also cuts the
lineage between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources.storage import complete_attempts, write_attempt

Merge = Callable[[DataFrame | None, DataFrame, str], DataFrame]

_DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))


def _applied(root: str) -> list[tuple[int, str, str]]:
    """``(order, batch key, path)`` of every complete version, in order."""
    found = []
    for name, path in complete_attempts(root).items():
        order, _, key = name.partition("_")
        found.append((int(order), unquote(key), path))
    return sorted(found)


def apply_batches(spark: SparkSession, root: str,
                  batches: Iterable[tuple[str, Callable[[], DataFrame]]],
                  merge: Merge) -> DataFrame | None:
    """Applies batches in the given order; returns the stored table afterwards.

    ``batches`` yields ``(batch key, function returning the batch's rows)``.
    ``merge(stored or None, batch rows, batch key)`` returns the new table.
    """
    log = _applied(root)
    done = {key for _, key, _ in log}
    current = spark.read.parquet(log[-1][2]) if log else None
    order = log[-1][0] + 1 if log else 0
    for key, rows in batches:
        if key in done:
            continue
        version = write_attempt(merge(current, rows(), key), f"{root}/{order:06d}_{quote(key, safe='')}")
        current = spark.read.parquet(version)
        done.add(key)
        order += 1
    return current


def merge_latest(key: str, value: str, order: str) -> Merge:
    """Upsert by ``key``: a batch row replaces the stored one only if its ``order`` is greater."""
    def merge(stored: DataFrame | None, batch: DataFrame, _: str) -> DataFrame:
        if stored is None:
            return batch.select(key, value, order)
        s, b = stored.alias("s"), batch.alias("b")
        joined = s.join(b, s[key].eqNullSafe(b[key]), "full_outer")
        take_b = F.col(f"s.{order}").isNull() | (F.col(f"b.{order}") > F.col(f"s.{order}"))
        pick = lambda c: F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        return joined.select(pick(key), pick(value), pick(order))
    return merge


def merge_totals(key: str, value: str, stamp: str) -> Merge:
    """Adds a batch's per-key counts to the stored totals; ``stamp`` records the batch
    that last changed each key (the batch key, cast to the stored stamp's type)."""
    def merge(stored: DataFrame | None, batch: DataFrame, batch_key: str) -> DataFrame:
        b = batch.select(key, value).withColumn(stamp, F.lit(batch_key).cast("date"))
        if stored is None:
            return b
        s, n = stored.alias("s"), b.alias("n")
        joined = s.join(n, s[key].eqNullSafe(n[key]), "full_outer")
        return joined.select(
            F.coalesce(F.col(f"n.{key}"), F.col(f"s.{key}")).alias(key),
            (F.coalesce(F.col(f"s.{value}"), F.lit(0)) + F.coalesce(F.col(f"n.{value}"), F.lit(0)))
            .alias(value),
            F.coalesce(F.col(f"n.{stamp}"), F.col(f"s.{stamp}")).alias(stamp))
    return merge
