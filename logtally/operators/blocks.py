"""Running maxima and sums along a numbered sequence, cut into blocks of a fixed length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
"""Numbers of one key that a single window takes."""


def in_blocks(df: DataFrame, keys: list[str], number: str, block: int = BLOCK) -> DataFrame:
    """The rows with the number of their ``block``, without those that have a null key or number."""
    rows = df.withColumn("block", F.floor(F.col(number) / block))
    for column in (*keys, "block"):
        rows = rows.where(F.col(column).isNotNull())
    return rows


def max_before(df: DataFrame, value: str, keys: list[str], number: str, out: str, own: bool = False,
               block: int = BLOCK, maxima_from: DataFrame | None = None) -> DataFrame:
    """Every row with the largest ``value`` of rows of its keys with a smaller ``number``.

    ``own`` takes the row itself in too. ``out`` is null where there is no such value.
    Keys and numbers must not be null, and a number comes once for each key, so no window
    holds more than ``block`` rows, however many rows a key has; blocks pass on their
    maximum through a small table.

    Rows of ``in_blocks`` that are dealt out by keys and ``block`` already are not moved again if
    ``maxima_from`` gives the same rows as they were before, maybe with copies: the small table is
    then made from those.
    """
    part = [*keys, "_block" if maxima_from is None else "block"]
    rows = df.withColumn("_block", F.floor(F.col(number) / block)) if maxima_from is None else df
    earlier = Window.partitionBy(*keys).orderBy(part[-1]).rowsBetween(Window.unboundedPreceding, -1)
    reached = (rows if maxima_from is None else maxima_from).groupBy(*part).agg(F.max(value).alias("_max")).select(
        *part, F.max("_max").over(earlier).alias("_reached"))
    within = Window.partitionBy(*part).orderBy(number).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    return rows.join(reached, part).withColumn(
        out, F.greatest(F.max(value).over(within), "_reached")).select(*df.columns, out)


def sum_up_to(df: DataFrame, value: str, keys: list[str], number: str, out: str, block: int = BLOCK) -> DataFrame:
    """Every row with the sum of ``value`` over its keys' rows up to its own ``number``.

    Rows, keys and numbers are as in ``max_before``; null values count as 0.
    """
    rows = df.withColumn("_block", F.floor(F.col(number) / block))
    part = [*keys, "_block"]
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    reached = rows.groupBy(*part).agg(F.sum(value).alias("_sum")).select(
        *part, F.sum("_sum").over(earlier).alias("_reached"))
    within = Window.partitionBy(*part).orderBy(number).rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.coalesce("_reached", F.lit(0))
    return rows.join(reached, part).withColumn(out, total).select(*df.columns, out)
