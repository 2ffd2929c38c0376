"""The update message ``{key,count}`` and its parser, as Spark SQL expressions.

The counter renders each update as ``{`` + key + ``,`` + count + ``}`` with no
escaping; a null key prints as the four letters ``null``. The viewer takes the
first match of ``\\{(.*?),(.*?)\\}``, reads group 1 as the key and group 2 as the
count. Keys holding a comma, ``}`` or a line break therefore do not survive the
trip; ``parse_message`` reports such messages instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_PATTERN = r"\{(.*?),(.*?)\}"
"""Viewer grammar: key is group 1, count is group 2, first match in the message."""

COUNT_PATTERN = r"\A[+-]?[0-9]+\z"
"""A count is optional sign and ASCII digits; Spark's cast alone would allow spaces."""


def render_message(level: Column, count: Column) -> Column:
    """``{level,count}`` with the key as is and a null key as ``null``."""
    return F.concat(F.lit("{"), F.coalesce(level, F.lit("null")), F.lit(","),
                    count.cast("string"), F.lit("}"))


def parse_message(message: Column) -> Column:
    """Struct ``(outcome, level, count)`` of one message.

    ``outcome`` is ``update`` when the message yields a key and a count,
    ``no_match`` when it holds no ``{...,...}``, and ``bad_count`` when group 2
    is not an integer that fits 64 bits. ``level`` and ``count`` are set only for
    updates.
    """
    matched = message.rlike(MESSAGE_PATTERN)
    raw_key = F.regexp_extract(message, MESSAGE_PATTERN, 1)
    raw_count = F.regexp_extract(message, MESSAGE_PATTERN, 2)
    count = F.when(raw_count.rlike(COUNT_PATTERN),
                   raw_count.try_cast("bigint"))
    outcome = (F.when(~matched, F.lit("no_match"))
               .when(count.isNull(), F.lit("bad_count"))
               .otherwise(F.lit("update")))
    is_update = outcome == F.lit("update")
    return F.struct(outcome.alias("outcome"),
                    F.when(is_update, raw_key).alias("level"),
                    F.when(is_update, count).alias("count"))


def export_updates(updates: DataFrame) -> DataFrame:
    """Adds ``message``, the ``{level,count}`` text of each update."""
    return updates.withColumn("message", render_message(F.col("level"), F.col("count")))


def import_updates(messages: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Parses the ``message`` column into ``level`` and ``count``.

    Messages that yield no update are dropped, or kept with their ``outcome``
    when ``keep_rejects`` is set; parsing never fails on a bad message.
    """
    parsed = messages.withColumn("_p", parse_message(F.col("message")))
    out = parsed.select("*", F.col("_p.outcome").alias("outcome"), F.col("_p.level").alias("level"),
                        F.col("_p.count").alias("count")).drop("_p")
    return out if keep_rejects else out.where(F.col("outcome") == "update").drop("outcome")
