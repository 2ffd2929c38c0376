"""Queries that compare the time written in a log line with the time it was read.

The written time is the first ``yyyy-mm-dd hh:mm:ss.mmm`` anywhere in the line, taken as
UTC whatever the session's time zone; digits that form no real date are no time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.log_lines import log_lines

WRITTEN_TIME = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"
LEVEL = r"\[([^\]\s]+)\s*\]"

SECOND = 1_000_000
HOUR = 3600 * SECOND


def written_micros(line: Column | str) -> Column:
    """Microseconds since 1970 of the time written in a line, or null."""
    found = F.regexp_extract(line, WRITTEN_TIME, 0)
    return F.unix_micros(F.when(found != "", F.concat(found, F.lit("Z"))).try_cast("timestamp"))


def _level(line: Column | str) -> Column:
    return F.nullif(F.regexp_extract(line, LEVEL, 1), F.lit(""))


def late_read_lines(spark: SparkSession, tables_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Hosts and levels with lines read more than ``delay_seconds`` after they were written.

    ``host, level, n_late, n_timed, max_delay_s``: such lines, all lines with a written
    time, and the longest delay in whole seconds. Lines without a level have a null one.
    """
    timed = log_lines(spark, tables_dir).select(
        "host", _level("line").alias("level"),
        (F.unix_micros("read_at") - written_micros("line")).alias("delay")).where("delay IS NOT NULL")
    return timed.groupBy("host", "level").agg(
        F.count_if(F.col("delay") > delay_seconds * SECOND).alias("n_late"), F.count(F.lit(1)).alias("n_timed"),
        F.floor(F.max("delay") / SECOND).cast("long").alias("max_delay_s")).where("n_late > 0")


def level_counts_per_written_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per level and UTC hour of writing, and how many of them were read in that hour.

    The hour is null for lines without a written time, so a level's counts add up to its
    total in the file job.
    """
    lines = log_lines(spark, tables_dir).select(
        _level("line").alias("level"), F.floor(written_micros("line") / HOUR).alias("written"),
        F.floor(F.unix_micros("read_at") / HOUR).alias("read")).where("level IS NOT NULL")
    counts = lines.groupBy("written", "level").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("written") == F.col("read")).alias("n_read_in_hour"))
    return counts.select(F.timestamp_seconds(F.col("written") * 3600).alias("hour"), "level", "count", "n_read_in_hour")
