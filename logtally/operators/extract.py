"""Line selection and key extraction: the filter stage of every counting job.

A line yields a key when the pattern matches anywhere in it (``find``); the key
is group ``index`` of the first match, exactly as captured. Null lines are
skipped silently; non-null lines without a match are rejected. All functions
keep the other input columns, so positions and file names travel with the key,
and they work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally import DEFAULT_INDEX, DEFAULT_PATTERN
from logtally.functions.regex import group_took_part

NULL, REJECTED, COUNTED = "null", "rejected", "counted"
"""Outcomes of one input line."""

NO_MATCH, BAD_INDEX = "no_match", "bad_index"
"""Reasons a non-null line is rejected."""


def select_lines(df: DataFrame, field: str = "line") -> DataFrame:
    """Rows whose ``field`` is not null, with that column named ``line``."""
    if field != "line":
        df = df.withColumnRenamed(field, "line")
    return df.where(F.col("line").isNotNull())


def filter_matching(df: DataFrame, pattern: str = DEFAULT_PATTERN, field: str = "line") -> DataFrame:
    """Rows whose ``field``, then named ``line``, holds a match of the pattern anywhere."""
    return select_lines(df, field).where(F.col("line").rlike(pattern))


def key_expr(line: Column, pattern: str, index: int, null_groups: bool = False) -> Column:
    """Group ``index`` of the first match, for lines known to match.

    ``regexp_extract`` gives ``""`` both for an empty capture and for a group
    that took no part in the match. With ``null_groups`` the latter becomes null,
    tested only on rows whose capture is empty.
    """
    key = F.regexp_extract(line, pattern, index)
    if null_groups and index > 0:
        key = F.when((key != F.lit("")) | group_took_part(line, pattern, index), key)
    return key


def first_match_groups(line: Column, pattern: str, index: int) -> Column:
    """Array holding group ``index`` of the first match, empty when nothing matches.

    ``regexp_extract_all`` finds every match in one pass of the regex; keeping the
    first gives the key and the match test together, where ``rlike`` followed by
    ``regexp_extract`` would run the pattern twice on every matching line.
    """
    return F.slice(F.regexp_extract_all(line, F.lit(pattern), index), 1, 1)


def captured_key(key: Column, line: Column, pattern: str, index: int) -> Column:
    """An extracted key, null where it is ``""`` because its group took no part in the match.

    Only empty keys are tested, in a step of their own behind the extraction.
    """
    return key if index == 0 else F.when((key != F.lit("")) | group_took_part(line, pattern, index), key)


def extract_key(df: DataFrame, pattern: str = DEFAULT_PATTERN, index: int = DEFAULT_INDEX,
                line_col: str = "line", key_col: str = "level",
                null_groups: bool = False) -> DataFrame:
    """Matching rows with the key added as ``key_col``; the line is kept, as ``line``.

    Rows without a match produce no row (the array of first-match groups is
    empty). With ``null_groups`` an empty key becomes null when its group took
    no part in the match.
    """
    line = F.col("line")
    keyed = select_lines(df, line_col).select("*", F.explode(first_match_groups(line, pattern, index)).alias(key_col))
    return keyed.withColumn(key_col, captured_key(F.col(key_col), line, pattern, index)) if null_groups else keyed


def line_outcome(line: Column, pattern: str) -> Column:
    """``null``, ``rejected`` or ``counted`` for one line."""
    return (F.when(line.isNull(), F.lit(NULL))
            .when(line.rlike(pattern), F.lit(COUNTED))
            .otherwise(F.lit(REJECTED)))


def with_outcome(df: DataFrame, pattern: str = DEFAULT_PATTERN, line_col: str = "line",
                 out: str = "outcome") -> DataFrame:
    """Adds the outcome of every row's line."""
    return df.withColumn(out, line_outcome(F.col(line_col), pattern))


def rejected_lines(df: DataFrame, pattern: str = DEFAULT_PATTERN, index: int = DEFAULT_INDEX,
                   line_col: str = "line", group_count: int | None = None,
                   exclude_last_group: bool = False) -> DataFrame:
    """Non-null rows that yield no key, with a ``reason``.

    ``no_match`` marks lines without a match. Under ``exclude_last_group`` (the
    strict guard, which keeps a match only when the group count
    exceeds the index) matching lines are rejected as ``bad_index`` whenever
    ``index >= group_count``.
    """
    line = F.col(line_col)
    guard_fails = exclude_last_group and group_count is not None and index >= group_count
    reason = F.when(~line.rlike(pattern), F.lit(NO_MATCH))
    if guard_fails:
        reason = reason.otherwise(F.lit(BAD_INDEX))
    return df.where(line.isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())
