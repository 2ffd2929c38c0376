"""Java regular-expression helpers: validation, group counting, null-group tests.

Spark evaluates ``rlike`` and ``regexp_extract`` with ``java.util.regex`` and
``Matcher.find()``, which is exactly the matching the counting jobs need: the key
is a group of the first match found anywhere in the line. These helpers fill the
gaps around that: checking a pattern and group index before any data is read,
counting a pattern's groups, and telling a group that took no part in the match
(null key) from one that matched the empty string (empty key).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.shipping import ship_by_value

ship_by_value(__name__)


class PatternError(ValueError):
    """The pattern does not compile, or the group index does not fit it."""


def java_group_count(pattern: str) -> int | None:
    """Number of capturing groups of a Java regex, or None if it cannot be parsed.

    Counts ``(`` that open a capturing group: plain ``(`` and named ``(?<name>``,
    skipping escapes, ``\\Q...\\E`` quotes, character classes (which nest in Java)
    and special constructs such as ``(?:``, ``(?=``, ``(?<=`` and ``(?<!``.
    Compile validity itself is checked on the JVM (see ``pattern_compiles``).
    """
    count = 0
    i, n = 0, len(pattern)
    class_depth = 0
    while i < n:
        c = pattern[i]
        if c == "\\":
            if i + 1 < n and pattern[i + 1] == "Q":
                end = pattern.find("\\E", i + 2)
                i = n if end < 0 else end + 2
                continue
            i += 2
            continue
        if class_depth:
            if c == "[":
                class_depth += 1
            elif c == "]":
                class_depth -= 1
            i += 1
            continue
        if c == "[":
            class_depth = 1
            # A ']' right after '[' or '[^' is a literal member.
            j = i + 1
            if j < n and pattern[j] == "^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            i = j
            continue
        if c == "(":
            if i + 1 < n and pattern[i + 1] == "?":
                if (i + 2 < n and pattern[i + 2] == "<" and i + 3 < n
                        and pattern[i + 3] not in "=!"):
                    count += 1
            else:
                count += 1
        i += 1
    return None if class_depth else count


@F.pandas_udf(T.IntegerType())
def group_count_udf(patterns: pd.Series) -> pd.Series:
    """Vectorised ``java_group_count`` over a column of patterns."""
    return patterns.map(lambda p: None if p is None else java_group_count(p)).astype("Int32")


def pattern_compiles(pattern: Column) -> Column:
    """True when the pattern compiles under ``java.util.regex``, evaluated on the JVM."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                           F.lit("compile"), pattern).isNotNull()


def check_pattern(spark: SparkSession, pattern: str, index: int,
                  exclude_last_group: bool = False) -> int:
    """Fail early on a bad pattern or group index; return the pattern's group count.

    Runs ``regexp_extract`` on one empty string against ``"|" + pattern``, which
    always matches, so Spark compiles the pattern and checks the index exactly as
    it will on the data. With ``exclude_last_group`` the index must also be below
    the group count (the strict guard).
    """
    if not isinstance(index, int) or isinstance(index, bool) or index < 0:
        raise PatternError(f"group index must be a non-negative integer, got {index!r}")
    try:
        spark.range(1).select(F.regexp_extract(F.lit(""), "|" + pattern, index)).collect()
    except Exception as exc:
        raise PatternError(f"pattern {pattern!r} with group {index} is not usable: "
                           f"{str(exc).splitlines()[0]}") from None
    groups = java_group_count(pattern)
    if groups is None or groups < index:
        raise PatternError(f"pattern {pattern!r} has no group {index}")
    if exclude_last_group and index >= groups:
        raise PatternError(f"group {index} is not below the group count {groups}")
    return groups


def group_took_part(line: Column, pattern: str, index: int) -> Column:
    """True when group ``index`` took part in the first match of ``pattern``.

    ``\\A(?>(?s:.*?)(?:P))\\N`` finds the same first match as ``find()`` (the lazy
    prefix tries each start in turn, the atomic group stops backtracking into it),
    then the back-reference succeeds only if the group captured something, even
    the empty string; a group that took no part makes it fail.
    """
    if index == 0:
        return F.lit(True)
    wrapped = r"\A(?>(?s:.*?)(?:" + pattern + "))\\" + str(index)
    return line.rlike(wrapped)
