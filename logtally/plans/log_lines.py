"""Queries of the file job family over the ``log_lines`` table.

``log_lines`` holds one row per line read by a shipping agent: host, file_path,
line_no, read_at and the line's text. Each function takes a folder of Parquet
tables and returns a DataFrame; Catalyst prunes the scan to the columns used.
Where a query's result can be stated in SQL, the SQL sits beside it as a
constant (DuckDB dialect, over a view named ``log_lines``) for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally import DEFAULT_INDEX, DEFAULT_PATTERN, PANEL_HEIGHT
from logtally.functions.frames import encode_frame_udf
from logtally.functions.messages import parse_message, render_message
from logtally.functions.regex import check_pattern
from logtally.operators.counts import count_by_key, running_count
from logtally.operators.extract import (COUNTED, NULL, REJECTED, extract_key, filter_matching, first_match_groups,
                                        key_expr, line_outcome, rejected_lines as reject_rows)
from logtally.operators.heavy import heavy_keys
from logtally.operators.views import max_count, scale_to_max
from logtally.session import new_work_dir, table_path
from logtally.sources.publish import Viewer, publish_counts
from logtally.sources.storage import write_attempt
from logtally.sources.text import read_lines, write_lines

HOST_PATTERN = r"host=(\S+)"
"""Host name written in the line, up to the next white space."""

USER_PATTERN = r"user=(u\d+)"
"""User id written in the line: ``u`` and ASCII digits."""

STATUS_PATTERN = r"status=(\d{3})"
"""Three-digit HTTP status written in the line."""

OPTIONAL_GROUP_PATTERN = r"\[(ERROR)?([^\]\s]*)\s*\]"
"""Bracketed tag whose group 1 may take no part and group 2 may capture nothing."""

TAG_ONLY_PATTERN = r"\[([^\]\s]+)\s*\]"
"""Bracketed tag with a single group, for the strict group-index guard."""

ARRIVAL_ORDER = ["read_at", "host", "file_path", "line_no"]
"""Order in which the agent read the lines."""


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "log_lines"))


def key_counts(lines: DataFrame, pattern: str = DEFAULT_PATTERN, index: int = DEFAULT_INDEX,
               null_groups: bool = False) -> DataFrame:
    """``(level, count)``: matching lines per extracted key."""
    return count_by_key(extract_key(lines.select("line"), pattern, index, null_groups=null_groups))


# -- totals -------------------------------------------------------------------------

FILE_LEVEL_COUNTS_SQL = r"""
SELECT regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) AS level, count(*) AS count
FROM log_lines
WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')
GROUP BY 1
"""


def level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per bracketed level over every row of log_lines, repeated rows included."""
    return key_counts(log_lines(spark, tables_dir))


def file_level_counts(spark: SparkSession, tables_dir: str, viewer: Viewer | None = None) -> DataFrame:
    """The file job over log_lines: ``level_totals``, sent to the viewer and returned."""
    check_pattern(spark, DEFAULT_PATTERN, DEFAULT_INDEX)
    return _delivered(level_totals(spark, tables_dir), viewer, per_record=False)


HOST_KEY_COUNTS_SQL = r"""
SELECT regexp_extract(line, 'host=(\S+)', 1) AS level, count(*) AS count
FROM log_lines WHERE regexp_matches(line, 'host=(\S+)') GROUP BY 1
"""


def host_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per host name written in the text (one host holds a tenth of them)."""
    return key_counts(log_lines(spark, tables_dir), HOST_PATTERN, 1)


USER_KEY_COUNTS_SQL = r"""
SELECT regexp_extract(line, 'user=(u\d+)', 1) AS level, count(*) AS count
FROM log_lines WHERE regexp_matches(line, 'user=(u\d+)') GROUP BY 1
"""


def user_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per user id written in the text: very many keys, heavily skewed."""
    return key_counts(log_lines(spark, tables_dir), USER_PATTERN, 1)


STATUS_KEY_COUNTS_SQL = r"""
SELECT regexp_extract(line, 'status=(\d{3})', 1) AS level, count(*) AS count
FROM log_lines WHERE regexp_matches(line, 'status=(\d{3})') GROUP BY 1
"""


def status_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per three-digit status code written in the text."""
    return key_counts(log_lines(spark, tables_dir), STATUS_PATTERN, 1)


DISTINCT_USER_KEYS_SQL = r"""
WITH c AS (
  SELECT regexp_extract(line, 'user=(u\d+)', 1) AS k, count(*) AS n
  FROM log_lines WHERE regexp_matches(line, 'user=(u\d+)') GROUP BY 1)
SELECT count(*) AS n_keys, coalesce(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END), 0) AS n_single,
       coalesce(sum(n), 0) AS n_lines
FROM c
"""


def distinct_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct user ids, those seen once, and matching lines."""
    counts = user_key_counts(spark, tables_dir)
    return counts.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col("count") == 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("n_single"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_lines"))


def approx_distinct_user_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids (relative standard error ``rsd``).

    One pass, no shuffle of keys: each task builds a fixed-size sketch and the
    sketches merge. Repeated rows do not change a sketch.
    """
    users = extract_key(log_lines(spark, tables_dir).select("line"), USER_PATTERN, 1)
    return users.agg(F.approx_count_distinct("level", rsd).cast("double").alias("n_keys_est"))


def approx_heavy_user_keys(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """User ids holding at least ``share`` of the matching lines, with counts that
    are at most 0.025% of the lines too low.

    Each task keeps a bounded Misra-Gries summary of its user ids and only the
    summaries are shuffled, so neither the number of users nor a hot user
    changes the cost of the exchange.
    """
    users = extract_key(log_lines(spark, tables_dir).select("line"), USER_PATTERN, 1)
    return heavy_keys(users.select("level"), "level", share)


def null_and_empty_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per key of groups 1 and 2 of ``OPTIONAL_GROUP_PATTERN``.

    Group 1 takes no part in lines whose tag is not ERROR (null key); group 2
    captures nothing for ``[ERROR]`` and ``[]`` (empty key). Both keys come from
    one pass over the matching lines.
    """
    line = F.col("line")
    matched = filter_matching(log_lines(spark, tables_dir).select("line"), OPTIONAL_GROUP_PATTERN)
    keys = matched.select(
        key_expr(line, OPTIONAL_GROUP_PATTERN, 1, null_groups=True).alias("k1"),
        key_expr(line, OPTIONAL_GROUP_PATTERN, 2, null_groups=True).alias("k2"))
    both = keys.select(F.inline(F.array(
        F.struct(F.lit(1).alias("group_index"), F.col("k1").alias("level")),
        F.struct(F.lit(2).alias("group_index"), F.col("k2").alias("level")))))
    return both.groupBy("group_index", "level").agg(F.count(F.lit(1)).alias("count"))


# -- accounting of every line -------------------------------------------------------

LINE_OUTCOME_COUNTS_SQL = r"""
WITH o AS (
  SELECT CASE WHEN line IS NULL THEN 'null'
              WHEN regexp_matches(line, '\[([^\]\s]+)\s*\](.*)') THEN 'counted'
              ELSE 'rejected' END AS outcome
  FROM log_lines),
k AS (SELECT * FROM (VALUES ('null'), ('rejected'), ('counted')) t(outcome))
SELECT k.outcome, count(o.outcome) AS count
FROM k LEFT JOIN o ON o.outcome = k.outcome GROUP BY k.outcome
"""


def _stack_counts(row_df: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turns one row of named counts into one row per name."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row_df.selectExpr(f"stack({len(names)}, {pairs}) AS (`{name_col}`, `{value_col}`)")


def line_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly three rows: lines skipped as null, rejected, and counted."""
    outcome = line_outcome(F.col("line"), DEFAULT_PATTERN)
    sums = log_lines(spark, tables_dir).select(outcome.alias("o")).agg(
        *[F.count(F.when(F.col("o") == n, 1)).alias(n) for n in (NULL, REJECTED, COUNTED)])
    return _stack_counts(sums, [NULL, REJECTED, COUNTED], "outcome", "count")


REJECTS_PER_FILE_SQL = r"""
SELECT host, file_path, count(*) AS n_rows,
       count(*) FILTER (WHERE line IS NULL) AS n_null,
       count(*) FILTER (WHERE line IS NOT NULL AND NOT regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')) AS n_rejected,
       count(*) FILTER (WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')) AS n_matched
FROM log_lines GROUP BY host, file_path
"""


def rejects_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (host, file_path): rows, null lines, rejected lines and matched lines."""
    o = line_outcome(F.col("line"), DEFAULT_PATTERN)
    return log_lines(spark, tables_dir).select("host", "file_path", o.alias("o")) \
        .groupBy("host", "file_path").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("o") == NULL, 1)).alias("n_null"),
            F.count(F.when(F.col("o") == REJECTED, 1)).alias("n_rejected"),
            F.count(F.when(F.col("o") == COUNTED, 1)).alias("n_matched"))


STRICT_GUARD_REJECTS_SQL = r"""
WITH o AS (
  SELECT regexp_matches(line, '\[([^\]\s]+)\s*\]') AS m FROM log_lines WHERE line IS NOT NULL)
SELECT * FROM (VALUES ('bad_index', (SELECT count(*) FROM o WHERE m)),
                      ('no_match', (SELECT count(*) FROM o WHERE NOT m)),
                      ('kept', 0)) t(reason, count)
"""


def strict_guard_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of ``TAG_ONLY_PATTERN`` with index 1 under the strict group-index guard.

    That guard keeps a match only when the group count exceeds the index, so with
    one group and index 1 every match is dropped as ``bad_index``: it shows what a
    counter with that guard silently loses.
    """
    groups, index = 1, 1
    rejects = reject_rows(log_lines(spark, tables_dir).select("line"), TAG_ONLY_PATTERN, index,
                          group_count=groups, exclude_last_group=True)
    sums = rejects.agg(F.count(F.when(F.col("reason") == "bad_index", 1)).alias("bad_index"),
                       F.count(F.when(F.col("reason") == "no_match", 1)).alias("no_match"))
    kept = F.lit(0).cast("bigint").alias("kept")
    return _stack_counts(sums.select("*", kept), ["bad_index", "no_match", "kept"], "reason", "count")


EXTRACTED_KEYS_SQL = r"""
SELECT host, file_path, line_no, read_at,
       regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) AS level, line
FROM log_lines WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')
"""


def extracted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching row with its key; the line and its position kept beside it."""
    rows = log_lines(spark, tables_dir).select("host", "file_path", "line_no", "read_at", "line")
    return extract_key(rows).select("host", "file_path", "line_no", "read_at", "level", "line")


REJECTED_LINES_SQL = r"""
SELECT host, file_path, line_no, line, 'no_match' AS reason
FROM log_lines WHERE line IS NOT NULL AND NOT regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')
"""


def rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every non-null row the pattern does not match, with reason ``no_match``,
    written to a rejects table of its own and read back from it."""
    rows = log_lines(spark, tables_dir).select("host", "file_path", "line_no", "line")
    out_dir = out_dir or new_work_dir(spark, "rejected-lines")
    reject_rows(rows).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# -- the viewer's scale over the file job's totals ----------------------------------

MAX_LEVEL_COUNT_SQL = r"""
WITH c AS (""" + FILE_LEVEL_COUNTS_SQL + r""")
SELECT greatest(coalesce(max(count), 0), 0) AS max_count, count(*) AS n_keys FROM c
"""


def max_level_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the largest per-key total (0 when nothing matches) and the key count."""
    return max_count(level_totals(spark, tables_dir))


SCALED_LEVEL_VIEW_SQL = r"""
WITH c AS (""" + FILE_LEVEL_COUNTS_SQL + r"""), m AS (SELECT max(count) AS mx FROM c)
SELECT level, count, count::DOUBLE / mx AS ratio,
       trunc(count::DOUBLE * (800 * 0.9::DOUBLE / mx))::BIGINT AS height
FROM c, m
"""


def scaled_level_view(spark: SparkSession, tables_dir: str,
                      panel_height: int = PANEL_HEIGHT) -> DataFrame:
    """Each key's total, its share of the largest, and its bar height."""
    return scale_to_max(level_totals(spark, tables_dir), panel_height)


# -- running counts (the counter's changelog) ---------------------------------------

RUNNING_LEVEL_COUNTS_SQL = r"""
SELECT host, file_path, line_no, read_at,
       regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) AS level,
       row_number() OVER (PARTITION BY regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1)
                          ORDER BY read_at, host, file_path, line_no) AS count
FROM log_lines WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')
"""


def running_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching row with its key's count so far, in the agent's read order."""
    rows = log_lines(spark, tables_dir).select("host", "file_path", "line_no", "read_at", "line")
    keyed = extract_key(rows).drop("line")
    return running_count(keyed, "level", ARRIVAL_ORDER, bounds_from=rows) \
        .select("host", "file_path", "line_no", "read_at", "level", "count")


RUNNING_HOST_COUNTS_SQL = r"""
SELECT file_path, line_no, read_at, regexp_extract(line, 'host=(\S+)', 1) AS level,
       row_number() OVER (PARTITION BY regexp_extract(line, 'host=(\S+)', 1)
                          ORDER BY read_at, host, file_path, line_no) AS count
FROM log_lines WHERE regexp_matches(line, 'host=(\S+)')
"""


def running_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per host written in the text, where one host holds a tenth."""
    rows = log_lines(spark, tables_dir).select("host", "file_path", "line_no", "read_at", "line")
    keyed = extract_key(rows, HOST_PATTERN, 1).drop("line")
    return running_count(keyed, "level", ARRIVAL_ORDER, bounds_from=rows) \
        .select("file_path", "line_no", "read_at", "level", "count")


def _delivered(updates: DataFrame, viewer: Viewer | None, per_record: bool) -> DataFrame:
    """Stores ``level, count`` updates, sends them to the viewer and returns them as stored.

    Without a viewer the frames are stored beside the updates.
    """
    spark = updates.sparkSession
    folder = new_work_dir(spark, "updates")
    stored = spark.read.schema(updates.schema).parquet(write_attempt(updates, folder))
    publish_counts(stored, viewer or f"{folder}/frames", per_record)
    return stored


def file_update_messages(spark: SparkSession, tables_dir: str, viewer: Viewer | None = None) -> DataFrame:
    """Per-record mode of the file job: one ``{level,count}`` message per counted line,
    sent to the viewer and returned.

    Each key gets the counts 1..n once each; the order among a key's lines is
    the order of arrival within input splits.
    """
    keyed = extract_key(log_lines(spark, tables_dir).select("line")).drop("line")
    sent = _delivered(running_count(keyed, "level").select("level", "count"), viewer, per_record=True)
    return sent.withColumn("message", render_message(F.col("level"), F.col("count")))


# -- export of totals as messages and frames ------------------------------------------

EXPORT_IMPORT_ROUND_TRIP_SQL = r"""
WITH c AS (""" + FILE_LEVEL_COUNTS_SQL + r"""),
m AS (SELECT level, count, '{' || level || ',' || CAST(count AS VARCHAR) || '}' AS msg FROM c),
p AS (SELECT level, count,
             regexp_matches(msg, '\{(.*?),(.*?)\}') AS hit,
             regexp_extract(msg, '\{(.*?),(.*?)\}', 1) AS k,
             regexp_extract(msg, '\{(.*?),(.*?)\}', 2) AS v FROM m),
q AS (SELECT level, count,
             CASE WHEN hit AND regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS pc,
             k FROM p)
SELECT level, count, CASE WHEN pc IS NOT NULL THEN k END AS parsed_level, pc AS parsed_count
FROM q WHERE pc IS NULL OR k <> level OR pc <> count
"""


def export_import_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose ``{level,count}`` message does not parse back to the same pair."""
    totals = level_totals(spark, tables_dir)
    parsed = totals.withColumn("_p", parse_message(render_message(F.col("level"), F.col("count"))))
    ok = F.col("_p.outcome") == F.lit("update")
    same = ok & F.col("_p.level").eqNullSafe(F.col("level")) & (F.col("_p.count") == F.col("count"))
    return parsed.where(~same).select(
        "level", "count", F.col("_p.level").alias("parsed_level"),
        F.col("_p.count").alias("parsed_count"))


def publish_update_frames(spark: SparkSession, tables_dir: str, viewer: Viewer | None = None) -> DataFrame:
    """Each key's total, sent to the viewer and returned with the frame it reads (length +
    modified UTF-8)."""
    totals = _delivered(level_totals(spark, tables_dir), viewer, per_record=False)
    return totals.withColumn("frame", encode_frame_udf(render_message(F.col("level"), F.col("count"))))


# -- text storage ---------------------------------------------------------------------

TEXT_ROUND_TRIP_COUNTS_SQL = r"""
WITH t AS (SELECT unnest(list_slice(regexp_split_to_array(coalesce(line, '') || chr(10), '\r\n|\r|\n'), 1, -2))
                  AS line FROM log_lines),
o AS (SELECT CASE WHEN regexp_matches(line, '\[([^\]\s]+)\s*\](.*)')
                  THEN regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) END AS level FROM t)
SELECT level, count(*) AS count FROM o GROUP BY level
"""


def counts_with_rejects(lines: DataFrame, pattern: str = DEFAULT_PATTERN,
                        index: int = DEFAULT_INDEX) -> DataFrame:
    """Per-key counts plus one row with a null level counting rejected lines."""
    line = F.col("line")
    level = F.try_element_at(first_match_groups(line, pattern, index), F.lit(1))
    return lines.where(line.isNotNull()).select(level.alias("level")) \
        .groupBy("level").agg(F.count(F.lit(1)).alias("count"))


def text_round_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every line as text, reads the folder back, and counts keys and rejects.

    Text has no null: a null line comes back blank and is rejected, and a line
    ending in CR loses it, since the reader splits at LF, CRLF and CR.
    """
    folder = new_work_dir(spark, "text-round-trip")
    write_lines(log_lines(spark, tables_dir).select("line"), folder)
    return counts_with_rejects(read_lines(spark, folder))


# -- breakdowns of the file job's totals -----------------------------------------------

HOST_LEVEL_COUNTS_SQL = r"""
SELECT host, regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) AS level, count(*) AS count
FROM log_lines WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)') GROUP BY 1, 2
"""


def host_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching lines per (shipping host, level): which hosts produce which levels.

    A hot host is no harder than any other: the count is partially aggregated
    on the map side, so the exchange carries one row per (task, host, level).
    """
    rows = log_lines(spark, tables_dir).select("host", "line")
    return extract_key(rows).groupBy("host", "level").agg(F.count(F.lit(1)).alias("count"))


LEVEL_COUNTS_PER_HOUR_SQL = r"""
SELECT time_bucket(INTERVAL 1 HOUR, read_at) AS hour,
       regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) AS level, count(*) AS count
FROM log_lines WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)') GROUP BY 1, 2
"""

_HOUR_MICROS = 3_600_000_000


def level_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching lines per UTC hour of reading and level: the totals as a rate."""
    rows = log_lines(spark, tables_dir).select("read_at", "line")
    hour = F.timestamp_micros(F.floor(F.unix_micros("read_at") / _HOUR_MICROS) * _HOUR_MICROS)
    return extract_key(rows).groupBy(hour.alias("hour"), "level").agg(F.count(F.lit(1)).alias("count"))
