"""Reports that explain the level counts: whole entries, message shapes and sudden rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.blocks import BLOCK, in_blocks, max_before
from logtally.plans.log_lines import TAG_ONLY_PATTERN, level_counts_per_hour, log_lines

CONTINUED = r"\A(?:\z|\s|Caused by:)"
"""Start of a line that goes on with the entry before it."""

VARIABLE_PART = r'(?<![^\s"=()])[^\s"=()0-9]*+[0-9][^\s"=()]*+'
"""A whole run of characters between white space, quotes, ``=`` and brackets that holds a digit."""

HOUR, DAY = 3600, 86400


def _level(line: str) -> F.Column:
    return F.nullif(F.regexp_extract(line, TAG_ONLY_PATTERN, 1), F.lit(""))


def multiline_log_entries(spark: SparkSession, tables_dir: str, block: int = BLOCK) -> DataFrame:
    """Log entries with their continuation lines, such as stack traces, under the entry's level.

    ``host, file_path, line_no, level, n_lines, text``: number and level of the first
    line, and all lines joined by LF. Lines that were sent again count once, null lines
    are left out, and continuation lines at the top of a file form an entry of their own.

    Lines are dealt out once, by file and block of its lines, and once more as entries.
    """
    file = ["host", "file_path"]
    lines = in_blocks(log_lines(spark, tables_dir).select(*file, "line_no", "line").where("line IS NOT NULL"),
                      file, "line_no", block)
    single = lines.repartition(*file, "block").dropDuplicates([*file, "block", "line_no"])
    start = F.when(~F.col("line").rlike(CONTINUED), F.col("line_no"))
    placed = max_before(single.withColumn("start", start), "start", file, "line_no", "entry", own=True,
                        maxima_from=lines.withColumn("start", start))
    entries = placed.groupBy(*file, "entry").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    return entries.withColumn("first", F.get("lines", F.lit(0))).select(
        "host", "file_path", F.col("first.line_no").alias("line_no"), _level("first.line").alias("level"),
        F.size("lines").cast("long").alias("n_lines"), F.array_join("lines.line", "\n").alias("text"))


def log_line_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines grouped by level and by their text without numbers and ids.

    ``level, shape, count, n_hosts, first_read_at, last_read_at``. Every part of a line
    that holds a digit becomes ``*`` and white space becomes single spaces. Lines
    without a level have a null one, so counts add up to all lines.
    """
    bare = F.regexp_replace("line", VARIABLE_PART, "*")
    lines = log_lines(spark, tables_dir).where("line IS NOT NULL").select(
        _level("line").alias("level"), F.trim(F.regexp_replace(bare, r"\s+", " ")).alias("shape"), "host", "read_at")
    per_host = lines.groupBy("level", "shape", "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("read_at").alias("first"), F.max("read_at").alias("last"))
    return per_host.groupBy("level", "shape").agg(
        F.sum("n").alias("count"), F.count("host").alias("n_hosts"),
        F.min("first").alias("first_read_at"), F.max("last").alias("last_read_at"))


def level_surges(spark: SparkSession, tables_dir: str, factor: int = 3, least: int = 10) -> DataFrame:
    """Hours in which a level has over ``factor`` times its hourly mean of the 24 hours before.

    ``hour, level, count, baseline``, for hours with at least ``least`` lines of the level.
    The first 24 hours of the table have no whole day before them and are left out.
    """
    opened = log_lines(spark, tables_dir).agg(F.floor(F.unix_seconds(F.min("read_at")) / HOUR) * HOUR).scalar()
    second = F.unix_seconds("hour")
    day_before = Window.partitionBy("level").orderBy(second).rangeBetween(-DAY, -HOUR)
    counts = level_counts_per_hour(spark, tables_dir).withColumn(
        "before", F.coalesce(F.sum("count").over(day_before), F.lit(0)))
    return counts.where((second >= opened + DAY) & (F.col("count") >= least)
                        & (24 * F.col("count") > factor * F.col("before"))).select(
        "hour", "level", "count", (F.col("before") / 24).alias("baseline"))
