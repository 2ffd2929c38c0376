"""A stored table of per-key totals, kept current by merging each day's lines.

Every UTC calendar day of ``read_at`` is one batch. A batch's per-key counts are
added to the stored totals (new keys inserted) and the day is recorded, so a
re-run skips days already applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.stored import apply_batches, merge_totals, utc_day
from logtally.operators.extract import extract_key
from logtally.plans.log_lines import log_lines
from logtally.session import new_work_dir
from logtally.sources.storage import write_attempt

INCREMENTAL_LEVEL_TOTALS_SQL = r"""
SELECT level, count(*) AS count, max(day) AS last_day
FROM (SELECT regexp_extract(line, '\[([^\]\s]+)\s*\](.*)', 1) AS level,
             CAST(timezone('UTC', read_at) AS DATE) AS day
      FROM log_lines WHERE regexp_matches(line, '\[([^\]\s]+)\s*\](.*)'))
GROUP BY level
"""

def incremental_level_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored totals after merging every day of log_lines in day order:
    level, count, and the last day that changed the key.

    One pass counts matching lines per (day, key) into a small daily table; the
    merges then read only that table, one day at a time.
    """
    root = root or new_work_dir(spark, "level-totals")
    rows = log_lines(spark, tables_dir).select("read_at", "line")
    extracted = extract_key(rows).select(utc_day(F.col("read_at")).alias("day"), "level")
    per_day = extracted.groupBy("day", "level").agg(F.count(F.lit(1)).alias("count"))
    daily = spark.read.parquet(write_attempt(per_day, f"{root}/daily", ["day"]))
    days = [r.day for r in daily.select("day").distinct().orderBy("day").collect()]

    def day_batch(day: dt.date):
        return lambda: daily.where(F.col("day") == F.lit(day)).select("level", "count")

    stored = apply_batches(spark, f"{root}/totals", [(day.isoformat(), day_batch(day)) for day in days],
                           merge_totals("level", "count", "last_day"))
    if stored is None:
        return spark.createDataFrame([], "level STRING, count BIGINT, last_day DATE")
    return stored.select("level", F.col("count").cast("bigint"), "last_day")
