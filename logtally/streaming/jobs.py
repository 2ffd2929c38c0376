"""The streaming counting jobs, from any line stream to stored results.

``run_key_counts`` extracts keys from a stream of lines and keeps totals (or a per-record
changelog) with checkpointed state under one work folder; ``run_topic_counts`` does so for
records of a topic and keeps its positions in the same state. Calling them again with the
same folder resumes from the checkpoint; a new folder starts over.

By default a run reads what is available and stops (``availableNow``), which
suits scheduled runs and tests; ``available_now=False`` keeps it running until
stopped, triggering every ``processing_time``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally import DEFAULT_INDEX, DEFAULT_PATTERN
from logtally.operators.extract import captured_key, extract_key, first_match_groups
from logtally.sources.landed import BINARY_FILE_SCHEMA, is_ignored, numbered_lines
from logtally.sources.publish import Viewer, publish_counts
from logtally.sources.storage import read_batches, write_batch
from logtally.sources.tables import ANY_AGE
from logtally.streaming.counts import COUNTS_SCHEMA, latest, read_changelog, run, run_latest, start, start_changelog

FILES_PER_TRIGGER = 10
"""Files per micro-batch when reading a drop directory line by line."""

TOPIC_SCHEMA = "topic STRING, partition INT, level STRING, count BIGINT, next_offset BIGINT"
"""State of a topic's job: counts of keys (no topic) and positions in partitions."""


def _sender(connect: Viewer | None) -> Callable[[DataFrame], None] | None:
    return None if connect is None else lambda totals: publish_counts(totals, connect)


def run_key_counts(lines: DataFrame, work_dir: str, pattern: str = DEFAULT_PATTERN,
                   index: int = DEFAULT_INDEX, connect: Viewer | None = None,
                   per_record: bool = False, available_now: bool = True,
                   processing_time: str | None = "10 seconds") -> DataFrame:
    """Counts keys of a stream with a ``line`` column; returns the stored result.

    Totals mode returns ``level, count`` as of the last batch; per-record mode
    returns every update ``level, count`` emitted so far. A key is null where its group
    took no part in the match.
    """
    keys = extract_key(lines.select("line"), pattern, index, null_groups=True).select("level")
    if per_record:
        run(start_changelog(keys, f"{work_dir}/checkpoint", f"{work_dir}/counts", f"{work_dir}/updates", connect,
                            available_now=available_now, processing_time=processing_time))
        return read_changelog(lines.sparkSession, f"{work_dir}/updates")
    totals = keys.groupBy("level").agg(F.count(F.lit(1)).alias("count"))
    return run_latest(totals, work_dir, COUNTS_SCHEMA, ["level"], _sender(connect), available_now, processing_time)


def run_topic_counts(records: DataFrame, work_dir: str, pattern: str = DEFAULT_PATTERN,
                     index: int = DEFAULT_INDEX, connect: Viewer | None = None, available_now: bool = True,
                     processing_time: str | None = "10 seconds") -> DataFrame:
    """Counts keys of a stream of ``topic, partition, offset, line``; returns ``level, count``.

    The same state keeps each partition's position, see ``topic_positions``. Records without
    a line or a match move it on like any other.
    """
    line, level = F.col("line"), F.col("entry.level")
    entry = "struct<topic:string,partition:int,level:string,next_offset:bigint>"
    keys = F.transform(F.coalesce(first_match_groups(line, pattern, index), F.array().cast("array<string>")),
                       lambda key: F.struct(F.lit(None), F.lit(None), key, F.lit(None)).cast(entry))
    position = F.struct("topic", "partition", F.lit(None), F.col("offset") + 1).cast(entry)
    entries = records.select("line", F.explode(F.concat(keys, F.array(position))).alias("entry")).select(
        "entry.topic", "entry.partition", "entry.next_offset", captured_key(level, line, pattern, index).alias("level"))
    state = entries.groupBy("topic", "partition", "level").agg(
        F.count(F.lit(1)).alias("count"), F.max("next_offset").alias("next_offset"))
    send = _sender(connect)
    rows = run_latest(state, work_dir, TOPIC_SCHEMA, ["topic", "partition", "level"],
                      send and (lambda changed: send(_totals(changed))), available_now, processing_time)
    return _totals(rows)


def _totals(state: DataFrame) -> DataFrame:
    return state.where("topic IS NULL").select("level", "count")


def topic_positions(spark: SparkSession, work_dir: str) -> DataFrame:
    """``topic, partition, next_offset``: where ``run_topic_counts`` goes on in each partition."""
    state = latest("topic", "partition", "level")(read_batches(spark, f"{work_dir}/updates", TOPIC_SCHEMA))
    return state.where("topic IS NOT NULL").select("topic", "partition", "next_offset")


def stream_directory(spark: SparkSession, source_dir: str, archive_dir: str | None = None,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """New files below ``source_dir``, oldest modification time first, at most
    ``files_per_trigger`` per micro-batch. Names starting with ``.`` or ``_`` are
    skipped by the file source. With ``archive_dir`` each file is moved there,
    keeping its path, once the batch that read it is committed (the move happens
    when the next batch starts)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", str(files_per_trigger)) \
        .option("maxFileAge", ANY_AGE)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(source_dir)


def run_directory_lines(spark: SparkSession, source_dir: str, work_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER,
                        archive_dir: str | None = None) -> DataFrame:
    """Stores the lines of new files as a table: ``path, line_no, line``.

    The stream hands over names; each batch reads its files as text, which Spark splits over
    tasks whatever their size. A restart neither loses nor repeats lines."""
    out = f"{work_dir}/lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = [row.path for row in batch.where(~is_ignored(F.col("path"))).select("path").collect()]
        with numbered_lines(batch.sparkSession, names) as lines:
            write_batch(lines, out, batch_id)

    files = stream_directory(spark, source_dir, archive_dir, files_per_trigger).select("path")
    run(start(files, f"{work_dir}/checkpoint", handle, "append"))
    return read_batches(spark, out, "path STRING, line_no BIGINT, line STRING").drop("batch_id")


def stream_latest_by_key(updates: DataFrame, work_dir: str) -> DataFrame:
    """Streaming fold of ``recv_seq, level, count`` updates into the latest count per
    key; returns ``level, count, recv_seq`` after the available input."""
    newest = updates.groupBy("level").agg(F.max(F.struct("recv_seq", "count")).alias("_l")) \
        .select("level", "_l.count", "_l.recv_seq")
    return run_latest(newest, work_dir, f"{COUNTS_SCHEMA}, recv_seq BIGINT", ["level"])
