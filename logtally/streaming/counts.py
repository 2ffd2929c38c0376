"""Streaming counts per key with checkpointed state, in two modes.

Totals mode (the default) is Spark's stateful aggregation in ``update`` output mode: each
micro-batch emits the changed keys' absolute totals. Offsets and state live in the
checkpoint, so a restart resumes without loss or double counting. Partial aggregation
before the state shuffle keeps a hot key cheap.

Per-record mode emits one update per counted line, as a line-by-line counter does.
Spark's keyed state would give each key's rows of a batch to one task. Here each batch
stores how many lines of each key it counted, and numbers its rows per key with the
skew-safe running count, on top of the sum of the batches before it.

A batch that is replayed after a stop is computed and written again as a further attempt,
so Spark's state always follows; readers take one complete attempt of every batch, so
nothing is counted twice. Each batch's updates can also be published to the viewer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.counts import running_count
from logtally.operators.views import scale_to_max
from logtally.sources.publish import Viewer, publish_counts
from logtally.sources.storage import merge_batches, read_batches, write_batch

COUNTS_SCHEMA = "level STRING, count BIGINT"


def start(query_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
          output_mode: str = "update", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Starts a ``foreachBatch`` query with a checkpoint; by default it reads what is
    available now and stops."""
    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Waits for the query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- totals mode ----------------------------------------------------------------------

def latest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps, of absolute values per key, the row from the latest batch that changed it."""
    def keep(updates: DataFrame) -> DataFrame:
        values = F.struct("batch_id", *[c for c in updates.columns if c not in (*keys, "batch_id")])
        return updates.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_last")).select(*keys, "_last.*") \
            .select(updates.columns)
    return keep


def run_latest(updates: DataFrame, work_dir: str, schema: str, keys: list[str],
               publish: Callable[[DataFrame], None] | None = None, available_now: bool = True,
               processing_time: str | None = None) -> DataFrame:
    """Runs an aggregated stream in ``update`` mode; returns the latest row of every key.

    Each batch's changed rows are stored, then given to ``publish``.
    """
    out = f"{work_dir}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batches(batch.sparkSession, out, schema, batch_id, latest(*keys))
        stored = write_batch(batch, out, batch_id)
        if publish:
            publish(stored)

    run(start(updates, f"{work_dir}/checkpoint", handle, "update", available_now, processing_time))
    return latest(*keys)(read_batches(updates.sparkSession, out, schema)).drop("batch_id")


# -- per-record mode -------------------------------------------------------------------

def add_up(counts: DataFrame) -> DataFrame:
    """Counts of several batches as one row per key, with the latest batch that has the key."""
    return counts.groupBy("level").agg(F.sum("count").alias("count"), F.max("batch_id").alias("batch_id"))


def previous_totals(spark: SparkSession, counts_dir: str, batch_id: int) -> DataFrame:
    """Totals after the batch before, from the counts that each batch has stored."""
    merge_batches(spark, counts_dir, COUNTS_SCHEMA, batch_id, add_up)
    return add_up(read_batches(spark, counts_dir, COUNTS_SCHEMA, before=batch_id)).drop("batch_id")


def number_updates(rows: DataFrame, counts_dir: str, out_dir: str, batch_id: int) -> DataFrame:
    """Stores every row's running count per ``level``, going on from the batches before."""
    before = previous_totals(rows.sparkSession, counts_dir, batch_id)
    return write_batch(running_count(rows, start=before).select("level", "count"), out_dir, batch_id)


def changelog_handler(counts_dir: str, out_dir: str, connect: Viewer | None = None) -> Callable[[DataFrame, int], None]:
    """Stores and sends one update for each row, then stores the batch's own counts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("level").persist()
        try:
            updates = number_updates(rows, counts_dir, out_dir, batch_id)
            write_batch(rows.groupBy("level").agg(F.count(F.lit(1)).alias("count")), counts_dir, batch_id)
        finally:
            rows.unpersist()
        if connect is not None:
            publish_counts(updates, connect, per_record=True)
    return handle


def start_changelog(keys: DataFrame, checkpoint: str, counts_dir: str, out_dir: str,
                    connect: Viewer | None = None, **trigger) -> StreamingQuery:
    """Per-record mode over a keyed stream (``level`` column)."""
    return start(keys.select("level"), checkpoint, changelog_handler(counts_dir, out_dir, connect),
                 "append", **trigger)


def read_changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every update written so far."""
    return read_batches(spark, out_dir, COUNTS_SCHEMA).drop("batch_id")


# -- chart view kept current ------------------------------------------------------------

VIEW_SCHEMA = "level STRING, count BIGINT, ratio DOUBLE, height BIGINT"


def last_batch(rows: DataFrame) -> DataFrame:
    """Rows of the latest batch among several."""
    return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).scalar())


def start_chart_view(keys: DataFrame, checkpoint: str, view_dir: str, panel_height: int = 800,
                     **trigger) -> StreamingQuery:
    """Totals of all keys feeding a chart view that is rebuilt after each micro-batch."""
    def handle(totals: DataFrame, batch_id: int) -> None:
        merge_batches(totals.sparkSession, view_dir, VIEW_SCHEMA, batch_id, last_batch)
        write_batch(scale_to_max(totals, panel_height), view_dir, batch_id)

    totals = keys.groupBy("level").agg(F.count(F.lit(1)).alias("count"))
    return start(totals, checkpoint, handle, "complete", **trigger)


def current_view(spark: SparkSession, view_dir: str) -> DataFrame:
    """The view written by the latest batch."""
    return last_batch(read_batches(spark, view_dir, VIEW_SCHEMA)).drop("batch_id")
