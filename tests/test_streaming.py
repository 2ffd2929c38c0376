"""Streaming jobs: totals and changelogs equal the batch results whatever the
batching, and a restart from the checkpoint neither loses nor repeats counts."""

import os
from collections import Counter

from pyspark.sql import functions as F

from logtally.operators.counts import count_by_key
from logtally.operators.extract import extract_key
from logtally.plans import log_lines
from logtally.sources.tables import stream_parquet
from logtally.streaming.jobs import run_key_counts


def _write_chunks(spark, df, folder, n):
    """Splits a table into n files in one folder, oldest first."""
    parts = df.withColumn("_chunk", F.abs(F.xxhash64("line_no", "file_path")) % n)
    for i in range(n):
        parts.where(F.col("_chunk") == i).drop("_chunk").write.mode("append").parquet(folder)


def test_totals_survive_restart_and_batching(spark, sf01, scratch):
    rows = log_lines.log_lines(spark, sf01)
    expected = {r.level: r["count"] for r in log_lines.file_level_counts(spark, sf01).collect()}
    source = "file:" + os.path.join(scratch, "source")
    work = "file:" + os.path.join(scratch, "work")
    half = rows.where(F.col("line_no") % 2 == 0)
    rest = rows.where(F.col("line_no") % 2 == 1)
    _write_chunks(spark, half, source, 3)
    stream = stream_parquet(spark, source, rows.schema, max_files_per_trigger=1)
    first = {r.level: r["count"] for r in run_key_counts(stream, work).collect()}
    assert sum(first.values()) < sum(expected.values())
    _write_chunks(spark, rest, source, 2)
    stream = stream_parquet(spark, source, rows.schema, max_files_per_trigger=2)
    assert {r.level: r["count"] for r in run_key_counts(stream, work).collect()} == expected


def test_changelog_has_one_to_n_per_key_across_restarts(spark, sf01, scratch):
    rows = log_lines.log_lines(spark, sf01)
    expected = {r.level: r["count"] for r in log_lines.file_level_counts(spark, sf01).collect()}
    source = "file:" + os.path.join(scratch, "source")
    work = "file:" + os.path.join(scratch, "work")
    _write_chunks(spark, rows.where(F.col("line_no") < 20), source, 2)
    run_key_counts(stream_parquet(spark, source, rows.schema, 1), work, per_record=True).count()
    _write_chunks(spark, rows.where(F.col("line_no") >= 20), source, 3)
    updates = run_key_counts(stream_parquet(spark, source, rows.schema, 1), work, per_record=True).collect()
    got = Counter((r.level, r["count"]) for r in updates)
    assert got == Counter({(k, i): 1 for k, n in expected.items() for i in range(1, n + 1)})


def test_stream_directory_lines_equal_batch(spark, scratch):
    from logtally.streaming.jobs import run_directory_lines
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i in range(4):
        with open(os.path.join(landing, f"f{i}.log"), "wb") as f:
            f.write(f"[INFO] {i}\r\nsecond\n".encode())
    got = run_directory_lines(spark, "file:" + landing, "file:" + os.path.join(scratch, "work"), 1)
    assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in got.collect()) == \
        sorted([(f"f{i}.log", 1, f"[INFO] {i}") for i in range(4)] + [(f"f{i}.log", 2, "second") for i in range(4)])
    assert count_by_key(extract_key(got)).count() == 1


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    from logtally.streaming.counts import changelog_handler, read_changelog
    root = "file:" + scratch
    handle = changelog_handler(f"{root}/state", f"{root}/updates")
    first = spark.createDataFrame([("INFO",), ("INFO",), ("WARN",)], "level STRING")
    second = spark.createDataFrame([("INFO",)], "level STRING")
    handle(first, 0)
    handle(first, 0)  # the same micro-batch delivered again after a restart
    handle(second, 1)
    got = sorted(tuple(r) for r in read_changelog(spark, f"{root}/updates").collect())
    assert got == [("INFO", 1), ("INFO", 2), ("INFO", 3), ("WARN", 1)]


def test_batches_store_their_own_counts_and_tens_are_merged(spark, scratch):
    from logtally.sources.storage import complete_attempts
    from logtally.streaming.counts import changelog_handler, previous_totals, read_changelog
    root = "file:" + scratch
    handle = changelog_handler(f"{root}/counts", f"{root}/updates")
    for batch_id in range(23):
        handle(spark.createDataFrame([("INFO",), (None,)] if batch_id % 2 else [("INFO",)], "level STRING"), batch_id)
    assert {r.level: r["count"] for r in previous_totals(spark, f"{root}/counts", 23).collect()} == {"INFO": 23, None: 11}
    own = spark.read.parquet(complete_attempts(f"{root}/counts")["batches=22-22"])
    assert [(r.level, r["count"]) for r in own.collect()] == [("INFO", 1)]
    names = set(complete_attempts(f"{root}/counts"))
    assert {"batches=0-9", "batches=10-19"} <= names and "batches=0-0" not in names and len(names) <= 15
    got = Counter((r.level, r["count"]) for r in read_changelog(spark, f"{root}/updates").collect())
    assert got == Counter([("INFO", i) for i in range(1, 24)] + [(None, i) for i in range(1, 12)])
