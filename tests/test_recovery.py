"""Jobs stopped at an awkward moment and started again. All lines are made up for the tests."""

import gzip
import os
import shutil
import time
from collections import Counter
from types import SimpleNamespace

import pytest

from logtally.jobs import job_folder
from logtally.plans.stored_totals import incremental_level_totals
from logtally.sources.storage import complete_attempts, filesystem_of
from logtally.sources.tables import stream_parquet
from logtally.streaming.counts import changelog_handler, current_view, run, start_chart_view
from logtally.streaming.jobs import run_key_counts, stream_latest_by_key

LINES = "line string"
UPDATES = "recv_seq long, level string, count long"


def copy_before_last_commit(work, copy):
    """The work folder as a stop leaves it after the last batch's output, before Spark records the batch."""
    last = max(int(n) for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit())

    def left_out(folder, names):
        return [n for n in names if folder.endswith("/commits") and n in (str(last), f".{last}.crc")]

    shutil.copytree(work, copy, ignore=left_out)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("per_record", [False, True])
def test_counts_resume_when_the_last_commit_is_missing(spark, scratch, per_record):
    source, work, copy = f"{scratch}/source", f"{scratch}/work", f"{scratch}/copy"
    land(spark, [("[INFO] a",), ("[INFO] b",), ("[WARN] c",)], LINES, source)
    run_key_counts(stream_parquet(spark, source, LINES), work, per_record=per_record)
    land(spark, [("[INFO] d",)], LINES, source)
    run_key_counts(stream_parquet(spark, source, LINES), work, per_record=per_record)
    copy_before_last_commit(work, copy)
    land(spark, [("[WARN] e",)], LINES, source)
    got = Counter(tuple(r) for r in run_key_counts(stream_parquet(spark, source, LINES), copy, per_record=per_record).collect())
    if per_record:
        assert got == Counter([("INFO", 1), ("INFO", 2), ("INFO", 3), ("WARN", 1), ("WARN", 2)])
    else:
        assert got == Counter([("INFO", 3), ("WARN", 2)])


def test_chart_and_viewer_resume_when_the_last_commit_is_missing(spark, scratch):
    source, frames = f"{scratch}/levels", f"{scratch}/frames"
    for part in ([("INFO",), ("INFO",)], [("WARN",)]):
        land(spark, part, "level string", source)
        run(start_chart_view(stream_parquet(spark, source, "level string"), f"{scratch}/chart/checkpoint", f"{scratch}/chart/views"))
    copy_before_last_commit(f"{scratch}/chart", f"{scratch}/chart2")
    land(spark, [("WARN",), ("WARN",)], "level string", source)
    run(start_chart_view(stream_parquet(spark, source, "level string"), f"{scratch}/chart2/checkpoint", f"{scratch}/chart2/views"))
    assert {r.level: r["count"] for r in current_view(spark, f"{scratch}/chart2/views").collect()} == {"INFO": 2, "WARN": 3}

    for part in ([(1, "A", 5)], [(2, "A", 3), (3, "B", 1)]):
        land(spark, part, UPDATES, frames)
        stream_latest_by_key(stream_parquet(spark, frames, UPDATES), f"{scratch}/viewer")
    copy_before_last_commit(f"{scratch}/viewer", f"{scratch}/viewer2")
    land(spark, [(4, "B", 9)], UPDATES, frames)
    got = stream_latest_by_key(stream_parquet(spark, frames, UPDATES), f"{scratch}/viewer2")
    assert sorted(map(tuple, got.collect())) == [("A", 3, 2), ("B", 9, 4)]


def test_half_written_output_does_not_count(spark, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    land(spark, [("[INFO] a",)], LINES, source)
    run_key_counts(stream_parquet(spark, source, LINES), work)
    (attempt,) = complete_attempts(f"{work}/updates").values()
    shutil.copytree(attempt, os.path.join(os.path.dirname(attempt), "attempt=zz"), ignore=lambda *_: ["_SUCCESS"])
    assert [tuple(r) for r in run_key_counts(stream_parquet(spark, source, LINES), work).collect()] == [("INFO", 1)]


def test_missing_totals_stop_the_job(spark, scratch):
    handle = changelog_handler(f"{scratch}/state", f"{scratch}/updates")
    with pytest.raises(FileNotFoundError):
        handle(spark.createDataFrame([("INFO",)], "level string"), 3)


def put(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_paths_are_not_read_as_uris():
    for path in ("/a b/c#d?e%41", "file:/a b/c#d?e%41", "file:///a b/c#d?e%41"):
        assert filesystem_of(path)[1] == "/a b/c#d?e%41"


@pytest.mark.parametrize("query", [incremental_level_totals])
def test_stored_tables_run_again(spark, odd, scratch, query):
    first, second = (sorted(map(tuple, query(spark, odd, root=f"{scratch}/table").collect()), key=str) for _ in range(2))
    assert first == second and first


def test_job_folder_follows_run_name_or_arguments():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs://host/checkpoints/"})
    args = ["broker:9092", "logs", "group", "x", "0", "viewer", "7070"]
    folder = job_folder(session, "kafka", args, False)
    assert folder.startswith("hdfs://host/checkpoints/logtally/kafka-")
    assert folder == job_folder(session, "kafka", list(args), False) != job_folder(session, "kafka", args, True)
    assert job_folder(session, "kafka", [*args, "run"], False) == job_folder(session, "kafka", ["other", *args[1:], "run"], False)
    assert job_folder(SimpleNamespace(conf={}), "kafka", args, False) is None
