import os

import pytest

from logtally.functions.regex import PatternError
from logtally.jobs import main, run_file_job, validate
from logtally.sources.publish import file_connect
from tests.test_publish import _read_frames


def test_file_job_sends_totals(spark, scratch):
    log = os.path.join(scratch, "app.log")
    with open(log, "w", encoding="utf-8") as f:
        f.write("[INFO] a\n[WARN] b\n\n[INFO] c\nno tag\n")
    frames = os.path.join(scratch, "frames")
    totals = run_file_job(spark, log, r"\[([^\]\s]+)\s*\](.*)", 1, file_connect(frames),
                          out="file:" + os.path.join(scratch, "out"))
    assert {r.level: r["count"] for r in totals.collect()} == {"INFO": 2, "WARN": 1}
    assert sorted(m for c in _read_frames(frames) for m in c) == ["{INFO,2}", "{WARN,1}"]
    rejects = spark.read.parquet("file:" + os.path.join(scratch, "out", "rejects")).collect()
    assert sorted(r.line for r in rejects) == ["", "no tag"]


def test_file_job_per_record(spark, scratch):
    log = os.path.join(scratch, "app.log")
    with open(log, "w", encoding="utf-8") as f:
        f.write("[INFO] a\n[INFO] b\n[WARN] c\n")
    frames = os.path.join(scratch, "frames")
    run_file_job(spark, log, r"\[([^\]\s]+)\s*\](.*)", 1, file_connect(frames), per_record=True)
    messages = [m for c in _read_frames(frames) for m in c]
    assert sorted(set(messages)) == ["{INFO,1}", "{INFO,2}", "{WARN,1}"]
    assert messages.count("{INFO,2}") == 2


def test_file_job_fails_early(spark, scratch):
    with pytest.raises(PatternError):
        run_file_job(spark, os.path.join(scratch, "missing.log"), "(INFO)", 2, file_connect(scratch))
    with pytest.raises(FileNotFoundError):
        run_file_job(spark, os.path.join(scratch, "missing.log"), "(INFO)", 1, file_connect(scratch))


def test_command_line_rejects_bad_arguments(spark):
    assert validate(spark, "file", ["/p", "(INFO", "1", "h", "7070"]) == "bad_pattern"
    assert main(["file", "/p", "(INFO)", "1", "h", "port"]) == 2
