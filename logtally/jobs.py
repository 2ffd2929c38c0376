"""Command-line entry point of the three counting jobs.

    spark-submit logtally/jobs.py file PATH REGEX INDEX HOST PORT [RUN_NAME]
    spark-submit logtally/jobs.py directory FS_URI SOURCE ARCHIVE BAD REGEX INDEX HOST PORT [RUN_NAME]
    spark-submit logtally/jobs.py kafka SERVERS TOPIC GROUP_ID REGEX INDEX HOST PORT [RUN_NAME]

Arguments are positional, as the jobs have always taken them, and are all
checked before anything runs: the first problem found is reported and the job
exits with status 2. Without a run name the job runs in-process
(``local[*]``); with one it runs on the cluster ``spark-submit`` points at,
under that name. Every job sends ``{level,count}`` frames to the viewer at
``HOST:PORT``.

Options (before the job name): ``--per-record`` sends one update per counted
line instead of one per changed key; ``--out DIR`` stores the job's results under
``DIR``: for the file job, a new folder for totals and rejected lines; for the
streaming jobs, the folder with their progress and counts, which the next start of the
job goes on from. Without it, streaming jobs keep a folder for their run name, or for
their arguments, below ``spark.checkpoint.dir``. ``--once`` makes the
streaming jobs stop when the available input is read; ``--max-per-trigger N``
caps a micro-batch at N Kafka offsets or N landed files.
"""

from __future__ import annotations

import argparse
import hashlib
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.regex import check_pattern
from logtally.operators.counts import count_by_key, running_count
from logtally.operators.extract import extract_key, rejected_lines
from logtally.plans.submissions import check_arguments
from logtally.session import RECOMMENDED_CONF, lasting_dir
from logtally.sources.kafka import record_lines, stream_kafka, topic_lines
from logtally.sources.publish import publish_counts, tcp_connect
from logtally.sources.text import read_lines
from logtally.streaming.directory import run_directory_job
from logtally.streaming.jobs import run_key_counts, run_topic_counts

RUN_NAME_POSITION = {"file": 6, "directory": 9, "kafka": 8}


def session(run_name: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(run_name or "logtally")
    if not run_name:
        builder = builder.master("local[*]")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def validate(spark: SparkSession, job: str, args: list[str]) -> str | None:
    """The first problem with the arguments, or None."""
    df = spark.createDataFrame([(0, job, args)], "submission_id BIGINT, job STRING, args ARRAY<STRING>")
    return check_arguments(df).first().reason


def run_file_job(spark: SparkSession, path: str, regex: str, index: int, connect,
                 per_record: bool = False, out: str | None = None) -> DataFrame:
    """Counts keys in a text file or folder and sends them to the viewer.

    The pattern and index are checked before any line is read. Totals mode sends
    each key's total once; per-record mode sends every running count. With
    ``out`` the totals and rejected lines are stored there too. Returns the totals.
    """
    check_pattern(spark, regex, index)
    lines = read_lines(spark, path)
    keyed = extract_key(lines, regex, index, null_groups=True)
    totals = count_by_key(keyed)
    if out:
        totals.write.parquet(f"{out}/totals")
        rejected_lines(lines, regex, index).write.parquet(f"{out}/rejects")
        totals = spark.read.parquet(f"{out}/totals")
    updates = running_count(keyed.select("level"), "level") if per_record else totals
    publish_counts(updates, connect, per_record)
    return totals


def file_job(spark: SparkSession, args: list[str], per_record: bool, out: str | None) -> None:
    path, regex, index, host, port = args[:5]
    run_file_job(spark, path, regex, int(index), tcp_connect(host, int(port)), per_record, out)


def job_folder(spark: SparkSession, job: str, args: list[str], per_record: bool) -> str | None:
    """Work folder of a streaming job: the same for every start under one run name, or with the same arguments."""
    position = RUN_NAME_POSITION[job]
    name = args[position - 1:position] or args
    digest = hashlib.sha256(json.dumps([job, per_record, name]).encode()).hexdigest()
    return lasting_dir(spark, f"{job}-{digest[:16]}")


def directory_job(spark: SparkSession, args: list[str], per_record: bool, work: str, once: bool,
                  max_per_trigger: int | None = None) -> None:
    uri, source, archive, bad, regex, index, host, port = args[:8]
    check_pattern(spark, regex, int(index))
    qualify = lambda p: p if "://" in p else uri.rstrip("/") + "/" + p.lstrip("/")
    extra = {"files_per_trigger": max_per_trigger} if max_per_trigger else {}
    run_directory_job(spark, qualify(source), qualify(archive), qualify(bad), work, regex, int(index),
                      tcp_connect(host, int(port)), per_record, available_now=once, **extra)


def kafka_job(spark: SparkSession, args: list[str], per_record: bool, work: str, once: bool,
              max_per_trigger: int | None = None) -> None:
    servers, topic, group_id, regex, index, host, port = args[:7]
    check_pattern(spark, regex, int(index))
    records, viewer = stream_kafka(spark, servers, topic, group_id, max_per_trigger), tcp_connect(host, int(port))
    if per_record:
        run_key_counts(record_lines(records), work, regex, int(index), viewer, per_record, available_now=once)
    else:
        run_topic_counts(topic_lines(records), work, regex, int(index), viewer, available_now=once)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Count log lines per regex-extracted key.")
    parser.add_argument("--per-record", action="store_true")
    parser.add_argument("--out")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--max-per-trigger", type=int)
    parser.add_argument("job")
    parser.add_argument("args", nargs="*")
    opts = parser.parse_args(argv)
    position = RUN_NAME_POSITION.get(opts.job)
    run_name = opts.args[position - 1] if position and len(opts.args) >= position else None
    spark = session(run_name)
    problem = validate(spark, opts.job, opts.args)
    if problem:
        print(f"{opts.job}: invalid arguments: {problem}", file=sys.stderr)
        return 2
    if opts.job == "file":
        file_job(spark, opts.args, opts.per_record, opts.out)
        return 0
    work = opts.out or job_folder(spark, opts.job, opts.args, opts.per_record)
    if not work:
        print(f"{opts.job}: name a folder for progress and counts with --out or spark.checkpoint.dir", file=sys.stderr)
        return 2
    job = directory_job if opts.job == "directory" else kafka_job
    job(spark, opts.args, opts.per_record, work, opts.once, opts.max_per_trigger)
    return 0


if __name__ == "__main__":
    sys.exit(main())
