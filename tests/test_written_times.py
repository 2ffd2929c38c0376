"""Written and read times against a plain-Python count of the same lines."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from logtally.plans.log_lines import file_level_counts
from logtally.plans.written_times import late_read_lines, level_counts_per_written_hour
from tests.brute import JAVA_WS, rows

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
LEVEL = re.compile(rf"\[([^\]{JAVA_WS}]+)[{JAVA_WS}]*\]")


def timed_lines(tables):
    for row in rows(tables, "log_lines"):
        line = row["line"]
        if line is None:
            continue
        found, level = TIME.search(line), LEVEL.search(line)
        written = None
        if found:
            try:
                written = dt.datetime.strptime(found[0], "%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                pass
        yield row["host"], level and level[1], written, row["read_at"].replace(tzinfo=None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_late_lines(spark, data_root, tables):
    delays = defaultdict(list)
    for host, level, written, read in timed_lines(f"{data_root}/{tables}"):
        if written:
            delays[host, level].append(read - written)
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    expected = {key: (sum(d > hour for d in found), len(found), max(found) // second)
                for key, found in delays.items() if max(found) > hour}
    got = {(r.host, r.level): tuple(r)[2:] for r in late_read_lines(spark, f"{data_root}/{tables}").collect()}
    assert got == expected and got


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counts_per_written_hour(spark, data_root, tables):
    expected = defaultdict(lambda: [0, 0])
    for _, level, written, read in timed_lines(f"{data_root}/{tables}"):
        if level is not None:
            hour = written and written.replace(minute=0, second=0, microsecond=0)
            expected[hour, level][0] += 1
            expected[hour, level][1] += hour == read.replace(minute=0, second=0, microsecond=0)
    counted = level_counts_per_written_hour(spark, f"{data_root}/{tables}")
    got = {(r.hour and dt.datetime.fromtimestamp(r.hour.timestamp(), dt.timezone.utc).replace(tzinfo=None), r.level):
           [r["count"], r.n_read_in_hour] for r in counted.collect()}
    assert got == dict(expected)
    totals = {r.level: r["sum(count)"] for r in counted.groupBy("level").sum("count").collect()}
    assert totals == {r.level: r["count"] for r in file_level_counts(spark, f"{data_root}/{tables}").collect()}
