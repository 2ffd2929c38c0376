"""Entries, shapes, surges, pattern trials and lost updates against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from logtally.operators.blocks import max_before
from logtally.plans.line_reports import level_surges, log_line_shapes, multiline_log_entries
from logtally.plans.log_lines import file_level_counts
from tests.brute import JAVA_WS, key_of, rows

TABLES = pytest.mark.parametrize("tables", ["sf0.01", "odd"])


def utc(moment):
    return dt.datetime.fromtimestamp(moment.timestamp(), dt.timezone.utc).replace(tzinfo=None)


@TABLES
def test_entries(spark, data_root, tables):
    files = defaultdict(dict)
    for row in rows(f"{data_root}/{tables}", "log_lines"):
        if row["line"] is not None:
            files[row["host"], row["file_path"]][row["line_no"]] = row["line"]
    expected = {}
    for file, lines in files.items():
        entry = None
        for number, line in sorted(lines.items()):
            if entry is None or not (line == "" or line[0] in JAVA_WS or line.startswith("Caused by:")):
                entry = expected[*file, number] = []
            entry.append(line)
    got = {(r.host, r.file_path, r.line_no): (r.level, r.n_lines, r.text)
           for r in multiline_log_entries(spark, f"{data_root}/{tables}").collect()}
    assert got == {key: (key_of(lines[0]), len(lines), "\n".join(lines)) for key, lines in expected.items()}


def test_entries_of_copied_lines_and_null_names(spark, scratch):
    """Made-up lines: an entry goes on in later blocks of two lines, all lines come twice, and some lack a name."""
    texts = [" at top", "", "[A] one", " a", None, "Caused by: b", "\tc", "", " d", "[B] two", "three", " e"]
    lines = [(host, file, 3 * n, text) for host, file in (("h", "f"), ("h", "g"), (None, "f"), ("h", None))
             for n, text in enumerate(texts)] + [("h", "f", None, "[C] no number")]
    spark.createDataFrame(lines * 2, "host string, file_path string, line_no long, line string").write.parquet(
        f"file:{scratch}/log_lines.parquet")
    expected = [(0, None, 2, " at top\n"), (6, "A", 6, "[A] one\n a\nCaused by: b\n\tc\n\n d"), (27, "B", 1, "[B] two"),
                (30, None, 2, "three\n e")]
    for block in (6, 1 << 16):
        got = multiline_log_entries(spark, f"file:{scratch}", block).orderBy("file_path", "line_no").collect()
        assert [tuple(r) for r in got] == [("h", file, *entry) for file in "fg" for entry in expected]


def test_entries_move_their_lines_twice(spark, data_root, capsys):
    multiline_log_entries(spark, f"{data_root}/sf0.01").explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum(bool(re.search(r"\b(line|first|buf)#", columns)) for columns in moved) == 2


def test_maximum_crosses_blocks(spark):
    numbers = [(key, n, n if n % 7 == 3 else None) for key in "ab" for n in range(40)]
    df = spark.createDataFrame(numbers, "key string, n int, v int")
    for own in (False, True):
        got = {(r.key, r.n): r.m for r in max_before(df, "v", ["key"], "n", "m", own, block=5).collect()}
        assert got == {(key, n): max((v for k, m, v in numbers if k == key and v is not None and m < n + own),
                                     default=None) for key, n, _ in numbers}


@TABLES
def test_shapes(spark, data_root, tables):
    expected = defaultdict(list)
    for row in rows(f"{data_root}/{tables}", "log_lines"):
        if row["line"] is not None:
            parts = re.split(rf'([{JAVA_WS}"=()]+)', row["line"])
            shape = "".join("*" if re.search("[0-9]", part) else part for part in parts)
            shape = re.sub(f"[{JAVA_WS}]+", " ", shape).strip(" ")
            expected[key_of(row["line"]), shape].append((row["host"], row["read_at"].replace(tzinfo=None)))
    got = {(r.level, r["shape"]): (r["count"], r.n_hosts, utc(r.first_read_at), utc(r.last_read_at))
           for r in log_line_shapes(spark, f"{data_root}/{tables}").collect()}
    assert got == {key: (len(found), len({h for h, _ in found}), min(t for _, t in found), max(t for _, t in found))
                   for key, found in expected.items()}


@TABLES
@pytest.mark.parametrize("factor, least", [(3, 10), (1, 1)])
def test_surges(spark, data_root, tables, factor, least):
    hour, counts, opened = dt.timedelta(hours=1), Counter(), dt.datetime.max
    for row in rows(f"{data_root}/{tables}", "log_lines"):
        read = row["read_at"].replace(tzinfo=None, minute=0, second=0, microsecond=0)
        opened = min(opened, read)
        if key_of(row["line"]) is not None:
            counts[read, key_of(row["line"])] += 1
    expected = {}
    for (read, level), n in counts.items():
        before = sum(counts.get((read - back * hour, level), 0) for back in range(1, 25))
        if read >= opened + 24 * hour and n >= least and 24 * n > factor * before:
            expected[read, level] = (n, before / 24)
    got = {(utc(r.hour), r.level): (r["count"], r.baseline)
           for r in level_surges(spark, f"{data_root}/{tables}", factor, least).collect()}
    assert got == expected
