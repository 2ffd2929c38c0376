"""The typed log table against a plain parse of every line."""

import json
import re
from collections import Counter
from datetime import datetime

import pytest

from logtally.plans.log_table import REJECTS_SCHEMA, load_log_table, structured_log_table
from tests.brute import rows
from tests.helpers import canon, spark_rows

TIME = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"


def parsed(line):
    """The columns after a line's place, or None for a reject."""
    def when(text):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            return None

    def field(name):
        found = re.search(rf"{name}=([^ \t\n\x0b\f\r]*)", line)
        return found and found[1]

    def number(name):
        value = field(name)
        return int(value) if value and re.fullmatch("[0-9]{1,9}", value) else None

    if line is None:
        return None
    head = re.match(rf"({TIME}) \[([^\]]*)\]", line, re.ASCII)
    if head:
        message = line.partition("msg=")[2].removesuffix("\r") if "msg=" in line else None
        return when(head[1]) and (when(head[1]), head[2].strip(" "), field("svc"), field("user"), number("status"),
                                  number("latency_ms"), message)
    try:
        members = json.loads(line)
    except ValueError:
        return None
    if not isinstance(members, dict) or not all(isinstance(members.get(k), str) for k in ("ts", "level")):
        return None
    written = when(members["ts"]) if re.fullmatch(TIME, members["ts"], re.ASCII) else None
    return written and (written, members["level"].strip(" "), None, None, None, None, members.get("msg"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_table_matches_a_plain_parse(spark, data_root, scratch, tables):
    tables = f"{data_root}/{tables}"
    lines = {(r["host"], r["file_path"], r["line_no"]): r["line"] for r in rows(tables, "log_lines")}
    expected = {place: values for place, line in lines.items() if (values := parsed(line))}
    for _ in range(2):  # loading the same lines again adds nothing
        _, got = spark_rows(structured_log_table(spark, tables, scratch))
        assert got == Counter(tuple(map(canon, (*place, *values))) for place, values in expected.items())
    rejects = spark.read.schema(REJECTS_SCHEMA).parquet(f"{scratch}/rejects")
    assert rejects.count() == len(lines) - len(expected) > 0


def test_odd_lines(spark, scratch):
    """Made-up lines at the edges of both forms."""
    lines = ["2026-03-01 10:00:00.001 [ INFO ] svc= user=u1 status=0200 latency_ms=1234567890 msg=a msg=b\r",
             "2026-02-30 10:00:00.001 [INFO] impossible day", "2026-03-01 10:00:00.001 [] x",
             '{"ts": "2026-03-01 10:00:00.001", "level": " warn ", "msg": "svc=x"}', '{"ts": 5, "level": "x"}',
             '{"ts": "2026-03-01 10:00:00.001", "level": 5}', '{"ts": "2026-03-01 10:00:00.001", "level": "x"} more',
             '["2026-03-01"]', "", None]
    table = spark.createDataFrame([("h", "f", i, line) for i, line in enumerate(lines)], "host string, file_path string, line_no long, line string")
    got = {r.line_no: (r.level, r.service, r.user, r.status, r.latency_ms, r.message) for r in load_log_table(table, scratch).collect()}
    assert got == {0: ("INFO", "", "u1", 200, None, "a msg=b"), 2: ("", None, None, None, None, None),
                   3: ("warn", None, None, None, None, "svc=x")}
