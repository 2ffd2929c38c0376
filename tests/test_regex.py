import pytest
from pyspark.sql import functions as F

from logtally.functions.regex import PatternError, check_pattern, java_group_count
from logtally.operators.extract import extract_key, rejected_lines, with_outcome


@pytest.mark.parametrize("pattern, groups", [
    (r"\[([^\]\s]+)\s*\](.*)", 2),
    (r"(INFO)", 1),
    ("INFO", 0),
    (r"(?:a)(b)(?<name>c)(?=d)(?<=e)(?<!f)", 2),
    (r"\(not a group\)", 0),
    (r"[(]([)])", 1),
    (r"[a-z&&[^(]](x)", 1),
    (r"\Q(literal)\E(real)", 1),
    (r"[]()]", 0),
])
def test_group_count(pattern, groups):
    assert java_group_count(pattern) == groups


def test_check_pattern_accepts_last_group(spark):
    assert check_pattern(spark, "(INFO)", 1) == 1
    assert check_pattern(spark, "INFO", 0) == 0


@pytest.mark.parametrize("pattern, index", [("(INFO)", 2), ("(INFO)", -1), ("(INFO", 1), ("[", 0)])
def test_check_pattern_rejects_early(spark, pattern, index):
    with pytest.raises(PatternError):
        check_pattern(spark, pattern, index)


def test_strict_guard_option(spark):
    with pytest.raises(PatternError):
        check_pattern(spark, "(INFO)", 1, exclude_last_group=True)


# Extraction edge cases: (line, pattern, index, expected key or "<none>" when no row).
EDGE_CASES = [
    ("WARN a INFO b", r"([A-Z]+) (.)", 1, "WARN"),
    ("x INFO y", r"(INFO)", 0, "INFO"),
    ("x INFO y", r"(INFO)", 1, "INFO"),
    ("x INFO y", r"INFO", 0, "INFO"),
    ("info a", r"(INFO) (.)", 1, "<none>"),
    ("info a", r"(?i)(INFO) (.)", 1, "info"),
    ("b", r"(a)?(b)", 1, None),
    ("b", r"(a*)(b)", 1, ""),
    ("[错误] x", r"\[(.+?)\] (.)", 1, "错误"),
    ("", r"(INFO) (.)", 1, "<none>"),
    (None, r"(INFO) (.)", 1, "<none>"),
]


@pytest.mark.parametrize("line, pattern, index, expected", EDGE_CASES)
def test_extract_edge_cases(spark, line, pattern, index, expected):
    df = spark.createDataFrame([(line,)], "line STRING")
    rows = extract_key(df, pattern, index, null_groups=True).collect()
    if expected == "<none>":
        assert rows == []
    else:
        assert [r.level for r in rows] == [expected]


def test_every_line_is_null_rejected_or_counted(spark):
    lines = [None, "", "  ", "[INFO] a", "[ INFO] b", "[WARN,retry] c", "x [] y", "[null] z"]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    outcomes = {r.line: r.outcome for r in with_outcome(df).collect()}
    assert outcomes == {None: "null", "": "rejected", "  ": "rejected", "[INFO] a": "counted",
                        "[ INFO] b": "rejected", "[WARN,retry] c": "counted", "x [] y": "rejected",
                        "[null] z": "counted"}
    n_keys = extract_key(df).count()
    n_rejects = rejected_lines(df).count()
    assert n_keys + n_rejects + df.where(F.col("line").isNull()).count() == len(lines)


def test_bad_index_rejects_under_strict_guard(spark):
    df = spark.createDataFrame([("x [INFO] y",), ("nothing",), (None,)], "line STRING")
    reasons = sorted(r.reason for r in rejected_lines(df, r"\[([^\]\s]+)\s*\]", 1, group_count=1,
                                                      exclude_last_group=True).collect())
    assert reasons == ["bad_index", "no_match"]
