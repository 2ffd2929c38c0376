"""Queries compared with their SQL statement, run by DuckDB over the same tables."""

import pytest

from logtally.plans import log_lines, stored_totals
from tests.helpers import diff, duck_connection, duck_rows, spark_rows

CASES = [
    (log_lines.file_level_counts, log_lines.FILE_LEVEL_COUNTS_SQL),
    (log_lines.host_key_counts, log_lines.HOST_KEY_COUNTS_SQL),
    (log_lines.user_key_counts, log_lines.USER_KEY_COUNTS_SQL),
    (log_lines.status_key_counts, log_lines.STATUS_KEY_COUNTS_SQL),
    (log_lines.distinct_user_keys, log_lines.DISTINCT_USER_KEYS_SQL),
    (log_lines.line_outcome_counts, log_lines.LINE_OUTCOME_COUNTS_SQL),
    (log_lines.rejects_per_file, log_lines.REJECTS_PER_FILE_SQL),
    (log_lines.strict_guard_rejects, log_lines.STRICT_GUARD_REJECTS_SQL),
    (log_lines.extracted_keys, log_lines.EXTRACTED_KEYS_SQL),
    (log_lines.rejected_lines, log_lines.REJECTED_LINES_SQL),
    (log_lines.max_level_count, log_lines.MAX_LEVEL_COUNT_SQL),
    (log_lines.scaled_level_view, log_lines.SCALED_LEVEL_VIEW_SQL),
    (log_lines.running_level_counts, log_lines.RUNNING_LEVEL_COUNTS_SQL),
    (log_lines.running_host_counts, log_lines.RUNNING_HOST_COUNTS_SQL),
    (log_lines.export_import_round_trip, log_lines.EXPORT_IMPORT_ROUND_TRIP_SQL),
    (log_lines.text_round_trip_counts, log_lines.TEXT_ROUND_TRIP_COUNTS_SQL),
    (stored_totals.incremental_level_totals, stored_totals.INCREMENTAL_LEVEL_TOTALS_SQL),
    (log_lines.host_level_counts, log_lines.HOST_LEVEL_COUNTS_SQL),
    (log_lines.level_counts_per_hour, log_lines.LEVEL_COUNTS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, dataset, query, sql):
    tables = f"{data_root}/{dataset}"
    columns, got = spark_rows(query(spark, tables))
    expected = duck_rows(duck_connection(tables, ["log_lines"]), sql, columns)
    assert got == expected, diff(got, expected)


def test_approximate_distinct_users_within_five_percent(spark, sf01):
    exact = log_lines.distinct_user_keys(spark, sf01).first().n_keys
    estimate = log_lines.approx_distinct_user_keys(spark, sf01).first().n_keys_est
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_users_meet_their_bounds(spark, sf01):
    counts = {r.level: r["count"] for r in log_lines.user_key_counts(spark, sf01).collect()}
    n = sum(counts.values())
    reported = {r.level: r.count_est for r in log_lines.approx_heavy_user_keys(spark, sf01).collect()}
    for key, c in counts.items():
        if c >= 0.001 * n:
            assert key in reported
        if c < 0.0005 * n:
            assert key not in reported
    for key, est in reported.items():
        assert abs(est - counts[key]) <= 0.0005 * n


def test_null_and_empty_keys(spark, odd):
    rows = {(r.group_index, r.level): r["count"] for r in log_lines.null_and_empty_keys(spark, odd).collect()}
    import re
    ws = " \t\n\x0b\f\r"
    pattern = re.compile(r"\[(ERROR)?([^\]" + ws + r"]*)[" + ws + r"]*\]")
    from collections import Counter
    import pyarrow.parquet as pq
    expected = Counter()
    for line in pq.read_table(f"{odd}/log_lines.parquet", columns=["line"]).column(0).to_pylist():
        if line is None:
            continue
        m = pattern.search(line)
        if m:
            expected[(1, m.group(1))] += 1
            expected[(2, m.group(2))] += 1
    assert rows == dict(expected)
