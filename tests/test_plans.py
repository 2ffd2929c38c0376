"""Physical plan shapes that the jobs rely on at scale."""

import contextlib
import io
import re

from logtally.plans import log_lines


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_count_is_one_exchange_with_pushdown(spark, sf01):
    plan = plan_of(log_lines.level_totals(spark, sf01))
    assert len(re.findall(r"\bExchange \(", plan)) == 1
    assert "PushedFilters: [IsNotNull(line)]" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_chart_scale_needs_no_join(spark, sf01):
    plan = plan_of(log_lines.scaled_level_view(spark, sf01))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert "Subquery" in plan


def test_running_count_numbers_rows_per_bucket_and_key(spark, sf01):
    plan = plan_of(log_lines.running_level_counts(spark, sf01))
    windows = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    row_exchanges = [w for w in windows if "_bucket" in w]
    assert row_exchanges, plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_heavy_users_shuffle_only_summaries(spark, sf01):
    plan = plan_of(log_lines.approx_heavy_user_keys(spark, sf01))
    assert "MapInPandas" in plan or "MapInArrow" in plan


def test_running_count_shuffles_rows_once_without_broadcasts(spark):
    from logtally.operators.counts import running_count
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        rows = spark.range(1000).selectExpr("id", "string(id % 3) AS level")
        plan = running_count(rows, order=["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Three more exchanges carry one row for each bucket and key: count, prefix sum, join.
    assert plan.count("Exchange hashpartitioning") == 4
