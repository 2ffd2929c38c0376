import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from logtally.operators.counts import count_by_key, running_count, running_max_before


def test_running_count_in_arrival_order(spark):
    rows = [(1, "INFO"), (2, "ERROR"), (3, "INFO"), (4, "WARN"), (5, "INFO"), (6, "ERROR")]
    df = spark.createDataFrame(rows, "seq BIGINT, level STRING")
    got = {r.seq: r["count"] for r in running_count(df, "level", ["seq"]).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 1, 5: 3, 6: 2}
    totals = {r.level: r["count"] for r in count_by_key(df).collect()}
    assert totals == {"INFO": 3, "ERROR": 2, "WARN": 1}


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "seq BIGINT, level STRING")
    assert running_count(df, "level", ["seq"]).count() == 0
    assert count_by_key(df).count() == 0


def test_null_and_empty_keys_count_apart(spark):
    df = spark.createDataFrame([(None,), ("",), (None,), ("a",)], "level STRING")
    assert sorted(("<null>" if r.level is None else r.level, r["count"]) for r in count_by_key(df).collect()) == \
        [("", 1), ("<null>", 2), ("a", 1)]


def _skewed_rows(n, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    return [(i, rnd.choice(keys), rnd.randint(-5, 50), rnd.randint(0, 3)) for i in range(n)]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=400), st.integers(min_value=0, max_value=10_000),
       st.integers(min_value=1, max_value=9))
def test_running_forms_match_brute_force(spark, n, seed, buckets):
    rows = _skewed_rows(n, seed)
    # Order by a coarse column with ties, then the unique id.
    df = spark.createDataFrame(rows, "id BIGINT, level STRING, value INT, coarse INT")
    got = {r.id: r["count"] for r in running_count(df, "level", ["coarse", "id"], buckets=buckets).collect()}
    seen = Counter()
    expected = {}
    for i, k, _, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        seen[k] += 1
        expected[i] = seen[k]
    assert got == expected
    prev = {r.id: r.previous_max for r in
            running_max_before(df, "value", "level", ["coarse", "id"], buckets=buckets).collect()}
    best = defaultdict(lambda: None)
    expected_prev = {}
    for i, k, v, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        expected_prev[i] = best[k]
        best[k] = v if best[k] is None else max(best[k], v)
    assert prev == expected_prev


def test_unordered_running_count_gives_one_to_n(spark):
    rows = [("hot",)] * 300 + [("cold",)] * 7
    df = spark.createDataFrame(rows, "level STRING").repartition(5)
    got = sorted((r.level, r["count"]) for r in running_count(df, "level").collect())
    assert got == sorted([("hot", i) for i in range(1, 301)] + [("cold", i) for i in range(1, 8)])


def test_rows_are_numbered_per_bucket_and_key(spark):
    df = spark.createDataFrame(_skewed_rows(50, 1), "id BIGINT, level STRING, value INT, coarse INT")
    plan = running_count(df, "level", ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_bucket" in plan.replace(" ", "")
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=3000), st.integers(min_value=0, max_value=10_000),
       st.integers(min_value=1, max_value=6))
def test_heavy_keys_meet_their_bounds(spark, n, seed, parts):
    from logtally.operators.heavy import heavy_keys
    rnd = random.Random(seed)
    # A Zipf-like mix: a few hot keys and a long tail of rare ones.
    keys = [f"k{min(int(rnd.paretovariate(0.8)), 5000)}" for _ in range(n)]
    df = spark.createDataFrame([(k,) for k in keys], "level STRING").repartition(parts)
    exact = Counter(keys)
    got = {r.level: r.count_est for r in heavy_keys(df, "level", 0.01, 0.0025).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.0075 * n:
            assert k not in got
    for k, est in got.items():
        assert exact[k] - 0.0025 * n <= est <= exact[k]


def test_running_count_continues_from_previous_totals(spark):
    rows = spark.createDataFrame([("hot",)] * 50 + [("new",)] * 2, "level STRING").repartition(3)
    start = spark.createDataFrame([("hot", 100), ("idle", 7)], "level STRING, count BIGINT")
    got = sorted((r.level, r["count"]) for r in running_count(rows, "level", start=start).collect())
    assert got == sorted([("hot", 100 + i) for i in range(1, 51)] + [("new", 1), ("new", 2)])


def test_one_oversized_input_partition_is_spread(spark):
    df = spark.createDataFrame([("hot",)] * 500, "level STRING").coalesce(1)
    numbered = running_count(df, "level", buckets=8)
    assert sorted(r["count"] for r in numbered.collect()) == list(range(1, 501))


def test_copies_and_shared_first_values_are_split(spark):
    """A third of the rows are exact copies and another third share one first-column
    value: counts stay exact and no bucket holds far more than its share."""
    from logtally.operators.counts import _bucketed
    rnd = random.Random(7)
    rows = [(5, "h", 1, "hot") for _ in range(300)]
    rows += [(9, f"h{rnd.randint(0, 50)}", rnd.randint(0, 99), rnd.choice(["hot", "a"])) for _ in range(300)]
    rows += [(rnd.randint(0, 1000), f"h{rnd.randint(0, 50)}", rnd.randint(0, 99), rnd.choice(["hot", "b"]))
             for _ in range(300)]
    df = spark.createDataFrame(rows, "t BIGINT, host STRING, n BIGINT, level STRING").repartition(4)
    order = ["t", "host", "n"]
    got = Counter((r.t, r.host, r.n, r.level, r["count"]) for r in running_count(df, "level", order, buckets=8).collect())
    seen, expected = Counter(), Counter()
    for t, host, n, level in sorted(rows):
        seen[level] += 1
        expected[(t, host, n, level, seen[level])] += 1
    assert got == expected
    tagged, _ = _bucketed(df, order, 8)
    sizes = [r["count"] for r in tagged.groupBy("_bucket", "level").count().collect()]
    assert max(sizes) <= len(rows) / 4
