"""Laws that hold for any input, checked on generated lines."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.messages import export_updates, import_updates
from logtally.operators.counts import count_by_key, running_count
from logtally.operators.extract import extract_key, rejected_lines

TAGS = ["[INFO]", "[INFO ]", "[ INFO]", "[warn]", "[错误]", "[WARN,retry]", "[]", "[null]", "[a}b]", "", "[ＩＮＦＯ]"]
WORDS = ["x", "user=u1", " ", "\t", "\r", "😀", "[ERROR]", "msg"]

lines = st.one_of(
    st.none(),
    st.builds(lambda pre, tag, post: pre + tag + post,
              st.sampled_from(["", "2026-03-01 ", "  "]), st.sampled_from(TAGS),
              st.lists(st.sampled_from(WORDS), max_size=4).map(" ".join)),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(lines, max_size=60), st.integers(min_value=1, max_value=5))
def test_every_row_is_null_rejected_or_keyed(spark, rows, parts):
    df = spark.createDataFrame([(r,) for r in rows], "line STRING").repartition(parts)
    keyed = extract_key(df).count()
    rejects = rejected_lines(df).count()
    assert keyed + rejects + sum(r is None for r in rows) == len(rows)


@settings(max_examples=6, deadline=None)
@given(st.lists(lines, max_size=60), st.integers(min_value=1, max_value=5), st.integers(min_value=1, max_value=5))
def test_totals_do_not_depend_on_partitioning(spark, rows, a, b):
    df = spark.createDataFrame([(r,) for r in rows], "line STRING")
    one = sorted(tuple(r) for r in count_by_key(extract_key(df.repartition(a))).collect())
    two = sorted(tuple(r) for r in count_by_key(extract_key(df.repartition(b))).collect())
    assert one == two


@settings(max_examples=6, deadline=None)
@given(st.lists(lines, max_size=60))
def test_running_counts_end_on_totals(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "seq BIGINT, line STRING")
    numbered = running_count(extract_key(df).select("seq", "level"), "level", ["seq"], buckets=3)
    finals = numbered.groupBy("level").agg(F.max("count").alias("count"), F.count(F.lit(1)).alias("n"))
    for r in finals.collect():
        assert r["count"] == r.n


keys = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(min_value=0, max_value=2 ** 40)), max_size=20))
def test_messages_round_trip_unless_the_key_breaks_the_grammar(spark, updates):
    df = spark.createDataFrame(updates, "level STRING, count BIGINT")
    back = {(r.level, r["count"]) for r in import_updates(export_updates(df).select("message")).collect()}
    for key, count in updates:
        breaks = any(c in key for c in ",}\n\r\u0085\u2028\u2029")
        if not breaks:
            assert (key, count) in back
