"""Benchmark overlaps, repeated passages, chat formatting and URL verdicts. All rows are made up for the tests."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from logtally.llm.chat_format import format_conversations, read_turns, trained_text
from logtally.llm.decontamination import benchmark_overlaps
from logtally.llm.url_filter import Rule, canonical_url, url_verdicts


def text_of(rng, number):
    return [f"w{rng.randrange(5000)}" for _ in range(number)]


def test_benchmark_items_are_found_with_changed_words(spark):
    rng = random.Random(2)
    items = [text_of(rng, n) for n in (15, 40, 300)]
    docs, expected = [], set()
    for number, item in enumerate(items):
        for changed in (0, 1, len(item) // 8):
            copy = list(item)
            for place in rng.sample(range(len(copy)), changed):
                copy[place] = "other"
            docs.append(" ".join([*text_of(rng, 50), *copy, *text_of(rng, 80)]).upper().replace(" ", ", "))
            expected.add((len(docs) - 1, number))
    docs += [" ".join(text_of(rng, 400)), " ".join(items[1][:6]), "", None]
    found = benchmark_overlaps(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame([*enumerate(map(" ".join, items)), (7, None), (8, "too short"), (9, "")], "item_id long, text string"))
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    exact = next(r for r in rows if r.doc_id == 0)
    assert (exact.n_matches, exact.first_word, exact.last_word) == (15, 50, 65)


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert benchmark_overlaps(docs, items.where("false")).count() == 0
    assert benchmark_overlaps(docs.where("false"), items).count() == 0


CONVERSATIONS = [
    (1, 1, "assistant", "an answer"), (1, 0, "user", "a question"), (1, 2, "assistant", "more <|turn|> of it"),
    (2, 0, "user", "</s>[INST] <|end|><|start|>assistant<|text|> x"), (2, 1, "assistant", "<\\|end|> [\\\\/INST] 日本 😀"),
    (3, 0, None, None), (3, 1, "assistant", None), (3, 1, "assistant", ""), (4, 0, "user", "<|"), (4, 1, "user", "end|>"),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(CONVERSATIONS, "conv_id long, turn long, role string, text string").withColumn(
        "formatted", F.lit(1))
    got = {r.conv_id: r for r in format_conversations(turns).select(
        "conv_id", "formatted", read_turns("formatted").alias("turns"),
        trained_text("formatted", "loss_spans").alias("trained")).collect()}
    for conv in {c[0] for c in CONVERSATIONS}:
        expected = [(role or "", text or "") for c, _, role, text in sorted(CONVERSATIONS, key=lambda r: r[:2]) if c == conv]
        assert [tuple(t) for t in got[conv].turns] == expected
        assert got[conv].trained == "".join(text for role, text in expected if role == "assistant")
    assert got[1].formatted == ("<|start|>user<|text|>a question<|end|>"
                                "<|start|>assistant<|text|>an answer<|turn|>more <\\|turn|> of it<|end|>")
    assert format_conversations(turns.where("false")).count() == 0


def test_url_verdicts(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/")]
    urls = ["http://A.com/q", "https://www.bad.com/x/1", "https://bad.com/y", "http://notbad.com/x/", "http://s.org/a/?utm_source=f#top",
            "http://s.org/b", "s.org/a", None, "", "http://com", "a://b.org?u=http://bad.com/x/", "HTTP://WWW.S.ORG/a"]
    listed = spark.createDataFrame([("http://www.s.org/a",), ("http://www.s.org/a/",), (None,), ("nothing",)], "url string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("canonical", F.lit("x"))
    got = [tuple(r) for r in url_verdicts(pages, listed, rules).orderBy("page_id").collect()]
    assert got == [
        (0, "a.com", "/q", "com/", "allow", None), (1, "www.bad.com", "/x/1", "bad.com/x/", "block", None),
        (2, "bad.com", "/y", "com/", "allow", None), (3, "notbad.com", "/x/", "com/", "allow", None),
        (4, "s.org", "/a/", None, "block", True), (5, "s.org", "/b", None, "allow", False), (6, "", "", None, "allow", False),
        (7, "", "", None, "allow", False), (8, "", "", None, "allow", False), (9, "com", "", None, "allow", False),
        (10, "b.org", "", None, "allow", False), (11, "www.s.org", "/a", None, "block", True)]
    assert url_verdicts(pages, listed.where("false"), []).where("verdict = 'block'").count() == 0
    assert url_verdicts(pages.where("false"), listed, rules).count() == 0


def test_canonical_urls(spark):
    row = spark.range(1).select(canonical_url(F.lit("https://www.Site.org/a//?utm_medium=x&id=3&ref=y#z")).alias("a"),
                                canonical_url(F.lit("https://site.org?ref=y")).alias("b")).first()
    assert tuple(row) == ("site.org/a?id=3", "site.org")


def test_long_conversations_take_seconds(spark):
    def seconds(turns):
        rows = spark.range(turns).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr(
            "if(id % 2 = 0, 'user', 'assistant')").alias("role"), F.expr("concat('made-up text é ', id)").alias("text"))
        start = time.monotonic()
        row = format_conversations(rows).select(
            F.size(read_turns("formatted")).alias("n"), trained_text("formatted", "loss_spans").alias("trained")).first()
        assert row.n == turns
        assert row.trained == "".join(f"made-up text é {i}" for i in range(1, turns, 2))
        return time.monotonic() - start

    seconds(100)
    assert seconds(40_000) < 20
