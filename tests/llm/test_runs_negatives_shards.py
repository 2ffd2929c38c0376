"""Periodic runs, hard negatives and shards, compared with brute force.

Texts, labels and vectors are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm.hard_negatives import hard_negatives
from logtally.llm.periodic_runs import periodic_runs
from logtally.llm.sharding import shard_counts, sharded


def runs_by_definition(words, least=6, times=4):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((*run, period) for run, period in found.items())


def without_runs(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b " * 3, "a b " * 4, "x " + "a b c " * 5 + "a d",
             "a\tA\x0ba A  a A a A", " ".join("abaababaabaab" * 6), "word " * 20000, "a b " * 9000 + "a b c " * 3000]
    for _ in range(400):
        words = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = (words[at:at + period] or ["z"]) * rng.randrange(2, 9)
        texts.append(" ".join(words))
    return texts


def test_runs_match_their_definition(spark):
    texts = repeating_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    for row in rows.select("n", periodic_runs("text").alias("found")).collect():
        words = [w.decode() for w in (texts[row.n] or "").encode().split()]
        if len(words) > 10000:
            continue
        expected = runs_by_definition(words)
        assert [tuple(r) for r in row.found.runs] == expected, texts[row.n]
        assert row.found.collapsed == without_runs(words, expected)


def test_runs_of_very_long_texts(spark):
    texts = ["word " * 200000, "a b " * 60000 + "a b c " * 20000, " ".join(map(str, range(100000)))]
    got = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        "n", periodic_runs("text").alias("found")).orderBy("n").collect()
    assert [[tuple(r) for r in row.found.runs] for row in got] == [
        [(0, 200000, 1)], [(0, 120002, 2), (120000, 60000, 3)], []]
    assert [row.found.collapsed for row in got] == ["word", "a b c", texts[2]]


def test_runs_of_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).collect() == []


def negatives_by_definition(rows, is_anchor, scale=256):
    rows = [(i, label, np.floor(scale * np.array(v, float)).astype(object)) for i, v, label in rows
            if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]

    def score(a, b):
        return int(sum(x * y for x, y in zip(a, b)))

    expected = []
    for i, label, vector in rows:
        if not is_anchor(i):
            continue
        best = sorted((-score(vector, w), j, other) for j, other, w in rows if j != i)
        for top, positive, _ in [b for b in best if b[2] == label][:5]:
            fit = [b for b in best if b[2] != label and 80 * -top <= 100 * -b[0] <= 100 * -top][:5]
            expected += [(i, positive, rank, j, -top, -low) for rank, (low, j, _) in enumerate(fit, 1)]
    return expected


def vectors(number, labels, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(number):
        v = (centres[rng.integers(4)] + 0.7 * rng.normal(size=width)) / width ** 0.5
        rows.append((i, v.astype(np.float32).tolist(), int(rng.integers(labels))))
    return rows


@pytest.mark.parametrize("number, labels, width", [(700, 3, 20), (300, 40, 5), (400, 2, 1)])
def test_hard_negatives_match_a_full_comparison(spark, number, labels, width):
    rows = vectors(number, labels, width, number)
    same = rows[7][1]
    rows = [(i, same, label) if i % 3 == 0 else (i, v, label) for i, v, label in rows]
    rows += [(9000, None, 1), (9010, [None] * width, 1), (9020, [float("nan")] * width, 1), (9030, [float("inf")] * width, 0),
             (-1, same, None), (None, same, 1), (9050, [], 1), (9060, [-x for x in same], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clash"))
    got = hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, got.collect())) == Counter(negatives_by_definition(rows, lambda i: i % 10 == 0))


def test_hard_negatives_of_small_tables(spark):
    shape = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]):
        assert hard_negatives(spark.createDataFrame(rows, shape), F.lit(True)).collect() == []


def test_shards_hold_every_row_once_and_are_even(spark):
    texts = [None, "", "copy", "long " * 50000] + ["copy"] * 3000 + [str(i) for i in range(6001)]
    rows = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "id int, text string, shard string, part int")
    got = sharded(rows.repartition(5), shards=7).select("id", "text", "part", "shard", "slot").collect()
    assert len(got) == len(texts) and {r.id: (r.text, r.part) for r in got} == {i: (t, i) for i, t in enumerate(texts)}
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = np.corrcoef([r.id for r in got], [r.slot for r in got])[0, 1]
    assert abs(place) < 0.05
    firsts = Counter(r.shard for r in got if r.id < 4500)
    assert max(firsts.values()) - min(firsts.values()) < 160


def test_shards_of_few_rows(spark):
    for number in (0, 1, 3):
        got = sharded(spark.range(number), shards=5).collect()
        assert sorted(r.shard for r in got) == list(range(number)) and all(r.slot == 0 for r in got)


def test_counts_are_drawn_as_a_shuffle_deals_them():
    partitions, shards, trials = [5, 0, 9, 2], [6, 5, 5], 4000
    drawn, dealt, rng = Counter(), Counter(), random.Random(1)
    for seed in range(trials):
        counts = shard_counts(partitions, shards, seed)
        assert [sum(row) for row in counts] == partitions and [sum(c) for c in zip(*counts)] == shards
        drawn[tuple(counts[2])] += 1
        cards = [shard for shard, size in enumerate(shards) for _ in range(size)]
        own = Counter(rng.sample(cards, 9))
        dealt[own[0], own[1], own[2]] += 1
    assert sum(abs(drawn[k] - dealt[k]) for k in drawn | dealt) < 0.12 * trials
