"""The corpus pipeline and each of its stages. All texts, labels and credentials are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, toxic string"


def prose(rng, length=60):
    return " ".join(f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(90)}" for _ in range(length))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = f"file:{tmp_path_factory.mktemp('tables')}", random.Random(2)
    item = prose(rng, 40)
    texts = {i: prose(rng) + (" you grumbling muckwit, rot away " * 4 if i % 4 == 0 else "") for i in range(1, 200)}
    texts |= {201: texts[1], 202: texts[2].replace(" ", "\n", 5), 203: f"{prose(rng)} {item} {prose(rng)}",
              204: f"{prose(rng)} password: kq83-invented-71 {prose(rng)}", 205: "", 206: None}
    rows = [(i, text, "en", "test", len(text or ""), "clash") for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[4], (206, "another text under the same id as a lost one", "en", "test", 44, "clash")],
                          SHAPE).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(1, 120)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_do_what_they_say(spark, tables):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everyone = ids(docs)

    clean = stages["toxicity"](spark, docs, tables)
    assert clean.columns == docs.columns and {r.toxic for r in clean.select("toxic").distinct().collect()} == {"clash"}
    left = ids(clean)
    assert all(i % 4 or i > 200 for i in left) and len(left) >= len([i for i in everyone if i % 4 or i > 200]) - 2

    single = stages["near duplicates"](spark, docs, tables)
    assert single.columns == docs.columns
    assert ids(single) == sorted([*(i for i in set(everyone) if i not in (201, 202)), 206])

    unseen = stages["benchmark decontamination"](spark, docs, tables)
    assert unseen.columns == docs.columns and ids(unseen) == [i for i in everyone if i != 203]

    masked = {r.doc_id: r for r in stages["secrets"](spark, docs.where("doc_id <> 206"), tables).collect()}
    given = {r.doc_id: r for r in docs.where("doc_id <> 206").collect()}
    assert "invented" not in masked[204].text and masked[204].n_chars == len(masked[204].text)
    assert {i for i in given if masked[i] != given[i]} == {204}

    coded = stages["token ids"](spark, docs.where("doc_id <> 206"), tables).collect()
    assert {r.doc_id: r.decoded_sha256 for r in coded} == {i: sha256(r.text.encode()).hexdigest() for i, r in given.items()}


def test_the_whole_pipeline(spark, tables):
    got = ids(corpus_pipeline.run(spark, tables))
    assert not {201, 202, 203} & set(got) and {1, 2, 204} <= set(got) and not any(i % 4 == 0 for i in got if i < 200)
    assert len(got) > 145


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).collect() == []
