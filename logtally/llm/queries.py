"""The operators applied to the standard tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.byte_bpe import round_trip_digests
from logtally.llm.decontamination import benchmark_overlaps
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.secret_scan import KINDS, secret_spans
from logtally.llm.sharding import sharded
from logtally.llm.token_counts import token_counter
from logtally.llm.tables import prefer_small_batches
from logtally.llm.toxicity import toxicity
from logtally.session import table_path

CONTEXT_TOKENS = 2048
"""Longest text, in tokens, that a training sequence takes whole."""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prefer_small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each kind lie open, and the spans of all."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    spans, surface = F.col("found.spans"), F.filter("found.spans", lambda s: s["depth"] == 0)

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(surface, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(surface), 256).alias("base_sha256"),
                        listed(spans).alias("spans"), F.col("found.n_packed"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by models trained on the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity(documents, _table(spark, tables_dir, "labels")).select("doc_id", "scores", "toxic")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each document in bytes and tokens, and whether it exceeds a training sequence."""
    count = token_counter(spark, _vocabulary("word_bpe_49k.json"))
    counted = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def coded_documents(documents: DataFrame) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and digest of the bytes they decode to."""
    digests = round_trip_digests(documents.sparkSession, _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return documents.select("doc_id", digests("text").alias("coded")).select("doc_id", "coded.*")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``coded_documents`` of the documents table."""
    return coded_documents(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of each document, after an even shuffle of all of them."""
    dealt = sharded(_table(spark, tables_dir, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
