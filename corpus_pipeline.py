"""Documents made ready for training, in stages that each write a table.

Toxic documents go, one document of each group of near duplicates stays, documents that
hold benchmark items go, secrets are masked, and the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.decontamination import benchmark_overlaps
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.queries import coded_documents
from logtally.llm.secret_scan import redacted
from logtally.llm.tables import stored
from logtally.llm.toxicity import toxicity
from logtally.session import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    own = {c: f"_{n}" for n, c in enumerate(docs.columns) if c not in ("doc_id", "text")}  # may be named as the scores are
    scored = toxicity(docs.withColumnsRenamed(own), spark.read.parquet(table_path(tables_dir, "labels")))
    return scored.where("NOT toxic").drop("scores", "toxic").withColumnsRenamed({new: c for c, new in own.items()}).select(
        docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group, and all that are in none.

    Rows with the same id and text are one document; rows with one id are judged together.
    """
    gone = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id IS NULL")).select(
        docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars`` brought up to date."""
    masked = docs.withColumn("text", redacted("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number and digests of each document's tokens."""
    return coded_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each works on what the one before it wrote."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
