"""Parquet tables read as streams of new files.

A folder that files are added to behaves like a topic: Spark's file source reads
new files in modification-time order, at most ``max_files_per_trigger`` per
micro-batch, and records the files it read in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


ANY_AGE = "100000d"
"""Reads files however much older they are than the newest one: copied and restored
files often carry old dates, and one date far in the future would block all others."""


def stream_parquet(spark: SparkSession, path: str, schema: str | StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a folder of Parquet files, or one Parquet file, with a fixed schema."""
    folder, glob = path, None
    if path.rstrip("/").endswith(".parquet"):
        folder, glob = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Schema of a Parquet table, for declaring a stream over it."""
    return spark.read.parquet(path).schema
