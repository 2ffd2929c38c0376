"""Intermediate tables and bounded bit filters shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.session import new_work_dir
from logtally.shipping import ship_by_value

ship_by_value(__name__)


def prefer_small_batches(spark: SparkSession) -> None:
    """Sends fewer texts to Python at a time, unless the session has sizes of its own.

    Spark's usual 10,000 rows in a batch are meant for numbers; as texts they take
    several times their size in every task, in the JVM and in Python.
    """
    for name, usual, small in (("maxRecordsPerBatch", "10000", "1000"), ("maxBytesPerBatch", str(64 << 20), str(16 << 20))):
        if spark.conf.get(f"spark.sql.execution.arrow.{name}") == usual:
            spark.conf.set(f"spark.sql.execution.arrow.{name}", small)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the job's shared folder and reads it back.

    Later steps then read files instead of computing the rows again, also after an
    executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lists(values: np.ndarray, lengths) -> pa.ListArray:
    """An Arrow column of lists cut from one array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def hash_bits(hashes: Column | str, bits: int, frame: DataFrame) -> np.ndarray:
    """Bloom filter of the 64-bit hashes in a column, for ``may_hold``: two bits for each.

    Spark combines the bits per task, so the driver receives at most ``2**bits`` bits
    however many hashes there are.
    """
    both = F.array(F.shiftrightunsigned(hashes, 64 - bits), F.shiftrightunsigned(F.shiftleft(hashes, bits), 64 - bits))
    place = F.col("place")
    words = (frame.select(F.explode(both).alias("place")).select(F.shiftright(place, 6).alias("word"),
                          F.expr("1L").alias("one"), F.pmod(place, F.lit(64)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("set")).toArrow())
    table = np.zeros(max(1, (1 << bits) >> 6), np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the filter."""
    bits = len(table).bit_length() - 1
    rest = np.uint64(64 - bits)
    possible = table[hashes >> rest]
    at = np.flatnonzero(possible)
    possible[at] = table[(hashes[at] << np.uint64(bits)) >> rest]
    return possible
