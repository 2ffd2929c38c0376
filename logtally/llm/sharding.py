"""Uniform shuffles of a table into shards of exact size.

Every partition of the table permutes its own rows. How many of them go to each shard is
drawn at once for all partitions, as a whole shuffle would have dealt them: a matrix whose
rows add up to the partitions and whose columns add up to the shards. The rows are then
exchanged and permuted again inside their shard. No step gathers a partition's or a
shard's rows anywhere else, and the driver sees one row count for each partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.tables import stored

CUT_ROWS = 1000
"""A shard is permuted in cuts of about this many rows, so its size doesn't matter."""

PLACE_BITS = 33
"""Bits of ``monotonically_increasing_id`` that number the rows of one partition."""


def draw_without_return(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` things are good, drawn from ``good + bad`` (hypergeometric).

    The chances are summed over twelve standard deviations around the likeliest number.
    """
    low, high = max(0, taken - bad), min(good, taken)
    total = good + bad
    if low == high:
        return low
    middle = min(high, max(low, (taken + 1) * (good + 1) // (total + 2)))
    variance = taken * (good / total) * (bad / total) * (total - taken) / max(1, total - 1)
    reach = int(12 * variance ** 0.5) + 12
    numbers = np.arange(max(low, middle - reach), min(high, middle + reach) + 1)
    k = numbers[:-1].astype(float)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(chances - chances.max()))
    return int(numbers[np.searchsorted(chances, rng.random() * chances[-1], "right")])


def shard_counts(partitions: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """How many rows each partition gives to each shard, as in a uniform shuffle of all rows."""
    rng, room, matrix = np.random.default_rng(seed), list(shards), []
    for rows in partitions:
        free, counts = sum(room), []
        for shard, size in enumerate(room):
            free -= size
            counts.append(draw_without_return(rng, size, free, rows))
            rows -= counts[-1]
            room[shard] -= counts[-1]
        matrix.append(counts)
    return matrix


def sharded(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """All rows with the ``shard`` (from 0) and ``slot`` in it (gapless from 0) that they are dealt to.

    Every way to deal the rows is equally likely, and shard sizes differ by one row at most.
    Nothing in a row matters: null, empty, very long and repeated rows are dealt like any other. With
    fewer rows than shards, the last shards are empty. Columns of the table named ``shard``
    or ``slot`` are replaced. The rows are written below ``spark.checkpoint.dir`` once, so
    a lost executor changes no draw.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    local = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.rand(seed).alias("draw"))
    permuted = stored(local.sortWithinPartitions("draw").select(
        "row", F.spark_partition_id().alias("part"), F.rand(seed + 1).alias("lot"),
        F.monotonically_increasing_id().bitwiseAND((1 << PLACE_BITS) - 1).alias("place")), "permuted")

    parts = permuted.groupBy("part").count().orderBy("part").collect()
    total = sum(p["count"] for p in parts)
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    counts = shard_counts([p["count"] for p in parts], sizes, seed)
    ends = stored(spark.createDataFrame(
        [(p.part, np.cumsum(c).tolist()) for p, c in zip(parts, counts, strict=True)], "part int, ends array<long>"), "matrix")

    cuts = 1 + total // (shards * CUT_ROWS)
    dealt = permuted.join(ends, "part").select(
        "row", "part", "place", "lot", F.expr("size(filter(ends, e -> e <= place))").alias("shard"),
        F.floor(F.col("lot") * cuts).alias("cut"))
    so_far = Window.partitionBy("shard").orderBy("cut")
    before = stored(dealt.groupBy("shard", "cut").agg(F.count("*").alias("n")).select(
        "shard", "cut", (F.sum("n").over(so_far) - F.col("n")).alias("before")), "cuts")
    number = F.row_number().over(Window.partitionBy("shard", "cut").orderBy("lot", "part", "place"))
    return dealt.withColumn("number", number).join(before, ["shard", "cut"]).select(
        "row.*", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
