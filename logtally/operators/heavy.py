"""Frequent keys with bounded error: a Misra-Gries summary per task, merged.

Each task counts the keys of its rows and keeps at most ``capacity`` counters:
whenever it holds more, it subtracts the (capacity + 1)-th largest count from
every counter and drops those that reach zero. Every subtraction removes at
least ``capacity + 1`` times its amount from the task's rows, so a key loses at
most ``n_task / (capacity + 1)``; summing the task summaries per key therefore
undercounts by at most ``N / (capacity + 1)`` overall and never overcounts
(Agarwal et al., "Mergeable summaries", PODS 2012).

Only the summaries cross the network: at most ``capacity`` rows per task,
however many distinct keys there are and however skewed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.shipping import ship_by_value

ship_by_value(__name__)

SUMMARY_SCHEMA = "key STRING, n BIGINT, is_total BOOLEAN"


def _trim(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarise(capacity: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            keys = pdf["key"]
            rows += len(keys)
            batch = keys.value_counts(dropna=True)
            counts = batch if counts.empty else counts.add(batch, fill_value=0).astype("int64")
            counts = _trim(counts, 4 * capacity)
        counts = _trim(counts, capacity)
        out = pd.DataFrame({"key": counts.index.astype(object), "n": counts.values.astype("int64"),
                            "is_total": False})
        total = pd.DataFrame({"key": [None], "n": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)
    return run


def heavy_keys(keys: DataFrame, key: str = "level", share: float = 0.001,
               max_error_share: float = 0.00025) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with under-counted estimates.

    ``count_est`` is within ``max_error_share`` of the row count below the true
    count. Every key at or above ``share`` is reported; a key is reported only if
    its estimate reaches ``share - max_error_share``, so no key below that share
    appears. Null keys are not counted as keys but count as rows.
    """
    capacity = int(1 / max_error_share)
    summaries = keys.select(F.col(key).alias("key")).mapInPandas(_summarise(capacity), SUMMARY_SCHEMA)
    totals = summaries.groupBy("key", "is_total").agg(F.sum("n").alias("n"))
    rows = totals.where(F.col("is_total")).agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    floor = rows * F.lit(share - max_error_share)
    return totals.where(~F.col("is_total") & (F.col("n") >= floor) & (F.col("n") > 0)) \
        .select(F.col("key").alias(key), F.col("n").cast("bigint").alias("count_est"))
