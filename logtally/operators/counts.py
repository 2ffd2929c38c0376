"""Counts per key: totals, running counts and running maxima that survive skew.

``count_by_key`` is a plain hash aggregate; Spark's partial aggregation combines
rows on the map side, so a key holding a third of the input costs no more than
any other.

The running forms number each key's rows in order. A window partitioned by the
key would send every row of a hot key to one task, so they work in two phases
instead:

1. Cut the order into balanced buckets: ``percentile_approx`` of the first order
   column gives the bounds (one cheap aggregate over that column), and a binary
   search on the JVM (``Bucketizer``) tags every row. The tags are a pure function
   of the row, so every branch of the plan sees the same buckets. A value that
   fills several quantile slots (copies, a shared timestamp) is cut further by
   the other order columns and a row id; only that value's rows pay for it.
2. Aggregate per ``(bucket, key)``: a table of at most buckets x keys rows.
3. Prefix-aggregate that small table per key over bucket order, giving each
   ``(bucket, key)`` the total of all earlier buckets.
4. Join it back and finish with a window partitioned by ``(bucket, key)``, whose
   groups hold at most one bucket's rows of one key.

The join and the final window share one hash partitioning on ``(bucket, key)``,
so the rows cross the network once.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_bucket"
_SEQ = "_seq"
_BASE = "_base"
_ORDER_NUM = "_order_num"
_HAS_KEY = "_has_key"
_KEY = "_key"

_GROUP = [_BUCKET, _HAS_KEY, _KEY]
"""What rows are joined and numbered by: the same columns, so that one shuffle serves both."""


def count_by_key(df: DataFrame, key: str = "level", out: str = "count") -> DataFrame:
    """One row per distinct key (null is a key of its own) with its row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def _default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def _as_number(df: DataFrame, col: str) -> Column:
    """The order column as a double that sorts the same way (nulls first)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        c = F.unix_date(c)
    elif not isinstance(dtype, T.NumericType):
        raise TypeError(f"order column {col} must be numeric, a date or a timestamp")
    return F.coalesce(c.cast("double"), F.lit(float("-inf")))


def _null_safe(df: DataFrame, col: str) -> list[Column]:
    """A column as (is not null, value or a default): sorts nulls first, never null."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        default = F.lit("")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        default = F.lit(0).cast(dtype)
    elif isinstance(dtype, T.DateType):
        default = F.lit(0).cast("date")
    else:
        default = F.lit(0).cast(dtype)
    return [F.col(col).isNotNull(), F.coalesce(F.col(col), default)]


def _tie_key(df: DataFrame, order: list[str]) -> Column:
    """Rest of the order after the first column, then the row id: a total order
    among rows that share a first-column value."""
    parts = [p for c in order[1:] for p in _null_safe(df, c)] + [F.col(_SEQ)]
    return F.struct(*[p.alias(f"f{i}") for i, p in enumerate(parts)])


def _search(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Index of the range holding ``key`` among sorted ``bounds`` (binary search)."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], _search(key, bounds, lo, mid)) \
        .otherwise(_search(key, bounds, mid + 1, hi))


def _heavy_sub_buckets(tagged: DataFrame, order: list[str], heavy: dict[float, int]) -> tuple[Column, int]:
    """Sub-bucket of rows whose first order column holds a heavy value.

    A value filling ``s`` quantile slots gets ``s + 1`` sub-buckets, cut at
    evenly ranked keys (remaining order columns, then the row id) of a hash
    sample of its rows; only the cuts reach the driver. Rows of other values get
    the sub-bucket after all of them. Returns the expression and that last index.
    """
    key = _tie_key(tagged, order)
    rows = tagged.where(F.col(_ORDER_NUM).isin(list(heavy))).select(F.col(_ORDER_NUM).alias("v"), key.alias("k"))
    total = rows.count()
    rate = max(1, total // (32 * sum(heavy.values()) + 1))
    slots = None
    for value, n_slots in heavy.items():
        slots = (F.when(F.col("v") == F.lit(value), F.lit(n_slots)) if slots is None
                 else slots.when(F.col("v") == F.lit(value), F.lit(n_slots)))
    sample = rows.where(F.pmod(F.xxhash64(F.col("k")), F.lit(rate)) == 0) \
        .withColumn("slots", slots)
    ranked = sample.withColumn("rn", F.row_number().over(Window.partitionBy("v").orderBy("k"))) \
        .withColumn("cnt", F.count(F.lit(1)).over(Window.partitionBy("v")))
    step = F.greatest(F.floor(F.col("cnt") / (F.col("slots") + 1)), F.lit(1))
    cuts = ranked.where((F.col("rn") % step == 0) & (F.col("rn") / step <= F.col("slots"))) \
        .select("v", "rn", "k").collect()
    stype = rows.schema["k"].dataType
    top = max(heavy.values()) + 1
    sub = F.lit(top)
    for value in heavy:
        keys = [r.k for r in sorted((r for r in cuts if r.v == value), key=lambda r: r.rn)]
        lits = [F.struct(*[F.lit(x).cast(f.dataType).alias(f.name) for x, f in zip(k, stype.fields)])
                for k in keys]
        search = _search(key, lits, 0, len(lits)) if lits else F.lit(0)
        sub = F.when(F.col(_ORDER_NUM) == F.lit(value), search).otherwise(sub)
    return sub, top


def _bucketed(df: DataFrame, order: list[str] | None, buckets: int | None,
              bounds_from: DataFrame | None = None) -> tuple[DataFrame, list[Column]]:
    """Rows tagged with a bucket such that buckets follow the requested order.

    Bucket bounds are quantiles of the first order column of ``bounds_from``
    (by default the rows themselves); any table with that column and a similar
    spread will do, such as the unfiltered input, whose scan is cheaper. A value
    that fills several quantile slots (many rows sharing one first-column value,
    such as a group of copies) is split further by the other order columns and a
    row id, so no bucket holds much more than its share.
    """
    n = buckets or _default_buckets(df)
    if not order:
        # Any order will do: every row gets an id, and a hash of the id spreads rows
        # over the buckets, so even one oversized input partition is split.
        tagged = df.withColumn(_SEQ, F.monotonically_increasing_id()) \
            .withColumn(_BUCKET, F.pmod(F.xxhash64(_SEQ), F.lit(n)).cast("int"))
        return tagged, [F.col(_SEQ)]
    num = df.withColumn(_ORDER_NUM, _as_number(df, order[0]))
    source = num if bounds_from is None else \
        bounds_from.select(_as_number(bounds_from, order[0]).alias(_ORDER_NUM))
    shares = [i / n for i in range(1, n)]
    accuracy = max(10000, 50 * n)
    raw = source.agg(F.percentile_approx(_ORDER_NUM, shares, accuracy).alias("b")).first().b if shares else []
    raw = [b for b in (raw or []) if b not in (float("-inf"), float("inf"))]
    splits = sorted(set(raw))
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    if splits:
        tagged = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol=_ORDER_NUM,
                            outputCol=_BUCKET).transform(num).withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
    else:
        tagged = num.withColumn(_BUCKET, F.lit(0))
    heavy = {v: raw.count(v) - 1 for v in splits if raw.count(v) > 1}
    if heavy:
        tagged = tagged.withColumn(_SEQ, F.monotonically_increasing_id())
        sub, top = _heavy_sub_buckets(tagged, order, heavy)
        tagged = tagged.withColumn(_BUCKET, F.col(_BUCKET) * F.lit(top + 1) + sub)
        order_cols = [*order_cols, F.col(_SEQ)]
    return tagged.drop(_ORDER_NUM), order_cols


def _keyed(df: DataFrame, key: str) -> DataFrame:
    """The key as two columns that are never null, so that plain equality finds null keys too."""
    has, value = _null_safe(df, key)
    return df.withColumns({_HAS_KEY: has, _KEY: value})


def side_by_side(counts: dict[str, DataFrame]) -> DataFrame:
    """Counts per ``level`` of several sources: a column ``<name>_count`` for each, 0 where it lacks the key, and ``total``."""
    rows = reduce(DataFrame.union, [df.select(F.lit(name).alias("_source"), "level", "count") for name, df in counts.items()])
    own = [F.coalesce(F.sum(F.when(F.col("_source") == name, F.col("count"))), F.lit(0)).alias(f"{name}_count") for name in counts]
    return rows.groupBy("level").agg(*own, F.sum("count").alias("total"))


def running_count(df: DataFrame, key: str = "level", order: list[str] | None = None,
                  out: str = "count", buckets: int | None = None,
                  bounds_from: DataFrame | None = None,
                  start: DataFrame | None = None) -> DataFrame:
    """Every row with the number of rows of its key up to and including it.

    ``order`` lists the columns that define "up to"; rows equal in all of them
    take consecutive counts in either order. Without ``order`` any order is used,
    which still gives each key exactly the counts 1..n. ``start`` (``key, count``)
    gives counts already reached before these rows; it is added to the small
    per-bucket table, never joined to the rows themselves.
    """
    tagged, order_cols = _bucketed(df, order, buckets, bounds_from)
    tagged = _keyed(tagged, key)
    per_bucket = tagged.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(_HAS_KEY, _KEY).orderBy(_BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = per_bucket.select(
        *_GROUP, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_BASE))
    if start is not None:
        reached = _keyed(start, key).select(_HAS_KEY, _KEY, F.col("count").alias("_start"))
        bases = bases.join(reached, [_HAS_KEY, _KEY], "left").select(
            *_GROUP, (F.col(_BASE) + F.coalesce(F.col("_start"), F.lit(0))).alias(_BASE))
    joined = tagged.join(bases, _GROUP)
    within = Window.partitionBy(*_GROUP).orderBy(*order_cols)
    result = joined.withColumn(out, F.col(_BASE) + F.row_number().over(within))
    return result.drop(*_GROUP, _SEQ, _BASE)


def running_max_before(df: DataFrame, value: str, key: str = "level",
                       order: list[str] | None = None, out: str = "previous_max",
                       buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Every row with the largest ``value`` of earlier rows of its key (null if none)."""
    tagged, order_cols = _bucketed(df, order, buckets, bounds_from)
    tagged = _keyed(tagged, key)
    per_bucket = tagged.groupBy(*_GROUP).agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(_HAS_KEY, _KEY).orderBy(_BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = per_bucket.select(*_GROUP, F.max("_m").over(earlier).alias(_BASE))
    joined = tagged.join(bases, _GROUP)
    within = Window.partitionBy(*_GROUP).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    result = joined.withColumn(out, F.greatest(F.col(_BASE), F.max(value).over(within)))
    return result.drop(*_GROUP, _SEQ, _BASE)
