"""Order-dependent steps per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; a
patrol boat holding a tenth of a feed would then be one task at any scale.
Here the window runs inside (key, time bucket) groups instead, and each bucket
gets the value carried over from the key's earlier buckets from a small table
with one row per (key, bucket). For a hot key that table has at most one row
per bucket of the period, however many rows the key has.

The bucket must be monotone in the order (a floor of the timestamp that leads
the order), so that "earlier bucket" implies "earlier row".

A key that reports seldom has hardly more rows than buckets, and the small table
would hold nearly as much as the feed. So only busy keys are cut into buckets
(``busy_buckets``). The rows of any other key have a null bucket and stay together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_SECONDS = 300
BUSY_ROWS = 100_000  # of one key: more than one task should sort at once


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Floor of a timestamp to buckets of ``seconds``, as a long."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("long")


def busy_buckets(df: DataFrame, keys: Sequence[str | Column], bucket: Column) -> Column | None:
    """``bucket`` for rows of keys with over BUSY_ROWS rows, null for all others; None if no key has that many.

    ``df`` is read to count, so it should be written out. Keys are told apart by hashes: one that shares a busy key's is cut too,
    which changes no result.
    """
    key = F.xxhash64(*keys)
    busy = df.groupBy(key.alias("key")).count().where(F.col("count") > BUSY_ROWS).select("key").collect()
    return F.when(key.isin([r["key"] for r in busy]), bucket) if busy else None


def time_buckets(df: DataFrame, keys: Sequence[str], ts: Column, seconds: int | None) -> Column | None:
    """Buckets of ``seconds`` for all keys or, if that is None, of the default width for busy ones only."""
    return busy_buckets(df, keys, time_bucket(ts)) if seconds is None else time_bucket(ts, seconds)


def _sort_keys(df: DataFrame, order: str) -> list[Column]:
    """Sort keys for ``order``: a struct's fields one by one, so the leading field gets a sort prefix."""
    dtype = df.schema[order].dataType
    if isinstance(dtype, T.StructType):
        return [F.col(f"{order}.{f.name}") for f in dtype.fields]
    return [F.col(order)]


def carry(df: DataFrame, keys: Sequence[str], order: str, value: Column, bucket: Column | None,
          out: str, backward: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the strictly earlier rows of the same key.

    With ``backward=True`` it is the first non-null value among the strictly
    later rows instead. ``order`` names an orderable column (often a struct)
    that is unique within a key; ``bucket`` must be monotone in it within a key. The
    rows of a key whose bucket is null, or of every key without ``bucket``, stay together.
    """
    keys = list(keys)
    o = F.col(order)
    sort_o = [c.desc() if backward else c.asc() for c in _sort_keys(df, order)]
    if bucket is None:
        whole = Window.partitionBy(*keys).orderBy(*sort_o).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn("_cv", value).withColumn(out, F.last("_cv", ignorenulls=True).over(whole)).drop("_cv")
    tmp = df.withColumn("_cb", bucket).withColumn("_cv", value)
    sort_b = F.col("_cb").desc() if backward else F.col("_cb").asc()
    inside = Window.partitionBy(*keys, "_cb").orderBy(*sort_o) \
        .rowsBetween(Window.unboundedPreceding, -1)
    tmp = tmp.withColumn("_cin", F.last("_cv", ignorenulls=True).over(inside))
    pick = F.min_by if backward else F.max_by
    edges = (tmp.where(F.col("_cb").isNotNull()).groupBy(*keys, "_cb")
             .agg(pick(F.col("_cv"), F.when(F.col("_cv").isNotNull(), o)).alias("_cedge")))
    across = Window.partitionBy(*keys).orderBy(sort_b).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*keys, "_cb", F.last("_cedge", ignorenulls=True).over(across).alias("_cfrom"))
    joined = tmp.join(edges, on=[*keys, "_cb"], how="left")
    return joined.withColumn(out, F.coalesce("_cin", "_cfrom")).drop("_cb", "_cv", "_cin", "_cfrom")


def previous_row(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], out: str,
                 bucket: Column | None) -> DataFrame:
    """Add ``out``: a struct of ``columns`` from the row just before, per key (null for the first)."""
    return carry(df, keys, order, F.struct(*[F.col(c) for c in columns]), bucket, out)


def next_row(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], out: str,
             bucket: Column | None) -> DataFrame:
    """Add ``out``: a struct of ``columns`` from the row just after, per key (null for the last)."""
    return carry(df, keys, order, F.struct(*[F.col(c) for c in columns]), bucket, out, backward=True)


def first_row(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], out: str,
              bucket: Column) -> DataFrame:
    """Add ``out``: a struct of ``columns`` from the key's first row in ``order``.

    The first row of every (key, bucket) comes from an aggregate that combines
    map-side; a window over that small table spreads the key's first row to all
    its buckets, and the join back on (key, bucket) keeps a hot key spread over
    its buckets.
    """
    keys = list(keys)
    tmp = df.withColumn("_fb", bucket)
    heads = tmp.groupBy(*keys, "_fb").agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_head"))
    whole = Window.partitionBy(*keys).orderBy("_fb").rowsBetween(Window.unboundedPreceding, 0)
    heads = heads.select(*keys, "_fb", F.first("_head").over(whole).alias(out))
    return tmp.join(heads, on=[*keys, "_fb"], how="left").drop("_fb")


def last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The last row of each key in ``order`` (all columns), by a map-side-combined aggregate."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_last"))
    return agg.select(*keys, *[F.col("_last." + c).alias(c) for c in others])


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among the strictly earlier rows of the key (null if none).

    Inside each (key, bucket) a window gives the running maximum; the maximum of
    all earlier buckets comes from one row per (key, bucket), so a hot key never
    lands in a single task.
    """
    keys = list(keys)
    tmp = df.withColumn("_mb", bucket).withColumn("_mv", value)
    inside = Window.partitionBy(*keys, "_mb").orderBy(*_sort_keys(df, order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    tmp = tmp.withColumn("_min", F.max("_mv").over(inside))
    tops = tmp.groupBy(*keys, "_mb").agg(F.max("_mv").alias("_top"))
    across = Window.partitionBy(*keys).orderBy("_mb").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(*keys, "_mb", F.max("_top").over(across).alias("_mfrom"))
    joined = tmp.join(tops, on=[*keys, "_mb"], how="left")
    best = F.when(F.col("_min").isNull(), F.col("_mfrom")).when(F.col("_mfrom").isNull(), F.col("_min")) \
        .otherwise(F.greatest("_min", "_mfrom"))
    return joined.withColumn(out, best).drop("_mb", "_mv", "_min", "_mfrom")


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: Column, bucket: Column | None, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one, by the same two steps."""
    keys = list(keys)
    if bucket is None:
        whole = Window.partitionBy(*keys).orderBy(*_sort_keys(df, order)).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn("_sv", value).withColumn(out, F.sum("_sv").over(whole)).drop("_sv")
    tmp = df.withColumn("_sb", bucket).withColumn("_sv", value)
    inside = Window.partitionBy(*keys, "_sb").orderBy(*_sort_keys(df, order)).rowsBetween(Window.unboundedPreceding, 0)
    tmp = tmp.withColumn("_sin", F.sum("_sv").over(inside))
    across = Window.partitionBy(*keys).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    before = tmp.where(F.col("_sb").isNotNull()).groupBy(*keys, "_sb").agg(F.sum("_sv").alias("_sum"))
    before = before.select(*keys, "_sb", F.sum("_sum").over(across).alias("_sfrom"))
    joined = tmp.join(before, on=[*keys, "_sb"], how="left")
    return joined.withColumn(out, F.col("_sin") + F.coalesce("_sfrom", F.lit(0))).drop("_sb", "_sv", "_sin", "_sfrom")
