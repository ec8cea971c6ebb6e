"""Velocity, heading and track checks on typed boat tables.

All per-boat sequences follow arrival order (timestamp, topic, partition,
offset) and use the bucketed neighbour steps of ``sequence`` so that a boat
with a huge share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.vector import distance, heading, ieee_divide, is_finite
from tidewatch.operators.sequence import (DEFAULT_BUCKET_SECONDS, first_row, last_per_key,
                                          previous_row, time_bucket, time_buckets)
from tidewatch.schemas import ENRICHED_COLUMNS

DEFAULT_HORIZONS = (0.0, 10.0, 60.0, 300.0)


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arr``, the arrival-order struct, from the typed columns (ts is the broker time)."""
    return df.withColumn("arr", F.struct(F.col("ts").alias("ts"), "topic", "partition", "offset"))


def speedboat_heading(speedboats: DataFrame) -> DataFrame:
    """Each valid speedboat report with type 'speedboat' and its heading."""
    return speedboats.select(
        "topic", "partition", "offset", "name", F.lit("speedboat").alias("type"), "x", "y", "vx", "vy",
        heading(F.col("vx"), F.col("vy")).alias("orientation"), "t", "ts")


def _with_previous(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   bucket_seconds: int | None) -> DataFrame:
    fixes = with_arrival(df)
    return previous_row(fixes, keys, "arr", columns, "prev", time_buckets(fixes, keys, F.col("ts"), bucket_seconds))


def pairwise_velocity(sailboats: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Velocity between consecutive fixes of each sailboat, attached to the older fix.

    The row is keyed by the newer message and carries the older fix's position
    and t. A zero time step gives NaN for an unchanged coordinate and a signed
    infinity for a changed one; ``defined`` is false when a component is NaN.
    """
    pairs = _with_previous(sailboats, ["name"], ["x", "y", "t"], bucket_seconds).where(F.col("prev").isNotNull())
    return velocity_from_previous(pairs, "prev")


def velocity_from_previous(fixes: DataFrame, prev: str) -> DataFrame:
    """The rows of ``pairwise_velocity``, from fixes that hold the one before as a struct (x, y, t)."""
    dt = F.col("t") - F.col(f"{prev}.t")
    vx = ieee_divide(F.col("x") - F.col(f"{prev}.x"), dt)
    vy = ieee_divide(F.col("y") - F.col(f"{prev}.y"), dt)
    out = fixes.select("topic", "partition", "offset", "name", F.lit("Sailboat").alias("type"),
                       F.col(f"{prev}.x").alias("x"), F.col(f"{prev}.y").alias("y"),
                       vx.alias("vx"), vy.alias("vy"), F.col(f"{prev}.t").alias("t"), "ts")
    return out.select("topic", "partition", "offset", "name", "type", "x", "y", "vx", "vy",
                      heading(F.col("vx"), F.col("vy")).alias("orientation"), "t",
                      (~F.isnan("vx") & ~F.isnan("vy")).alias("defined"), "ts")


def drop_undefined_velocity(pairwise: DataFrame) -> DataFrame:
    """Keep velocity rows whose components are numbers or infinities."""
    return pairwise.where(F.col("defined")).drop("defined")


def anchored_velocity(sailboats: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean velocity of each sailboat since its first fix, attached to the newer fix.

    The first fix (in arrival order) is the anchor and never changes; every
    later fix gives one row with its own position and t and type 'sailboat'.
    A zero time step since the anchor gives NaN in both components.
    """
    fixes = with_arrival(sailboats)
    anchored = first_row(fixes, ["name"], "arr", ["x", "y", "t", "arr"], "anchor",
                         time_bucket(F.col("ts"), bucket_seconds))
    return velocity_from_anchor(anchored.where(F.col("arr") != F.col("anchor.arr")), "anchor")


def velocity_from_anchor(fixes: DataFrame, anchor: str) -> DataFrame:
    """The rows of ``anchored_velocity``, from later fixes that hold the first one as a struct (x, y, t)."""
    dt = F.col("t") - F.col(f"{anchor}.t")
    same = dt == 0
    vx = F.when(same, F.lit(float("nan"))).otherwise(ieee_divide(F.col("x") - F.col(f"{anchor}.x"), dt))
    vy = F.when(same, F.lit(float("nan"))).otherwise(ieee_divide(F.col("y") - F.col(f"{anchor}.y"), dt))
    out = fixes.select("topic", "partition", "offset", "name", F.lit("sailboat").alias("type"),
                       "x", "y", vx.alias("vx"), vy.alias("vy"), "t", "ts")
    return out.select(*ENRICHED_COLUMNS[:9], heading(F.col("vx"), F.col("vy")).alias("orientation"), "t", "ts")


def velocity_compare(sailboats: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive-fix and since-first-fix velocity side by side on each later fix.

    Both rules are computed in one pass over the fixes (previous fix and anchor
    attached to each row), so no join of the two results is needed.
    """
    fixes = _with_previous(sailboats, ["name"], ["x", "y", "t"], bucket_seconds)
    fixes = first_row(fixes, ["name"], "arr", ["x", "y", "t", "arr"], "anchor",
                      time_bucket(F.col("ts"), bucket_seconds))
    later = fixes.where(F.col("prev").isNotNull())
    dtp = F.col("t") - F.col("prev.t")
    dta = F.col("t") - F.col("anchor.t")
    pvx = ieee_divide(F.col("x") - F.col("prev.x"), dtp)
    pvy = ieee_divide(F.col("y") - F.col("prev.y"), dtp)
    avx = F.when(dta == 0, F.lit(float("nan"))).otherwise(ieee_divide(F.col("x") - F.col("anchor.x"), dta))
    avy = F.when(dta == 0, F.lit(float("nan"))).otherwise(ieee_divide(F.col("y") - F.col("anchor.y"), dta))
    out = later.select("topic", "partition", "offset", "name", pvx.alias("pair_vx"), pvy.alias("pair_vy"),
                       avx.alias("anchor_vx"), avy.alias("anchor_vy"))
    finite = (is_finite(F.col("pair_vx")) & is_finite(F.col("pair_vy"))
              & is_finite(F.col("anchor_vx")) & is_finite(F.col("anchor_vy")))
    gap = F.when(finite, distance(F.col("pair_vx"), F.col("pair_vy"), F.col("anchor_vx"), F.col("anchor_vy"))) \
        .otherwise(F.lit(float("nan")))
    return out.withColumn("gap", gap)


def speedboat_velocity_check(speedboats: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Reported velocity of a fix against the velocity implied by the next fix.

    For consecutive fixes r0, r1 of a boat with r1.t > r0.t, one row keyed by
    r1: derived velocity, r0's reported velocity and the norm of their gap.
    """
    pairs = _with_previous(speedboats, ["name"], ["x", "y", "t", "vx", "vy"], bucket_seconds)
    pairs = pairs.where(F.col("prev").isNotNull() & (F.col("t") > F.col("prev.t")))
    dt = F.col("t") - F.col("prev.t")
    out = pairs.select("topic", "partition", "offset", "name",
                       ((F.col("x") - F.col("prev.x")) / dt).alias("derived_vx"),
                       ((F.col("y") - F.col("prev.y")) / dt).alias("derived_vy"),
                       F.col("prev.vx").alias("reported_vx"), F.col("prev.vy").alias("reported_vy"))
    return out.withColumn("gap", distance(F.col("derived_vx"), F.col("derived_vy"),
                                          F.col("reported_vx"), F.col("reported_vy")))


def _fixes(speedboats: DataFrame, sailboats: DataFrame) -> DataFrame:
    cols = ["topic", "partition", "offset", "ts", "name", "x", "y", "t"]
    return speedboats.select(*cols).unionByName(sailboats.select(*cols))


def zero_time_steps(speedboats: DataFrame, sailboats: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive fixes of a boat (per topic) with equal t, and which axes moved."""
    pairs = _with_previous(_fixes(speedboats, sailboats), ["topic", "name"], ["x", "y", "t"], bucket_seconds)
    pairs = pairs.where(F.col("prev").isNotNull() & (F.col("t") == F.col("prev.t")))
    return pairs.select("topic", "partition", "offset", "name", "t",
                        (F.col("x") != F.col("prev.x")).alias("moved_x"),
                        (F.col("y") != F.col("prev.y")).alias("moved_y"))


def late_reports(speedboats: DataFrame, sailboats: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Fixes whose t is below the previous fix's t: the boat's clock ran backwards."""
    pairs = _with_previous(_fixes(speedboats, sailboats), ["topic", "name"], ["t"], bucket_seconds)
    pairs = pairs.where(F.col("prev").isNotNull() & (F.col("t") < F.col("prev.t")))
    return pairs.select("topic", "partition", "offset", "name", "ts", "t",
                        F.col("prev.t").alias("previous_t"),
                        (F.col("prev.t") - F.col("t")).alias("lag"))


def boat_track_summary(speedboats: DataFrame, sailboats: DataFrame,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per topic and boat: reports, t range, broker time range and path length."""
    pairs = _with_previous(_fixes(speedboats, sailboats), ["topic", "name"], ["x", "y"], bucket_seconds)
    step = F.when(F.col("prev").isNotNull(),
                  distance(F.col("x"), F.col("y"), F.col("prev.x"), F.col("prev.y"))).otherwise(F.lit(0.0))
    return pairs.groupBy("topic", "name").agg(
        F.count(F.lit(1)).alias("reports"), F.min("t").alias("min_t"), F.max("t").alias("max_t"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.sum(step).alias("path_length"))


def project_positions(speedboats: DataFrame, horizons: Sequence[float] = DEFAULT_HORIZONS) -> DataFrame:
    """Dead reckoning of each speedboat's latest report to the given horizons."""
    latest = last_per_key(with_arrival(speedboats).select("name", "arr", "x", "y", "vx", "vy", "t"),
                          ["name"], "arr")
    h = F.explode(F.array(*[F.lit(float(v)) for v in horizons])).alias("horizon")
    return latest.select("name", h, "x", "y", "vx", "vy", "t").select(
        "name", "horizon", (F.col("x") + F.col("vx") * F.col("horizon")).alias("x"),
        (F.col("y") + F.col("vy") * F.col("horizon")).alias("y"),
        (F.col("t") + F.col("horizon")).alias("t"))


def union_fleet(headed_speedboats: DataFrame, sailboat_velocities: DataFrame) -> DataFrame:
    """All enriched speedboat and sailboat rows in one table; nothing merged or removed.

    ``ts`` is the broker time of each row's keying message.
    """
    cols = [*ENRICHED_COLUMNS, "ts"]
    return headed_speedboats.select(*cols).unionByName(sailboat_velocities.select(*cols))
