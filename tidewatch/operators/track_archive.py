"""Tracks thinned to the reports that dead reckoning needs to rebuild all the others.

Which report is kept next depends on the one kept before, so a day's track must be followed in order. A busy boat's day is therefore cut
into stretches, each followed by a task of its own, at first as if it began the day. Where the stretch before turns out to end with a kept
report, the next one is followed again from there, until nothing changes. Most days are one stretch and need one pass. A busy boat that
keeps to one course needs a pass for each stretch that the course runs through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.vector import distance, is_finite
from tidewatch.operators.sequence import busy_buckets, carry
from tidewatch.schemas import MESSAGE_KEY
from tidewatch.session import materialize

STRETCH_ROWS = 500_000
DAY_SECONDS, MINUTE_SECONDS = 86_400, 60
_BOAT_DAY = ["topic", "name", "day"]
_STRETCH = [*_BOAT_DAY, "stretch"]
_FIX = ["partition", "offset", "type", "x", "y", "vx", "vy", "t"]
_RESULT = ("topic string, name string, day double, stretch int, partition int, offset long, type string, x double, y double, vx double, vy double, "
           "t double, reports long, until double, from_partition int, from_offset long, final boolean")


def _whole(c):
    """The double rounded down; those beyond 64-bit integers have no fraction."""
    return F.when(F.abs(c) < F.lit(2.0**62), F.floor(c).cast("double")).otherwise(c)


def _into_stretches(fleet: DataFrame, stretch_rows: int) -> DataFrame:
    """Rows with their day, and with stretches of about ``stretch_rows`` rows of a boat's day. A minute is never cut."""
    rows = fleet.select("topic", "name", *_FIX, "ts").withColumn("day", _whole(F.col("t") / DAY_SECONDS)) \
        .withColumn("minute", _whole(F.col("t") / MINUTE_SECONDS))
    rows = materialize(rows)
    busy = materialize(rows.groupBy(*_BOAT_DAY).count().where(F.col("count") > stretch_rows).drop("count"))
    if busy.isEmpty():  # no minutes to count
        return rows.withColumn("stretch", F.lit(1)).drop("minute")
    by_day = Window.partitionBy(*_BOAT_DAY)
    minutes = rows.join(busy, _BOAT_DAY).groupBy(*_BOAT_DAY, "minute").count()
    minutes = minutes.withColumn("part", F.floor((F.sum("count").over(by_day.orderBy("minute")) - 1) / stretch_rows))
    minutes = minutes.select(*_BOAT_DAY, "minute", F.dense_rank().over(by_day.orderBy("part")).alias("stretch"))
    rows = rows.join(minutes, [*_BOAT_DAY, "minute"], "left").drop("minute")
    return materialize(rows.withColumn("stretch", F.coalesce("stretch", F.lit(1))))


def _leaves(kept: tuple, track: np.ndarray, start: int, within: float) -> int:
    """The first row of ``track`` (columns x, y, t) from ``start`` on that lies too far from where ``kept`` would be by then."""
    x, y, vx, vy, t = kept
    if not (np.isfinite(vx) and np.isfinite(vy)):
        vx = vy = 0.0
    step = 16
    while start < len(track):
        ahead = track[start:start + step]
        since = ahead[:, 2] - t
        dx, dy = ahead[:, 0] - (x + vx * since), ahead[:, 1] - (y + vy * since)
        away = np.sqrt(dx * dx + dy * dy) > within
        if away.any():
            return start + int(away.argmax())
        start, step = start + step, step * 4
    return len(track)


def _begins(rows: pd.DataFrame) -> np.ndarray:
    """Where a stretch begins in sorted rows, besides the first row."""
    keys = [rows[c].to_numpy() for c in _STRETCH]
    return np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1


def _untorn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames that hold whole stretches."""
    held: list[pd.DataFrame] = []
    for rows in frames:
        if not len(rows):
            continue
        begins = _begins(rows)
        if held and len(_begins(pd.concat([held[-1][_STRETCH].tail(1), rows[_STRETCH].head(1)]))):
            begins = np.append(0, begins)
        if len(begins):
            yield pd.concat([*held, rows.iloc[:begins[-1]]], ignore_index=True)
            held = []
        held.append(rows.iloc[begins[-1]:] if len(begins) else rows)
    if held:
        yield pd.concat(held, ignore_index=True)


def _kept(rows: pd.DataFrame, within: float) -> pd.DataFrame:
    """The kept rows of whole stretches. Each stretch is led by the row kept before it, if that stands for rows of the stretch."""
    track, fixes = rows[["x", "y", "t"]].to_numpy(), rows[["x", "y", "vx", "vy", "t"]].to_numpy()
    speed = np.where(np.isfinite(fixes[:, 2:4]).all(axis=1, keepdims=True), fixes[:, 2:4], 0.0)[:-1]
    off = track[1:, :2] - (track[:-1, :2] + speed * (track[1:, 2:] - track[:-1, 2:]))
    at_once = (np.sqrt(off[:, 0] * off[:, 0] + off[:, 1] * off[:, 1]) > within).tolist()  # most rows are followed by a kept one

    firsts = np.append(0, _begins(rows))
    lasts = np.append(firsts[1:], len(rows))
    before = [rows["before"].iat[i] for i in firsts]
    starts, ends, leads = [], [], []
    for first, last, kept in zip(firsts.tolist(), lasts.tolist(), before):
        at = first
        if kept is not None:
            at = _leaves(tuple(kept[c] for c in ("x", "y", "vx", "vy", "t")), track[:last], first, within)
            if at > first:
                leads.append({c: rows[c].iat[first] for c in _STRETCH} | {c: kept[c] for c in _FIX} | {
                    "reports": at - first, "until": track[at - 1, 2], "from_partition": kept["partition"], "from_offset": kept["offset"], "final": at == last})
        while at < last:
            starts.append(at)
            at = at + 1 if at + 1 == last or at_once[at] else _leaves(tuple(fixes[at]), track[:last], at + 2, within)
            ends.append(at)
    starts, ends = np.array(starts, "int64"), np.array(ends, "int64")
    led_by = [before[i] for i in np.searchsorted(firsts, starts, "right") - 1]
    out = rows.iloc[starts][[*_STRETCH, *_FIX]].assign(
        reports=ends - starts, until=track[ends - 1, 2], from_partition=pd.array([k and k["partition"] for k in led_by], "Int32"),
        from_offset=pd.array([k and k["offset"] for k in led_by], "Int64"), final=np.isin(ends, lasts))
    return pd.concat([out, pd.DataFrame(leads).astype({"from_partition": "Int32", "from_offset": "Int64"})], ignore_index=True) if leads else out


def track_archive(fleet: DataFrame, within: float = 1.0, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """The kept rows of ``fleet`` (merged fleet rows with ts), each with its day, how many ``reports`` it stands for, and ``until`` when.

    Per topic, boat and day of the boat's clock, a row is kept if it lies more than ``within`` from where the last kept row's velocity
    leads. With an infinite velocity a boat is taken to stand still.
    """
    rows = _into_stretches(fleet, stretch_rows)
    stretch = _STRETCH
    nothing = F.lit(None).cast(rows.select(F.struct(*_FIX)).schema[0].dataType)
    follow = lambda frames: (_kept(rows, within) for rows in _untorn(frames))  # many boats' days at a time, most being short
    run = lambda part: materialize(part.repartition(*stretch).sortWithinPartitions(*stretch, "t", "ts", "partition", "offset").mapInPandas(follow, _RESULT))
    kept = run(rows.withColumn("before", nothing))
    while True:
        ends = kept.where("final")
        led = ends.select(*_BOAT_DAY, (F.col("stretch") + 1).alias("stretch"), F.struct(*_FIX).alias("before"))
        known = F.col("before.partition").eqNullSafe(F.col("from_partition")) & F.col("before.offset").eqNullSafe(F.col("from_offset"))
        due = materialize(led.join(ends.select(*stretch, "from_partition", "from_offset"), stretch).where(~known).select(*stretch, "before"))
        if due.isEmpty():
            break
        kept = materialize(kept.join(due, stretch, "left_anti").unionByName(run(rows.join(due, stretch))))
    return kept.groupBy(*_BOAT_DAY, *_FIX).agg(F.sum("reports").alias("reports"), F.max("until").alias("until")).select(
        "topic", "partition", "offset", "name", "type", "day", "x", "y", "vx", "vy", "t", "reports", "until")


def rows_off_track(fleet: DataFrame, archive: DataFrame, within: float = 1.0) -> DataFrame:
    """The rows of ``fleet`` that ``archive`` does not rebuild to ``within`` their distance: none, if it is whole."""
    marks = archive.select(*MESSAGE_KEY, F.lit(True).alias("kept"))
    fleet = fleet.withColumn("day", _whole(F.col("t") / DAY_SECONDS))
    minute = busy_buckets(fleet, _BOAT_DAY, _whole(F.col("t") / MINUTE_SECONDS))
    rows = fleet.withColumn("order", F.struct("t", "ts", "partition", "offset")) \
        .join(marks, MESSAGE_KEY, "left")
    here = F.when(F.col("kept"), F.struct("x", "y", "vx", "vy", "t"))
    rows = carry(rows, _BOAT_DAY, "order", here, minute, "k").where("kept is null")
    moving = is_finite(F.col("k.vx")) & is_finite(F.col("k.vy"))
    at = lambda axis: F.col(f"k.{axis}") + F.when(moving, F.col(f"k.v{axis}")).otherwise(0.0) * (F.col("t") - F.col("k.t"))
    return rows.where(F.col("k").isNull() | (distance(F.col("x"), F.col("y"), at("x"), at("y")) > within)).select(*MESSAGE_KEY, "name", "t")
