"""Who is close to whom: the collision rule and its relatives.

Rule: report ``a`` is colliding when some other boat's latest report earlier
than ``a`` (arrival order) lies at Euclidean distance strictly below the
threshold from ``a``. Positions never expire and only the arriving report is
flagged.

Pairs come from the as-of join in ``meetings``. Flags need fewer: two boats in
one cell of a grid seven tenths of the threshold wide are always close enough,
so a running count of the boats in each cell settles crowded waters, and only
the other reports are paired.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.vector import distance, is_finite
from tidewatch.operators.meetings import meetings, neighbours
from tidewatch.operators.sequence import busy_buckets, next_row, running_sum, time_bucket, time_buckets
from tidewatch.session import materialize

DEFAULT_THRESHOLD = 10.0
PRESENCE_SECONDS = 3600
WIDE_SEARCH = 16.0  # first radii: beyond, a search area may hold much of the fleet
SAME_CELL = 0.7  # the diagonal of a cell this wide is shorter than the threshold
_CELL_LIMIT = 1 << 50
_AREA = 64  # cells


def grid_cell(c, size: float):
    raw = F.floor(c / F.lit(float(size)))
    return F.least(F.greatest(raw, F.lit(-_CELL_LIMIT)), F.lit(_CELL_LIMIT)).cast("long")


def validity(fleet: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Add ``nxt``: the arrival of the same name's next row (null for its last row).

    ``fleet`` needs topic, partition, offset, name, x, y and ``arr`` (arrival struct
    whose first field is the broker time ``ts``), and should be written out.
    """
    out = next_row(fleet, ["name"], "arr", ["arr"], "_next", time_buckets(fleet, ["name"], F.col("arr.ts"), bucket_seconds))
    return out.withColumn("nxt", F.col("_next.arr")).drop("_next")


def matches(fleet: DataFrame, radius: float = DEFAULT_THRESHOLD, probes: DataFrame | None = None, wide: bool = False) -> DataFrame:
    """Every (row, other name) pair where the other's latest earlier row is within ``radius``.

    ``fleet`` must already carry ``nxt`` (see ``validity``). With ``probes``, only those of its rows are paired; the rest
    serves as earlier positions. ``wide`` is as for ``close_meetings``.

    Columns: topic, partition, offset, name, other_name, other_topic,
    other_partition, other_offset, distance.
    """
    probes = (fleet if probes is None else probes).withColumn("nxt", F.lit(None).cast(fleet.schema["nxt"].dataType))  # not read
    close = close_meetings(fleet, radius, probes, wide)
    keys = ("topic", "partition", "offset")
    return close.select(*[F.col(f"a_arr.{k}").alias(k) for k in keys], F.col("a_name").alias("name"), F.col("b_name").alias("other_name"),
                        *[F.col(f"b_arr.{k}").alias(f"other_{k}") for k in keys], "distance")


def close_meetings(fleet: DataFrame, radius: float = DEFAULT_THRESHOLD, probes: DataFrame | None = None, wide: bool = False) -> DataFrame:
    """The meetings (see ``neighbours``) of positions closer than ``radius``, with their distance.

    Say ``wide`` if very many boats may lie within the radius: they are then joined row by row instead of being gathered in groups.
    """
    if radius <= 0 or not math.isfinite(radius):
        raise ValueError("radius must be a positive finite number")
    placed = is_finite(F.col("x")) & is_finite(F.col("y"))
    fleet, probes = fleet.where(placed), None if probes is None else probes.where(placed)
    x, y, r = F.col("x"), F.col("y"), F.lit(float(radius))
    pairs = meetings(fleet, (x, x, y, y), (x - r, x + r, y - r, y + r), 4 * radius, ["x", "y"], probes) if wide else neighbours(fleet, radius, probes=probes)
    return pairs.withColumn("distance", distance(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y"))) \
        .where(F.col("distance") < r)


def in_shared_cells(fleet: DataFrame, side: float) -> DataFrame:
    """topic, partition and offset of the rows that arrive in a grid cell where another boat is.

    Each row enters its cell when it arrives and leaves it with the boat's next row, so a running sum counts the boats present.
    """
    rows = fleet.where(is_finite(F.col("x")) & is_finite(F.col("y"))).select(
        grid_cell(F.col("x"), side).alias("cx"), grid_cell(F.col("y"), side).alias("cy"), "arr", "nxt")
    area = [F.floor(F.col(c) / _AREA) for c in ("cx", "cy")]  # few enough to be counted before they are shuffled
    hours = busy_buckets(rows, area, time_bucket(F.col("event.ts"), PRESENCE_SECONDS))
    event = lambda at, step: rows.where(F.col(at).isNotNull()).select("cx", "cy", F.struct(f"{at}.*", F.lit(step).alias("step")).alias("event"))
    events = event("arr", 1).unionByName(event("nxt", -1))
    present = running_sum(events, ["cx", "cy"], "event", F.col("event.step"), hours, "boats")
    return present.where("event.step = 1 and boats > 1").select("event.topic", "event.partition", "event.offset")


def flag_collisions(fleet: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    bucket_seconds: int | None = None, probe_col: str | None = None) -> DataFrame:
    """The fleet rows with ``colliding``: true when another boat's last known position is within range.

    ``fleet`` needs topic, partition, offset, name, x, y and ``arr``; rows that
    already carry ``nxt`` (see ``validity``) are used as they are. Rows with no
    finite position are never colliding and never obstacles.
    """
    keys = ["topic", "partition", "offset"]
    rows = fleet if "nxt" in fleet.columns else materialize(validity(fleet, bucket_seconds))
    crowded = materialize(in_shared_cells(rows, SAME_CELL * threshold))
    wanted = rows.where(F.col(probe_col)) if probe_col else rows
    alone = matches(rows, threshold, wanted.join(crowded, keys, "left_anti")).select(*keys).distinct()
    hits = crowded.unionByName(alone).withColumn("_hit", F.lit(True))
    return wanted.drop("nxt").join(hits, keys, "left").withColumn("colliding", F.coalesce("_hit", F.lit(False))).drop("_hit")


def collision_pairs(fleet: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    bucket_seconds: int | None = None) -> DataFrame:
    """Every (flagged report, other boat within range) pair with the distance."""
    return matches(fleet if "nxt" in fleet.columns else materialize(validity(fleet, bucket_seconds)), threshold)


def nearest_distance(fleet: DataFrame, first_radius: float = DEFAULT_THRESHOLD, growth: float = 4.0,
                     bucket_seconds: int | None = None) -> DataFrame:
    """For each fleet row, the nearest other boat's last known position and its distance.

    Searched ring by ring: with radius r, a nearest hit closer than r is
    exact, since everything within r was examined. Rows still open move on to
    a radius ``growth`` times larger. Growth itself is squared after a round that settles less than
    a tenth of them, so most rows never look further than they need, and one stray position far away costs a
    few rounds only. The last radius covers the whole extent
    of the positions; a row with no earlier other boat then gets nulls. Each
    round is materialised with ``checkpoint`` so lineage stays short.
    """
    base = fleet if "nxt" in fleet.columns else materialize(validity(fleet, bucket_seconds))
    ext = base.where(is_finite(F.col("x")) & is_finite(F.col("y"))).agg(
        (F.max("x") - F.min("x")).alias("w"), (F.max("y") - F.min("y")).alias("h")).first()
    keys = ["topic", "partition", "offset"]
    results = None
    if ext["w"] is not None:
        extent = max(float(ext["w"]), float(ext["h"]), first_radius)
        radius = float(first_radius)
        todo, before = base, base.count()
        while True:
            last_round = radius > 1.5 * extent or radius == sys.float_info.max
            hits = matches(base, radius, todo, wide=radius > WIDE_SEARCH * first_radius)
            best = hits.groupBy(*keys).agg(
                F.min(F.struct("distance", "other_name")).alias("_best"))
            best = best.select(*keys, F.col("_best.other_name").alias("nearest_name"),
                               F.col("_best.distance").alias("distance")).checkpoint()
            results = best if results is None else results.unionByName(best)
            if last_round:
                break
            done = best.select(*keys)
            todo = todo.join(done, keys, "left_anti").checkpoint()
            left = todo.count()
            if left == 0:
                break
            radius = min(radius * growth, 1.6 * extent, sys.float_info.max)
            growth, before = growth * growth if 10 * left > 9 * before else growth, left
    out = fleet.select(*keys, "name")
    if results is None:
        return out.withColumn("nearest_name", F.lit(None).cast("string")) \
            .withColumn("distance", F.lit(None).cast("double"))
    return out.join(results, keys, "left")


def density_grid(fleet: DataFrame, cell_size: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Reports and distinct boats per grid cell and UTC hour (cells of the collision grid).

    Shows where the collision step's crowded cells are; an aggregate combined
    map-side, so a busy cell is never gathered in one task before counting.
    """
    ok = is_finite(F.col("x")) & is_finite(F.col("y"))
    hour = time_bucket(F.col("arr.ts"), PRESENCE_SECONDS)
    cells = fleet.where(ok).select(grid_cell(F.col("x"), cell_size).alias("cell_x"),
                                   grid_cell(F.col("y"), cell_size).alias("cell_y"),
                                   F.timestamp_micros(hour * F.lit(PRESENCE_SECONDS * 1_000_000)).alias("hour"),
                                   "name")
    return cells.groupBy("cell_x", "cell_y", "hour").agg(F.count(F.lit(1)).alias("reports"),
                                                        F.count_distinct("name").alias("boats"))
