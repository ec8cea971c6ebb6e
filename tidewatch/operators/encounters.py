"""Encounters: boats that were near each other at the same time, by the boats' own clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.groups import close_pairs
from tidewatch.operators.proximity import DEFAULT_THRESHOLD
from tidewatch.operators.sequence import next_row

INSTANT_SECONDS, LONGEST_GAP = 600.0, 7200.0


def positions_at_instants(fixes: DataFrame, every: float = INSTANT_SECONDS, gap: float = LONGEST_GAP) -> DataFrame:
    """Where each boat was at all multiples of ``every``: instant, name, x, y.

    ``fixes`` has name, x, y, t and arr, the arrival; of fixes with equal name and t the last to arrive counts. Between two fixes at most
    ``gap`` seconds apart a boat moves straight and evenly; otherwise only the fixes themselves count.
    """
    known = fixes.groupBy("name", "t").agg(F.max_by(F.struct("x", "y"), "arr").alias("at")).select("name", "t", "at.x", "at.y")
    bucket = F.floor(F.col("t") / 3600).cast("long")
    steps = next_row(known, ["name"], "t", ["t", "x", "y"], "to", bucket)
    first = F.ceil(F.col("t") / every)
    last = F.when(F.col("to.t") - F.col("t") <= gap, F.ceil(F.col("to.t") / every) - 1).otherwise(F.floor(F.col("t") / every))  # the next fix has its own row
    rows = steps.where(first <= last).withColumn("k", F.explode(F.sequence(first, last)))
    instant = F.col("k") * F.lit(float(every))
    share = F.when(instant > F.col("t"), (instant - F.col("t")) / (F.col("to.t") - F.col("t")))
    return rows.select(instant.alias("instant"), "name", *[
        F.when(share.isNull(), F.col(c)).otherwise(F.col(c) + share * (F.col(f"to.{c}") - F.col(c))).alias(c) for c in ("x", "y")])


def boat_encounters(fixes: DataFrame, threshold: float = DEFAULT_THRESHOLD, every: float = INSTANT_SECONDS, gap: float = LONGEST_GAP) -> DataFrame:
    """Each pair of boats closer than ``threshold`` at an instant: instant, name_a, name_b, distance."""
    return close_pairs(positions_at_instants(fixes, every, gap), threshold, ["instant"])
