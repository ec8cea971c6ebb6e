"""Relations over the fleet's final state: projected close pairs and groups of nearby boats.

The final state holds one row per boat, so a grid self-join bounds the pairs by local density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.vector import distance, is_finite
from tidewatch.operators.proximity import grid_cell
from tidewatch.session import checkpoint_dir

def close_pairs(points: DataFrame, threshold: float, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Unordered pairs (name_a < name_b) of points closer than ``threshold``, per ``extra_keys``.

    Cells are four times the threshold wide, so the square around a point touches two cells on average.
    """
    keys, size = list(extra_keys), 4 * threshold
    pts = points.where(is_finite(F.col("x")) & is_finite(F.col("y")))
    home = pts.select(*keys, grid_cell(F.col("x"), size).alias("cx"), grid_cell(F.col("y"), size).alias("cy"),
                      F.col("name").alias("name_a"), F.col("x").alias("xa"), F.col("y").alias("ya"))
    cells = lambda c: F.explode(F.sequence(grid_cell(F.col(c) - threshold, size), grid_cell(F.col(c) + threshold, size)))
    around = pts.select(*keys, "name", "x", "y", cells("x").alias("cx")).select(
        *keys, "cx", cells("y").alias("cy"), F.col("name").alias("name_b"), F.col("x").alias("xb"), F.col("y").alias("yb"))
    pairs = home.join(around, [*keys, "cx", "cy"]).where(F.col("name_a") < F.col("name_b"))
    d = distance(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb"))
    return pairs.select(*keys, "name_a", "name_b", d.alias("distance")).where(F.col("distance") < F.lit(threshold))


def projected_pairs(state: DataFrame, horizons: Sequence[float], threshold: float) -> DataFrame:
    """Pairs of boats whose dead-reckoned positions at each horizon are closer than ``threshold``.

    ``state`` has one row per name with x, y, vx, vy; boats with an infinite
    velocity component are left out.
    """
    moving = state.where(is_finite(F.col("vx")) & is_finite(F.col("vy")))
    h = F.explode(F.array(*[F.lit(float(v)) for v in horizons])).alias("horizon")
    projected = moving.select("name", "x", "y", "vx", "vy", h).select(
        "horizon", "name", (F.col("x") + F.col("vx") * F.col("horizon")).alias("x"),
        (F.col("y") + F.col("vy") * F.col("horizon")).alias("y"))
    return close_pairs(projected, threshold, ["horizon"]).select("horizon", "name_a", "name_b", "distance")


def proximity_groups(state: DataFrame, threshold: float) -> DataFrame:
    """Connected groups (two or more boats) linked by distance below ``threshold``.

    Labels start as each boat's own name and repeatedly take the smallest
    label among linked boats until nothing changes; every round is
    checkpointed. The group id is the group's smallest name.
    """
    if not (threshold > 0 and math.isfinite(threshold)):
        raise ValueError("threshold must be a positive finite number")
    checkpoint_dir(state.sparkSession)
    links = close_pairs(state.select("name", "x", "y"), threshold).select("name_a", "name_b")
    edges = links.select(F.col("name_a").alias("src"), F.col("name_b").alias("dst")).unionByName(
        links.select(F.col("name_b").alias("src"), F.col("name_a").alias("dst"))).checkpoint()
    labels = edges.select(F.col("src").alias("name")).distinct().withColumn("label", F.col("name")).checkpoint()
    while True:
        offers = edges.join(labels.withColumnRenamed("name", "dst"), "dst") \
            .groupBy("src").agg(F.min("label").alias("offer"))
        nxt = labels.join(offers.withColumnRenamed("src", "name"), "name", "left") \
            .select("name", F.least("label", F.coalesce("offer", "label")).alias("label"),
                    (F.col("offer") < F.col("label")).alias("_changed")).checkpoint()
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("group_id"), "group_size")
