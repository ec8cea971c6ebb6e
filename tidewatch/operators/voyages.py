"""Voyages: a boat's track, cut wherever it stays silent for long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.vector import distance
from tidewatch.operators.sequence import busy_buckets, carry, previous_row
from tidewatch.schemas import MESSAGE_KEY

SILENCE_SECONDS = 21_600.0


def voyage_log(reports: DataFrame, flags: DataFrame, silence: float = SILENCE_SECONDS) -> DataFrame:
    """One row per voyage of ``reports`` (message key, ts, name, x, y, t), with times, ends, distance and collision reports.

    Reports are ordered by the boat's own clock, so late ones take their place. A voyage starts where the clock is more than
    ``silence`` seconds after the report before. ``flags`` holds the message keys with ``colliding``. ``reports`` should be written out,
    since they are counted first.
    """
    keys = ["topic", "name"]
    hit = flags.where("colliding").select(*MESSAGE_KEY, F.lit(1).alias("hit"))
    rows = reports.select(*MESSAGE_KEY, "name", "x", "y", "t", "ts").join(hit, MESSAGE_KEY, "left") \
        .withColumn("order", F.struct("t", "ts", "partition", "offset"))
    bucket = busy_buckets(reports, keys, F.floor(F.col("t") / 3600).cast("long"))
    rows = previous_row(rows, keys, "order", ["x", "y", "t"], "before", bucket)
    starts = F.col("before").isNull() | (F.col("t") - F.col("before.t") > silence)
    rows = rows.withColumn("start", F.when(starts, F.col("t")))
    rows = carry(rows, keys, "order", F.col("start"), bucket, "earlier_start")
    step = F.when(F.col("start").isNull(), distance(F.col("x"), F.col("y"), F.col("before.x"), F.col("before.y"))).otherwise(0.0)
    return rows.groupBy(*keys, F.coalesce("start", "earlier_start").alias("started")).agg(
        F.max("t").alias("ended"), F.min_by("x", "order").alias("start_x"), F.min_by("y", "order").alias("start_y"),
        F.max_by("x", "order").alias("end_x"), F.max_by("y", "order").alias("end_y"), F.count("*").alias("reports"),
        F.sum(step).alias("distance"), F.count("hit").alias("colliding_reports"))
