"""Fleet state: latest record per boat, its history, and dashboard views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.ingest import ingest_boats
from tidewatch.operators.kinematics import with_arrival
from tidewatch.operators.sequence import DEFAULT_BUCKET_SECONDS, last_per_key, next_row, time_bucket
from tidewatch.streaming import state

SNAPSHOT_COLUMNS = ["name", "type", "x", "y", "vx", "vy", "orientation", "t", "colliding",
                    "topic", "partition", "offset"]

# Dashboard colours: colliding, 'Sailboat', 'speedboat', anything else.
COLOUR_COLLIDING = "#FF0000"
COLOUR_SAILBOAT = "#00FF00"
COLOUR_SPEEDBOAT = "#0000FF"
COLOUR_OTHER = "#9a9a9a"


def status_colour(colliding, type_):
    """First match wins; type matching is case-sensitive."""
    return (F.when(colliding, F.lit(COLOUR_COLLIDING))
            .when(type_ == "Sailboat", F.lit(COLOUR_SAILBOAT))
            .when(type_ == "speedboat", F.lit(COLOUR_SPEEDBOAT))
            .otherwise(F.lit(COLOUR_OTHER)))


def latest_per_name(boats: DataFrame) -> DataFrame:
    """Each name's last record in arrival order (the last arrival wins, whatever its t)."""
    return last_per_key(with_arrival(boats), ["name"], "arr").drop("arr")


def fleet_snapshot(boats: DataFrame) -> DataFrame:
    """Latest decoded record of every boat."""
    return latest_per_name(boats).select(*SNAPSHOT_COLUMNS)


def fleet_history_intervals(boats: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every record with the broker-time interval during which it was the boat's latest."""
    rows = with_arrival(boats)
    rows = next_row(rows, ["name"], "arr", ["ts"], "_next", time_bucket(F.col("ts"), bucket_seconds))
    return rows.select("name", "topic", "partition", "offset", "x", "y", "t",
                       F.col("ts").alias("valid_from"), F.col("_next.ts").alias("valid_to"),
                       F.col("_next").isNull().alias("is_current"))


def fleet_state_upsert(feed: DataFrame, state_path: str, days: list | None = None) -> DataFrame:
    """Keep a name-keyed fleet table up to date by applying daily batches of the boat feed as upserts.

    The table lives under ``state_path`` and outlasts the call: a later call goes on from it. A record replaces the stored
    one only if it arrived later, so days may come in any order, or twice. A day rewrites only the buckets of its boats.
    Each day's messages are selected by broker time before they are decoded.
    """
    spark = feed.sparkSession
    day_of = F.floor(F.unix_seconds("timestamp") / 86400)
    if days is None:
        days = sorted(r[0] for r in feed.select(F.date_add(F.lit("1970-01-01").cast("date"), day_of.cast("int"))).distinct().collect())
    for day in days:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        messages = feed.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        state.upsert_latest(with_arrival(ingest_boats(messages)).select(*SNAPSHOT_COLUMNS, "arr"), state_path)
    current = state.read_latest(spark, state_path)
    return fleet_snapshot(ingest_boats(feed)) if current is None else current.select(*SNAPSHOT_COLUMNS)


def classify_status(boats: DataFrame) -> DataFrame:
    """Every decoded record with its dashboard colour."""
    return boats.select("topic", "partition", "offset", "name", "type", "colliding",
                        status_colour(F.col("colliding"), F.col("type")).alias("colour"))


def dashboard_fleet_view(boats: DataFrame) -> DataFrame:
    """Latest record of every boat with its display colour."""
    latest = latest_per_name(boats)
    return latest.select("name", "type", "x", "y", "orientation", "t", "colliding",
                         status_colour(F.col("colliding"), F.col("type")).alias("colour"),
                         "topic", "partition", "offset")


def colliding_boats_now(enriched: DataFrame) -> DataFrame:
    """Boats whose latest enriched row (arrival of its keying message) is flagged."""
    latest = last_per_key(enriched.select("name", "type", "x", "y", "t", "topic", "partition", "offset",
                                          "colliding", "arr"), ["name"], "arr")
    return latest.where("colliding").select("name", "type", "x", "y", "t", "topic", "partition", "offset")


def collision_counts_per_boat(enriched: DataFrame) -> DataFrame:
    """Per boat: enriched rows, flagged rows and the flagged share."""
    agg = enriched.groupBy("name").agg(F.count(F.lit(1)).alias("reports"),
                                       F.count(F.when(F.col("colliding"), 1)).alias("colliding_reports"))
    return agg.withColumn("share", F.col("colliding_reports") / F.col("reports"))


def silent_boats(speedboats: DataFrame, sailboats: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Boats whose last report (both raw feeds together) arrived before ``cutoff``."""
    cols = ["topic", "partition", "offset", "ts", "name", "x", "y"]
    fixes = with_arrival(speedboats.select(*cols).unionByName(sailboats.select(*cols)))
    latest = last_per_key(fixes.select("name", "arr", "ts", "x", "y", "topic"), ["name"], "arr")
    return latest.where(F.col("ts") < F.lit(cutoff)).select(
        "name", F.col("ts").alias("last_ts"), "x", "y", "topic")
