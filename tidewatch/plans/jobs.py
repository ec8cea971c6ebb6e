"""Batch jobs over a folder of landed topic tables.

Each job takes a session and the folder holding the landed tables
(``speedboat_reports``, ``sailboat_reports``, ``boat_feed`` and
``topic_traffic``, one Parquet table each) and returns a DataFrame. Jobs that
also write (records, archives, quarantine, state) have a ``run_`` twin taking
the output location.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import (backfill, bridge, courses, encounters, export, fields, fleet, ingest, kinematics, monitor, names, programs, proximity,
                                 track_archive as archives, voyages)
from tidewatch.operators.ingest import BOAT_FIELDS, SAILBOAT_FIELDS, SPEEDBOAT_FIELDS
from tidewatch.schemas import BOAT_TOPIC, DETECTION_TOPIC, ENRICHED_COLUMNS, MESSAGE_KEY
from tidewatch.session import checkpoint_dir, materialize
from tidewatch.sources import landed

log = logging.getLogger("tidewatch")

UTC = dt.timezone.utc
AS_OF_DEFAULT = dt.datetime(2026, 6, 4, 12, 0, tzinfo=UTC)
SILENT_CUTOFF_DEFAULT = dt.datetime(2026, 6, 7, 18, 0, tzinfo=UTC)
LATE_DEFAULT = "topic = 'raw_sailboat_data' and ts >= timestamp'2026-06-03 00:00:00Z' and ts < timestamp'2026-06-04 00:00:00Z'"
RELAY_TOPICS_DEFAULT = ("harbor_log", "ops_alerts")
SUBSCRIBE_TOPICS_DEFAULT = ("boat_data", "boats_detected", "ops_alerts")

FLEET_COLUMNS = [*ENRICHED_COLUMNS, "colliding"]
DETECTION_COLUMNS = [*ENRICHED_COLUMNS[:3], *ENRICHED_COLUMNS[3:], "collision_warning", "obliterated"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return landed.read_landed(spark, f"{folder.rstrip('/')}/{name}.parquet")


def speedboat_reports(spark, folder):
    return table(spark, folder, "speedboat_reports")


def sailboat_reports(spark, folder):
    return table(spark, folder, "sailboat_reports")


def boat_feed(spark, folder):
    return table(spark, folder, "boat_feed")


def topic_traffic(spark, folder):
    return table(spark, folder, "topic_traffic")


def _tables(spark, folder) -> dict[str, DataFrame]:
    return {n: table(spark, folder, n) for n in ("speedboat_reports", "sailboat_reports", "boat_feed", "topic_traffic")}


# ---------------------------------------------------------------- sources

def scan_feed(spark, folder, name: str = "speedboat_reports"):
    return landed.scan_feed(table(spark, folder, name))


def subscribe_topics(spark, folder, topics: Sequence[str] = SUBSCRIBE_TOPICS_DEFAULT, start: str = "earliest"):
    chosen = landed.subscribe(topic_traffic(spark, folder), topics, start)
    return chosen.select("topic", "partition", "offset", "timestamp", "value")


# ---------------------------------------------------------------- ingest

def ingest_speedboats(spark, folder):
    return ingest.ingest_speedboats(speedboat_reports(spark, folder))


def ingest_sailboats(spark, folder):
    return ingest.ingest_sailboats(sailboat_reports(spark, folder))


def ingest_boats(spark, folder):
    return ingest.ingest_boats(boat_feed(spark, folder))


def ingest_speedboats_zero_fill(spark, folder):
    return ingest.ingest_speedboats(speedboat_reports(spark, folder), zero_fill=True)


def ingest_strict(spark, folder):
    return ingest.ingest_strict(speedboat_reports(spark, folder))


def reject_malformed(spark, folder):
    return ingest.reject_malformed(speedboat_reports(spark, folder), sailboat_reports(spark, folder),
                                   boat_feed(spark, folder))


def run_reject_malformed(spark, folder, quarantine_path: str):
    """Write every undecodable boat-topic message to a quarantine table."""
    reject_malformed(spark, folder).write.mode("errorifexists").parquet(quarantine_path)


def feed_quality_report(spark, folder):
    parts = []
    for name, fields in (("speedboat_reports", SPEEDBOAT_FIELDS), ("sailboat_reports", SAILBOAT_FIELDS),
                         ("boat_feed", BOAT_FIELDS)):
        raw = table(spark, folder, name)
        decoded = ingest.decode(raw, fields).select("topic", "partition", "offset", "key", "name", "reason")
        rows = raw.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
        msgs = landed.distinct_messages(decoded).groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
            F.count(F.when(F.col("key").isNull(), 1)).alias("keyless"),
            F.count_distinct(F.when(F.col("reason").isNull(), F.col("name"))).alias("names"))
        parts.append(rows.join(msgs, "topic"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("topic", "rows", "messages", (F.col("rows") - F.col("messages")).alias("copies"), "valid",
                      (F.col("messages") - F.col("valid")).alias("rejected"), "keyless", "names")


# ---------------------------------------------------------------- kinematics

def _speed(spark, folder):
    """Decoded speedboats, written once: later steps size, window and join them without re-parsing JSON."""
    return materialize(ingest.ingest_speedboats(speedboat_reports(spark, folder)))


def _sail(spark, folder):
    """Decoded sailboat fixes, written once for the same reason."""
    return materialize(ingest.ingest_sailboats(sailboat_reports(spark, folder)))


def _headed(spark, folder):
    """Speedboats with heading, decoded directly: these rows are read once."""
    return kinematics.speedboat_heading(ingest.ingest_speedboats(speedboat_reports(spark, folder)))


def speedboat_heading(spark, folder):
    return _headed(spark, folder).select(*ENRICHED_COLUMNS)


def pairwise_velocity(spark, folder):
    return kinematics.pairwise_velocity(_sail(spark, folder)).select(*ENRICHED_COLUMNS, "defined")


def drop_undefined_velocity(spark, folder):
    pw = kinematics.pairwise_velocity(_sail(spark, folder))
    return kinematics.drop_undefined_velocity(pw).select(*ENRICHED_COLUMNS)


def anchored_velocity(spark, folder):
    return kinematics.anchored_velocity(_sail(spark, folder)).select(*ENRICHED_COLUMNS)


def _merged(headed: DataFrame, sail: DataFrame) -> DataFrame:
    """Speedboats with heading, and sailboats with velocity from their fixes (written out)."""
    return kinematics.union_fleet(headed, kinematics.drop_undefined_velocity(kinematics.pairwise_velocity(sail)))


def _union(spark, folder) -> DataFrame:
    return _merged(_headed(spark, folder), _sail(spark, folder))


def union_fleet(spark, folder):
    return _union(spark, folder).select(*ENRICHED_COLUMNS)


def velocity_compare(spark, folder):
    return kinematics.velocity_compare(_sail(spark, folder))


def speedboat_velocity_check(spark, folder):
    return kinematics.speedboat_velocity_check(_speed(spark, folder))


def zero_time_steps(spark, folder):
    return kinematics.zero_time_steps(_speed(spark, folder), _sail(spark, folder))


def late_reports(spark, folder):
    return kinematics.late_reports(_speed(spark, folder), _sail(spark, folder))


def boat_track_summary(spark, folder):
    return kinematics.boat_track_summary(_speed(spark, folder), _sail(spark, folder))


def project_positions(spark, folder, horizons: Sequence[float] = kinematics.DEFAULT_HORIZONS):
    return kinematics.project_positions(_speed(spark, folder), horizons)


# ---------------------------------------------------------------- the fleet job and collisions

def _tracked(rows: DataFrame) -> DataFrame:
    """Merged fleet rows with their own and the boat's next arrival, written once.

    They are also written before the next arrivals are looked up, which reads them twice and would decode them again.
    """
    return materialize(proximity.validity(materialize(kinematics.with_arrival(rows))))


def enriched_fleet(spark, folder) -> DataFrame:
    return _tracked(_union(spark, folder))


def _flagged(spark, folder, threshold: float) -> DataFrame:
    return proximity.flag_collisions(enriched_fleet(spark, folder), threshold)


def fleet_enrich_batch(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    """Flagship: decode both raw feeds, derive sailboat velocity, merge, flag collisions."""
    return _flagged(spark, folder, threshold).select(*FLEET_COLUMNS)


def run_fleet_enrich_batch(spark, folder, output_path: str, threshold: float = proximity.DEFAULT_THRESHOLD):
    """Write the flagship's rows as Boat records keyed by name to ``output_path``."""
    records = export.as_messages(export.export_records(fleet_enrich_batch(spark, folder, threshold)), BOAT_TOPIC)
    records.write.mode("errorifexists").parquet(output_path)


def flag_collisions(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    boats = materialize(kinematics.with_arrival(ingest.ingest_boats(boat_feed(spark, folder))))
    out = proximity.flag_collisions(boats.drop("colliding"), threshold)
    return out.select("topic", "partition", "offset", "name", "x", "y", "t", "colliding")


def collision_pairs(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    return proximity.collision_pairs(enriched_fleet(spark, folder), threshold)


def nearest_distance(spark, folder):
    return proximity.nearest_distance(enriched_fleet(spark, folder))


def _new_folder(spark, kind: str) -> str:
    return f"{checkpoint_dir(spark)}/{kind}-{uuid.uuid4()}"


def collision_course_warnings(spark, folder, output_path: str | None = None, threshold: float = proximity.DEFAULT_THRESHOLD,
                              horizon: float = courses.HORIZON_SECONDS):
    """Which reports put a boat on course for another one, which comes first, and in how many seconds.

    Every row is also published as a detection keyed by name, in ``output_path`` or else a new folder below the shared one.
    """
    rows = materialize(courses.course_warnings(enriched_fleet(spark, folder), threshold, horizon))
    records = export.detection_records(rows.withColumn("obliterated", F.lit(False)))
    export.as_messages(records, DETECTION_TOPIC).write.mode("errorifexists").parquet(output_path or _new_folder(spark, "detections"))
    return rows.select(*MESSAGE_KEY, "name", "collision_warning", "other_name", "seconds")


def collision_episodes(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    """Per pair of boats, the stretches of broker time in which each kept the other within range."""
    return courses.collision_episodes(enriched_fleet(spark, folder), threshold)


def warning_outcomes(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD, horizon: float = courses.HORIZON_SECONDS):
    """Per alarm of a pair of boats, whether they then came within range, and how long after the warning."""
    return courses.warning_outcomes(enriched_fleet(spark, folder), threshold, horizon)


def boat_encounters(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    """Pairs of boats that were within range at common instants of the boats' clock."""
    cols = ["topic", "partition", "offset", "ts", "name", "x", "y", "t"]
    fixes = _speed(spark, folder).select(*cols).unionByName(_sail(spark, folder).select(*cols))
    return encounters.boat_encounters(kinematics.with_arrival(fixes), threshold)


def fleet_density_grid(spark, folder):
    """Flagship rows per collision-grid cell (10 units) and UTC hour, with distinct boats."""
    return proximity.density_grid(enriched_fleet(spark, folder))


def colliding_boats_now(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    return fleet.colliding_boats_now(_flagged(spark, folder, threshold))


def collision_counts_per_boat(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    return fleet.collision_counts_per_boat(_flagged(spark, folder, threshold))


def _final_state(spark, folder) -> DataFrame:
    rows = kinematics.with_arrival(_union(spark, folder))
    from tidewatch.operators.sequence import last_per_key
    return last_per_key(rows.select("name", "arr", "x", "y", "vx", "vy"), ["name"], "arr")


def projected_collisions(spark, folder, horizons: Sequence[float] = kinematics.DEFAULT_HORIZONS,
                         threshold: float = proximity.DEFAULT_THRESHOLD):
    from tidewatch.operators import groups
    state = _final_state(spark, folder)
    return groups.projected_pairs(state, horizons, threshold)


def proximity_groups(spark, folder, threshold: float = proximity.DEFAULT_THRESHOLD):
    from tidewatch.operators import groups
    return groups.proximity_groups(_final_state(spark, folder), threshold)


# ---------------------------------------------------------------- fleet state and views

def _boats(spark, folder):
    return ingest.ingest_boats(boat_feed(spark, folder))


def fleet_snapshot(spark, folder):
    return fleet.fleet_snapshot(_boats(spark, folder))


def fleet_as_of(spark, folder, instant: dt.datetime = AS_OF_DEFAULT):
    known = boat_feed(spark, folder).where(F.col("timestamp") <= F.lit(instant))  # before decoding, so the scan can skip
    return fleet.fleet_snapshot(ingest.ingest_boats(known)).select(
        "name", "type", "x", "y", "t", "colliding", "topic", "partition", "offset")


def fleet_history_intervals(spark, folder):
    return fleet.fleet_history_intervals(_boats(spark, folder))


def fleet_state_upsert(spark, folder, state_path: str | None = None):
    """The fleet table after upserting every day of the feed; without a path it starts a new table."""
    return fleet.fleet_state_upsert(boat_feed(spark, folder), state_path or _new_folder(spark, "fleet"))


def classify_status(spark, folder):
    return fleet.classify_status(_boats(spark, folder))


def dashboard_fleet_view(spark, folder):
    return fleet.dashboard_fleet_view(_boats(spark, folder))


def silent_boats(spark, folder, cutoff: dt.datetime = SILENT_CUTOFF_DEFAULT):
    return fleet.silent_boats(_speed(spark, folder), _sail(spark, folder), cutoff)


def name_variants(spark, folder):
    return names.name_variants(_speed(spark, folder), _sail(spark, folder), _boats(spark, folder))


# ---------------------------------------------------------------- records, services and detections

def export_records(spark, folder):
    headed = _headed(spark, folder)
    return export.export_records(headed, with_colliding=True)


def speedboat_service(spark, folder):
    headed = _headed(spark, folder)
    return export.export_records(headed, with_colliding=False)


def _defined_anchored(spark, folder):
    anchored = kinematics.anchored_velocity(_sail(spark, folder))
    return anchored.where(~F.isnan("vx") & ~F.isnan("vy"))


def sailboat_service(spark, folder):
    return export.export_records(_defined_anchored(spark, folder), with_colliding=False)


def run_service(spark, folder, which: str, output_path: str, quarantine_path: str | None = None):
    """Run a standalone service: publish its records keyed by name; log and set aside bad payloads."""
    raw, fields, records = {
        "speedboat": (speedboat_reports, SPEEDBOAT_FIELDS, speedboat_service),
        "sailboat": (sailboat_reports, SAILBOAT_FIELDS, sailboat_service),
        "detector": (boat_feed, BOAT_FIELDS, None),
    }[which]
    bad = materialize(ingest.rejected(raw(spark, folder), fields))
    log.warning("%s service: %d messages rejected", which, bad.count())
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    if which == "detector":
        out = export.as_messages(export.detection_records(collision_detector_service(spark, folder)),
                                 DETECTION_TOPIC)
    else:
        out = export.as_messages(records(spark, folder), BOAT_TOPIC)
    out.write.mode("errorifexists").parquet(output_path)


def collision_detector_service(spark, folder):
    return export.flat_detections(_boats(spark, folder))


def wrap_detections(spark, folder):
    return export.wrap_detections(_boats(spark, folder))


def _boat_topic_records(spark, folder) -> DataFrame:
    """Both services' records as they land on the boat topic (key, JSON value, broker time)."""
    headed = _headed(spark, folder).select(*ENRICHED_COLUMNS, "ts")
    sail = _defined_anchored(spark, folder).select(*ENRICHED_COLUMNS, "ts")
    merged = headed.unionByName(sail)
    return merged.select("topic", "partition", "offset", "ts", F.col("name").alias("key"),
                         F.to_json(export.boat_struct()).alias("value"))


def detection_batch(spark, folder):
    """Second pipeline: both services' records, published, re-read, decoded and wrapped as detections.

    The published records are materialised (the boat topic output) and the
    detector decodes that copy, skipping records that do not decode.
    """
    return redecode_detections(materialize(_boat_topic_records(spark, folder)))


def run_detection_batch(spark, folder, records_path: str, detections_path: str):
    """Publish the merged records to ``records_path``, re-read them and publish the detections.

    Records keep the identity of the message they were derived from (topic,
    partition, offset, broker time) next to the key and JSON value.
    """
    _boat_topic_records(spark, folder).write.mode("errorifexists").parquet(records_path)
    detections = redecode_detections(spark.read.parquet(records_path))
    export.as_messages(export.detection_records(detections), DETECTION_TOPIC).write.mode("errorifexists") \
        .parquet(detections_path)


def redecode_detections(records: DataFrame) -> DataFrame:
    """Decode published boat records (key/value text) again and wrap each as a detection."""
    as_landed = records.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                               "topic", "partition", "offset", F.col("ts").alias("timestamp"))
    decoded = ingest.ingest_boats(as_landed)
    return export.flat_detections(decoded).select(*DETECTION_COLUMNS)


# ---------------------------------------------------------------- feed monitoring

def classify_payloads(spark, folder):
    return monitor.classify_payloads(topic_traffic(spark, folder))


def message_count(spark, folder, topics: Sequence[str] | None = None, reset: dt.datetime | None = None):
    return monitor.message_count(topic_traffic(spark, folder), topics, reset)


def message_count_per_topic(spark, folder):
    return monitor.message_count_per_topic(topic_traffic(spark, folder))


def stack_messages(spark, folder):
    return monitor.stack_messages(topic_traffic(spark, folder))


def message_rate(spark, folder, tick_seconds: int = monitor.HOUR):
    return monitor.message_rate(topic_traffic(spark, folder), tick_seconds)


def take_first(spark, folder, n: int = 10):
    return monitor.take_first(topic_traffic(spark, folder), n)


def sample_latest(spark, folder, tick_seconds: int = monitor.HOUR):
    return monitor.sample_latest(topic_traffic(spark, folder), tick_seconds)


def filter_map(spark, folder):
    return monitor.filter_map(topic_traffic(spark, folder))


def stateful_filter_map(spark, folder):
    return monitor.stateful_filter_map(topic_traffic(spark, folder))


def archive_feed(spark, folder):
    return monitor.archive_feed(topic_traffic(spark, folder))


def run_archive_feed(spark, folder, output_path: str, max_lines: int = 100_000):
    """Write the archive as text files in order, a new file every ``max_lines`` lines."""
    monitor.write_archive(archive_feed(spark, folder), output_path, max_lines)


def export_envelopes(spark, folder):
    return monitor.export_envelopes(topic_traffic(spark, folder)).drop("timestamp")


def export_envelopes_binary(spark, folder):
    return monitor.export_envelopes(topic_traffic(spark, folder), "binary").drop("timestamp")


def topic_bridge_relay(spark, folder, topics: Sequence[str] = RELAY_TOPICS_DEFAULT):
    """Envelopes of the chosen topics, in arrival order."""
    chosen = landed.subscribe(topic_traffic(spark, folder), topics, "earliest")
    return monitor.export_envelopes(chosen).orderBy("timestamp", "topic", "partition", "offset").drop("timestamp")


def run_topic_bridge_relay(spark, folder, output_path: str, topics: Sequence[str] = RELAY_TOPICS_DEFAULT):
    """Write the envelopes as text, one per line; files and lines follow arrival order."""
    topic_bridge_relay(spark, folder, topics).select("envelope").write.mode("errorifexists").text(output_path)


def log_lines_with_reading(spark, folder, program: programs.Program = programs.LINES_WITH_READING):
    """The results of a user program over every topic; by default text lines with the latest number that the topic had sent before."""
    return programs.run_program(topic_traffic(spark, folder), program)


def topic_inspector_session(spark, folder, topics: Sequence[str] | None = None, n: int = 10):
    from tidewatch.operators import inspector
    return inspector.session(topic_traffic(spark, folder), topics, n=n)


def duplicate_messages(spark, folder):
    return monitor.duplicate_messages(_tables(spark, folder))


def offset_gaps(spark, folder):
    return monitor.offset_gaps(_tables(spark, folder))


def topic_bridge_routes(spark, folder, routes: Sequence[bridge.Route] = bridge.DEFAULT_ROUTES):
    """Every configured route of the topic bridge with its numbered messages."""
    return bridge.relay_routes(topic_traffic(spark, folder), routes)


def run_topic_bridge_routes(spark, folder, output_path: str, routes: Sequence[bridge.Route] = bridge.DEFAULT_ROUTES):
    """Write each route to its own folder below ``output_path``."""
    bridge.write_routes(topic_bridge_routes(spark, folder, routes), routes, output_path)


def voyage_log(spark, folder):
    """Voyages of every boat of both raw feeds, with the reports that the fleet job flags as colliding."""
    cols = ["topic", "partition", "offset", "ts", "name", "x", "y", "t"]
    speed, sail = _speed(spark, folder), _sail(spark, folder)
    flags = proximity.flag_collisions(_tracked(_merged(kinematics.speedboat_heading(speed), sail)))
    return voyages.voyage_log(speed.select(*cols).unionByName(sail.select(*cols)), flags)


def topic_fields(spark, folder):
    """Every field in the JSON payloads of mixed traffic, with its types and how often it occurs."""
    return fields.topic_fields(topic_traffic(spark, folder))


def track_archive(spark, folder, output_path: str | None = None, within: float = 1.0):
    """The fleet's tracks thinned to the reports that rebuild all others to ``within`` their distance.

    They are written by day to ``output_path`` or else a new folder below the shared one, and checked against all rows from there.
    """
    rows = materialize(_union(spark, folder))
    path = output_path or _new_folder(spark, "tracks")
    kept = archives.track_archive(rows, within)
    kept.repartitionByRange("day", "topic", "name").write.partitionBy("day").mode("errorifexists").parquet(path)
    written = spark.read.schema(kept.schema).parquet(path).select(*kept.columns)
    off = archives.rows_off_track(rows, written, within).first()
    if off:
        raise RuntimeError(f"the archive does not rebuild {off}")
    return written


def fleet_backfill(spark, folder, output_path: str | None = None, late: str = LATE_DEFAULT, threshold: float = proximity.DEFAULT_THRESHOLD):
    """What changes in the published fleet table once the messages that ``late`` selects (SQL on topic, partition, offset and ts) have landed.

    The table is first published without them, in ``output_path`` or else a new folder below the shared one, and then corrected there.
    """
    headed, sail = materialize(_headed(spark, folder)), _sail(spark, folder)

    def flagged(keep: str) -> DataFrame:
        return proximity.flag_collisions(_tracked(_merged(headed.where(keep), sail.where(keep))), threshold)

    path = output_path or _new_folder(spark, "fleet")
    backfill.publish(flagged(f"not ({late})"), path)
    right = flagged("true").withColumn("day", F.to_date("arr.ts"))
    found = materialize(backfill.corrections(backfill.read_published(spark, path), right))
    backfill.apply_corrections(found, path)
    return found.select(*MESSAGE_KEY, "change", *[c for c in FLEET_COLUMNS if c not in MESSAGE_KEY])
