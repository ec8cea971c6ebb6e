"""Streaming jobs over landed-message streams (Kafka or files with the broker schema).

Each ``start_*`` function takes a streaming DataFrame in the broker record
layout and starts a query writing to ``output`` with its progress in
``checkpoint``. ``trigger`` defaults to processing what is available and
stopping; pass ``{"processingTime": "10 seconds"}`` for a long-running job.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewatch.operators import export, fleet, ingest, kinematics, monitor, proximity
from tidewatch.operators.sequence import last_per_key
from tidewatch.schemas import BOAT_TOPIC, ENRICHED_COLUMNS, MESSAGE_KEY, SAILBOAT_TOPIC, SPEEDBOAT_TOPIC
from tidewatch.session import materialize
from tidewatch.sources.landed import arrival
from tidewatch.streaming import state
from tidewatch.streaming.tracks import stream_velocity

FLEET_COLUMNS = [*ENRICHED_COLUMNS, "colliding"]
DETECTION_COLUMNS = [*ENRICHED_COLUMNS, "collision_warning", "obliterated"]
AVAILABLE_NOW = {"availableNow": True}
LEAST_PARTS, PARTS_PER_CORE = 32, 3  # of a stream's state
PARTITIONS, STORE = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore."
ON_DISK = {STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           STORE + "rocksdb.changelogCheckpointing.enabled": "true", STORE + "rocksdb.boundedMemoryUsage": "true"}


def _unique(stream: DataFrame) -> DataFrame:
    """Drop copies of a message across the whole stream (state: seen message keys)."""
    return stream.dropDuplicates(MESSAGE_KEY)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for the state of streams that start meanwhile.

    A stream remembers every message and boat, so state lives on disk unless the session names a store. Each part of it costs a task
    and a commit in every micro-batch, however few rows that brings: there are a few parts per core, and no more than the session has
    shuffle partitions. A stream that goes on from a checkpoint keeps the number and the store that it began with.
    """
    parts = min(int(spark.conf.get(PARTITIONS)), max(LEAST_PARTS, PARTS_PER_CORE * spark.sparkContext.defaultParallelism))
    chosen = {PARTITIONS: str(parts)} | {k: v for k, v in ON_DISK.items() if spark.conf.get(k, None) is None}
    before = {k: spark.conf.get(k, None) for k in chosen}
    try:
        for k, v in chosen.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _begin(stream: DataFrame, writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    with _state_settings(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return _begin(stream, stream.writeStream.foreachBatch(fn), checkpoint, trigger)


# ---------------------------------------------------------------- per-boat state in micro-batches

def _collision_step(spark, batch_rows: DataFrame, root: str, batch_id: int,
                    threshold: float) -> DataFrame:
    """Flags for a batch's fleet rows, with every name's last earlier row as obstacle.

    ``batch_rows`` are read once, so they need not be written out before.
    """
    cols = ["topic", "partition", "offset", "name", "x", "y", "arr"]
    kept = state.read_before(spark, f"{root}/positions", batch_id)
    rows = batch_rows.withColumn("_probe", F.lit(True))
    if kept is not None:
        rows = kept.select(*cols).withColumn("_probe", F.lit(False)).unionByName(
            rows, allowMissingColumns=True)
    rows = materialize(rows)
    flagged = proximity.flag_collisions(rows, threshold, probe_col="_probe")
    latest = last_per_key(rows.select(*cols), ["name"], "arr")
    state.write_version(latest.select(*cols), f"{root}/positions", batch_id)
    return flagged.drop("_probe")


def _fleet_stream(stream: DataFrame, kind: str) -> DataFrame:
    """Speedboats with heading and sailboats with velocity, from a stream of both raw feeds."""
    feed = lambda topic: _unique(stream.where(F.col("topic") == topic))
    headed = kinematics.speedboat_heading(ingest.typed_speedboats(feed(SPEEDBOAT_TOPIC)))
    sail = stream_velocity(ingest.typed_sailboats(feed(SAILBOAT_TOPIC)), kind)
    return kinematics.union_fleet(headed, sail.where(~F.isnan("vx") & ~F.isnan("vy")))


def start_fleet_enrich(stream: DataFrame, output: str, checkpoint: str,
                       threshold: float = proximity.DEFAULT_THRESHOLD, trigger: dict | None = None,
                       records: str | None = None) -> StreamingQuery:
    """The flagship job on a stream of both raw feeds.

    Each sailboat's last fix is kept in keyed state. Per micro-batch, rows are
    flagged against every name's kept last position and written (with
    ``records``, also as Boat records keyed by name); then the new positions
    are stored.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        flagged = _collision_step(batch.sparkSession, kinematics.with_arrival(batch), checkpoint + "/state", batch_id, threshold)
        state.write_batch_output(flagged.select(*FLEET_COLUMNS), output, batch_id)
        if records:
            out = state.read_batch_output(batch.sparkSession, output, batch_id)
            state.write_batch_output(export.as_messages(export.export_records(out), BOAT_TOPIC), records, batch_id)

    return _start(_fleet_stream(stream, "pairwise"), step, checkpoint, trigger)


def start_detection(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                    records: str | None = None) -> StreamingQuery:
    """The second pipeline on a stream of both raw feeds, with each sailboat's first fix in keyed state.

    With ``records``, the boat records that the detections are decoded from are written too.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        published = materialize(batch.select("topic", "partition", "offset", "ts", F.col("name").alias("key"),
                                             F.to_json(export.boat_struct()).alias("value")))
        if records:
            state.write_batch_output(published, records, batch_id)
        from tidewatch.plans.jobs import redecode_detections
        state.write_batch_output(redecode_detections(published), output, batch_id)

    return _start(_fleet_stream(stream, "anchored"), step, checkpoint, trigger)


def start_sail_velocity(stream: DataFrame, output: str, checkpoint: str, kind: str = "pairwise",
                        trigger: dict | None = None) -> StreamingQuery:
    """Sailboat velocity on a raw sailboat stream: 'pairwise' (last fix kept) or 'anchored' (first fix kept)."""
    cols = [*ENRICHED_COLUMNS, "defined"] if kind == "pairwise" else ENRICHED_COLUMNS
    rows = stream_velocity(ingest.typed_sailboats(_unique(stream)), kind).select(*cols)
    return _start(rows, lambda batch, batch_id: state.write_batch_output(batch, output, batch_id), checkpoint, trigger)


def start_flag_collisions(stream: DataFrame, output: str, checkpoint: str,
                          threshold: float = proximity.DEFAULT_THRESHOLD,
                          trigger: dict | None = None) -> StreamingQuery:
    """Collision flags on a unified boat stream, every boat's last position kept as state."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        boats = kinematics.with_arrival(ingest.ingest_boats(batch)).drop("colliding")
        flagged = _collision_step(spark, boats, checkpoint + "/state", batch_id, threshold)
        state.write_batch_output(flagged.select("topic", "partition", "offset", "name", "x", "y", "t",
                                                "colliding"), output, batch_id)

    return _start(_unique(stream), step, checkpoint, trigger)


def start_fleet_snapshot(stream: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Live fleet table: a streaming max-by-arrival per name in update mode, upserted into ``output``.

    Invalid records take part in the aggregate with a null ordering, which
    ``max_by`` ignores, so no filter has to run before the aggregate. Each
    batch rewrites only the buckets of its boats; read the table with
    ``state.read_latest``.
    """
    decoded = ingest.decode(stream, ingest.BOAT_FIELDS).withColumn(
        "colliding", F.coalesce("colliding", F.lit(False)))
    cols = [c for c in fleet.SNAPSHOT_COLUMNS if c != "name"]
    arr_col = F.struct(F.col("ts").alias("ts"), "topic", "partition", "offset")
    latest = decoded.withColumn("arr", arr_col).groupBy("name").agg(
        F.max_by(F.struct(*cols, "arr"), F.when(F.col("reason").isNull(), F.col("arr"))).alias("_l"))
    updates = latest.where(F.col("_l").isNotNull()).select(
        "name", *[F.col("_l." + c).alias(c) for c in cols], F.col("_l.arr").alias("arr"))
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda batch, _: state.upsert_latest(batch, output))
    return _begin(updates, writer, checkpoint, trigger)


def read_latest_version(spark, root: str) -> DataFrame | None:
    """The newest version of a versioned table."""
    return state.read_before(spark, root, 1 << 62)


# ---------------------------------------------------------------- feed monitoring on streams

def start_message_count(stream: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running distinct-message count per topic; each batch adds its new messages to the counts."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = batch.groupBy("topic").agg(F.count(F.lit(1)).alias("_new"))
        current = state.read_before(spark, output, batch_id)
        if current is None:
            merged = added.withColumnRenamed("_new", "messages")
        else:
            merged = current.join(added, "topic", "full").select(
                "topic", (F.coalesce("messages", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("messages"))
        state.write_version(merged, output, batch_id)

    return _start(_unique(stream.select(*MESSAGE_KEY)), step, checkpoint, trigger)


def _watermarked(stream: DataFrame, tick_seconds: int, ticks: int = 2) -> DataFrame:
    delay = f"{int(tick_seconds) * ticks} seconds"
    return stream.withWatermark("timestamp", delay).dropDuplicates([*MESSAGE_KEY, "timestamp"])


def _upsert_windows(updates: DataFrame, keys: list[str], output: str, checkpoint: str,
                    trigger: dict | None) -> StreamingQuery:
    """Run a windowed aggregate in update mode, replacing each window's row in a versioned table.

    Update mode emits a window's full current value whenever it changes, so the
    table holds every window seen so far, including those the watermark has not
    closed yet when the input ends. The watermark still bounds the state.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        current = state.read_before(batch.sparkSession, output, batch_id)
        merged = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        state.write_version(merged, output, batch_id)

    return _begin(updates, updates.writeStream.outputMode("update").foreachBatch(step), checkpoint, trigger)


def start_message_rate(stream: DataFrame, output: str, checkpoint: str, tick_seconds: int = monitor.HOUR,
                       trigger: dict | None = None) -> StreamingQuery:
    """Sliding ten-tick message rate per topic by broker time (UTC-aligned windows).

    Read the table with ``read_latest_version``.
    """
    tick = f"{int(tick_seconds)} seconds"
    size = f"{int(tick_seconds) * 10} seconds"
    counts = (_watermarked(stream, tick_seconds).groupBy(F.window("timestamp", size, tick), "topic")
              .agg(F.count(F.lit(1)).alias("messages")))
    out = counts.select("topic", F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "messages",
                        (F.round(F.col("messages") * 10 / 10, 0) / 10).alias("rate"))
    return _upsert_windows(out, ["topic", "window_start"], output, checkpoint, trigger)


def start_sample_latest(stream: DataFrame, output: str, checkpoint: str, tick_seconds: int = monitor.HOUR,
                        trigger: dict | None = None) -> StreamingQuery:
    """Last passing message per topic and tumbling tick (no carry-over); read with ``read_latest_version``."""
    good = _watermarked(stream, tick_seconds).where(F.col("value").isNotNull() & (F.length("value") > 0))
    last = (good.withColumn("arr", arrival()).groupBy(F.window("timestamp", f"{int(tick_seconds)} seconds"), "topic")
            .agg(F.max_by(F.struct("partition", "offset"), F.col("arr")).alias("s")))
    out = last.select("topic", F.col("window.start").alias("tick_start"), F.col("s.partition").alias("partition"),
                      F.col("s.offset").alias("offset"))
    return _upsert_windows(out, ["topic", "tick_start"], output, checkpoint, trigger)


def start_take_first(stream: DataFrame, output: str, checkpoint: str, n: int = 10,
                     passes: Callable[[Column], Column] = monitor.default_filter,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the first ``n`` passing messages the stream delivers, then stop taking input.

    Each batch writes at most the number still missing. Once ``n`` rows are
    written, later batches are only consumed (their copy-removal state must
    still commit) and the query is stopped.
    """
    holder: dict = {}

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = state.read_before(spark, output + "/_count", batch_id)
        have = done.first()["n"] if done is not None else 0
        missing = n - have
        if missing <= 0:
            batch.write.format("noop").mode("overwrite").save()
            got = 0
        else:
            rows = materialize(batch.where(passes(F.col("value")))
                               .select("topic", "partition", "offset", "value").limit(missing))
            got = rows.count()
            state.write_batch_output(rows, output + "/rows", batch_id)
        state.write_version(spark.createDataFrame([(have + got,)], "n long"), output + "/_count", batch_id)
        if have + got >= n and "query" in holder:
            threading.Thread(target=holder["query"].stop, daemon=True).start()

    holder["query"] = _start(_unique(stream), step, checkpoint, trigger)
    return holder["query"]


def start_archive(stream: DataFrame, output: str, checkpoint: str, max_lines: int = 100_000,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append one compacted line per distinct non-empty message to rolling text files.

    The text sink's commit log makes a restart write no line twice.
    """
    lines = monitor.with_line(_unique(stream).where(F.col("value").isNotNull() & (F.length("value") > 0)),
                              "line", lambda t: t)
    writer = lines.select("line").writeStream.format("text").option("path", output).option("maxRecordsPerFile", max_lines)
    return _begin(lines, writer, checkpoint, trigger)


def start_archive_table(stream: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """The same archive lines with their message keys, as a Parquet sink (for checking)."""
    lines = monitor.with_line(_unique(stream).where(F.col("value").isNotNull() & (F.length("value") > 0)),
                              "line", lambda t: t)
    return _begin(lines, lines.select(*MESSAGE_KEY, "line").writeStream.format("parquet").option("path", output), checkpoint, trigger)


def start_filter_map(stream: DataFrame, output: str, checkpoint: str,
                     expression: Callable[[Column], Column] = monitor.default_expression,
                     trigger: dict | None = None) -> StreamingQuery:
    """User expression filter over a stream of messages (stateless apart from copy removal)."""
    def step(batch: DataFrame, batch_id: int) -> None:
        state.write_batch_output(monitor.filter_map(batch, expression), output, batch_id)

    return _start(_unique(stream), step, checkpoint, trigger)


def start_publish(stream: DataFrame, output: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Speedboat records (key = name bytes, value = Boat JSON) to a file sink, exactly once."""
    headed = kinematics.speedboat_heading(ingest.ingest_speedboats(stream))
    records = export.as_messages(export.export_records(headed), BOAT_TOPIC)
    return _begin(records, records.writeStream.format("parquet").option("path", output), checkpoint, trigger)
