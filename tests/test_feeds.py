"""Whole-feed jobs against counts and lists made in Python from the landed rows, and the record sink across a restart."""

import collections
import json
import unicodedata

import pytest
from conftest import landed_rows

import models
from tidewatch.plans import jobs
from tidewatch.sources.landed import read_landed_stream
from tidewatch.streaming import jobs as streams

FEEDS = ("speedboat_reports", "sailboat_reports", "boat_feed")


def test_scan_returns_each_message_once_and_unchanged(spark, data_dir):
    rows = [r.asDict(recursive=True) for r in jobs.scan_feed(spark, data_dir).collect()]
    landed = {(r.topic, r.partition, r.offset): r.asDict(recursive=True) for r in jobs.speedboat_reports(spark, data_dir).collect()}
    assert len(rows) == len(landed) and all(r == landed[r["topic"], r["partition"], r["offset"]] for r in rows)


def test_detections_nest_every_boat(spark, data_dir):
    boats = {(r.topic, r.partition, r.offset): r for r in jobs.ingest_boats(spark, data_dir).collect()}
    rows = jobs.wrap_detections(spark, data_dir).collect()
    assert len(rows) == len(boats) and not any(r.collision_warning or r.obliterated for r in rows)
    for r in rows:
        b = boats[r.topic, r.partition, r.offset]
        assert (r.boat.name, r.boat.type, r.boat.position.x, r.boat.position.y, r.boat.orientation, r.boat.timestamp) == (b.name, b.type, b.x, b.y, b.orientation, b.t)
        assert (r.boat.velocity is None) == (b.vx is None and b.vy is None)


def test_quality_report_counts_each_feed(spark, data_dir):
    report = {r.topic: r for r in jobs.feed_quality_report(spark, data_dir).collect()}
    for name in FEEDS[:2]:
        rows = jobs.table(spark, data_dir, name).collect()
        messages = {(r.partition, r.offset): r for r in rows}.values()
        valid = [models.decode_speedboat(r.value, velocity=name == FEEDS[0]) for r in messages]
        own = report[rows[0].topic]
        assert (own.rows, own.messages, own.copies) == (len(rows), len(messages), len(rows) - len(messages))
        assert (own.valid, own.rejected) == (sum(v is not None for v in valid), sum(v is None for v in valid))
        assert own.keyless == sum(r.key is None for r in messages) and own.names == len({v["name"] for v in valid if v})


def test_name_variants_share_a_folded_name(spark, data_dir):
    names = {r.name for f in (jobs.ingest_speedboats, jobs.ingest_sailboats, jobs.ingest_boats) for r in f(spark, data_dir).select("name").distinct().collect()}
    fold = lambda n: unicodedata.normalize("NFC", n).strip().casefold()
    groups = collections.defaultdict(set)
    for n in names:
        groups[fold(n)].add(n)
    want = {n for g in groups.values() if len(g) > 1 for n in g}
    rows = jobs.name_variants(spark, data_dir).collect()
    assert {r.name for r in rows} == want


def test_published_records_survive_a_restart(spark, tmp_path):
    """Made-up reports, the second half of which arrives after the job was stopped; the first file is landed twice."""
    report = lambda i: json.dumps({"Name": f"b{i % 3}", "Position": {"x": i, "y": 1}, "Velocity": {"x": 0, "y": 2}, "Timestamp": i})
    messages = landed_rows(spark, [(report(i), None) for i in range(20)] + [("{", None)], topic="raw_speedboat_data")
    land = lambda rows: rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def run():
        stream = read_landed_stream(spark, str(tmp_path / "in"))
        streams.start_publish(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
        return [json.loads(r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()]

    land(messages.where("offset < 10"))
    assert sorted(b["Timestamp"] for b in run()) == list(range(10))
    land(messages.where("offset < 10"))
    land(messages.where("offset >= 10"))
    boats = run()
    assert sorted(b["Timestamp"] for b in boats) == list(range(20))
    assert all(list(b) == ["Name", "Type", "Position", "Velocity", "Orientation", "Timestamp", "Colliding"] for b in boats)


def test_streamed_rates_count_every_window(spark, tmp_path):
    messages = landed_rows(spark, [("x", None)] * 100)  # one a second
    messages.coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = read_landed_stream(spark, str(tmp_path / "in"))
    streams.start_message_rate(stream, str(tmp_path / "out"), str(tmp_path / "state"), tick_seconds=10).awaitTermination()
    rows = streams.read_latest_version(spark, str(tmp_path / "out")).collect()
    assert len(rows) == 19 and sum(r.messages for r in rows) == 1000
    assert max(r.messages for r in rows) == 100 and all(r.rate == pytest.approx(r.messages / 10) for r in rows)


def test_stream_state_has_few_parts_on_disk(spark, tmp_path):
    """However many shuffle partitions the session has; its own settings stay."""
    landed_rows(spark, [("made up", None), ("for the test", None)]).write.parquet(str(tmp_path / "in"))
    partitions, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(partitions, "500")
    try:
        query = streams.start_filter_map(read_landed_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        query.awaitTermination()
        assert spark.conf.get(partitions) == "500"
    finally:
        spark.conf.set(partitions, before)
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numShufflePartitions"] == max(streams.LEAST_PARTS, streams.PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    assert any("rocksdb" in name.lower() for name in state["customMetrics"])
