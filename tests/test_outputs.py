"""What the jobs write, read back; and text rules on payloads made up for the test."""

import json

import pytest
from conftest import landed_rows
from pyspark.sql import functions as F

from tidewatch.operators import groups, ingest, inspector, monitor
from tidewatch.plans import jobs


def test_fleet_records_decode_again(spark, data_dir, tmp_path):
    jobs.run_fleet_enrich_batch(spark, data_dir, str(tmp_path / "out"))
    records = spark.read.parquet(str(tmp_path / "out"))
    # Made-up message coordinates, as the sink assigns them.
    landed = records.select("key", "value", "topic", F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"),
                            F.lit("2026-06-01").cast("timestamp").alias("timestamp"))
    assert ingest.ingest_boats(landed).count() == records.count() == jobs.union_fleet(spark, data_dir).count()
    first = json.loads(records.first().value)
    assert [k for k in first if k != "Velocity"] == ["Name", "Type", "Position", "Orientation", "Timestamp", "Colliding"]


@pytest.mark.parametrize("which", ["speedboat", "sailboat", "detector"])
def test_services_write_records_and_log_rejects(spark, data_dir, tmp_path, caplog, which):
    jobs.run_service(spark, data_dir, which, str(tmp_path / "out"), str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    assert f"{which} service: {bad} messages rejected" in caplog.text
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    boats = [json.loads(r.value) for r in rows]
    assert rows and all(r.key.decode() == b.get("Boat", b)["Name"] for r, b in zip(rows, boats))


def test_archive_files_hold_the_lines_in_order(spark, data_dir, tmp_path):
    jobs.run_archive_feed(spark, data_dir, str(tmp_path / "out"), max_lines=50)
    files = sorted((tmp_path / "out").glob("part-*"))
    lines = [line for f in files for line in f.read_bytes().decode().split("\n")[:-1]]
    assert "\n".join(lines) == "\n".join(r.line for r in jobs.archive_feed(spark, data_dir).orderBy("seq").collect())


def test_relay_writes_in_arrival_order(spark, data_dir, tmp_path):
    rows = jobs.topic_bridge_relay(spark, data_dir).collect()
    time = {(r.topic, r.partition, r.offset): r.timestamp for r in jobs.topic_traffic(spark, data_dir).collect()}
    order = [(time[r.topic, r.partition, r.offset], r.topic, r.partition, r.offset) for r in rows]
    assert order == sorted(order)
    jobs.run_topic_bridge_relay(spark, data_dir, str(tmp_path / "out"))
    text = "".join(f.read_bytes().decode() for f in sorted((tmp_path / "out").glob("part-*")))
    assert text == "".join(r.envelope + "\n" for r in rows)


def test_payload_text_rules(spark):
    texts = ["42\n", "42", '{"a":1,"a":2}', '{"a":1} {',
             "x\u0085y", "x\u2028y", "x\u2029y", '-0.4242424242424242424242 -0.1313131313131313131313']
    messages = landed_rows(spark, [(t, None) for t in texts])
    kinds = {r.offset: r.kind for r in monitor.classify_payloads(messages).collect()}
    assert [kinds[i] for i in range(len(texts))] == ["text", "number", "json", "text", "text", "text", "text", "text"]
    stacked = json.loads(monitor.stack_messages(messages).first().stacked)
    assert stacked == [42, 42, {"a": 2}, *texts[3:]]


def test_filters_see_numbers_and_texts(spark):
    messages = landed_rows(spark, [("007", None), ("a 'b'", None), ("", None), ('{"x":1}', None), (b"\xff", None), ("0", None)])
    rows = monitor.filter_map(messages, lambda m: m).collect()
    assert {r.offset: r.result.removesuffix(".0") for r in rows} == {0: "7", 1: "a 'b'", 3: '{"x":1}'}


def test_envelope_modes_and_missing_headers(spark):
    no_headers = F.array().cast("array<struct<key:string,value:binary>>")
    messages = landed_rows(spark, [('say "hi"', "k")]).withColumn("headers", no_headers)
    parse = lambda mode: json.loads(monitor.export_envelopes(messages, mode).first().envelope)
    assert parse("text")["value"] == 'say "hi"' and parse("text")["headers"] is None and parse("binary")["value"] == "c2F5ICJoaSI="
    with pytest.raises(ValueError):
        monitor.export_envelopes(messages, "xml")


def test_inspector_session_counts_to_its_stop(spark):
    texts = ["text", '{"Name":{"a":1}}', '{"Name":""}', '{"Name":"B"}', '{"Name":"C"}']
    messages = landed_rows(spark, [(t, None) for t in texts])
    rows = inspector.session(messages, n=2).orderBy("rank").collect()
    assert [(r.offset, r.line, r.counted) for r in rows] == [(1, '{"a":1}', 4), (3, "B", 4)]
    assert json.loads(rows[1].stacked) == [{"a": 1}, "B"]
    assert inspector.session(messages, n=9).first().counted == 5


def test_groups_follow_links(spark):
    points = [("a", 0.0), ("b", 9.0), ("c", 18.0), ("d", 28.0), ("e", 1e300), ("f", 500.0), ("g", 501.0)]
    state = spark.createDataFrame([(n, x, 0.0) for n, x in points], "name string, x double, y double")
    found = {r.name: (r.group_id, r.group_size) for r in groups.proximity_groups(state, 10.0).collect()}
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "f": ("f", 2), "g": ("f", 2)}
