"""Feed monitoring jobs against plain-Python statements of their rules on the landed traffic."""

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import landed_rows

from models import strict_json
from tidewatch.operators import monitor
from tidewatch.plans import jobs

HOUR = dt.timedelta(hours=1)
UTC = dt.timezone.utc


def kind(v):
    if v is not None:
        try:
            s = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            return "binary"
    else:
        s = ""
    if s[:1] in ("{", "[") and strict_json(s.encode())[0]:
        return "json"
    if re.fullmatch(r"[0-9]+(\.[0-9]*)?", s):
        return "number"
    return "text"


@pytest.fixture(scope="module")
def traffic(data_dir):
    msgs = {}
    for r in pq.read_table(f"{data_dir}/topic_traffic.parquet").to_pylist():
        msgs[(r["topic"], r["partition"], r["offset"])] = r
    order = sorted(msgs, key=lambda k: (msgs[k]["timestamp"], k))
    return msgs, order


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts


def test_payload_kinds_on_made_up_payloads(spark):
    # Made-up payloads covering the inspector's typing rules.
    cases = {'{"a":1}': "json", "[1,2]": "json", '{"a":1} ': "json", ' {"a":1}': "text", "{bad": "text",
             "42": "number", "7.": "number", "007": "number", "3.5": "number", "-1": "text", "+7": "text",
             "1e5": "text", " 42": "text", "false": "text", "null": "text", "": "text"}
    df = landed_rows(spark, [(v, None) for v in cases] + [(None, None), (b"\xff\x00", None)])
    got = [r["kind"] for r in monitor.classify_payloads(df).orderBy("offset").collect()]
    assert got == list(cases.values()) + ["text", "binary"]


def test_classify_payloads(spark, data_dir, traffic):
    msgs, _ = traffic
    got = {(r.topic, r.partition, r.offset): r.kind for r in jobs.classify_payloads(spark, data_dir).collect()}
    assert got == {k: kind(r["value"]) for k, r in msgs.items()}


def test_take_first(spark, data_dir, traffic):
    msgs, order = traffic
    expected = [k for k in order if kind(msgs[k]["value"]) == "json"][:10]
    got = jobs.take_first(spark, data_dir).orderBy("rank").collect()
    assert [(r.topic, r.partition, r.offset) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, 11))


def _truthy(v):
    if v is None or v is False:
        return False
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return v != 0 and not math.isnan(v)
    return v != "" if isinstance(v, str) else True


def test_filter_map(spark, data_dir, traffic):
    msgs, _ = traffic
    expected = {}
    for k, r in msgs.items():
        if kind(r["value"]) != "json":
            continue
        obj = strict_json(r["value"])[1]
        if isinstance(obj, dict) and _truthy(obj.get("Name")):
            v = obj["Name"]
            expected[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    got = {(r.topic, r.partition, r.offset): r.result for r in jobs.filter_map(spark, data_dir).collect()}
    assert got == expected


def test_stateful_filter_map(spark, data_dir, traffic):
    msgs, order = traffic
    expected, high = {}, {}
    for k in order:
        if kind(msgs[k]["value"]) != "json":
            continue
        obj = strict_json(msgs[k]["value"])[1]
        level = obj.get("level") if isinstance(obj, dict) else None
        if isinstance(level, bool) or not isinstance(level, (int, float)):
            continue
        if k[0] not in high or level > high[k[0]]:
            expected[k] = float(level)
        high[k[0]] = max(high.get(k[0], level), level)
    got = {(r.topic, r.partition, r.offset): r.level for r in jobs.stateful_filter_map(spark, data_dir).collect()}
    assert got == expected


def test_message_rate(spark, data_dir, traffic):
    msgs, _ = traffic
    per_topic = defaultdict(list)
    for k in msgs:
        per_topic[k[0]].append(msgs[k]["timestamp"])
    expected = {}
    for t, stamps in per_topic.items():
        t0 = min(stamps)
        counts = defaultdict(int)
        for ts in stamps:
            counts[int((ts - t0) / HOUR)] += 1
        for k in range(int((max(stamps) - t0) / HOUR) + 1):
            n = min(k + 1, 10)
            s = sum(counts[j] for j in range(k - n + 1, k + 1))
            expected[(t, t0 + k * HOUR)] = (counts[k], math.floor(10 * s / n + 0.5) / 10)
    got = {(r.topic, utc(r.tick_start)): (r.messages, r.rate) for r in jobs.message_rate(spark, data_dir).collect()}
    assert got == expected


def test_sample_latest(spark, data_dir, traffic):
    msgs, order = traffic
    expected = {}
    for t in {k[0] for k in msgs}:
        keys = [k for k in order if k[0] == t]
        tick = min(msgs[k]["timestamp"] for k in keys).replace(minute=0, second=0, microsecond=0)
        last = max(msgs[k]["timestamp"] for k in keys)
        current = None
        while tick <= last:
            inside = [k for k in keys if tick <= msgs[k]["timestamp"] < tick + HOUR and msgs[k]["value"]]
            if inside:
                current = inside[-1]
                expected[(t, tick)] = (current[1], current[2], False)
            elif current:
                expected[(t, tick)] = (current[1], current[2], True)
            tick += HOUR
    got = {(r.topic, utc(r.tick_start)): (r.partition, r.offset, r.carried)
           for r in jobs.sample_latest(spark, data_dir).collect()}
    assert got == expected


def test_archive_and_stack_elements(spark, data_dir, traffic):
    msgs, order = traffic
    expected = []
    for k in order:
        v = msgs[k]["value"]
        if not v:
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            expected.append((k, list(bytes(v))))
            continue
        ok, obj = strict_json(v)
        expected.append((k, obj if ok else text))
    got = jobs.archive_feed(spark, data_dir).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, len(expected) + 1))
    for (k, e), r in zip(expected, got):
        assert (r.topic, r.partition, r.offset) == k
        line = r.line if isinstance(e, str) else json.loads(r.line)
        assert line == e
    stacks = jobs.stack_messages(spark, data_dir).collect()
    assert sum(r.messages for r in stacks) == len(expected)
    assert all(len(json.loads(r.stacked)) == r.messages for r in stacks)


def test_envelopes_have_fields_in_order(spark, data_dir):
    rows = jobs.export_envelopes_binary(spark, data_dir).collect()
    for r in rows:
        env = json.loads(r.envelope)
        assert list(env) == ["key", "headers", "partition", "timestamp", "timestampType", "value"]
        assert env["partition"] == {"topic": r.topic, "partition": r.partition, "offset": r.offset, "error": None}
    raw = jobs.export_envelopes(spark, data_dir).collect()
    assert len(raw) == len(rows)
