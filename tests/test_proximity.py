"""Collision rule: edge cases, a sequential model on random fleets, and the landed tables."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

import models
from tidewatch.operators import proximity, sequence
from tidewatch.plans import jobs

UTC = dt.timezone.utc


def fleet_frame(spark, rows):
    """Made-up fleet rows (name, x, y) in arrival order, one second apart."""
    start = dt.datetime(2026, 6, 1, tzinfo=UTC)
    data = [("f", 0, i, n, float(x), float(y), start + dt.timedelta(seconds=i)) for i, (n, x, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, name string, x double, y double, "
                                     "ts timestamp")
    return df.withColumn("arr", F.struct("ts", "topic", "partition", "offset"))


EDGE = [("A", 0, 0), ("A", 0, 0), ("B", 6, 8), ("B", 6, 7), ("A", 100, 100), ("B", 1, 1), ("C", -1, -1),
        ("D", 100, 109)]


def test_edge_cases(spark):
    got = proximity.flag_collisions(fleet_frame(spark, EDGE)).orderBy("offset").collect()
    assert [r["colliding"] for r in got] == [False, False, False, True, False, False, True, True]


def test_pairs_and_nearest_agree_with_flags(spark):
    fleet = fleet_frame(spark, EDGE)
    pairs = proximity.collision_pairs(fleet).collect()
    assert sorted((r["offset"], r["other_name"]) for r in pairs) == [(3, "A"), (6, "B"), (7, "A")]
    near = {r["offset"]: r for r in proximity.nearest_distance(fleet).collect()}
    assert near[0]["distance"] is None and near[1]["distance"] is None
    assert near[2]["nearest_name"] == "A" and abs(near[2]["distance"] - 10.0) < 1e-12
    flags = {r["offset"]: r["colliding"] for r in proximity.flag_collisions(fleet).collect()}
    for k, r in near.items():
        assert flags[k] == (r["distance"] is not None and r["distance"] < 10)


import pytest


def test_random_fleets_match_the_sequential_model(spark):
    rng = random.Random(7)
    for trial in range(3):
        rows = [(f"b{rng.randrange(6)}", rng.uniform(-40, 40), rng.uniform(-40, 40)) for _ in range(120)]
        rows += [("b0", 10.0 * k, 0.0) for k in range(-3, 4)]
        fleet = fleet_frame(spark, rows)
        got = {r["offset"]: r["colliding"] for r in proximity.flag_collisions(fleet, bucket_seconds=5).collect()}
        model = models.sequential_flags([{"key": i, "name": n, "x": x, "y": y} for i, (n, x, y) in enumerate(rows)])
        assert got == model, trial


def test_flagship_matches_the_sequential_model(spark, data_dir):
    rows = jobs._union(spark, data_dir).collect()
    ordered = sorted(({"key": (r["topic"], r["partition"], r["offset"]), "name": r["name"], "x": r["x"],
                       "y": r["y"], "arr": (r["ts"], r["topic"], r["partition"], r["offset"])} for r in rows),
                     key=lambda r: r["arr"])
    model = models.sequential_flags(ordered)
    got = {(r["topic"], r["partition"], r["offset"]): r["colliding"]
           for r in jobs.fleet_enrich_batch(spark, data_dir).collect()}
    assert got == model


def test_pairs_and_nearest_match_brute_force_on_landed_tables(spark, data_dir):
    import math
    rows = sorted(({"key": (r.topic, r.partition, r.offset), "name": r.name, "x": r.x, "y": r.y,
                    "arr": (r.ts, r.topic, r.partition, r.offset)} for r in jobs._union(spark, data_dir).collect()),
                  key=lambda r: r["arr"])
    last, near, pairs = {}, {}, set()
    for r in rows:
        best = None
        for n, (x, y, k) in last.items():
            if n != r["name"]:
                d = math.hypot(r["x"] - x, r["y"] - y)
                best = (d, n) if best is None or (d, n) < best else best
                if d < 10:
                    pairs.add((r["key"], n, k))
        near[r["key"]] = best
        last[r["name"]] = (r["x"], r["y"], r["key"])
    got = {(r.topic, r.partition, r.offset): r for r in jobs.nearest_distance(spark, data_dir).collect()}
    for k, best in near.items():
        if best is None:
            assert got[k].distance is None
        else:
            assert abs(got[k].distance - best[0]) < 1e-9 and got[k].nearest_name == best[1]
    found = {((r.topic, r.partition, r.offset), r.other_name, (r.other_topic, r.other_partition, r.other_offset))
             for r in jobs.collision_pairs(spark, data_dir).collect()}
    assert found == pairs


def test_nearest_distance_with_one_stray_boat(spark):
    rng = random.Random(3)
    rows = [(f"b{rng.randrange(5)}", rng.uniform(0, 300), rng.uniform(0, 300)) for _ in range(40)]
    rows += [("far", 1e300, 0.0), ("b0", 5.0, 5.0)]
    got = {r["offset"]: r["distance"] for r in proximity.nearest_distance(fleet_frame(spark, rows)).collect()}
    last = {}
    for i, (name, x, y) in enumerate(rows):
        near = [math.hypot(x - a, y - b) for other, (a, b) in last.items() if other != name]
        if name != "far":
            assert got[i] == (pytest.approx(min(near)) if near else None)
        last[name] = (x, y)


def test_crowded_waters_form_no_pairs(spark, monkeypatch):
    """2,000 made-up boats in one small cell: all but the first are flagged by counting, and only that one is paired."""
    paired = []
    original = proximity.matches
    monkeypatch.setattr(proximity, "matches", lambda fleet, radius, probes: paired.append(probes.count()) or original(fleet, radius, probes))
    rng = random.Random(1)
    fleet = fleet_frame(spark, [(f"b{i}", rng.uniform(0.1, 6.9), rng.uniform(0.1, 6.9)) for i in range(2000)])
    flags = proximity.flag_collisions(fleet)
    assert paired == [1] and flags.where("colliding").count() == 1999


def test_only_busy_boats_are_cut_into_time_buckets(spark, monkeypatch):
    """One boat sends 60 reports, 20 others two each. Nothing but the busy one's buckets needs a join."""
    names = ["busy"] * 60 + [f"b{i}" for i in range(20)] * 2
    random.Random(5).shuffle(names)
    fleet = fleet_frame(spark, [(name, 0.0, 0.0) for name in names])
    after = {i: next((k for k in range(i + 1, len(names)) if names[k] == name), None) for i, name in enumerate(names)}
    for most, joins in ((100, 0), (10, 1)):
        monkeypatch.setattr(sequence, "BUSY_ROWS", most)
        rows = proximity.validity(fleet)
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join") == joins
        assert {r["offset"]: r["nxt"] and r["nxt"]["offset"] for r in rows.collect()} == after


def test_busy_cells_are_counted_by_the_hour(spark, monkeypatch):
    """Boats share cells or not, whether or not their cells' histories are cut."""
    rng = random.Random(6)
    fleet = proximity.validity(fleet_frame(spark, [(f"b{rng.randrange(30)}", rng.uniform(0, 60), rng.uniform(0, 60)) for _ in range(400)]))
    whole = sorted(r["offset"] for r in proximity.in_shared_cells(fleet, 7.0).collect())
    monkeypatch.setattr(sequence, "BUSY_ROWS", 10)
    monkeypatch.setattr(proximity, "PRESENCE_SECONDS", 20)
    assert whole and whole == sorted(r["offset"] for r in proximity.in_shared_cells(fleet, 7.0).collect())
