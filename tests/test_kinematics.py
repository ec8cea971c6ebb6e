"""Velocity rules on known fixes: a two-boat case and edge cases."""

import math

import pytest
from conftest import landed_rows

from tidewatch.operators import ingest, kinematics


def sail(name, x, y, t):
    return f'{{"Name":"{name}","Position":{{"x":{x},"y":{y}}},"Timestamp":{t}}}'


def fixes(spark, rows):
    return ingest.ingest_sailboats(landed_rows(spark, [(sail(*r), r[0]) for r in rows]))


TWO_BOATS = [("Tow Me", 0.7, 0.5, 0.4), ("Tow Me", 0.8, 0.6, 0.5), ("Tow Me2", 0.9, 0.7, 0.6),
             ("Tow Me", 0.9, 0.7, 0.6)]


def test_pairwise_two_boat_case(spark):
    rows = kinematics.pairwise_velocity(fixes(spark, TWO_BOATS)).orderBy("offset").collect()
    assert [(r["offset"], r["name"], r["type"]) for r in rows] == [(1, "Tow Me", "Sailboat"), (3, "Tow Me", "Sailboat")]
    assert (rows[0]["x"], rows[0]["y"], rows[0]["t"]) == (0.7, 0.5, 0.4)
    assert (rows[1]["x"], rows[1]["y"], rows[1]["t"]) == (0.8, 0.6, 0.5)
    for r in rows:
        assert r["vx"] == pytest.approx(1.0, abs=1e-6) and r["vy"] == pytest.approx(1.0, abs=1e-6)
        assert r["orientation"] == pytest.approx(math.pi / 4, abs=1e-6)


def test_anchored_two_boat_case(spark):
    rows = kinematics.anchored_velocity(fixes(spark, TWO_BOATS)).orderBy("offset").collect()
    assert [(r["offset"], r["type"], r["x"], r["t"]) for r in rows] == [(1, "sailboat", 0.8, 0.5),
                                                                        (3, "sailboat", 0.9, 0.6)]
    for r in rows:
        assert r["vx"] == pytest.approx(1.0, abs=1e-6) and r["vy"] == pytest.approx(1.0, abs=1e-6)


ONE_BOAT = [("b", 0, 0, 0), ("b", 0, 0, 0), ("b", 2, 0, 1), ("b", 2, 4, 2), ("b", 4, 2, 2), ("b", 4, 6, 2),
            ("b", 6, 8, 1)]


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_pairwise_edge_cases(spark):
    rows = kinematics.pairwise_velocity(fixes(spark, ONE_BOAT)).orderBy("offset").collect()
    got = [(r["vx"], r["vy"], r["defined"]) for r in rows]
    nan, inf = float("nan"), float("inf")
    expected = [(nan, nan, False), (2.0, 0.0, True), (0.0, 4.0, True), (inf, -inf, True), (nan, inf, False),
                (-2.0, -2.0, True)]
    assert len(got) == len(expected)
    for (gx, gy, gd), (ex, ey, ed) in zip(got, expected):
        assert _same(gx, ex) and _same(gy, ey) and gd == ed
    kept = kinematics.drop_undefined_velocity(kinematics.pairwise_velocity(fixes(spark, ONE_BOAT)))
    assert sorted(r["offset"] for r in kept.collect()) == [2, 3, 4, 6]


def test_anchored_edge_cases(spark):
    rows = kinematics.anchored_velocity(fixes(spark, ONE_BOAT)).orderBy("offset").collect()
    got = [(r["vx"], r["vy"]) for r in rows]
    nan = float("nan")
    for (gx, gy), (ex, ey) in zip(got, [(nan, nan), (2, 0), (1, 2), (2, 1), (2, 3), (6, 8)]):
        assert _same(gx, ex) and _same(gy, ey)


def test_speedboat_heading_known_value(spark):
    good = '{"Name":"Tow Me","Position":{"x":0.7,"y":0.5},"Velocity":{"x":1.0,"y":2.0},"Timestamp":0.4}'
    speed = ingest.ingest_speedboats(landed_rows(spark, [(good, "Tow Me")]))
    row = kinematics.speedboat_heading(speed).first()
    assert row["type"] == "speedboat" and row["orientation"] == pytest.approx(1.1071487665176392, abs=1e-7)


def test_hot_boat_spread_over_buckets_gives_the_same_neighbours(spark):
    rows = [("hot", i, 0, i) for i in range(60)] + [("cold", i, 1, i) for i in range(0, 60, 7)]
    df = fixes(spark, rows)
    wide = kinematics.pairwise_velocity(df).orderBy("offset").collect()
    narrow = kinematics.pairwise_velocity(df, bucket_seconds=3).orderBy("offset").collect()
    anchored_narrow = kinematics.anchored_velocity(df, bucket_seconds=3).orderBy("offset").collect()
    anchored_wide = kinematics.anchored_velocity(df).orderBy("offset").collect()
    assert [(r["offset"], r["vx"]) for r in anchored_narrow] == [(r["offset"], r["vx"]) for r in anchored_wide]
    assert [(r["offset"], r["x"], r["vx"]) for r in narrow] == [(r["offset"], r["x"], r["vx"]) for r in wide]
    assert len(narrow) == len(rows) - 2
