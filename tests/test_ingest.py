"""Decoding rules: strict JSON, exact field names and types, zero-fill and quarantine."""

import pyarrow.parquet as pq
import pytest
from conftest import landed_rows

import models
from tidewatch.operators import ingest

GOOD = '{"Name":"Tow Me","Position":{"x":0.7,"y":0.5},"Velocity":{"x":1.0,"y":2.0},"Timestamp":0.4}'

# Made-up payloads for the test, covering the malformed shapes a feed can carry.
BAD = [
    "", "null", "[]", "{bad", "{'Name':'a'}", GOOD + " x", GOOD + GOOD,
    '{"Name":"a","Position":{"x":"q","y":1},"Velocity":{"x":1,"y":2},"Timestamp":1}',
    '{"Name":5,"Position":{"x":1,"y":1},"Velocity":{"x":1,"y":2},"Timestamp":1}',
    '{"Name":"a","Position":{"x":1,"y":1},"Velocity":{"x":1,"y":2},"Timestamp":"1"}',
    '{"name":"a","Position":{"x":1,"y":1},"Velocity":{"x":1,"y":2},"Timestamp":1}',
    '{"Name":"a","Position":{"x":1},"Velocity":{"x":1,"y":2},"Timestamp":1}',
    '{"Name":null,"Position":{"x":1,"y":1},"Velocity":{"x":1,"y":2},"Timestamp":1}',
    '{"Name":"a","Position":{"x":NaN,"y":1},"Velocity":{"x":1,"y":2},"Timestamp":1}',
    '{"Name":"a","Position":{"x":1,"y":1},"Velocity":{"x":1,"y":2}}',
]


def test_known_speedboat_parses(spark):
    row = ingest.ingest_speedboats(landed_rows(spark, [(GOOD, "Tow Me")])).first()
    assert row["name"] == "Tow Me" and row["x"] > 0.699
    assert (row["x"], row["y"], row["vx"], row["vy"], row["t"]) == (0.7, 0.5, 1.0, 2.0, 0.4)


def test_extra_fields_and_white_space_are_accepted(spark):
    extra = ' {"Battery":3,"Name":"b","Position":{"x":1,"y":2},"Velocity":{"x":0,"y":0},"Timestamp":7}\n'
    rows = ingest.ingest_speedboats(landed_rows(spark, [(extra, None)])).collect()
    assert [r["name"] for r in rows] == ["b"]


def test_every_malformed_payload_is_rejected_with_a_reason(spark):
    # The null value and the invalid UTF-8 bytes are made up for the test as well.
    df = landed_rows(spark, [(b, None) for b in BAD] + [(None, None), (b"\xff\xfe", None)])
    assert ingest.ingest_speedboats(df).count() == 0
    bad = ingest.rejected(df, ingest.SPEEDBOAT_FIELDS).collect()
    assert len(bad) == len(BAD) + 2
    assert all(r["reason"] for r in bad)


def test_zero_fill_fills_absent_fields_but_not_wrong_types(spark):
    df = landed_rows(spark, [('{"Name":"a"}', None), ('{}', None), (BAD[7], None), ("[]", None), ("null", None)])
    rows = ingest.ingest_speedboats(df, zero_fill=True).orderBy("offset").collect()
    assert [(r["offset"], r["name"], r["x"], r["vy"], r["t"]) for r in rows] == [(0, "a", 0.0, 0.0, 0.0),
                                                                                (1, "", 0.0, 0.0, 0.0)]


def test_copies_collapse(spark):
    df = landed_rows(spark, [(GOOD, "Tow Me")])
    assert ingest.ingest_speedboats(df.unionByName(df)).count() == 1


def test_boats_default_colliding_and_keep_type_as_written(spark):
    rows = ingest.ingest_boats(landed_rows(spark, [
        ('{"Name":"a","Type":"SAILBOAT","Position":{"x":1,"y":2},"Timestamp":3}', None),
        ('{"Name":"b","Position":{"x":1,"y":2},"Timestamp":3,"Colliding":true}', None),
        ('{"Name":"c","Position":{"x":1,"y":2},"Timestamp":3,"Colliding":"yes"}', None),
    ])).orderBy("offset").collect()
    assert [(r["name"], r["type"], r["colliding"], r["vx"]) for r in rows] == [("a", "SAILBOAT", False, None),
                                                                             ("b", None, True, None)]


def test_strict_mode_fails_on_first_bad_message(spark):
    with pytest.raises(ingest.UndecodableMessage, match="offset=1"):
        ingest.ingest_strict(landed_rows(spark, [(GOOD, None), ("{bad", None)]))
    assert ingest.ingest_strict(landed_rows(spark, [(GOOD, None)])).count() == 1


@pytest.mark.parametrize("table, velocity", [("speedboat_reports", True), ("sailboat_reports", False)])
def test_matches_python_decoder_on_landed_tables(spark, data_dir, table, velocity):
    from tidewatch.sources.landed import read_landed
    path = f"{data_dir}/{table}.parquet"
    expected = {}
    for r in pq.read_table(path).to_pylist():
        d = models.decode_speedboat(r["value"], velocity)
        if d:
            expected[(r["topic"], r["partition"], r["offset"])] = d
    df = read_landed(spark, path)
    got = ingest.ingest_speedboats(df) if velocity else ingest.ingest_sailboats(df)
    got = {(r["topic"], r["partition"], r["offset"]): r for r in got.collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k]["name"] == e["name"] and (got[k]["x"], got[k]["y"], got[k]["t"]) == (e["x"], e["y"], e["t"])


def test_quarantine_and_ingest_partition_the_messages(spark, data_dir):
    from tidewatch.sources.landed import read_landed
    raw = read_landed(spark, f"{data_dir}/boat_feed.parquet")
    good = ingest.ingest_boats(raw).select("topic", "partition", "offset")
    bad = ingest.rejected(raw, ingest.BOAT_FIELDS).select("topic", "partition", "offset")
    total = raw.select("topic", "partition", "offset").distinct()
    assert good.intersect(bad).count() == 0
    assert good.union(bad).distinct().count() == total.count()
