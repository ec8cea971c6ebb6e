"""Thinned tracks, corrections to a published fleet and fields of payloads, each against a loop over all rows."""

import collections
import datetime as dt
import json
import math

import pandas as pd
import pytest

from tidewatch.operators import backfill
from tidewatch.operators.track_archive import _untorn, rows_off_track, track_archive
from tidewatch.plans import jobs

FLEET = "topic string, partition int, offset long, name string, type string, x double, y double, vx double, vy double, orientation double, t double, ts timestamp"


def thinned(rows, within=1.0):
    """The kept rows' keys, each with its number of reports and the last one's time."""
    tracks, kept = collections.defaultdict(list), {}
    for r in rows:
        tracks[r.topic, r.name, math.floor(r.t / 86400)].append(r)
    for track in tracks.values():
        k = None
        for r in sorted(track, key=lambda r: (r.t, r.ts, r.partition, r.offset)):
            if k:
                vx, vy = (k.vx, k.vy) if math.isfinite(k.vx) and math.isfinite(k.vy) else (0.0, 0.0)
            if not k or math.hypot(r.x - k.x - vx * (r.t - k.t), r.y - k.y - vy * (r.t - k.t)) > within:
                k = r
                kept[k.topic, k.partition, k.offset] = [0, 0]
            own = kept[k.topic, k.partition, k.offset]
            own[:] = own[0] + 1, r.t
    return kept


def found(archive):
    return {(r.topic, r.partition, r.offset): [r.reports, r.until] for r in archive.collect()}


def test_archive_of_landed_tracks(spark, data_dir):
    rows = jobs._union(spark, data_dir).collect()
    archive = found(jobs.track_archive(spark, data_dir))
    assert archive == thinned(rows) and sum(n for n, _ in archive.values()) == len(rows)


@pytest.mark.parametrize("stretch_rows", [100, 100_000])
def test_busy_day_in_stretches(spark, stretch_rows):
    """Made-up boats: one on a straight course all day, one that turns, one with infinite velocities and equal times."""
    start, rows = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), []
    for i in range(400):
        at = start + dt.timedelta(seconds=i)
        rows += [("a", 0, i, "straight", "speedboat", i * 30.0, 0.0, 1.0, 0.0, 0.0, i * 30.0, at),
                 ("a", 1, i, "turning", "speedboat", 50 * math.sin(i / 9), 50 * math.cos(i / 9), 0.1, 0.0, 0.0, i * 20.0 - 90, at),
                 ("a", 2, i, "odd", "Sailboat", i % 5 / 2, 0.0, math.inf, 1.0, 0.0, i // 3 * 300.0, at)]
    fleet = spark.createDataFrame(rows, FLEET)
    archive = track_archive(fleet, stretch_rows=stretch_rows)
    assert found(archive) == thinned(fleet.collect())
    assert rows_off_track(fleet, archive).isEmpty()
    assert not rows_off_track(fleet, archive.where("name != 'turning' or offset % 2 = 0")).isEmpty()


def test_many_short_days_are_followed_together():
    """Made-up stretches of one to five rows, in frames that tear them."""
    rows = pd.DataFrame([("a", f"boat {i // 3:02d}", i % 3, 1, k) for i in range(60) for k in range(i % 5 + 1)], columns=["topic", "name", "day", "stretch", "k"])
    frames = list(_untorn(rows.iloc[i:i + 11] for i in range(0, len(rows), 11)))
    assert pd.concat(frames, ignore_index=True).equals(rows) and len(frames) <= len(rows) // 11 + 2
    assert sum(len(f[["name", "day"]].drop_duplicates()) for f in frames) == 60
    assert [len(f) for f in _untorn(iter([rows[:1], rows[1:1], rows[1:2], rows[2:3]]))] == [1, 2]


def test_archive_of_no_rows(spark):
    assert track_archive(spark.createDataFrame([], FLEET)).isEmpty()


def test_backfill_corrects_the_published_fleet(spark, data_dir, tmp_path):
    """The table without the late messages comes from a copy of the landed tables without them."""
    late = "timestamp >= timestamp'2026-06-03 00:00:00Z' and timestamp < timestamp'2026-06-04 00:00:00Z'"
    jobs.speedboat_reports(spark, data_dir).write.parquet(str(tmp_path / "in/speedboat_reports.parquet"))
    jobs.sailboat_reports(spark, data_dir).where(f"not ({late})").write.parquet(str(tmp_path / "in/sailboat_reports.parquet"))
    read = lambda df: {(r.topic, r.partition, r.offset): r for r in df.select(*jobs.FLEET_COLUMNS).collect()}
    old, new = read(jobs.fleet_enrich_batch(spark, str(tmp_path / "in"))), read(jobs.fleet_enrich_batch(spark, data_dir))
    want = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old.keys() | new.keys()
            if k not in old or k not in new or any(old[k][c] != new[k][c] for c in backfill.COMPARED)}
    path = str(tmp_path / "fleet")
    rows = jobs.fleet_backfill(spark, data_dir, path)
    assert {(r.topic, r.partition, r.offset): r.change for r in rows.collect()} == want and len(want) > 10
    assert read(backfill.read_published(spark, path)) == new


def test_corrections_apply_twice_and_empty_a_day(spark, tmp_path):
    """Made-up fleet rows: the first day loses its only row."""
    at = lambda day: dt.datetime(2026, 6, day, 12, tzinfo=dt.timezone.utc)
    row = lambda i, x, day: ("a", 0, i, "b", "speedboat", x, 0.0, 0.0, math.inf, 0.0, 1.0, at(day), False)
    table = lambda rows: spark.createDataFrame(rows, FLEET + ", colliding boolean").selectExpr("*", "struct(ts) arr", "to_date(ts) day")
    path, right = str(tmp_path / "t"), table([row(2, 5.0, 2), row(3, 3.0, 2), row(4, 4.0, 3)])
    backfill.publish(table([row(1, 1.0, 1), row(2, 2.0, 2), row(3, 3.0, 2)]), path)
    changes = backfill.corrections(backfill.read_published(spark, path), right).checkpoint()
    assert {r.offset: r.change for r in changes.collect()} == {1: "removed", 2: "changed", 4: "added"}
    for _ in range(2):
        backfill.apply_corrections(changes, path)
        assert {r.offset: r.x for r in backfill.read_published(spark, path).collect()} == {2: 5.0, 3: 3.0, 4: 4.0}
        assert backfill.corrections(backfill.read_published(spark, path), right).isEmpty()


def _walk(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for name, inner in value.items() if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else []:
        yield from _walk(inner, path + "[]" if name is None else f"{path}.{name}")


def test_fields_of_landed_topics(spark, data_dir):
    want = {}
    kinds = {(r.topic, r.partition, r.offset): r.kind for r in jobs.classify_payloads(spark, data_dir).collect()}
    for key, r in {(r.topic, r.partition, r.offset): r for r in jobs.topic_traffic(spark, data_dir).collect()}.items():
        if kinds[key] == "json":
            for (path, kind), n in collections.Counter(_walk(json.loads(r.value))).items():
                own = want.setdefault((r.topic, path, kind), [0, 0, r.timestamp, r.timestamp])
                own[:] = own[0] + 1, own[1] + n, min(own[2], r.timestamp), max(own[3], r.timestamp)
    got = {tuple(r[:3]): list(r[3:]) for r in jobs.topic_fields(spark, data_dir).collect()}
    assert got == want
