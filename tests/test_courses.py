"""Course warnings, episodes, alarms and encounters against loops over all reports."""

import datetime as dt
import json
import math
import random

import pytest

from tidewatch.operators import encounters
from tidewatch.plans import jobs

UTC = dt.timezone.utc


def meet(a, b, threshold=10.0, horizon=300.0):
    """Seconds until ``b`` is close to ``a`` (x, y, vx, vy), or None."""
    still = lambda p: (*p[:2], 0.0, 0.0) if math.isinf(p[2]) or math.isinf(p[3]) else p
    a, b = still(a), still(b)
    dx, dy, vx, vy = (q - p for p, q in zip(a, b))
    if math.hypot(dx, dy) < threshold:
        return 0.0
    speed, closing, gap = vx * vx + vy * vy, dx * vx + dy * vy, dx * dx + dy * dy - threshold**2
    if closing >= 0 or closing**2 <= speed * gap:
        return None
    seconds = (-closing - math.sqrt(closing**2 - speed * gap)) / speed
    return seconds if seconds < horizon else None


def follow(rows):
    """Expected warnings, episodes and alarms. Rows are (arrival, name, (x, y, vx, vy)) in order."""
    latest, warnings, episodes, alarms, open_e, open_a = {}, {}, [], [], {}, {}
    for at, name, place in rows:
        found = {other: meet(place, p) for other, p in latest.items() if other != name}
        found = {other: s for other, s in found.items() if s is not None}
        first = min(((s, o) for o, s in found.items()), default=(None, None))
        warnings[at[1:]] = (bool(found), first[1], first[0])
        for other, p in latest.items():
            if other == name:
                continue
            pair, far = tuple(sorted((name, other))), math.hypot(place[0] - p[0], place[1] - p[1])
            if far < 10:
                if pair not in open_e:
                    open_e[pair] = [*pair, *at[1:], at[0], None, 0, far]
                    episodes.append(open_e[pair])
                open_e[pair][7] += 1
                open_e[pair][8] = min(open_e[pair][8], far)
            elif pair in open_e:
                open_e.pop(pair)[6] = at[0]
            if other in found:
                if pair not in open_a:
                    open_a[pair] = [*pair, *at[1:], at[0], None, False, None]
                    alarms.append(open_a[pair])
                if far < 10 and not open_a[pair][7]:
                    open_a[pair][7:] = [True, (at[0] - open_a[pair][5]).total_seconds()]
            elif pair in open_a:
                open_a.pop(pair)[6] = at[0]
        latest[name] = place
    return warnings, episodes, alarms


def same(got, want):
    got, want = (sorted((list(r) for r in rows), key=lambda r: repr(r[:5])) for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        a = [v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in a]
        assert a[:7] == b[:7] and a[7:] == pytest.approx(b[7:]), (a, b)


def arrivals(rows):
    out = [((r.arr.ts.replace(tzinfo=UTC), r.topic, r.partition, r.offset), r.name, (r.x, r.y, r.vx, r.vy)) for r in rows]
    return sorted(out)


def test_warnings_are_published_and_cover_all_collisions(spark, data_dir, tmp_path):
    rows = {(r.topic, r.partition, r.offset): r for r in jobs.collision_course_warnings(spark, data_dir, str(tmp_path / "out")).collect()}
    flagged = jobs.fleet_enrich_batch(spark, data_dir).where("colliding").collect()
    assert flagged and all(rows[r.topic, r.partition, r.offset].seconds == 0 for r in flagged)
    records = [json.loads(r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert len(records) == len(rows) and sum(r["CollisionWarning"] for r in records) == sum(r.collision_warning for r in rows.values())
    assert all(list(r) == ["Boat", "CollisionWarning", "Obliterated"] and r["Obliterated"] is False for r in records)


def test_episodes_hold_all_collision_pairs(spark, data_dir):
    total = jobs.collision_episodes(spark, data_dir).agg({"reports": "sum"}).first()[0]
    assert total == jobs.collision_pairs(spark, data_dir).count()


def encounters_by_loop(fixes):
    """Fixes are (name, t, arrival, x, y)."""
    tracks = {}
    for name, t, _, x, y in sorted(fixes, key=lambda f: f[2]):
        tracks.setdefault(name, {})[t] = (x, y)
    at = {}
    for name, track in tracks.items():
        times = sorted(track)
        for k in range(math.ceil(times[0] / 600), math.floor(times[-1] / 600) + 1):
            before = max(t for t in times if t <= k * 600)
            if before == k * 600:
                at.setdefault(k, []).append((name, track[before]))
                continue
            after = min(t for t in times if t > k * 600)
            if after - before <= 7200:
                share = (k * 600 - before) / (after - before)
                at.setdefault(k, []).append((name, tuple(a + share * (b - a) for a, b in zip(track[before], track[after]))))
    return {(k * 600.0, a, b): math.dist(p, q) for k, boats in at.items() for a, p in boats for b, q in boats if a < b and math.dist(p, q) < 10}


def test_encounters(spark, data_dir):
    fixes = [(r.name, r.t, (r.ts, r.topic, r.partition, r.offset), r.x, r.y)
             for f in (jobs.ingest_speedboats, jobs.ingest_sailboats) for r in f(spark, data_dir).collect()]
    got = {(r.instant, r.name_a, r.name_b): r.distance for r in jobs.boat_encounters(spark, data_dir).collect()}
    want = encounters_by_loop(fixes)
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_late_and_equal_fixes(spark):
    """Made-up fixes: late ones, several with one time, long gaps, a boat that is only at one instant, times before zero."""
    rng = random.Random(2)
    rows = [(f"b{rng.randrange(5)}", float(rng.choice([600 * rng.randrange(-3, 60), rng.uniform(-2000, 36000)])), i, rng.uniform(0, 12), rng.uniform(0, 12))
            for i in range(150)] + [("once", 1200.0, 999, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "name string, t double, arr long, x double, y double")
    got = {(r.instant, r.name_a, r.name_b): r.distance for r in encounters.boat_encounters(df).collect()}
    assert got == pytest.approx(encounters_by_loop(rows))
