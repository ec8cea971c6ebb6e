"""Voyages against a loop over each boat's reports, and bridge routes against the messages they relay."""

import json
import math

import pytest

from tidewatch.operators.bridge import Route, relay_routes
from tidewatch.plans import jobs


def test_voyages_equal_a_loop(spark, data_dir):
    reports = [r for f in (jobs.ingest_speedboats, jobs.ingest_sailboats) for r in f(spark, data_dir).collect()]
    hits = {(r.topic, r.partition, r.offset) for r in jobs.fleet_enrich_batch(spark, data_dir).where("colliding").collect()}
    boats, want = {}, {}
    for r in reports:
        boats.setdefault((r.topic, r.name), []).append(r)
    for key, rows in boats.items():
        rows.sort(key=lambda r: (r.t, r.ts, r.partition, r.offset))
        for before, r in zip([None, *rows], rows):
            if before is None or r.t - before.t > 21600:
                voyage = want[(*key, r.t)] = [r.t, r.x, r.y, r.x, r.y, 0, 0.0, 0]
            else:
                voyage[6] += math.hypot(r.x - before.x, r.y - before.y)
            voyage[0], voyage[3], voyage[4] = r.t, r.x, r.y
            voyage[5] += 1
            voyage[7] += (r.topic, r.partition, r.offset) in hits
    got = {tuple(r[:3]): list(r[3:]) for r in jobs.voyage_log(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_routes_number_their_messages(spark, data_dir):
    traffic = {(r.topic, r.partition, r.offset): r for r in jobs.topic_traffic(spark, data_dir).collect()}
    rows = jobs.topic_bridge_routes(spark, data_dir).collect()
    for route in ("fleet", "crew", "engine"):
        own = sorted((r for r in rows if r.route == route), key=lambda r: r.seq)
        order = [(traffic[r.topic, r.partition, r.offset].timestamp, r.topic, r.partition, r.offset) for r in own]
        assert order == sorted(order) and [r.seq for r in own] == list(range(1, len(own) + 1))
        for r in own:
            value = traffic[r.topic, r.partition, r.offset].value or b""
            assert r.payload == value if route == "fleet" else isinstance(json.loads(r.envelope)["value"], str)


@pytest.mark.parametrize("routes", [[], [Route("a", ["ops_alerts"])] * 2, [Route("a", [])], [Route("a", ["none"])],
                                    [Route("a", ["ops_alerts"], type="xml")]])
def test_bad_routes_are_refused(spark, data_dir, routes):
    with pytest.raises(ValueError):
        relay_routes(jobs.topic_traffic(spark, data_dir), routes)
