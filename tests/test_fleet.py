"""Fleet state jobs: upserts, as-of views and intervals agree with the snapshot."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tidewatch.operators.kinematics import with_arrival
from tidewatch.plans import jobs

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(repr, df.collect()))


def test_upsert_equals_snapshot(spark, data_dir, tmp_path):
    snapshot = jobs.fleet_snapshot(spark, data_dir)
    assert rows(jobs.fleet_state_upsert(spark, data_dir, str(tmp_path))) == rows(snapshot)


def test_upsert_ignores_order_and_repeats_of_batches(spark, data_dir, tmp_path):
    from tidewatch.operators import fleet
    feed = jobs.boat_feed(spark, data_dir)
    days = sorted(r[0] for r in feed.selectExpr("to_date(timestamp)").distinct().collect())
    half = len(days) // 2
    fleet.fleet_state_upsert(feed, str(tmp_path), days=days[half:])  # a later call goes on from the kept table
    out = fleet.fleet_state_upsert(feed, str(tmp_path), days=days[:half] + days[:1])
    assert rows(out) == rows(jobs.fleet_snapshot(spark, data_dir))


def test_damaged_state_is_an_error(spark, data_dir, tmp_path):
    (tmp_path / "bucket=3").mkdir()
    with pytest.raises(AnalysisException):
        jobs.fleet_state_upsert(spark, data_dir, str(tmp_path))


def test_as_of_after_the_end_equals_snapshot(spark, data_dir):
    late = dt.datetime(2030, 1, 1, tzinfo=UTC)
    cols = ["name", "type", "x", "y", "t", "colliding", "topic", "partition", "offset"]
    assert rows(jobs.fleet_as_of(spark, data_dir, late)) == rows(jobs.fleet_snapshot(spark, data_dir).select(*cols))
    early = jobs.fleet_as_of(spark, data_dir, dt.datetime(2026, 6, 2, tzinfo=UTC))
    assert early.count() <= jobs.fleet_snapshot(spark, data_dir).count()


def test_history_intervals_chain_per_boat(spark, data_dir):
    hist = jobs.fleet_history_intervals(spark, data_dir).collect()
    current = [r for r in hist if r.is_current]
    assert len(current) == jobs.fleet_snapshot(spark, data_dir).count()
    assert all((r.valid_to is None) == r.is_current for r in hist)
    assert all(r.valid_to is None or r.valid_to >= r.valid_from for r in hist)


def test_dashboard_colours(spark, data_dir):
    view = jobs.dashboard_fleet_view(spark, data_dir).collect()
    for r in view:
        expected = ("#FF0000" if r.colliding else "#00FF00" if r.type == "Sailboat"
                    else "#0000FF" if r.type == "speedboat" else "#9a9a9a")
        assert r.colour == expected


def test_groups_are_connected_components(spark, data_dir):
    groups = jobs.proximity_groups(spark, data_dir).collect()
    by_group = {}
    for r in groups:
        by_group.setdefault(r.group_id, []).append(r.name)
    for gid, members in by_group.items():
        assert gid == min(members) and len(members) >= 2
        assert all(r.group_size == len(by_group[r.group_id]) for r in groups)
