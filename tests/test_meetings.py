"""How many pairs the as-of join looks at, and that its two forms agree."""

import random

from test_proximity import fleet_frame
from tidewatch.operators import proximity
from tidewatch.session import materialize


def test_near_positions_are_found_with_one_shuffle(spark):
    """Made-up fleet with a busy boat, boats that fall silent and far positions: both forms of the join find the same pairs."""
    rng = random.Random(5)
    rows = [(rng.choice(["busy", f"b{rng.randrange(30)}"]), rng.uniform(-400, 400), rng.uniform(-40, 40)) for _ in range(1500)]
    rows[3:3] = [("silent", 0.0, 0.0), ("far", 1e300, 0.0), ("far too", 1e300, 0.0)]
    fleet = materialize(proximity.validity(fleet_frame(spark, rows)))
    found = proximity.close_meetings(fleet, 10.0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    pairs = lambda df: sorted((r.a_arr.offset, r.b_arr.offset, r.a_nxt, r.b_name, r.distance) for r in df.collect())
    assert len(pairs(found)) > 100 and pairs(found) == pairs(proximity.close_meetings(fleet, 10.0, wide=True))


def test_search_for_the_nearest_boat_widens_steadily(spark, monkeypatch):
    """Made-up boats 50 apart: most reports find one within 160, so few are left to look further."""
    radii = []
    original = proximity.matches
    monkeypatch.setattr(proximity, "matches", lambda fleet, radius, probes, **how: radii.append(radius) or original(fleet, radius, probes, **how))
    rows = [(f"b{i}", 50.0 * i + (0 if i % 3 else 45), 0.0) for i in range(200)]
    near = proximity.nearest_distance(fleet_frame(spark, rows))
    assert radii[:3] == [10.0, 40.0, 160.0] and near.where("distance is null").count() == 1
