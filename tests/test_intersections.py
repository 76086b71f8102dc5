"""Traffic at intersections and the plan of their lights."""

import math
import random

import pytest

from corsia.operators.nearby import EARTH_RADIUS_M, with_nearest
from corsia.plans import intersections
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(intersections.intersection_traffic, intersections.INTERSECTION_TRAFFIC_SQL),
                                     (intersections.signal_timing_plan, intersections.SIGNAL_TIMING_PLAN_SQL)], ids=["traffic", "plan"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_matches(job(spark, data), sql, data)


def _metres(a, b):
    """Great-circle distance by the angle between two vectors."""
    point = lambda p: (math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0])))
    return EARTH_RADIUS_M * 2 * math.asin(min(1, math.dist(point(a), point(b)) / 2))


def test_nearest_place_matches_all_pairs_at_the_equator_the_date_line_and_a_pole(spark):
    rnd = random.Random(3)
    near = lambda lat, lon, north, east: (lat + rnd.uniform(-north, north), (lon + rnd.uniform(-east, east) + 180) % 360 - 180)
    spots = [(0.0, 0.0, 0.004, 0.004), (45.1, 180.0, 0.004, 0.004), (89.998, 0.0, 0.0019, 180.0)]
    places = [(*near(*rnd.choice(spots)), n) for n in range(60)] + [(0.0, 0.0, 90), (0.0, 0.0, 70), (None, 1.0, 1), (0.0, 0.0, None), (91.0, 0.0, 2)]
    rows = [(i, *near(*rnd.choice(spots))) for i in range(300)] + [(900, None, 0.0), (901, float("nan"), 0.0), (902, 0.0, 181.0), (903, 0.0, 0.0)]
    got = with_nearest(spark.createDataFrame(rows, "id long, lat double, lon double"),
                       spark.createDataFrame(places, "lat double, lon double, name long"), "name", 200.0)
    want = {}
    for i, lat, lon in rows:
        if lat is not None and abs(lat) <= 90 and abs(lon) <= 180:
            found = [(_metres((lat, lon), p[:2]), p[2]) for p in places if None not in p and abs(p[0]) <= 90]
            if min(found)[0] <= 200:
                want[i] = min(found)[1]
    assert len(want) > 50 and want[903] == 70
    assert {r.id: r.name for r in got.collect()} == want


def test_green_follows_demand(spark):
    approaches = spark.createDataFrame([(1, 10, "A"), (1, 11, "B"), (1, 12, None), (2, 13, "C")], "node_id long, segment_id long, zone_id string")
    patterns = spark.createDataFrame([("A", 0, 8, 30.0), ("B", 0, 8, 10.0), ("A", 0, 9, -5.0), ("B", 0, 9, None)],
                                     "zone_id string, weekday int, hour int, avg_vehicles double")
    plan = {(r.segment_id, r.weekday, r.hour): r.green_share for r in intersections.green_shares(approaches, patterns, 0.3).collect()}
    assert len(plan) == 4 * 168
    assert [plan[s, 0, 8] for s in (10, 11, 12)] == pytest.approx([0.1 + 0.7 * 0.75, 0.1 + 0.7 * 0.25, 0.1])
    assert [plan[s, 0, 9] for s in (10, 11, 12)] == pytest.approx([1 / 3] * 3)
    assert plan[13, 6, 23] == pytest.approx(1)
    with pytest.raises(ValueError):
        intersections.green_shares(approaches, patterns, 1.5)
