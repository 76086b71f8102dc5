"""Binned interval joins, joins with a frequent key, and group filters on the unrounded mean."""

import datetime as dt
import random

from corsia.operators.joins import count_overlapping, split_hot_keys
from corsia.operators.relational import group_having
from corsia.operators.traffic import alert_notifications
from corsia.plans import traffic
from corsia.plans.common import table
from tests.oracle import rows_of

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _hours(h):
    return None if h is None else START + dt.timedelta(hours=h)


def test_intervals_of_any_length_are_counted(spark):
    draw = random.Random(8)
    rows = [(draw.choice("ABC"), i, _hours(h := draw.uniform(0, 300)), _hours(h + draw.choice([0.1, 1, 40]))) for i in range(200)]
    rows.append(("A", 200, _hours(24), _hours(48)))
    events = [(draw.choice(["A", "B", None]), draw.randrange(40), _hours(h := draw.uniform(-5000, 400)),
               _hours(draw.choice([None, h - 3, h, h + 0.5, h + 24, h + 9000]))) for _ in range(80)]
    events += events[:5] + [("A", 90, _hours(48), _hours(60)), ("A", 91, _hours(0), _hours(24)), ("A", 92, None, _hours(50))]
    left = spark.createDataFrame(rows, "zone string, k long, start timestamp, stop timestamp")
    right = spark.createDataFrame(events, "z string, id long, since timestamp, until timestamp")
    want = {k: len({i for ez, i, s, e in events if ez == z and s is not None and (e is None or e >= s) and s < b and (e is None or e > a)})
            for z, k, a, b in rows}
    for bin_s in (3600, 86400, 10**9):
        found = count_overlapping(left, ["k"], "zone", "start", "stop", right, "z", "since", "until", "id", bin_s)
        assert {r.k: r.overlap_count for r in found.collect()} == want
    assert count_overlapping(left.limit(0), ["k"], "zone", "start", "stop", right, "z", "since", "until", "id").count() == 0


def test_a_frequent_key_is_joined_in_parts(spark):
    left = spark.createDataFrame([("hot", i) for i in range(1000)] + [("cold", 1), (None, 2)], "k string, v long")
    right = spark.createDataFrame([("hot", 7), ("hot", 8), ("cold", 9), ("none", 1)], "k string, w long")
    a, b = split_hot_keys(left, right, "k", ["v"], 100)
    sizes = [r["count"] for r in a.where("k = 'hot'").groupBy("_part").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200
    assert rows_of(a.join(b, ["k", "_part"]).select("k", "v", "w").collect()) == rows_of(left.join(right, "k").collect())


def test_alerts_matched_in_parts_reach_the_same_subscribers(spark, small_dir):
    # Every window raises an alert here, congested or not.
    alerts = traffic.windows(spark, small_dir).selectExpr("*", "if(reading_count > 1, 'severe', 'moderate') as alert_level")
    subscriptions = table(spark, small_dir, "alert_subscriptions")
    whole = rows_of(alert_notifications(alerts, subscriptions).collect())
    assert whole and rows_of(alert_notifications(alerts, subscriptions, alerts_per_part=1).collect()) == whole


def test_groups_are_kept_by_their_unrounded_mean(spark):
    rows = spark.createDataFrame([("over", 2800.002), ("over", 2800.002), ("at", 2800.0), ("under", 2799.999), ("none", None)], "g string, v double")
    names = {"count": "n", "mean": "mean", "max": "high", "min": "low"}
    assert group_having(rows, "g", "v", 2800.0, names).collect() == [("over", 2, 2800.0, 2800.002, 2800.002)]
