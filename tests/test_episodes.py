"""Episodes and trips against a walk over the rows they are made of."""

from collections import defaultdict
from datetime import timedelta

import pytest

from corsia.plans import episodes, forecasting, ingest, traffic
from corsia.plans.common import table


def _runs(rows, key, start, end, gap):
    """Lists of rows of one key that start at most ``gap`` after the one before ended."""
    runs = []
    for row in sorted(rows, key=lambda r: (key(r), start(r))):
        if not runs or key(runs[-1][-1]) != key(row) or start(row) - end(runs[-1][-1]) > gap:
            runs.append([])
        runs[-1].append(row)
    return runs


def test_episodes_gather_congested_windows(spark, odd_dir):
    gap = timedelta(minutes=90)
    found = {(r.zone_id, r.episode_start): r for r in episodes.congestion_episodes(spark, odd_dir, 5400).collect()}
    rain = {(r.zone_id, r.window_start): r.rain_mm for r in forecasting.attach_weather(spark, odd_dir).collect()}
    reports = ingest.incident_current_state(spark, odd_dir).collect()
    events = table(spark, odd_dir, "special_events").collect()
    runs = _runs(traffic.congestion_alerts(spark, odd_dir).collect(), lambda r: r.zone_id, lambda r: r.window_start, lambda r: r.window_end, gap)
    assert found and len(found) == len(runs)
    for run in runs:
        zone, start, end = run[0].zone_id, run[0].window_start, run[-1].window_end
        got, status = found[zone, start], lambda r: (r.status or "").strip().lower()
        assert (got.episode_end, got.windows, got.min_speed) == (end, len(run), min(r.avg_speed for r in run))
        assert got.alert_level == ("severe" if any(r.alert_level == "severe" for r in run) else "moderate")
        assert got.incidents == sum(r.zone_id == zone and r.reported_at is not None and r.reported_at < end and status(r) != "rejected"
                                    and not (status(r) == "resolved" and r.updated_at is not None and r.updated_at <= start) for r in reports)
        assert got.events == len({e.event_id for e in events if e.zone_id == zone and e.starts_at < end and (e.ends_at is None or e.ends_at > start)
                                  and (e.ends_at is None or e.ends_at >= e.starts_at)})
        assert got.max_rain_mm == max((v for r in run if (v := rain[zone, r.window_start]) is not None), default=None)


def test_trips_end_when_a_phone_falls_silent(spark, odd_dir):
    rows = [r for r in ingest.parse_device_messages(spark, odd_dir).collect() if r.feed == "mobile" and r.zone_id is not None]
    want = defaultdict(list)
    for run in _runs(rows, lambda r: r.device_id, lambda r: r.ts, lambda r: r.ts, timedelta(minutes=30)):
        if len(run) > 1:
            want[run[0].zone_id, run[-1].zone_id, run[0].ts.hour].append((run[0].device_id, (run[-1].ts - run[0].ts).total_seconds() / 60))
    found = {(r.origin_zone, r.destination_zone, r.hour): r for r in episodes.zone_trip_flows(spark, odd_dir).collect()}
    assert want and set(found) == set(want)
    for key, trips in want.items():
        got = found[key]
        assert (got.trips, got.devices) == (len(trips), len({d for d, _ in trips}))
        assert got.avg_minutes == pytest.approx(sum(m for _, m in trips) / len(trips))
