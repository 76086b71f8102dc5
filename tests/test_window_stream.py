"""The window state against the expected windows, for any order and number of landed files."""

import datetime as dt
import glob
import os
import random

import pytest

from corsia.plans import ingest, windows_stream
from corsia.plans.common import table
from corsia.streaming.windows import WindowTables, add_batch
from tests.oracle import assert_matches


def _land(spark, source, target, order, files=9):
    """Deal the readings of ``source`` over files that are read in ``order``; neighbours need not be close in time."""
    rows = table(spark, source, "sensor_readings").toPandas().sample(frac=1, random_state=5)
    schema = table(spark, source, "sensor_readings").schema
    table(spark, source, "sensor_updates").write.mode("ignore").parquet(f"{target}/sensor_updates.parquet")
    for at, part in enumerate(order):
        # Every reading is in one file, and the first file comes again at the end, as re-deliveries do.
        piece = spark.createDataFrame(rows.iloc[part % files::files], schema).coalesce(1)
        piece.write.mode("append").parquet(f"{target}/sensor_readings.parquet")
        for name in glob.glob(f"{target}/sensor_readings.parquet/*.parquet"):
            if os.path.getmtime(name) > 1_700_001_000:
                os.utime(name, (1_700_000_000 + at, 1_700_000_000 + at))


@pytest.mark.parametrize("seed,batch", [(1, 2), (2, 100)])
def test_windows_do_not_depend_on_file_order_or_batches(spark, small_dir, scratch, seed, batch):
    order = list(range(9))
    random.Random(seed).shuffle(order)
    _land(spark, small_dir, scratch, order[:5])
    ingest.run_sensor_ingest(spark, scratch, batch)
    # What a crash leaves behind after a batch was written and before that was noted: it runs again.
    checkpoint = ingest.sensor_ingest_paths(spark, scratch)["checkpoint"]
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(p.rsplit("/", 1)[1]))
    for path in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        os.path.exists(path) and os.remove(path)
    _land(spark, small_dir, scratch, [*order[5:], order[0]])
    ingest.run_sensor_ingest(spark, scratch, batch)
    assert_matches(windows_stream.zone_traffic_stream(spark, scratch), windows_stream.ZONE_TRAFFIC_STREAM_SQL, small_dir)
    assert_matches(windows_stream.congestion_alert_stream(spark, scratch), windows_stream.CONGESTION_ALERT_STREAM_SQL, small_dir)


def _at(text):
    return dt.datetime.fromisoformat(f"2025-03-03T{text}").replace(tzinfo=dt.timezone.utc)


CHANGE = "zone_id string, timestamp timestamp, avg_speed_kmh double, vehicle_count long, received_at timestamp, known_since timestamp"


def test_late_readings_do_not_count_and_alerts_are_taken_back(spark, scratch):
    tables = WindowTables(scratch, "made-up")
    state = lambda: {(r.zone_id, r.window_start.minute): (r.reading_count, r.avg_speed, r.final) for r in tables.windows(spark).collect()}
    add = lambda batch, *rows: add_batch(spark, spark.createDataFrame(rows, CHANGE), tables, batch)
    add(0, ("Z", _at("08:01:00"), 30.0, 1, _at("08:01:01"), None), ("Z", _at("08:02:00"), 5.0, 1, _at("08:15:01"), None),
        ("Y", _at("08:05:00"), 2.0, 1, _at("08:05:01"), None), ("Y", _at("08:06:00"), 20.0, None, _at("08:06:01"), None))
    assert state() == {("Z", 0): (1, 30.0, True), ("Y", 5): (2, 11.0, False)} and tables.alerts(spark).count() == 0
    # Nothing new in window Y, but its time is up.
    add(1, ("Z", _at("08:20:00"), 30.0, 1, _at("08:20:01"), None))
    assert state()[("Y", 5)] == (2, 11.0, True)
    assert [(r.zone_id, r.alert_level) for r in tables.alerts(spark).collect()] == [("Y", "moderate")]
    # An older file: a reading that had arrived in time, and an earlier delivery of the late one.
    add(2, ("Y", _at("08:07:00"), 80.0, 1, _at("08:07:01"), None), ("Z", _at("08:02:00"), 5.0, 1, _at("08:14:59"), _at("08:15:01")),
        ("Z", _at("08:01:00"), 30.0, 1, _at("08:01:00"), _at("08:01:01")))
    assert state() == {("Z", 0): (2, 17.5, True), ("Y", 5): (3, 34.0, True), ("Z", 20): (1, 30.0, False)}
    assert [r.zone_id for r in tables.alerts(spark).collect()] == ["Z"]
    add(3)
    assert len(state()) == 3


def test_two_stream_jobs_run_at_once(spark, odd_dir):
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(2) as pool:
        counts = [pool.submit(lambda job=job: job(spark, odd_dir).count()) for job in
                  (windows_stream.zone_traffic_stream, windows_stream.congestion_alert_stream)]
        assert all(c.result() > 0 for c in counts)
