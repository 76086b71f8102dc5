"""The whole traffic system against its expected result, in one batch and in many."""

import glob
import os

import pytest

from corsia.operators import traffic as tr
from corsia.plans import system
from corsia.plans.common import table
from tests.oracle import assert_matches

TOPICS = ("sensor_readings", "device_messages")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(system.traffic_system_stream(spark, data), system.TRAFFIC_SYSTEM_STREAM_SQL, data)


def test_batches_stops_and_repeats_change_nothing(spark, small_dir, scratch):
    for name in ("sensor_updates", "zones", "alert_subscriptions"):
        table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    parts = {name: table(spark, small_dir, name).repartition(5).persist() for name in TOPICS}

    def land(*shares):
        for name, rows in parts.items():
            for share in shares:
                rows.where(f"pmod(xxhash64(received_at), 5) = {share}").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    land(3, 0, 4)
    tables = system.run_traffic_system(spark, scratch, 1)
    # What a stop leaves behind after a batch was written and before that was noted: it runs again.
    last = max(glob.glob(f"{tables.base}/checkpoint/*/commits/[0-9]*"), key=lambda p: int(p.rsplit("/", 1)[1]))
    for path in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        os.path.exists(path) and os.remove(path)
    land(1, 2, 3)  # the last of them for the second time
    system.run_traffic_system(spark, scratch, 2)
    assert_matches(system.traffic_system_stream(spark, scratch), system.TRAFFIC_SYSTEM_STREAM_SQL, small_dir)

    told = spark.read.parquet(tables.notifications) if glob.glob(f"{tables.notifications}/day=*") else None
    assert told is None or told.count() == told.distinct().count()
    finished = tables.windows.windows(spark).where("final")
    newest = {r.zone_id: r.last for r in finished.groupBy("zone_id").agg({"window_start": "max"}).toDF("zone_id", "last").collect()}
    assert newest and {r.zone_id: r.window_start for r in tables.zone_state(spark).collect()} == newest
    assert spark.read.parquet(f"{tables.base}/raw_readings").count() == table(spark, scratch, "sensor_readings").count()


def test_steps_after_the_archive_read_the_archived_rows(spark, small_dir, scratch, monkeypatch):
    for name in ("sensor_updates", "zones", "alert_subscriptions", *TOPICS):
        table(spark, small_dir, name).limit(500).write.parquet(f"{scratch}/{name}.parquet")
    read, check = [], tr.with_rejection_reason
    monkeypatch.setattr(tr, "with_rejection_reason", lambda rows, registry: read.extend(rows.inputFiles()) or check(rows, registry))
    system.run_traffic_system(spark, scratch)
    assert read and all("/raw_readings/" in path for path in read)


def test_a_subscriber_is_told_once(spark, scratch):
    from corsia.streaming.system import NOTIFICATION_KEYS
    from corsia.operators.stores import append_new_rows, read_if_exists
    from corsia.functions.time import utc_date

    alerts = spark.sql("SELECT 'Z' AS zone_id, timestamp'2025-03-03 08:00:00' AS window_start, timestamp'2025-03-03 08:05:00' AS window_end, 'severe' AS alert_level")
    # Made-up subscriptions: one is repeated, one was cancelled before the alert.
    rows = spark.sql("SELECT * FROM VALUES (1L, 'sms', null), (1L, 'sms', null), (1L, 'mail', null), (2L, 'sms', timestamp'2025-03-02') AS t(subscriber_id, channel, cancelled_at)")
    subs = rows.selectExpr("*", "'Z' AS zone_id", "' Severe' AS min_level", "timestamp'2025-01-01' AS created_at")
    told = lambda found: tr.alert_notifications(found, subs).withColumn("day", utc_date("window_start"))
    for found in (alerts.limit(0), alerts, alerts):
        append_new_rows(spark, told(found), f"{scratch}/told", NOTIFICATION_KEYS, ["day"])
    assert sorted(r.channel for r in read_if_exists(spark, f"{scratch}/told").collect()) == ["mail", "sms"]
