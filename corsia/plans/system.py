"""The whole traffic system as one job, from the raw messages to ranked zone windows and notifications."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corsia.functions.traffic import alert_level
from corsia.operators import devices as dv
from corsia.operators import traffic as tr
from corsia.plans.common import table
from corsia.plans.ingest import PARSE_DEVICE_MESSAGES_SQL
from corsia.plans.traffic import CLEAN_READINGS_SQL
from corsia.sources.streams import read_table_stream
from corsia.streaming.system import SystemTables, start_traffic_system
from corsia.streaming.windows import alerts_of
from corsia.workspace import landed_version, store_dir, use_utc

_RUNNING = threading.RLock()


def system_tables(spark: SparkSession, data_dir: str) -> SystemTables:
    """Where the system keeps its rows; batches are counted anew when a landed file was replaced."""
    versions = [landed_version(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("sensor_readings", "device_messages")]
    return SystemTables(store_dir(spark, "traffic_system", data_dir), "-".join(versions))


def run_traffic_system(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> SystemTables:
    """Run the system over everything landed since its last run."""
    use_utc(spark)
    tables = system_tables(spark, data_dir)
    readings = read_table_stream(spark, data_dir, "sensor_readings", tr.READING_SCHEMA, files_per_batch)
    messages = read_table_stream(spark, data_dir, "device_messages", dv.MESSAGE_SCHEMA, files_per_batch)
    with _RUNNING:
        start_traffic_system(spark, readings, messages, lambda: table(spark, data_dir, "sensor_updates"),
                             lambda: table(spark, data_dir, "alert_subscriptions"), tables, f"{tables.base}/checkpoint/{tables.landed}").awaitTermination()
    return tables


def traffic_system_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone window with its index, its rank among the zones, its alert and how many notifications that gives.

    Windows that are still open stand as they would if they closed now.
    """
    windows = run_traffic_system(spark, data_dir).windows.windows(spark)
    told = (tr.alert_notifications(alerts_of(windows), table(spark, data_dir, "alert_subscriptions"))
            .groupBy("zone_id", "window_start").agg(F.count("*").alias("notified")))
    order = Window.partitionBy("window_start").orderBy(F.col("congestion_index").desc_nulls_last(), "zone_id")  # one row for each zone
    return (tr.with_congestion_index(windows, table(spark, data_dir, "zones")).join(told, ["zone_id", "window_start"], "left")
            .select("zone_id", "window_start", "window_end", F.col("reading_count").alias("obs_count"), "avg_speed", "total_vehicles", "speed_stddev",
                    "congestion_index", F.when(F.col("congestion_index").isNotNull(), F.row_number().over(order)).alias("congestion_rank"),
                    alert_level().alias("alert_level"), F.coalesce("notified", F.lit(0)).cast("long").alias("notified")))


# Expected result, as DuckDB SQL.
TRAFFIC_SYSTEM_STREAM_SQL = f"""
WITH readings AS ({CLEAN_READINGS_SQL} SELECT * FROM clean),
positions AS ({PARSE_DEVICE_MESSAGES_SQL}),
seen AS (
  SELECT zone_id, "timestamp" AS ts, avg_speed_kmh AS speed, vehicle_count, received_at FROM readings
  UNION ALL
  SELECT zone_id, ts, speed_kmh, NULL, received_at FROM positions
  WHERE speed_kmh IS NOT NULL AND NOT (feed = 'mobile' AND coalesce(mode IN ('walk', 'bike'), false))
), placed AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM seen WHERE zone_id IS NOT NULL
), windows AS (
  SELECT zone_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS obs_count, avg(speed) AS avg_speed,
         sum(vehicle_count)::BIGINT AS total_vehicles, stddev_samp(speed) AS speed_stddev
  FROM placed WHERE received_at <= window_start + INTERVAL 15 MINUTE GROUP BY ALL
), indexed AS (
  SELECT w.*, CASE WHEN avg_speed <> 0 THEN 1 - avg_speed / nullif(z.free_flow_kmh, 0) * (1 + coalesce(speed_stddev, 0) / avg_speed) END AS congestion_index,
         CASE WHEN avg_speed < 20 AND speed_stddev > 10 THEN CASE WHEN avg_speed < 10 THEN 'severe' ELSE 'moderate' END END AS alert_level
  FROM windows w LEFT JOIN zones z USING (zone_id)
), told AS (
  SELECT zone_id, window_start, count(*) AS notified FROM (
    SELECT DISTINCT i.zone_id, i.window_start, s.subscriber_id, s.channel
    FROM indexed i JOIN alert_subscriptions s ON s.zone_id = i.zone_id AND s.created_at <= i.window_end
     AND (s.cancelled_at IS NULL OR s.cancelled_at > i.window_end)
    WHERE i.alert_level IS NOT NULL AND (lower(trim(s.min_level)) = 'moderate' OR (lower(trim(s.min_level)) = 'severe' AND i.alert_level = 'severe')))
  GROUP BY ALL
)
SELECT zone_id, window_start, window_end, obs_count, avg_speed, total_vehicles, speed_stddev, congestion_index,
       CASE WHEN congestion_index IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY window_start ORDER BY congestion_index DESC NULLS LAST, zone_id) AS INTEGER) END AS congestion_rank,
       alert_level, coalesce(notified, 0) AS notified
FROM indexed LEFT JOIN told USING (zone_id, window_start)"""
