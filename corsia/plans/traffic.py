"""Traffic jobs over clean sensor readings: windows, alerts, indexes, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.functions.time import add_seconds, utc_date, utc_instant
from corsia.operators import traffic as tr
from corsia.operators.window_sums import summed_windows
from corsia.plans.common import table

NOW = "2025-03-17T00:00:00Z"


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean reading archive: valid, deduplicated, zoned and partitioned by day.

    The ingestion stream is brought up to date first; it only processes what
    landed since its last run, so downstream jobs read one shared table instead
    of validating and deduplicating the raw feed again.
    """
    from corsia.plans.ingest import ingest_sensor_readings

    return ingest_sensor_readings(spark, data_dir)


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows computed in one batch job from the raw feed."""
    return tr.clean_readings(table(spark, data_dir, "sensor_readings"),
                             table(spark, data_dir, "sensor_updates"))


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All zone windows, added up from the sums that ingestion keeps; the readings are not read again."""
    from corsia.plans.windows_stream import run_window_stream

    return summed_windows(run_window_stream(spark, data_dir).sums(spark), "every")


def windows_between(spark: SparkSession, data_dir: str, start: Column, end: Column) -> DataFrame:
    """Complete zone windows of the days from ``start`` to ``end``; the archive's other days are not read."""
    return tr.zone_window_stats(clean(spark, data_dir).where(F.col("day").between(utc_date(start), utc_date(end))))


def indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.with_congestion_index(windows(spark, data_dir), table(spark, data_dir, "zones"))


def flatten_sensor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.flatten_sensor_documents(table(spark, data_dir, "sensor_readings"))


def assign_reading_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.assign_reading_zone(table(spark, data_dir, "sensor_readings"),
                                  table(spark, data_dir, "sensor_updates"))


def zone_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows(spark, data_dir)


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.congestion_alerts(windows(spark, data_dir))


def congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexed(spark, data_dir).select("zone_id", "window_start", "avg_speed", "speed_stddev",
                                           "free_flow_kmh", "congestion_index")


def zone_congestion_ranking(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return tr.rank_zones(indexed(spark, data_dir), k)


def active_alerts(spark: SparkSession, data_dir: str, now: str = NOW,
                  max_age_s: int = 900) -> DataFrame:
    at = utc_instant(now)
    recent = windows_between(spark, data_dir, add_seconds(at, -max_age_s - 300), at)
    current = tr.current_zone_state(tr.with_congestion_index(recent, table(spark, data_dir, "zones")), at)
    return tr.active_alerts(current, at, max_age_s)


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.alert_notifications(congestion_alerts(spark, data_dir),
                                  table(spark, data_dir, "alert_subscriptions"))


def zone_history(spark: SparkSession, data_dir: str, zone: str = "ZN-01",
                 start: str = "2025-03-03T00:00:00Z", end: str = NOW) -> DataFrame:
    first, last = utc_instant(start), utc_instant(end)
    return tr.zone_history(windows_between(spark, data_dir, first, add_seconds(last, 300)), zone, first, last)


def traffic_patterns_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_patterns(clean(spark, data_dir))


def seasonal_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.seasonal_profile(clean(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.speed_quantiles(clean(spark, data_dir))


def vehicle_count_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).agg(F.max("vehicle_count").alias("max_vehicle_count"))


def vehicle_count_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    from corsia.operators.aggregates import global_mean

    return global_mean(clean(spark, data_dir), "vehicle_count")


def distinct_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    from corsia.operators.aggregates import distinct_values

    return distinct_values(clean(spark, data_dir), "sensor_id")


def count_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    from corsia.operators.aggregates import distinct_per_scope

    return distinct_per_scope(clean(spark, data_dir), "day", "sensor_id", "sensors")


# Expected results as DuckDB SQL, starting from the clean reading table.
CLEAN_READINGS_SQL = """
WITH reg AS (
  SELECT DISTINCT upper(trim(sensor_id)) AS sensor_id, updated_at, zone_id FROM sensor_updates
), known AS (SELECT DISTINCT sensor_id FROM reg),
delivered AS (
  SELECT upper(trim(r.sensor_id)) AS sensor_id, r."timestamp" AS ts, r.location, r.measurements,
         r.received_at,
         epoch_us(r.received_at) * 8 + (r.location IS NULL)::BIGINT * 4
           + (r.measurements.vehicle_count IS NULL)::BIGINT * 2
           + (r.measurements.occupancy_percentage IS NULL)::BIGINT AS delivery_order
  FROM sensor_readings r
  WHERE r."timestamp" IS NOT NULL
    AND r."timestamp" >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
    AND r."timestamp" <= r.received_at
    AND upper(trim(r.sensor_id)) IN (SELECT sensor_id FROM known)
    AND r.measurements.avg_speed_kmh BETWEEN 0 AND 200
    AND (r.measurements.occupancy_percentage IS NULL
         OR r.measurements.occupancy_percentage BETWEEN 0 AND 100)
), first_delivery AS (
  SELECT sensor_id, ts, min(received_at) AS received_at,
         arg_min_null(location, delivery_order) AS location,
         arg_min_null(measurements, delivery_order) AS m
  FROM delivered GROUP BY sensor_id, ts
), clean AS (
  SELECT f.sensor_id, f.ts AS "timestamp",
         (SELECT g.zone_id FROM reg g WHERE g.sensor_id = f.sensor_id AND g.updated_at <= f.ts
          ORDER BY g.updated_at DESC LIMIT 1) AS zone_id,
         f.location.lat AS lat, f.location.lon AS lon, f.m.vehicle_count AS vehicle_count,
         f.m.avg_speed_kmh AS avg_speed_kmh, f.m.occupancy_percentage AS occupancy_percentage,
         f.received_at, CAST(timezone('UTC', f.ts) AS DATE) AS day
  FROM first_delivery f
)"""

WINDOWS_SQL = CLEAN_READINGS_SQL + """, windows AS (
  SELECT zone_id, time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00')
           AS window_start,
         count(*) AS reading_count, avg(avg_speed_kmh) AS avg_speed,
         sum(vehicle_count)::BIGINT AS total_vehicles, stddev_samp(avg_speed_kmh) AS speed_stddev
  FROM clean WHERE zone_id IS NOT NULL GROUP BY ALL
), zone_windows AS (
  SELECT zone_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, reading_count,
         avg_speed, total_vehicles, speed_stddev FROM windows
)"""

ZONE_WINDOW_STATS_SQL = WINDOWS_SQL + "\nSELECT * FROM zone_windows"

CONGESTION_ALERTS_SQL = WINDOWS_SQL + """
SELECT zone_id, window_start, window_end, avg_speed, speed_stddev,
       CASE WHEN avg_speed < 10 THEN 'severe' ELSE 'moderate' END AS alert_level
FROM zone_windows WHERE avg_speed < 20 AND speed_stddev > 10"""

INDEXED_SQL = WINDOWS_SQL + """, indexed AS (
  SELECT w.*, z.free_flow_kmh,
         CASE WHEN w.avg_speed <> 0 THEN
           1 - (w.avg_speed / nullif(z.free_flow_kmh, 0))
               * (1 + coalesce(w.speed_stddev, 0) / w.avg_speed) END AS congestion_index
  FROM zone_windows w LEFT JOIN zones z USING (zone_id)
)"""

CONGESTION_INDEX_SQL = INDEXED_SQL + """
SELECT zone_id, window_start, avg_speed, speed_stddev, free_flow_kmh, congestion_index FROM indexed"""

ZONE_CONGESTION_RANKING_SQL = INDEXED_SQL + """
SELECT * FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
           ORDER BY congestion_index DESC, zone_id) AS INTEGER) AS rank, zone_id, congestion_index
  FROM indexed WHERE congestion_index IS NOT NULL) WHERE rank <= 5"""

CURRENT_STATE_SQL = INDEXED_SQL + """, current_state AS (
  SELECT zone_id, window_start, window_end, avg_speed, total_vehicles, speed_stddev,
         congestion_index,
         CASE WHEN avg_speed < 20 AND speed_stddev > 10 THEN
           CASE WHEN avg_speed < 10 THEN 'severe' ELSE 'moderate' END END AS alert_level
  FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY window_end DESC) AS rn
        FROM indexed WHERE window_end <= TIMESTAMPTZ '2025-03-17 00:00:00+00') WHERE rn = 1
)"""

CURRENT_ZONE_STATE_SQL = CURRENT_STATE_SQL + "\nSELECT * FROM current_state"

ACTIVE_ALERTS_SQL = CURRENT_STATE_SQL + """
SELECT zone_id, window_start, window_end, avg_speed, alert_level FROM current_state
WHERE alert_level IS NOT NULL
  AND window_end >= TIMESTAMPTZ '2025-03-17 00:00:00+00' - INTERVAL 15 MINUTE"""

ALERT_NOTIFICATIONS_SQL = WINDOWS_SQL + """, alerts AS (
  SELECT zone_id, window_start, window_end,
         CASE WHEN avg_speed < 10 THEN 'severe' ELSE 'moderate' END AS alert_level
  FROM zone_windows WHERE avg_speed < 20 AND speed_stddev > 10
)
SELECT DISTINCT s.subscriber_id, a.zone_id, a.window_start, s.channel, a.alert_level
FROM alerts a JOIN alert_subscriptions s ON s.zone_id = a.zone_id
 AND s.created_at <= a.window_end AND (s.cancelled_at IS NULL OR s.cancelled_at > a.window_end)
 AND (lower(trim(s.min_level)) = 'moderate'
      OR (lower(trim(s.min_level)) = 'severe' AND a.alert_level = 'severe'))"""

ZONE_HISTORY_SQL = WINDOWS_SQL + """
SELECT * FROM zone_windows WHERE zone_id = 'ZN-01'
  AND window_start >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
  AND window_start < TIMESTAMPTZ '2025-03-17 00:00:00+00'"""

HOURLY_ZONE_ROLLUP_SQL = CLEAN_READINGS_SQL + """
SELECT zone_id, time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00')
         AS hour_start,
       count(*) AS reading_count, avg(avg_speed_kmh) AS avg_speed,
       sum(vehicle_count)::BIGINT AS total_vehicles,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, "timestamp",
                                  TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS window_count
FROM clean WHERE zone_id IS NOT NULL GROUP BY ALL"""

TRAFFIC_PATTERNS_SQL = CLEAN_READINGS_SQL + """
SELECT zone_id, CAST(isodow(timezone('UTC', "timestamp")) - 1 AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       count(*) AS reading_count, avg(avg_speed_kmh) AS avg_speed,
       avg(vehicle_count) AS avg_vehicles, count(DISTINCT day) AS day_count
FROM clean WHERE zone_id IS NOT NULL GROUP BY ALL"""

SEASONAL_ZONE_PROFILE_SQL = CLEAN_READINGS_SQL + """
SELECT zone_id, CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CASE WHEN isodow(timezone('UTC', "timestamp")) >= 6 THEN 'weekend' ELSE 'weekday' END
         AS day_type,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       count(*) AS reading_count, avg(avg_speed_kmh) AS avg_speed
FROM clean WHERE zone_id IS NOT NULL GROUP BY ALL"""

VEHICLE_COUNT_MAX_SQL = CLEAN_READINGS_SQL + """
SELECT max(vehicle_count) AS max_vehicle_count FROM clean"""

VEHICLE_COUNT_MEAN_SQL = CLEAN_READINGS_SQL + """
SELECT CAST(sum(vehicle_count) AS DECIMAL(38,0)) AS total, count(vehicle_count) AS n,
       sum(vehicle_count) / nullif(count(vehicle_count), 0) AS mean FROM clean"""

DISTINCT_REPORTING_SENSORS_SQL = CLEAN_READINGS_SQL + "\nSELECT DISTINCT sensor_id FROM clean"

COUNT_DISTINCT_SENSORS_SQL = CLEAN_READINGS_SQL + """
SELECT day, count(DISTINCT sensor_id) AS sensors FROM clean GROUP BY day
UNION ALL SELECT NULL, count(DISTINCT sensor_id) FROM clean"""

ASSIGN_READING_ZONE_SQL = """
WITH reg AS (
  SELECT DISTINCT upper(trim(sensor_id)) AS sensor_id, updated_at, zone_id FROM sensor_updates
), k AS (
  SELECT DISTINCT upper(trim(sensor_id)) AS sensor_id, "timestamp" FROM sensor_readings
  WHERE "timestamp" IS NOT NULL
)
SELECT k.sensor_id, k."timestamp",
       (SELECT g.zone_id FROM reg g WHERE g.sensor_id = k.sensor_id AND g.updated_at <= k."timestamp"
        ORDER BY g.updated_at DESC LIMIT 1) AS zone_id
FROM k"""

FLATTEN_SENSOR_DOCUMENTS_SQL = """
SELECT sensor_id, "timestamp", location.lat AS lat, location.lon AS lon,
       measurements.vehicle_count AS vehicle_count, measurements.avg_speed_kmh AS vehicle_speed,
       measurements.occupancy_percentage AS occupancy_percentage, received_at
FROM sensor_readings"""


def sensor_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery quality per sensor: what arrives, what is rejected and why, what repeats or is late."""
    checked = tr.with_rejection_reason(table(spark, data_dir, "sensor_readings"),
                                       table(spark, data_dir, "sensor_updates"))
    return tr.feed_health(checked).select(
        "sensor_id", "delivered", "valid", "bad_timestamp", "unknown_sensor", "bad_speed",
        "bad_occupancy", "redelivered", "late", "last_valid_timestamp")


SENSOR_FEED_HEALTH_SQL = """
WITH known AS (SELECT DISTINCT upper(trim(sensor_id)) AS k FROM sensor_updates),
c AS (
  SELECT upper(trim(sensor_id)) AS sensor_id, "timestamp", received_at,
    CASE WHEN "timestamp" IS NULL OR "timestamp" < TIMESTAMPTZ '2020-01-01 00:00:00+00'
              OR "timestamp" > received_at THEN 'bad_timestamp'
         WHEN upper(trim(sensor_id)) NOT IN (SELECT k FROM known) THEN 'unknown_sensor'
         WHEN measurements.avg_speed_kmh IS NULL
              OR NOT (measurements.avg_speed_kmh BETWEEN 0 AND 200) THEN 'bad_speed'
         WHEN measurements.occupancy_percentage IS NOT NULL
              AND NOT (measurements.occupancy_percentage BETWEEN 0 AND 100) THEN 'bad_occupancy'
    END AS reason
  FROM sensor_readings
)
SELECT sensor_id, count(*) AS delivered, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE reason = 'unknown_sensor') AS unknown_sensor,
       count(*) FILTER (WHERE reason = 'bad_speed') AS bad_speed,
       count(*) FILTER (WHERE reason = 'bad_occupancy') AS bad_occupancy,
       count(*) FILTER (WHERE reason IS NULL)
         - count(DISTINCT CASE WHEN reason IS NULL THEN "timestamp" END) AS redelivered,
       count(*) FILTER (WHERE reason IS NULL AND epoch_us(received_at) - epoch_us("timestamp") > 600000000)
         AS late,
       max(CASE WHEN reason IS NULL THEN "timestamp" END) AS last_valid_timestamp
FROM c GROUP BY sensor_id"""
