"""The window and alert tables that sensor ingestion keeps up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corsia.operators.traffic import WINDOW_COLUMNS
from corsia.plans.ingest import run_sensor_ingest, window_tables
from corsia.streaming.windows import WindowTables, alerts_of


def run_window_stream(spark: SparkSession, data_dir: str) -> WindowTables:
    """Bring the window state up to date with everything landed so far."""
    run_sensor_ingest(spark, data_dir)
    return window_tables(spark, data_dir)


def zone_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone window over the readings that arrived in time: final ones, and open ones as they are now."""
    return run_window_stream(spark, data_dir).windows(spark).select(*WINDOW_COLUMNS)


def congestion_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published alerts, plus those that windows still open would give if they closed now."""
    tables = run_window_stream(spark, data_dir)
    return tables.alerts(spark).unionByName(alerts_of(tables.windows(spark).where("not final")))


def _stream_sql() -> str:
    from corsia.plans.traffic import CLEAN_READINGS_SQL

    return CLEAN_READINGS_SQL + """, counted AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00')
              AS window_start FROM clean WHERE zone_id IS NOT NULL
), stream_windows AS (
  SELECT zone_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
         count(*) AS reading_count, avg(avg_speed_kmh) AS avg_speed,
         sum(vehicle_count)::BIGINT AS total_vehicles, stddev_samp(avg_speed_kmh) AS speed_stddev
  FROM counted WHERE received_at <= window_start + INTERVAL 15 MINUTE GROUP BY zone_id, window_start
)"""


ZONE_TRAFFIC_STREAM_SQL = _stream_sql() + "\nSELECT * FROM stream_windows"

CONGESTION_ALERT_STREAM_SQL = _stream_sql() + """
SELECT zone_id, window_start, window_end, avg_speed, speed_stddev,
       CASE WHEN avg_speed < 10 THEN 'severe' ELSE 'moderate' END AS alert_level
FROM stream_windows WHERE avg_speed < 20 AND speed_stddev > 10"""
