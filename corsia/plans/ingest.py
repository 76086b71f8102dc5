"""Ingestion jobs over the landed topics, run as streams until the input is consumed."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corsia.operators import devices as dv
from corsia.operators import traffic as tr
from corsia.operators import versions as vs
from corsia.operators.stores import append_new_rows
from corsia.plans.common import table
from corsia.sources.streams import read_table_stream
from corsia.streaming.ingest import with_earlier_deliveries
from corsia.streaming.windows import WindowTables
from corsia.workspace import landed_version, run_dir, store_dir, use_utc

CLEAN_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("zone_id", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("vehicle_count", T.LongType()),
    T.StructField("avg_speed_kmh", T.DoubleType()),
    T.StructField("occupancy_percentage", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("day", T.DateType())])

INCIDENT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()), T.StructField("version", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("reported_at", T.TimestampType()),
    T.StructField("zone_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("severity", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("description", T.StringType())])


# Jobs of one session that need the same archive take turns to bring it up to date.
_INGESTING = threading.RLock()


def _paths(spark: SparkSession, data_dir: str, job: str, name: str, archive: str) -> dict[str, str]:
    """Where an ingest stream keeps its rows.

    The archive is one for all time.  The checkpoint and the rejected rows belong to one
    version of the landed table: a replaced file is read from its start.
    """
    base = store_dir(spark, job, data_dir)
    version = landed_version(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    return {archive: f"{base}/{archive}"} | {k: f"{base}/{k}/{version}" for k in ("quarantine", "checkpoint")}


def sensor_ingest_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return _paths(spark, data_dir, "sensor_ingest", "sensor_readings", "archive")


def window_tables(spark: SparkSession, data_dir: str) -> WindowTables:
    """The window state that sensor ingestion keeps beside the archive."""
    landed = landed_version(spark, f"{data_dir.rstrip('/')}/sensor_readings.parquet")
    return WindowTables(f"{store_dir(spark, 'sensor_ingest', data_dir)}/zone_windows", landed)


def run_sensor_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> dict[str, str]:
    """Run the sensor ingestion stream over everything landed so far.

    What has piled up is one micro-batch: each batch compares its rows with the archived days that it touches, so
    cutting a backlog into many would shuffle these days as many times.  ``files_per_batch`` sets a limit all the same.
    """
    use_utc(spark)
    paths = sensor_ingest_paths(spark, data_dir)
    stream = read_table_stream(spark, data_dir, "sensor_readings", tr.READING_SCHEMA, files_per_batch)
    from corsia.streaming.ingest import start_sensor_ingest

    with _INGESTING:
        start_sensor_ingest(
            spark, stream, lambda: table(spark, data_dir, "sensor_updates"),
            paths["archive"], paths["quarantine"], paths["checkpoint"],
            windows=window_tables(spark, data_dir)).awaitTermination()
    return paths


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_sensor_ingest(spark, data_dir)
    rows = spark.read.schema(CLEAN_SCHEMA).parquet(paths["archive"])
    return with_earlier_deliveries(spark, rows, paths["archive"]).select(*tr.CLEAN_COLUMNS)


def quarantine_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_sensor_ingest(spark, data_dir)
    schema = ("sensor_id STRING, timestamp TIMESTAMP, received_at TIMESTAMP, reason STRING, "
              "batch_id BIGINT")
    return (spark.read.schema(schema).parquet(paths["quarantine"])
            .select("sensor_id", "timestamp", "received_at", "reason"))


def parse_sensor_messages(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Typed readings of a stream of JSON messages ``(payload, received_at)``, repeats included."""
    from corsia.streaming.ingest import start_sensor_decoding

    use_utc(spark)
    base = run_dir(spark, "sensor_messages")
    start_sensor_decoding(spark, messages, f"{base}/readings", f"{base}/rejected", f"{base}/checkpoint").awaitTermination()
    schema = ("sensor_id STRING, timestamp TIMESTAMP, lat DOUBLE, lon DOUBLE, vehicle_count BIGINT, "
              "avg_speed_kmh DOUBLE, occupancy_percentage DOUBLE, received_at TIMESTAMP, batch_id BIGINT")
    return spark.read.schema(schema).parquet(f"{base}/readings").drop("batch_id")


def run_device_ingest(spark: SparkSession, data_dir: str) -> dict[str, str]:
    from corsia.streaming.ingest import start_device_ingest

    use_utc(spark)
    paths = _paths(spark, data_dir, "device_ingest", "device_messages", "positions")
    stream = read_table_stream(spark, data_dir, "device_messages", dv.MESSAGE_SCHEMA)
    with _INGESTING:
        start_device_ingest(spark, stream, paths["positions"], paths["quarantine"],
                            paths["checkpoint"]).awaitTermination()
    return paths


POSITION_SCHEMA = ("feed STRING, device_id STRING, ts TIMESTAMP, lat DOUBLE, lon DOUBLE, "
                   "speed_kmh DOUBLE, zone_id STRING, line STRING, passengers BIGINT, mode STRING, "
                   "received_at TIMESTAMP, day DATE")


def parse_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_device_ingest(spark, data_dir)
    return spark.read.schema(POSITION_SCHEMA).parquet(paths["positions"]).select(*dv.POSITION_COLUMNS)


def quarantine_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_device_ingest(spark, data_dir)
    schema = ("topic STRING, msg_partition INT, msg_offset BIGINT, payload STRING, reason STRING, "
              "batch_id BIGINT")
    return (spark.read.schema(schema).parquet(paths["quarantine"])
            .select("topic", "msg_partition", "msg_offset", "payload", "reason"))


def archive_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from corsia.streaming.ingest import start_incident_archive

    use_utc(spark)
    paths = _paths(spark, data_dir, "incident_archive", "incident_reports", "archive")
    stream = read_table_stream(spark, data_dir, "incident_reports", INCIDENT_SCHEMA)
    with _INGESTING:
        start_incident_archive(spark, stream, paths["archive"], paths["checkpoint"]).awaitTermination()
    schema = T.StructType(INCIDENT_SCHEMA.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(paths["archive"])


def _merge_log(spark: SparkSession, data_dir: str, name: str, keys: list[str]) -> DataFrame:
    """Append the table's not-yet-seen versions to its change log and return the log."""
    changes = table(spark, data_dir, name).distinct()
    log = f"{store_dir(spark, name + '_log', data_dir)}/log"
    append_new_rows(spark, changes, log, keys)
    return spark.read.parquet(log)


def sensor_registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.registry_current(_merge_log(spark, data_dir, "sensor_updates", ["sensor_id", "updated_at"]))


def incident_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.incident_current(_merge_log(spark, data_dir, "incident_reports", ["report_id", "version"]))


def device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions archive of the device stream, brought up to date first."""
    return parse_device_messages(spark, data_dir)


def device_positions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows computed in one batch job from the raw messages."""
    return dv.device_positions(table(spark, data_dir, "device_messages"))


def unify_traffic_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    from corsia.plans.traffic import clean

    sensors = clean(spark, data_dir).select(
        F.lit("sensor").alias("feed"), F.col("sensor_id").alias("source_id"),
        F.col("timestamp").alias("ts"), "zone_id", F.col("avg_speed_kmh").alias("speed_kmh"),
        "vehicle_count", "lat", "lon")
    devices = device_positions(spark, data_dir).select(
        "feed", F.col("device_id").alias("source_id"), "ts", "zone_id", "speed_kmh", "lat", "lon")
    return sensors.unionByName(devices, allowMissingColumns=True)


def multi_feed_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from corsia.plans.traffic import clean

    sensors = clean(spark, data_dir).select(
        F.lit("sensor").alias("feed"), "timestamp", "zone_id",
        F.col("avg_speed_kmh").alias("speed_kmh"), F.lit(None).cast("string").alias("mode"))
    devices = device_positions(spark, data_dir).select(
        "feed", F.col("ts").alias("timestamp"), "zone_id", "speed_kmh", "mode")
    obs = (sensors.unionByName(devices)
           .where(F.col("zone_id").isNotNull() & F.col("speed_kmh").isNotNull()
                  & ~((F.col("feed") == "mobile") & F.coalesce(F.col("mode").isin("walk", "bike"),
                                                               F.lit(False)))))
    out = tr.window_aggregates(obs, 300, speed="speed_kmh", vehicles="speed_kmh",
                               keys=("zone_id", "feed"))
    return out.select("zone_id", "window_start", "feed", F.col("reading_count").alias("obs_count"),
                      "avg_speed", "speed_stddev")


def approx_active_devices(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct devices per zone, hour and feed from mergeable HLL sketches.

    Sketches combine per task, so a busy zone never gathers its device ids in
    one place, and hourly sketches can be unioned into longer spans later.
    """
    from corsia.functions.time import bucket_start

    pos = device_positions(spark, data_dir).where(F.col("zone_id").isNotNull())
    return (pos.groupBy("zone_id", bucket_start("ts", 3600).alias("hour_start"), "feed")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k))
                 .cast("double").alias("approx_devices")))


# Expected results, as DuckDB SQL.
def _clean_sql() -> str:
    from corsia.plans.traffic import CLEAN_READINGS_SQL

    return CLEAN_READINGS_SQL


INGEST_SENSOR_READINGS_SQL = _clean_sql() + "\nSELECT * FROM clean"

QUARANTINE_SENSOR_READINGS_SQL = """
WITH known AS (SELECT DISTINCT upper(trim(sensor_id)) AS k FROM sensor_updates)
SELECT sensor_id, "timestamp", received_at,
  CASE WHEN "timestamp" IS NULL OR "timestamp" < TIMESTAMPTZ '2020-01-01 00:00:00+00'
            OR "timestamp" > received_at THEN 'bad_timestamp'
       WHEN upper(trim(sensor_id)) NOT IN (SELECT k FROM known) THEN 'unknown_sensor'
       WHEN measurements.avg_speed_kmh IS NULL
            OR NOT (measurements.avg_speed_kmh BETWEEN 0 AND 200) THEN 'bad_speed'
       WHEN measurements.occupancy_percentage IS NOT NULL
            AND NOT (measurements.occupancy_percentage BETWEEN 0 AND 100) THEN 'bad_occupancy'
  END AS reason
FROM sensor_readings WHERE reason IS NOT NULL"""

SENSOR_REGISTRY_CURRENT_SQL = """
WITH u AS (SELECT DISTINCT * FROM sensor_updates)
SELECT sensor_id, max(updated_at) AS updated_at, arg_max(zone_id, updated_at) AS zone_id,
       arg_max(node_id, updated_at) AS node_id, arg_max(location.lat, updated_at) AS lat,
       arg_max(location.lon, updated_at) AS lon, arg_max(status, updated_at) AS status,
       arg_max(firmware, updated_at) AS firmware, count(DISTINCT updated_at) AS versions
FROM u GROUP BY sensor_id"""

INCIDENT_CURRENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM incident_reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY version DESC NULLS LAST,
           reported_at DESC NULLS LAST, updated_at DESC NULLS LAST, zone_id DESC NULLS LAST,
           category DESC NULLS LAST, severity DESC NULLS LAST, status DESC NULLS LAST,
           source DESC NULLS LAST, description DESC NULLS LAST) AS rn,
         count(DISTINCT version) OVER (PARTITION BY report_id) AS versions
  FROM r
), cur AS (
  SELECT report_id, version, reported_at, updated_at, zone_id, lower(trim(category)) AS category,
         severity, status, source, description, versions
  FROM ranked WHERE rn = 1
)"""

INCIDENT_CURRENT_STATE_SQL = INCIDENT_CURRENT_SQL + "\nSELECT * FROM cur"

ARCHIVE_INCIDENT_REPORTS_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', updated_at) AS DATE) AS day FROM incident_reports"""

DEVICE_CHECKED_SQL = """
WITH v AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid_json FROM device_messages
), m AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS js,
         CASE topic WHEN 'gps-tracking' THEN 'bus' WHEN 'mobile-app' THEN 'mobile' END AS feed
  FROM v
), f AS (
  SELECT topic, msg_partition, msg_offset, payload, received_at, feed, js,
    CASE WHEN js IS NOT NULL THEN CASE feed WHEN 'bus' THEN js->>'$.bus_id' ELSE js->>'$.user' END END
      AS device_id,
    CASE WHEN js IS NOT NULL THEN CASE feed WHEN 'bus' THEN TRY_CAST(trim(js->>'$.ts') AS TIMESTAMPTZ)
         ELSE epoch_ms(CASE WHEN TRY_CAST(trim(js->>'$.ts') AS BIGINT)
              BETWEEN -62135596800000 AND 253402300799999
              THEN TRY_CAST(trim(js->>'$.ts') AS BIGINT) END) END END AS ts,
    CASE WHEN js IS NOT NULL THEN TRY_CAST(trim(CASE feed WHEN 'bus' THEN js->>'$.lat'
         ELSE js->>'$.pos.lat' END) AS DOUBLE) END AS lat,
    CASE WHEN js IS NOT NULL THEN TRY_CAST(trim(CASE feed WHEN 'bus' THEN js->>'$.lon'
         ELSE js->>'$.pos.lon' END) AS DOUBLE) END AS lon,
    CASE WHEN js IS NOT NULL THEN TRY_CAST(trim(CASE feed WHEN 'bus' THEN js->>'$.speed_kmh'
         ELSE js->>'$.speed' END) AS DOUBLE) END AS speed_kmh,
    CASE WHEN js IS NOT NULL THEN js->>'$.zone' END AS zone_id,
    CASE WHEN js IS NOT NULL AND feed = 'bus' THEN js->>'$.line' END AS line,
    CASE WHEN js IS NOT NULL AND feed = 'bus' THEN TRY_CAST(trim(js->>'$.passengers') AS BIGINT) END
      AS passengers,
    CASE WHEN js IS NOT NULL AND feed = 'mobile' THEN js->>'$.mode' END AS mode
  FROM m
), checked AS (
  SELECT *, CASE WHEN feed IS NULL OR js IS NULL OR trim(coalesce(payload, '')) = ''
                   THEN 'malformed'
                 WHEN device_id IS NULL OR ts IS NULL OR lat IS NULL OR lon IS NULL
                   THEN 'missing_field'
                 WHEN lat = 0 AND lon = 0 THEN 'bad_position' END AS reason
  FROM f
)"""

PARSE_DEVICE_MESSAGES_SQL = DEVICE_CHECKED_SQL + """
SELECT feed, device_id, ts, arg_min_null(lat, received_at) AS lat, arg_min_null(lon, received_at) AS lon,
       arg_min_null(speed_kmh, received_at) AS speed_kmh, arg_min_null(zone_id, received_at) AS zone_id,
       arg_min_null(line, received_at) AS line, arg_min_null(passengers, received_at) AS passengers,
       arg_min_null(mode, received_at) AS mode, min(received_at) AS received_at
FROM checked WHERE reason IS NULL GROUP BY feed, device_id, ts"""

QUARANTINE_DEVICE_MESSAGES_SQL = DEVICE_CHECKED_SQL + """
SELECT topic, msg_partition, msg_offset, payload, reason FROM checked WHERE reason IS NOT NULL"""


def _feeds_sql() -> str:
    body = DEVICE_CHECKED_SQL.strip()
    assert body.startswith("WITH ")
    return _clean_sql() + ",\n" + body[len("WITH "):] + """, positions AS (
  SELECT feed, device_id, ts, arg_min_null(lat, received_at) AS lat, arg_min_null(lon, received_at) AS lon,
         arg_min_null(speed_kmh, received_at) AS speed_kmh, arg_min_null(zone_id, received_at) AS zone_id,
         arg_min_null(mode, received_at) AS mode
  FROM checked WHERE reason IS NULL GROUP BY feed, device_id, ts
), feeds AS (
  SELECT 'sensor' AS feed, sensor_id AS source_id, "timestamp" AS ts, zone_id,
         avg_speed_kmh AS speed_kmh, vehicle_count, lat, lon, NULL::VARCHAR AS mode FROM clean
  UNION ALL
  SELECT feed, device_id, ts, zone_id, speed_kmh, NULL::BIGINT, lat, lon, mode FROM positions
)"""


UNIFY_TRAFFIC_FEEDS_SQL = _feeds_sql() + """
SELECT feed, source_id, ts, zone_id, speed_kmh, vehicle_count, lat, lon FROM feeds"""

MULTI_FEED_ZONE_STATS_SQL = _feeds_sql() + """
SELECT zone_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       feed, count(*) AS obs_count, avg(speed_kmh) AS avg_speed, stddev_samp(speed_kmh) AS speed_stddev
FROM feeds
WHERE zone_id IS NOT NULL AND speed_kmh IS NOT NULL
  AND NOT (feed = 'mobile' AND coalesce(mode IN ('walk', 'bike'), false))
GROUP BY ALL"""


def zone_incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and closed incidents per zone from the current incident table."""
    return vs.zone_incident_summary(incident_current_state(spark, data_dir))


ZONE_INCIDENT_SUMMARY_SQL = INCIDENT_CURRENT_SQL + """
SELECT zone_id,
       count(*) FILTER (WHERE lower(trim(status)) IN ('open', 'confirmed')) AS open_incidents,
       max(CASE WHEN lower(trim(status)) IN ('open', 'confirmed') THEN severity END) AS max_open_severity,
       count(*) FILTER (WHERE lower(trim(status)) NOT IN ('open', 'confirmed')) AS closed_incidents,
       max(updated_at) AS last_update
FROM cur GROUP BY zone_id"""
