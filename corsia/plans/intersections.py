"""Traffic at monitored intersections, and how long each road into them gets a green light."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corsia.functions.time import bucket_start
from corsia.operators.nearby import EARTH_RADIUS_M, with_nearest
from corsia.operators.stores import replace_table
from corsia.plans import stores
from corsia.plans.common import table
from corsia.plans.ingest import PARSE_DEVICE_MESSAGES_SQL, SENSOR_REGISTRY_CURRENT_SQL, parse_device_messages, sensor_registry_current
from corsia.plans.traffic import CLEAN_READINGS_SQL, TRAFFIC_PATTERNS_SQL, clean
from corsia.workspace import store_dir

WEEK_HOURS = 7 * 24


def intersection_traffic(spark: SparkSession, data_dir: str, max_distance: float = 200.0, width_s: int = 300) -> DataFrame:
    """Five-minute traffic at each intersection, from its own sensors and the vehicles close to it.

    A bus or phone belongs to the intersection of the nearest sensor within ``max_distance`` metres; people who
    walk or cycle are left out.
    """
    registry = sensor_registry_current(spark, data_dir).select("sensor_id", "node_id", "lat", "lon")
    sensors = (clean(spark, data_dir).join(registry.select("sensor_id", "node_id").where("node_id is not null"), "sensor_id")
               .select("node_id", "timestamp", F.lit(True).alias("fixed"), F.col("avg_speed_kmh").alias("speed_kmh"), "vehicle_count"))
    driving = F.col("speed_kmh").isNotNull() & ~F.coalesce(F.col("mode").isin("walk", "bike"), F.lit(False))
    vehicles = parse_device_messages(spark, data_dir).where(driving).select(F.col("ts").alias("timestamp"), "lat", "lon", "speed_kmh")
    devices = with_nearest(vehicles, registry, "node_id", max_distance).select(
        "node_id", "timestamp", F.lit(False).alias("fixed"), "speed_kmh", F.lit(None).cast("long").alias("vehicle_count"))
    return (sensors.unionByName(devices).groupBy("node_id", bucket_start("timestamp", width_s).alias("window_start"))
            .agg(F.count_if("fixed").alias("sensor_count"), F.count_if(~F.col("fixed")).alias("device_count"),
                 F.avg("speed_kmh").alias("avg_speed"), F.sum("vehicle_count").alias("total_vehicles")))


def green_shares(approaches: DataFrame, patterns: DataFrame, base: float) -> DataFrame:
    """The share of green of each of ``approaches(node_id, segment_id, zone_id)`` in every hour of the week.

    ``patterns(zone_id, weekday, hour, avg_vehicles)``.  The part ``base`` is the same for all approaches of an
    intersection, the rest follows their demand; without any demand all get the same.
    """
    if not 0 <= base <= 1:
        raise ValueError("base must be between 0 and 1")
    week = approaches.withColumn("_hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))).select(
        "node_id", "segment_id", "zone_id", F.floor(F.col("_hour") / 24).cast("int").alias("weekday"), (F.col("_hour") % 24).cast("int").alias("hour"))
    demand = F.greatest(F.coalesce("avg_vehicles", F.lit(0.0)), F.lit(0.0))
    asked = (week.join(patterns.select("zone_id", "weekday", "hour", "avg_vehicles"), ["zone_id", "weekday", "hour"], "left")
             .withColumn("demand", demand))
    junction = Window.partitionBy("node_id", "weekday", "hour")
    equal, total = 1 / F.count("*").over(junction), F.sum("demand").over(junction)
    share = base * equal + (1 - base) * F.when(total > 0, F.try_divide("demand", total)).otherwise(equal)
    return asked.select("node_id", "segment_id", "weekday", "hour", "demand", share.alias("green_share"))


def signal_timing_plan(spark: SparkSession, data_dir: str, base: float = 0.2) -> DataFrame:
    """The stored timing plan of all monitored intersections, replaced as a whole."""
    monitored = table(spark, data_dir, "sensor_updates").select(F.col("node_id").alias("to_node")).distinct()
    approaches = (table(spark, data_dir, "road_segments").where("segment_id is not null").join(monitored, "to_node", "left_semi")
                  .groupBy("segment_id").agg(F.min(F.struct("to_node", "zone_id")).alias("_road"))
                  .select(F.col("_road.to_node").alias("node_id"), "segment_id", "_road.zone_id"))
    plan = green_shares(approaches, stores.traffic_patterns(spark, data_dir), base)
    return replace_table(spark, store_dir(spark, "signal_timing_plan", data_dir), plan)


# Expected results, as DuckDB SQL.
INTERSECTION_TRAFFIC_SQL = f"""
WITH readings AS ({CLEAN_READINGS_SQL} SELECT * FROM clean),
registry AS ({SENSOR_REGISTRY_CURRENT_SQL}),
positions AS ({PARSE_DEVICE_MESSAGES_SQL}),
vehicles AS (
  SELECT row_number() OVER () AS n, * FROM positions
  WHERE speed_kmh IS NOT NULL AND (mode IS NULL OR mode NOT IN ('walk', 'bike'))
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), pairs AS (
  SELECT v.n, v.ts, v.speed_kmh, r.node_id, 2 * {EARTH_RADIUS_M} * asin(least(1, sqrt(
      pow(sin(radians(r.lat - v.lat) / 2), 2)
      + cos(radians(v.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - v.lon) / 2), 2)))) AS metres
  FROM vehicles v, registry r
  WHERE r.node_id IS NOT NULL AND r.lat BETWEEN -90 AND 90 AND r.lon BETWEEN -180 AND 180
), nearest AS (
  SELECT * FROM pairs WHERE metres <= 200 QUALIFY row_number() OVER (PARTITION BY n ORDER BY metres, node_id) = 1
), seen AS (
  SELECT r.node_id, c."timestamp" AS ts, true AS fixed, c.avg_speed_kmh AS speed_kmh, c.vehicle_count
  FROM readings c JOIN registry r USING (sensor_id) WHERE r.node_id IS NOT NULL
  UNION ALL SELECT node_id, ts, false, speed_kmh, NULL FROM nearest
)
SELECT node_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) FILTER (fixed) AS sensor_count, count(*) FILTER (NOT fixed) AS device_count,
       avg(speed_kmh) AS avg_speed, sum(vehicle_count)::BIGINT AS total_vehicles
FROM seen GROUP BY ALL"""

SIGNAL_TIMING_PLAN_SQL = f"""
WITH patterns AS ({TRAFFIC_PATTERNS_SQL}),
approaches AS (
  SELECT segment_id, min(row(to_node, zone_id)) AS road FROM road_segments
  WHERE segment_id IS NOT NULL AND to_node IN (SELECT node_id FROM sensor_updates) GROUP BY segment_id
), asked AS (
  SELECT a.road[1] AS node_id, a.segment_id, CAST(h.h // 24 AS INTEGER) AS weekday, CAST(h.h % 24 AS INTEGER) AS hour,
         greatest(coalesce(p.avg_vehicles, 0), 0) AS demand
  FROM approaches a CROSS JOIN range(168) h(h)
  LEFT JOIN patterns p ON p.zone_id = a.road[2] AND p.weekday = h.h // 24 AND p.hour = h.h % 24
)
SELECT node_id, segment_id, weekday, hour, demand,
       0.2 / count(*) OVER w + 0.8 * CASE WHEN sum(demand) OVER w > 0 THEN demand / sum(demand) OVER w
                                          ELSE 1.0 / count(*) OVER w END AS green_share
FROM asked WINDOW w AS (PARTITION BY node_id, weekday, hour)"""
