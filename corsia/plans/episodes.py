"""Congestion episodes with what came with them, and the trips that phones report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.functions.time import utc_hour
from corsia.operators.joins import count_overlapping
from corsia.operators.sessions import with_session
from corsia.plans.common import table
from corsia.plans.forecasting import attach_weather
from corsia.plans.ingest import incident_current_state, parse_device_messages
from corsia.plans.traffic import congestion_alerts


def congestion_episodes(spark: SparkSession, data_dir: str, max_gap_s: int = 900) -> DataFrame:
    """Congested windows of a zone that follow one another, with the incidents, events and rain of that time.

    An incident counts while it is not rejected and from its report until it is resolved.
    """
    rain = attach_weather(spark, data_dir).select("zone_id", "window_start", "rain_mm")
    windows = with_session(congestion_alerts(spark, data_dir), ["zone_id"], "window_start", "window_end", max_gap_s, "episode_start")
    keys = ["zone_id", "episode_start"]
    episodes = (windows.join(rain, ["zone_id", "window_start"], "left").groupBy(*keys).agg(
        F.max("window_end").alias("episode_end"), F.count("*").alias("windows"), F.min("avg_speed").alias("min_speed"),
        F.max("alert_level").alias("alert_level"), F.max("rain_mm").alias("max_rain_mm"))).checkpoint()

    status = F.coalesce(F.lower(F.trim("status")), F.lit(""))
    incidents = incident_current_state(spark, data_dir).where(status != "rejected").select(
        "zone_id", "reported_at", F.when(status == "resolved", F.greatest("updated_at", "reported_at")).alias("over_at"), "report_id")
    out = episodes
    for name, rows, start, end, ident in (("incidents", incidents, "reported_at", "over_at", "report_id"),
                                          ("events", table(spark, data_dir, "special_events"), "starts_at", "ends_at", "event_id")):
        found = count_overlapping(episodes, keys, "zone_id", "episode_start", "episode_end", rows, "zone_id", start, end, ident)
        out = out.join(found.select(*keys, F.col("overlap_count").alias(name)), keys)
    return out.select(*keys, "episode_end", "windows", "min_speed", "alert_level", "incidents", "events", "max_rain_mm")


def zone_trip_flows(spark: SparkSession, data_dir: str, max_gap_s: int = 1800) -> DataFrame:
    """Trips between zones by hour of departure, with their devices and mean length in minutes.

    A phone's positions form one trip until it is silent for longer than ``max_gap_s``; single positions are none.
    """
    positions = parse_device_messages(spark, data_dir).where("feed = 'mobile' and zone_id is not null").select("device_id", "ts", "zone_id")
    trips = (with_session(positions, ["device_id"], "ts", "ts", max_gap_s, "left_at").groupBy("device_id", "left_at")
             .agg(F.min_by("zone_id", "ts").alias("origin_zone"), F.max_by("zone_id", "ts").alias("destination_zone"),
                  F.count("*").alias("n"), F.max("ts").alias("arrived_at")).where("n > 1"))
    minutes = (F.unix_micros("arrived_at") - F.unix_micros("left_at")) / 60_000_000
    return (trips.groupBy("origin_zone", "destination_zone", utc_hour("left_at").alias("hour"))
            .agg(F.count("*").alias("trips"), F.count_distinct("device_id").alias("devices"), F.avg(minutes).alias("avg_minutes")))
