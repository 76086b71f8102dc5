"""Sensor ingestion, zone windows, congestion rules and derived traffic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corsia.functions.time import (
    add_seconds,
    bucket_start,
    utc_date,
    utc_hour,
    utc_instant,
    utc_month,
    utc_weekday,
)
from corsia.functions.traffic import alert_level, congestion_index, is_congested, level_rank, sensor_key
from corsia.operators.joins import latest_version_at, split_hot_keys

# Declared schema of the landed sensor topic.
READING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
    T.StructField("measurements", T.StructType([
        T.StructField("vehicle_count", T.LongType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("occupancy_percentage", T.DoubleType())])),
    T.StructField("received_at", T.TimestampType()),
])

# A sensor's JSON message; numbers are read as text, so one odd value does not spoil the others.
SENSOR_MESSAGE = ("struct<sensor_id: string, timestamp: string, location: struct<lat: string, lon: string>, "
                  "measurements: struct<vehicle_count: string, avg_speed_kmh: string, occupancy_percentage: string>>")

# Validation bounds of a delivered reading.
EARLIEST_VALID = "2020-01-01T00:00:00Z"
SPEED_RANGE = (0.0, 200.0)
OCCUPANCY_RANGE = (0.0, 100.0)

CLEAN_COLUMNS = ["sensor_id", "timestamp", "zone_id", "lat", "lon", "vehicle_count",
                 "avg_speed_kmh", "occupancy_percentage", "received_at", "day"]
WINDOW_COLUMNS = ["zone_id", "window_start", "window_end", "reading_count", "avg_speed",
                  "total_vehicles", "speed_stddev"]


def decode_sensor_messages(messages: DataFrame) -> DataFrame:
    """``messages(payload, received_at)`` with typed reading columns beside the payload.

    An absent key and a JSON null are both null, as is a value of the wrong type.  sensor_id is
    null exactly when the payload is not one JSON object with a sensor_id: the payload is read as
    the only element of a list, so text after the object counts as an error.
    """
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), f"array<{SENSOR_MESSAGE}>")
    m = F.col("_m")
    return messages.withColumn("_m", F.when(F.size(listed) == 1, listed[0])).select(
        "payload", m["sensor_id"].alias("sensor_id"), F.try_to_timestamp(m["timestamp"]).alias("timestamp"),
        m["location"]["lat"].try_cast("double").alias("lat"), m["location"]["lon"].try_cast("double").alias("lon"),
        m["measurements"]["vehicle_count"].try_cast("long").alias("vehicle_count"),
        m["measurements"]["avg_speed_kmh"].try_cast("double").alias("avg_speed_kmh"),
        m["measurements"]["occupancy_percentage"].try_cast("double").alias("occupancy_percentage"), "received_at")


def flatten_sensor_documents(readings: DataFrame) -> DataFrame:
    """Nested sensor documents as flat typed columns; no row or value is changed."""
    return readings.select(
        "sensor_id", "timestamp",
        F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
        F.col("measurements.vehicle_count").alias("vehicle_count"),
        F.col("measurements.avg_speed_kmh").alias("vehicle_speed"),
        F.col("measurements.occupancy_percentage").alias("occupancy_percentage"),
        "received_at")


def known_sensors(registry: DataFrame) -> DataFrame:
    """Distinct sensor keys of the registry change log."""
    return registry.select(sensor_key("sensor_id").alias("_known")).distinct()


def with_rejection_reason(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Delivered readings with ``reason``: the first failing check, null when valid.

    Checks in order: bad_timestamp, unknown_sensor, bad_speed, bad_occupancy.
    """
    known = known_sensors(registry)
    ts, rec = F.col("timestamp"), F.col("received_at")
    speed = F.col("measurements.avg_speed_kmh")
    occ = F.col("measurements.occupancy_percentage")
    bad_ts = ts.isNull() | (ts < utc_instant(EARLIEST_VALID)) | (ts > rec)
    bad_speed = speed.isNull() | ~speed.between(*SPEED_RANGE)
    bad_occ = occ.isNotNull() & ~occ.between(*OCCUPANCY_RANGE)
    keyed = readings.withColumn("_key", sensor_key("sensor_id"))
    joined = keyed.join(known, keyed["_key"] == known["_known"], "left")
    reason = (F.when(bad_ts, "bad_timestamp").when(F.col("_known").isNull(), "unknown_sensor")
              .when(bad_speed, "bad_speed").when(bad_occ, "bad_occupancy"))
    return joined.withColumn("reason", reason).drop("_known")


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected deliveries, one row each, with the raw sensor id."""
    return (checked.where(F.col("reason").isNotNull())
            .select("sensor_id", "timestamp", "received_at", "reason"))


def delivery_order(received_at: str = "received_at") -> F.Column:
    """Order of deliveries of one reading: earliest first, then the most complete.

    Packed into one long (microseconds times 8 plus three missing-field bits),
    so ``min_by`` keeps fixed-width buffers and the choice among equally early
    deliveries is the same on every run.
    """
    missing = lambda c, w: F.col(c).isNull().cast("long") * w
    return (F.unix_micros(F.col(received_at)) * 8 + missing("location", 4)
            + missing("measurements.vehicle_count", 2) + missing("measurements.occupancy_percentage", 1))


def earliest_delivery(valid: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """One row per (sensor key, timestamp): the delivery received first.

    Each field is taken with ``min_by`` on one packed ordering key, so every
    buffer is fixed-width and the deduplication runs as a hash aggregate.  Few
    readings repeat, so a task holds nearly all of its rows: they are dealt first, into as many
    parts as keep a task's share in memory.  A part is a span of time, so the windows and the archived
    days that come from it are its own, save for those at its edges.
    """
    tasks = max(int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-valid.count() // rows_per_task))
    ordered = (valid.select("_key", "timestamp", "received_at", "location", "measurements")
               .repartitionByRange(tasks, "timestamp", "_key").withColumn("_order", delivery_order()))
    first = lambda c: F.min_by(c, F.col("_order"))
    return (ordered.groupBy("_key", "timestamp")
            .agg(F.min("received_at").alias("received_at"),
                 first(F.col("location").isNull()).alias("_no_loc"),
                 first(F.col("location.lat")).alias("_lat"), first(F.col("location.lon")).alias("_lon"),
                 first(F.col("measurements.vehicle_count")).alias("_veh"),
                 first(F.col("measurements.avg_speed_kmh")).alias("_speed"),
                 first(F.col("measurements.occupancy_percentage")).alias("_occ"))
            .select(F.col("_key").alias("sensor_id"), "timestamp", "received_at",
                    F.when(~F.col("_no_loc"), F.struct(F.col("_lat").alias("lat"),
                                                       F.col("_lon").alias("lon"))).alias("location"),
                    F.struct(F.col("_veh").alias("vehicle_count"), F.col("_speed").alias("avg_speed_kmh"),
                             F.col("_occ").alias("occupancy_percentage")).alias("measurements")))


def zone_at_time(rows: DataFrame, registry: DataFrame, key: str = "sensor_id",
                 time: str = "timestamp") -> DataFrame:
    """Rows with ``zone_id`` of their sensor's registry version in force at ``time``."""
    versions = registry.select(sensor_key("sensor_id").alias("sensor_id"), "updated_at", "zone_id")
    return latest_version_at(rows, versions, key, time, "sensor_id", "updated_at", ["zone_id"])


def shape_clean(rows: DataFrame) -> DataFrame:
    return rows.select(
        "sensor_id", "timestamp", "zone_id",
        F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
        F.col("measurements.vehicle_count").alias("vehicle_count"),
        F.col("measurements.avg_speed_kmh").alias("avg_speed_kmh"),
        F.col("measurements.occupancy_percentage").alias("occupancy_percentage"),
        "received_at", utc_date("timestamp").alias("day"))


def clean_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid, deduplicated, zoned readings: the batch form of sensor ingestion."""
    checked = with_rejection_reason(readings, registry)
    valid = checked.where(F.col("reason").isNull())
    return shape_clean(zone_at_time(earliest_delivery(valid), registry))


def assign_reading_zone(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (sensor key, timestamp) of readings with the zone in force then."""
    keys = (readings.where(F.col("timestamp").isNotNull())
            .select(sensor_key("sensor_id").alias("sensor_id"), "timestamp").distinct())
    return zone_at_time(keys, registry).select("sensor_id", "timestamp", "zone_id")


def window_aggregates(readings: DataFrame, width_s: int = 300, time: str = "timestamp",
                      speed: str = "avg_speed_kmh", vehicles: str = "vehicle_count",
                      keys: tuple[str, ...] = ("zone_id",), more: tuple[F.Column, ...] = ()) -> DataFrame:
    """Per key and tumbling window: count, mean speed, vehicles, sample deviation of speed.

    Every aggregate is algebraic, so tasks combine partial results before the
    shuffle and a busy zone costs no more than a quiet one on the wire.
    """
    start = bucket_start(time, width_s)
    out = (readings.groupBy(*keys, start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("reading_count"), F.avg(speed).alias("avg_speed"),
                F.sum(vehicles).alias("total_vehicles"), F.stddev_samp(speed).alias("speed_stddev"), *more))
    return out.withColumn("window_end", add_seconds("window_start", width_s))


def zone_window_stats(clean: DataFrame, width_s: int = 300) -> DataFrame:
    """Five-minute zone windows over zoned clean readings."""
    out = window_aggregates(clean.where(F.col("zone_id").isNotNull()), width_s)
    return out.select(*WINDOW_COLUMNS)


def windows_with_late_counts(clean: DataFrame, lateness_s: int, width_s: int = 300) -> DataFrame:
    """Zone windows with ``late_count``: readings that arrived over ``lateness_s`` after the window's end."""
    last = add_seconds(bucket_start("timestamp", width_s), width_s + lateness_s)
    late = F.count_if(F.col("received_at") > last).alias("late_count")
    return (window_aggregates(clean.where(F.col("zone_id").isNotNull()), width_s, more=(late,))
            .select(*WINDOW_COLUMNS, "late_count"))


def congestion_alerts(windows: DataFrame) -> DataFrame:
    """Congested windows with their alert level; other windows are absent."""
    return (windows.where(is_congested())
            .select("zone_id", "window_start", "window_end", "avg_speed", "speed_stddev",
                    alert_level().alias("alert_level")))


def with_congestion_index(windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Windows with their zone's free-flow speed and the congestion index."""
    ff = zones.select("zone_id", "free_flow_kmh")
    return (windows.join(ff, "zone_id", "left")
            .withColumn("congestion_index", congestion_index()))


def rank_zones(indexed: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` zones per window by congestion index, ties by zone id.

    A window partition holds at most one row per zone, so it is small, and the
    rank filter lets Spark keep only ``k`` rows per window before the shuffle.
    """
    w = Window.partitionBy("window_start").orderBy(F.col("congestion_index").desc(), "zone_id")
    return (indexed.where(F.col("congestion_index").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", "rank", "zone_id", "congestion_index"))


def current_zone_state(indexed: DataFrame, now) -> DataFrame:
    """Each zone's latest window ending at or before ``now``, with its alert level."""
    cols = ["window_start", "window_end", "avg_speed", "total_vehicles", "speed_stddev",
            "congestion_index"]
    latest = (indexed.where(F.col("window_end") <= now).groupBy("zone_id")
              .agg(F.max_by(F.struct(*cols), F.col("window_end")).alias("_w")))
    return (latest.select("zone_id", *[F.col(f"_w.{c}").alias(c) for c in cols])
            .withColumn("alert_level", alert_level()))


def active_alerts(current: DataFrame, now, max_age_s: int = 900) -> DataFrame:
    """Zones whose current window is congested and ended at most ``max_age_s`` before ``now``."""
    return (current.where(F.col("alert_level").isNotNull()
                          & (F.col("window_end") >= add_seconds(now, -max_age_s)))
            .select("zone_id", "window_start", "window_end", "avg_speed", "alert_level"))


def alert_notifications(alerts: DataFrame, subscriptions: DataFrame, alerts_per_part: int = 10_000) -> DataFrame:
    """One row per subscriber, zone, window and channel admitted by the subscribed level.

    A subscription is live at the window end; 'moderate' admits both levels and
    'severe' only severe alerts.  The fan-out is the result itself; a zone with
    more than ``alerts_per_part`` alerts is matched in several parts.
    """
    subs = (subscriptions.select("subscriber_id", "zone_id", "channel", "created_at",
                                 "cancelled_at", level_rank("min_level").alias("_min"))
            .where(F.col("_min").isNotNull()).dropDuplicates())
    al = alerts.select("zone_id", "window_start", "window_end", "alert_level",
                       level_rank("alert_level").alias("_lvl"))
    al, subs = split_hot_keys(al, subs, "zone_id", ["window_start"], alerts_per_part)
    live = ((F.col("created_at") <= F.col("window_end"))
            & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > F.col("window_end"))))
    return (al.join(subs, ["zone_id", "_part"]).where(live & (F.col("_lvl") >= F.col("_min")))
            .select("subscriber_id", "zone_id", "window_start", "channel", "alert_level")
            .dropDuplicates(["subscriber_id", "zone_id", "window_start", "channel"]))


def traffic_patterns(clean: DataFrame) -> DataFrame:
    """Profile per zone, weekday (Monday 0) and UTC hour."""
    return (clean.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id", utc_weekday("timestamp").alias("weekday"),
                     utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("avg_speed_kmh").alias("avg_speed"),
                 F.avg("vehicle_count").alias("avg_vehicles"),
                 F.count_distinct("day").alias("day_count")))


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Profile per zone, month, weekday/weekend and UTC hour."""
    day_type = F.when(utc_weekday("timestamp") >= 5, "weekend").otherwise("weekday")
    return (clean.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id", utc_month("timestamp").alias("month"), day_type.alias("day_type"),
                     utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("avg_speed_kmh").alias("avg_speed")))


def zone_history(windows: DataFrame, zone: str, start, end) -> DataFrame:
    """Windows of one zone with ``window_start`` in ``[start, end)``."""
    return windows.where((F.col("zone_id") == zone) & (F.col("window_start") >= start)
                         & (F.col("window_start") < end))


def speed_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 85th percentile of speed per zone and hour.

    ``percentile_approx`` merges per-task summaries, so a busy zone is split
    across tasks; the rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("avg_speed_kmh", [0.5, 0.85], accuracy)
    return (clean.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id", bucket_start("timestamp", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reading_count"), q.alias("_q"))
            .select("zone_id", "hour_start", "reading_count",
                    F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p85_speed")))


def feed_health(checked: DataFrame, late_s: int = 600) -> DataFrame:
    """Per sensor key: deliveries, valid and rejected ones by reason, re-deliveries, late arrivals.

    One aggregation with conditional counts; the distinct valid readings per
    sensor come from a second, partially combined count.
    """
    ok = F.col("reason").isNull()
    late = ok & (F.unix_micros("received_at") - F.unix_micros("timestamp") > late_s * 1_000_000)
    per = checked.groupBy(F.col("_key").alias("sensor_id")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(ok).alias("valid"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in
          ("bad_timestamp", "unknown_sensor", "bad_speed", "bad_occupancy")],
        F.count_if(late).alias("late"),
        F.max(F.when(ok, F.col("timestamp"))).alias("last_valid_timestamp"))
    distinct = (checked.where(ok).select("_key", "timestamp").distinct()
                .groupBy(F.col("_key").alias("sensor_id")).agg(F.count(F.lit(1)).alias("_readings")))
    return (per.join(distinct, "sensor_id", "left")
            .withColumn("redelivered", F.col("valid") - F.coalesce("_readings", F.lit(0)))
            .drop("_readings"))
