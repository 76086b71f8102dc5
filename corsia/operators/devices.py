"""Bus-GPS and mobile-app JSON messages to typed, validated position rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corsia.functions.time import utc_date

# Topic names and the feed each one carries.
BUS_TOPIC = "gps-tracking"
MOBILE_TOPIC = "mobile-app"

# Declared message schemas.  Values are read as text and cast afterwards, so a
# number sent as a quoted string still parses and a bad value nulls one field
# instead of the whole message.
_S = T.StringType()
BUS_MESSAGE = T.StructType([T.StructField(n, _S) for n in
                            ["bus_id", "line", "ts", "lat", "lon", "speed_kmh", "passengers", "zone"]]
                           + [T.StructField("_corrupt", _S)])
MOBILE_MESSAGE = T.StructType([
    T.StructField("user", _S), T.StructField("ts", _S),
    T.StructField("pos", T.StructType([T.StructField("lat", _S), T.StructField("lon", _S)])),
    T.StructField("speed", _S), T.StructField("acc_m", _S), T.StructField("mode", _S),
    T.StructField("zone", _S), T.StructField("_corrupt", _S)])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", _S), T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_key", _S), T.StructField("payload", _S)])

POSITION_COLUMNS = ["feed", "device_id", "ts", "lat", "lon", "speed_kmh", "zone_id", "line",
                    "passengers", "mode", "received_at"]

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}


def _num(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields and ``reason`` (null when usable).

    Reasons, first failing: 'malformed' (empty, not a JSON object, the literal
    null or truncated text), 'missing_field' (device id, ts, lat or lon absent),
    'bad_position' (lat and lon both 0).
    """
    topic, payload = F.col("topic"), F.col("payload")
    bus = F.when(topic == BUS_TOPIC, F.from_json(payload, BUS_MESSAGE, _JSON_OPTIONS))
    mob = F.when(topic == MOBILE_TOPIC, F.from_json(payload, MOBILE_MESSAGE, _JSON_OPTIONS))
    parsed = messages.select("*", bus.alias("_b"), mob.alias("_m"))
    is_bus = F.col("topic") == BUS_TOPIC
    b, m = F.col("_b"), F.col("_m")
    bus_ts = F.try_to_timestamp(F.trim(b["ts"]))
    millis = F.trim(m["ts"]).try_cast("long")
    # Years 1 to 9999 only: anything outside cannot be a timestamp and is missing.
    mob_ts = F.when(millis.between(-62135596800000, 253402300799999), F.timestamp_millis(millis))
    fields = parsed.select(
        "topic", "msg_partition", "msg_offset", "payload", "received_at",
        F.when(is_bus, "bus").when(F.col("topic") == MOBILE_TOPIC, "mobile").alias("feed"),
        F.when(is_bus, b["bus_id"]).otherwise(m["user"]).alias("device_id"),
        F.when(is_bus, bus_ts).otherwise(mob_ts).alias("ts"),
        F.when(is_bus, _num(b["lat"])).otherwise(_num(m["pos"]["lat"])).alias("lat"),
        F.when(is_bus, _num(b["lon"])).otherwise(_num(m["pos"]["lon"])).alias("lon"),
        F.when(is_bus, _num(b["speed_kmh"])).otherwise(_num(m["speed"])).alias("speed_kmh"),
        F.when(is_bus, b["zone"]).otherwise(m["zone"]).alias("zone_id"),
        F.when(is_bus, b["line"]).alias("line"),
        F.when(is_bus, F.trim(b["passengers"]).try_cast("long")).alias("passengers"),
        F.when(~is_bus, m["mode"]).alias("mode"),
        F.when(is_bus, b.isNull() | b["_corrupt"].isNotNull())
        .otherwise(m.isNull() | m["_corrupt"].isNotNull()).alias("_malformed"))
    reason = (F.when(F.col("feed").isNull() | F.col("_malformed")
                     | (F.trim(F.coalesce(payload, F.lit(""))) == ""), "malformed")
              .when(F.col("device_id").isNull() | F.col("ts").isNull() | F.col("lat").isNull()
                    | F.col("lon").isNull(), "missing_field")
              .when((F.col("lat") == 0) & (F.col("lon") == 0), "bad_position"))
    return fields.withColumn("reason", reason).drop("_malformed")


def rejected_messages(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNotNull())
            .select("topic", "msg_partition", "msg_offset", "payload", "reason"))


def first_positions(checked: DataFrame) -> DataFrame:
    """One position per (feed, device, ts): the delivery received first, with its day."""
    others = [c for c in POSITION_COLUMNS if c not in ("feed", "device_id", "ts")]
    best = F.min_by(F.struct(*others), F.struct("received_at", "topic", "msg_partition", "msg_offset"))
    return (checked.where(F.col("reason").isNull())
            .groupBy("feed", "device_id", "ts").agg(best.alias("_r"))
            .select("feed", "device_id", "ts", *[F.col(f"_r.{c}").alias(c) for c in others])
            .withColumn("day", utc_date("ts")))


def device_positions(messages: DataFrame) -> DataFrame:
    """Batch form of device parsing: typed, valid, deduplicated positions."""
    return first_positions(parse_messages(messages)).select(*POSITION_COLUMNS)
