"""The traffic system as one stream: the messages of all topics in, finished zone windows, alerts and notifications out.

Sensors, buses and phones weigh the same.  Every step of a micro-batch is written once under the batch's id or only
adds keys that are not stored yet, so a batch that is run again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corsia.functions.time import utc_date
from corsia.operators import devices as dv
from corsia.operators import traffic as tr
from corsia.operators.stores import append_new_rows, latest_per_key, write_batch_once
from corsia.streaming.ingest import archive_changes, with_known_arrival
from corsia.streaming.windows import ALERT_SCHEMA, WINDOW_SCHEMA, WindowTables, add_batch

OBSERVATION_KEYS = ["day", "feed", "source_id", "timestamp"]
NOTIFICATION_KEYS = ["day", "subscriber_id", "zone_id", "window_start", "channel"]


@dataclass(frozen=True)
class SystemTables:
    """The tables of the system under the folder ``base``; ``landed`` names the sources whose batches are counted."""

    base: str
    landed: str

    @property
    def windows(self) -> WindowTables:
        return WindowTables(f"{self.base}/windows", self.landed)

    @property
    def observations(self) -> str:
        return f"{self.base}/observations"

    @property
    def notifications(self) -> str:
        return f"{self.base}/notifications"

    def batches(self, name: str) -> str:
        """A folder written batch by batch: raw_readings, raw_messages, rejected_readings, rejected_messages or zone_state."""
        return f"{self.base}/{name}/landed={self.landed}"

    def zone_state(self, spark: SparkSession) -> DataFrame:
        """The last finished window of every zone."""
        return latest_per_key(spark.read.schema(WINDOW_SCHEMA).parquet(f"{self.base}/zone_state"), ["zone_id"], ["window_start", "written"])


def observations(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Zoned speeds of sensors and of devices that drive, in the columns that zone windows are made from."""
    driving = F.col("speed_kmh").isNotNull() & ~((F.col("feed") == "mobile") & F.coalesce(F.col("mode").isin("walk", "bike"), F.lit(False)))
    columns = ["feed", "source_id", "timestamp", "zone_id", "avg_speed_kmh", "vehicle_count", "received_at", "day"]
    sensors = readings.select(F.lit("sensor").alias("feed"), F.col("sensor_id").alias("source_id"), *columns[2:])
    devices = positions.where(driving).select(
        "feed", F.col("device_id").alias("source_id"), F.col("ts").alias("timestamp"), "zone_id", F.col("speed_kmh").alias("avg_speed_kmh"),
        F.lit(None).cast("long").alias("vehicle_count"), "received_at", "day")
    return sensors.unionByName(devices).where("zone_id is not null")


def start_traffic_system(spark: SparkSession, readings: DataFrame, messages: DataFrame, registry: Callable[[], DataFrame],
                         subscriptions: Callable[[], DataFrame], tables: SystemTables, checkpoint: str,
                         available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Run the system over the streams of sensor readings and of bus and phone messages.

    Raw rows are archived, and unusable ones set aside with the reason.  ``registry`` and ``subscriptions`` are read
    again for every batch.  A subscriber is told once of an alert on each channel, when its window has finished.
    """
    landed = readings.withColumn("is_reading", F.lit(True)).unionByName(messages.withColumn("is_reading", F.lit(False)), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def archived(name: str, rows: DataFrame) -> DataFrame:
            """Archive raw rows; later steps read them from there, so the batch need not be kept in memory."""
            write_batch_once(spark, rows, tables.batches(name), batch_id)
            return spark.read.schema(rows.schema).parquet(f"{tables.batches(name)}/batch_id={batch_id}")

        raw_readings = archived("raw_readings", batch.where("is_reading").select(*readings.columns))
        raw_messages = archived("raw_messages", batch.where("not is_reading").select(*messages.columns))

        sensors = registry()
        checked, parsed = tr.with_rejection_reason(raw_readings, sensors).persist(), dv.parse_messages(raw_messages).persist()
        write_batch_once(spark, tr.quarantined(checked), tables.batches("rejected_readings"), batch_id)
        write_batch_once(spark, dv.rejected_messages(parsed), tables.batches("rejected_messages"), batch_id)

        clean = tr.shape_clean(tr.zone_at_time(tr.earliest_delivery(checked.where("reason is null")), sensors))
        seen = observations(clean, dv.first_positions(parsed))
        changes = with_known_arrival(spark, seen, tables.observations, OBSERVATION_KEYS).persist()
        add_batch(spark, changes, tables.windows, batch_id)

        finished = spark.read.schema(WINDOW_SCHEMA).parquet(f"{tables.windows.folder('windows')}/batch_id={batch_id}").where("final")
        write_batch_once(spark, latest_per_key(finished, ["zone_id"], ["window_start"]), tables.batches("zone_state"), batch_id)
        alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{tables.windows.folder('alerts')}/batch_id={batch_id}").where("alert_level is not null")
        told = tr.alert_notifications(alerts, subscriptions().where("channel is not null")).withColumn("day", utc_date("window_start"))
        append_new_rows(spark, told, tables.notifications, NOTIFICATION_KEYS, ["day"])

        archive_changes(changes, tables.observations, OBSERVATION_KEYS)
        for rows in (changes, parsed, checked):
            rows.unpersist()

    writer = landed.writeStream.queryName("traffic_system").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
