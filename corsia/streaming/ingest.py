"""Ingestion streams: sensor topic, device topics and incident versions.

Each micro-batch runs through ``foreachBatch``.  Rejected rows are written
under their batch id once; clean rows are appended only when their key is not
yet archived.  A batch replayed after a failure therefore adds nothing, and the
checkpoint makes a restarted stream resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corsia.functions.time import utc_date
from corsia.operators import devices as dv
from corsia.operators import traffic as tr
from corsia.operators.stores import append_new_rows, read_if_exists, write_batch_once
from corsia.streaming.windows import WindowTables, add_batch


def _start(stream: DataFrame, handler, checkpoint: str, name: str,
           available_now: bool, interval: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


READING_KEYS = ["day", "sensor_id", "timestamp"]


def with_known_arrival(spark: SparkSession, rows: DataFrame, archive: str, keys: list[str] = READING_KEYS) -> DataFrame:
    """``rows`` with ``known_since``: when the reading's first delivery so far arrived, null if it is new.

    Only the days of the archive that ``rows`` touch are read.  A known reading keeps the zone it was archived under.
    """
    stored = read_if_exists(spark, archive, rows.select(*keys, "zone_id", "received_at").schema)
    if stored is None:
        return rows.withColumn("known_since", F.lit(None).cast("timestamp"))
    days = F.broadcast(rows.select("day").distinct())  # the few days that a batch touches
    stored = with_earlier_deliveries(spark, stored.join(days, "day", "left_semi"), archive, keys)
    known = stored.select(*keys, F.col("zone_id").alias("_zone"), F.col("received_at").alias("known_since"))
    return (rows.join(known, keys, "left")
            .withColumn("zone_id", F.when(F.col("known_since").isNull(), F.col("zone_id")).otherwise(F.col("_zone"))).drop("_zone"))


def with_earlier_deliveries(spark: SparkSession, rows: DataFrame, archive: str, keys: list[str] = READING_KEYS) -> DataFrame:
    """Archived readings with the earliest received_at of all batches."""
    noted = read_if_exists(spark, f"{archive}_earlier")
    if noted is None:
        return rows
    first = noted.groupBy(*keys).agg(F.min("received_at").alias("_first"))
    return rows.join(first, keys, "left").withColumn("received_at", F.least("received_at", "_first")).select(*rows.columns)


def archive_changes(changes: DataFrame, archive: str, keys: list[str] = READING_KEYS) -> None:
    """Archive the new rows of ``with_known_arrival`` by day, and note the known ones that turn out to have arrived earlier."""
    earlier = changes.where(F.col("received_at") < F.col("known_since"))
    if not earlier.isEmpty():
        earlier.select(*keys, "received_at").write.mode("append").parquet(f"{archive}_earlier")
    changes.where("known_since is null").drop("known_since").write.mode("append").partitionBy("day").parquet(archive)


def start_sensor_ingest(spark: SparkSession, readings: DataFrame,
                        registry: Callable[[], DataFrame], archive: str, quarantine: str,
                        checkpoint: str, available_now: bool = True,
                        interval: str = "30 seconds", windows: WindowTables | None = None) -> StreamingQuery:
    """Validate, quarantine, deduplicate, zone and archive the sensor stream by day.

    ``registry`` returns the current sensor change log; it is read again for
    every batch so new installations and re-zonings are picked up.  With ``windows``
    each batch also brings the zone windows and alerts up to date.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        reg = registry()
        checked = tr.with_rejection_reason(batch, reg).persist()
        rejected = tr.quarantined(checked).withColumn("day", utc_date("received_at"))
        write_batch_once(spark, rejected, quarantine, batch_id)
        valid = tr.earliest_delivery(checked.where(F.col("reason").isNull()))
        clean = with_known_arrival(spark, tr.shape_clean(tr.zone_at_time(valid, reg)), archive).persist()
        if windows:
            add_batch(spark, clean, windows, batch_id)
        archive_changes(clean, archive)
        clean.unpersist()
        checked.unpersist()

    return _start(readings, handle, checkpoint, "sensor_ingest", available_now, interval)


def start_sensor_decoding(spark: SparkSession, messages: DataFrame, readings: str, rejected: str,
                          checkpoint: str, available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Decode the sensor topic's JSON messages; those that cannot be decoded are set aside."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = F.col("sensor_id").isNotNull()
        # The text is many times the size of its reading, so it is kept only where it will be set aside.
        decoded = tr.decode_sensor_messages(batch).withColumn("payload", F.when(~usable, F.col("payload"))).persist()
        write_batch_once(spark, decoded.where(usable).drop("payload"), readings, batch_id)
        write_batch_once(spark, decoded.where(~usable).select("payload", "received_at"), rejected, batch_id)
        decoded.unpersist()

    return _start(messages, handle, checkpoint, "sensor_decoding", available_now, interval)


def start_device_ingest(spark: SparkSession, messages: DataFrame, positions: str, quarantine: str,
                        checkpoint: str, available_now: bool = True,
                        interval: str = "30 seconds") -> StreamingQuery:
    """Parse bus and phone messages, quarantine unusable ones, archive positions by day."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = dv.parse_messages(batch).persist()
        write_batch_once(spark, dv.rejected_messages(checked), quarantine, batch_id)
        fresh = dv.first_positions(checked).select(*dv.POSITION_COLUMNS, "day")
        append_new_rows(spark, fresh, positions, ["day", "feed", "device_id", "ts"], ["day"])
        checked.unpersist()

    return _start(messages, handle, checkpoint, "device_ingest", available_now, interval)


def archive_stream(spark: SparkSession, rows: DataFrame, archive: str, checkpoint: str,
                   keys: list[str], partition_by: list[str], available_now: bool = True,
                   interval: str = "1 minute", name: str = "archive") -> StreamingQuery:
    """Append a stream to a partitioned archive once per key; returns the running query.

    Rows repeated within a micro-batch collapse to one per key; rows whose key
    is already archived are skipped, so replays and restarts add nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(spark, batch.dropDuplicates(keys), archive, keys, partition_by)

    return _start(rows, handle, checkpoint, name, available_now, interval)


def start_incident_archive(spark: SparkSession, reports: DataFrame, archive: str, checkpoint: str,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append incident versions to an archive partitioned by day of ``updated_at``.

    Exact repeats collapse to one row per (report_id, version); late and
    out-of-order versions are kept as they come.
    """
    rows = reports.withColumn("day", utc_date("updated_at"))
    return archive_stream(spark, rows, archive, checkpoint, ["day", "report_id", "version"], ["day"],
                          available_now, interval, "incident_archive")
