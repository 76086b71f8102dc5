"""Zone windows and congestion alerts, kept up to date by every batch of clean readings.

The state of a window is the sum of what each batch added to it.  A clock follows the latest arrival;
a window closes when the clock has passed its end by the allowed lateness.  Open windows are written with each
change, closed ones once.  Should readings that arrived in time turn up after that, in files read out of order, the
window is written again, so the final result is the same for any order and size of batches.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corsia.functions.time import add_seconds, utc_date
from corsia.functions.traffic import alert_level, is_congested
from corsia.operators.stores import write_batch_once
from corsia.operators.window_sums import SUMS_SCHEMA, summed_windows, sums_of_changes
from corsia.workspace import path_exists

WIDTH_S, LATENESS_S = 300, 600
WINDOW_SCHEMA = ("zone_id string, window_start timestamp, window_end timestamp, reading_count long, avg_speed double, "
                 "total_vehicles long, speed_stddev double, final boolean, written long")
ALERT_SCHEMA = ("zone_id string, window_start timestamp, window_end timestamp, avg_speed double, speed_stddev double, "
                "alert_level string, written long")
_KEYS = ["zone_id", "window_start"]


@dataclass(frozen=True)
class WindowTables:
    """The tables of the window state under the folder ``base``; ``landed`` names the source whose batches are counted."""

    base: str
    landed: str

    def folder(self, name: str) -> str:
        return f"{self.base}/{name}/landed={self.landed}"

    def _all(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The rows of ``name`` from every source."""
        rows = spark.read.schema(schema).parquet(f"{self.base}/{name}")
        return rows.select(*[f.name for f in rows.schema if f.name not in ("landed", "batch_id")])

    def sums(self, spark: SparkSession) -> DataFrame:
        return self._all(spark, "sums", SUMS_SCHEMA)

    def windows(self, spark: SparkSession) -> DataFrame:
        """The newest state of every window."""
        return _newest(self._all(spark, "windows", WINDOW_SCHEMA))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Published alerts that were not taken back."""
        return _newest(self._all(spark, "alerts", ALERT_SCHEMA)).where("alert_level is not null")


def _newest(rows: DataFrame) -> DataFrame:
    """The row of each zone window that was written last."""
    values = [c for c in rows.columns if c not in (*_KEYS, "written")]
    return rows.groupBy(*_KEYS).agg(F.max_by(F.struct(*values), "written").alias("_row")).select(*_KEYS, "_row.*")


def alerts_of(windows: DataFrame) -> DataFrame:
    return (windows.where(is_congested())
            .select("zone_id", "window_start", "window_end", "avg_speed", "speed_stddev",
                    alert_level().alias("alert_level")))


def add_batch(spark: SparkSession, changes: DataFrame, tables: WindowTables, batch_id: int,
              width_s: int = WIDTH_S, lateness_s: int = LATENESS_S) -> None:
    """Add a batch of clean readings to the state, then write the windows and alerts that change.

    ``changes`` are described at ``sums_of_changes``.  Every table is written once under the batch's id, and the next
    step reads what was written: a batch that is run again after a failure goes on where it stopped, even if its
    readings are archived by then.
    """
    write_batch_once(spark, sums_of_changes(changes, width_s, lateness_s).repartition("day"), tables.folder("sums"), batch_id, ["day"])
    clocks = f"{tables.base}/clock"
    last = f"{tables.folder('clock')}/batch_id={batch_id - 1}" if batch_id else clocks
    before = spark.read.schema("clock long").parquet(last).agg(F.max("clock")).first()[0] if path_exists(spark, last) else None
    arrived = F.unix_micros(F.max("received_at"))
    write_batch_once(spark, changes.agg(F.greatest(arrived, F.lit(before).cast("long")).alias("clock")), tables.folder("clock"), batch_id)
    now = spark.read.parquet(f"{tables.folder('clock')}/batch_id={batch_id}").first()[0]

    closes = F.unix_micros(add_seconds("window_start", width_s + lateness_s))
    closed_by = lambda clock: F.coalesce(closes <= F.lit(clock).cast("long"), F.lit(False))
    sums = tables.sums(spark)
    due = spark.read.schema(SUMS_SCHEMA).parquet(f"{tables.folder('sums')}/batch_id={batch_id}").where("on_time.n > 0").select(*_KEYS, "day")
    if before is not None:
        # Windows whose time is up although nothing was added to them; only the days since the last clock are read.
        first_day = utc_date(add_seconds(F.timestamp_micros(F.lit(before)), -width_s - lateness_s))
        passed = sums.where((F.col("day") >= first_day) & closed_by(now) & ~closed_by(before) & (F.col("on_time.n") > 0))
        due = due.union(passed.select(*_KEYS, "day")).distinct()
    written = F.lit(time.time_ns()).alias("written")
    rows = summed_windows(sums.join(due, [*_KEYS, "day"], "left_semi"), "on_time", width_s)
    write_batch_once(spark, rows.select("*", closed_by(now).alias("final"), written), tables.folder("windows"), batch_id)

    # A window that had closed before and is no longer congested takes its alert back: its level is null.
    final = spark.read.schema(WINDOW_SCHEMA).parquet(f"{tables.folder('windows')}/batch_id={batch_id}").where("final")
    alerts = final.where(F.coalesce(is_congested(), F.lit(False)) | closed_by(before)).select(
        *_KEYS, "window_end", "avg_speed", "speed_stddev", alert_level().alias("alert_level"), "written")
    write_batch_once(spark, alerts, tables.folder("alerts"), batch_id)


def start_ranking_publisher(spark: SparkSession, final_windows: DataFrame, zones, path: str,
                            checkpoint: str, k: int = 5, available_now: bool = True,
                            interval: str = "30 seconds") -> StreamingQuery:
    """Publish the top ``k`` zones by congestion index for every window as it finishes.

    All zones of a window close at the same time, so they arrive in the
    same micro-batch and each batch can rank its own windows.  ``zones``
    returns the zone table; each batch's ranking is written once under its id.
    """
    from corsia.operators.traffic import rank_zones, with_congestion_index

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(spark, rank_zones(with_congestion_index(batch, zones()), k), path, batch_id)

    writer = (final_windows.writeStream.queryName("zone_ranking").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
