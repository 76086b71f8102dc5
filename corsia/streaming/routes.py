"""Live route times refreshed as zone windows finish.

Each micro-batch of finished windows updates the latest mean speed per zone,
then the hub-to-node routes are recomputed at those speeds and written under
the batch id, once.  Readers take the routes of the highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corsia.operators.routing import cheapest_paths
from corsia.operators.stores import append_new_rows, read_if_exists, write_batch_once


# Traffic that stands still moves on again; it is taken to crawl at this speed.
CRAWL_KMH = 5.0


def timed_segments(segments: DataFrame, speeds: DataFrame) -> DataFrame:
    """``(src, dst, free_s, live_s)``: segment travel times at the speed limit and now.

    A segment runs at its zone's mean speed, at least CRAWL_KMH and at most the limit; without
    a speed for its zone it runs at the limit.
    """
    seg = segments.where((F.col("length_m") > 0) & (F.col("speed_limit_kmh") > 0))
    live = speeds.where("avg_speed is not null").select("zone_id", F.greatest("avg_speed", F.lit(CRAWL_KMH)).alias("_live"))
    limit = F.col("speed_limit_kmh").cast("double")
    speed = F.least(limit, F.coalesce(F.col("_live"), limit))
    return (seg.join(live, "zone_id", "left")
            .select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"),
                    (F.col("length_m") / (limit / 3.6)).alias("free_s"),
                    (F.col("length_m") / (speed / 3.6)).alias("live_s")))


def live_edges(segments: DataFrame, speeds: DataFrame) -> DataFrame:
    """Segments with their travel time in current traffic as cost."""
    return timed_segments(segments, speeds).select("src", "dst", F.col("live_s").alias("cost"))


def start_route_refresh(spark: SparkSession, final_windows: DataFrame,
                        segments: Callable[[], DataFrame], hubs: DataFrame, speeds_path: str,
                        routes_path: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Recompute live routes for every micro-batch of finished windows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = (batch.groupBy("zone_id")
                  .agg(F.max_by("avg_speed", "window_end").alias("avg_speed"),
                       F.max("window_end").alias("window_end")))
        append_new_rows(spark, latest, speeds_path, ["zone_id", "window_end"])
        stored = read_if_exists(spark, speeds_path)
        current = (stored.groupBy("zone_id")
                   .agg(F.max_by("avg_speed", "window_end").alias("avg_speed")))
        routes = cheapest_paths(live_edges(segments(), current), hubs)
        write_batch_once(spark, routes, routes_path, batch_id)

    writer = (final_windows.writeStream.queryName("route_refresh").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_routes(spark: SparkSession, routes_path: str) -> DataFrame:
    """Routes of the most recent refresh."""
    routes = spark.read.parquet(routes_path)
    # A global aggregate: exactly one row, so broadcasting it is bounded.
    last = routes.agg(F.max("batch_id").alias("batch_id"))
    return routes.join(F.broadcast(last), "batch_id").drop("batch_id")
