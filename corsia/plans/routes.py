"""Bulk route suggestions over the road graph, at free-flow and at current zone speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.functions.time import add_seconds, utc_instant
from corsia.operators.closures import closure_impact
from corsia.operators.routing import cheapest_paths, node_lists
from corsia.plans.common import table
from corsia.streaming.routes import live_edges, timed_segments

# Arterial hubs, one per zone, are nodes 1 to 48.
HUBS = (1, 48)
NOW = "2025-03-17T00:00:00Z"


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "road_segments").where(
        (F.col("length_m") > 0) & (F.col("speed_limit_kmh") > 0))


def _hubs(spark: SparkSession) -> DataFrame:
    return spark.range(HUBS[0], HUBS[1] + 1).select(F.col("id").alias("node"))


def _free_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir).select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"),
                                             (F.col("length_m") / (F.col("speed_limit_kmh") / 3.6)).alias("cost"))


def cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_paths(_free_flow_edges(spark, data_dir), _hubs(spark))


def road_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every road, the trips from the hubs that its closure makes longer or impossible."""
    return closure_impact(_free_flow_edges(spark, data_dir), _hubs(spark)).withColumnsRenamed({"src": "from_node", "dst": "to_node"})


def _current_speeds(spark: SparkSession, data_dir: str, now: str, max_age_s: int) -> DataFrame:
    """Mean speed of each zone's latest window that ended at most ``max_age_s`` before ``now``."""
    from corsia.plans.stores import zone_state_at

    return (zone_state_at(spark, data_dir, now)
            .where(F.col("window_end") >= add_seconds(utc_instant(now), -max_age_s)).select("zone_id", "avg_speed"))


def live_route_times(spark: SparkSession, data_dir: str, now: str = NOW, max_age_s: int = 900) -> DataFrame:
    """Hub-to-node travel times at each zone's current mean speed, beside free-flow times.

    A segment runs at its zone's latest finished-window mean speed, capped by
    its speed limit; zones without a window of the last ``max_age_s`` keep the limit.
    ``delay_ratio`` is live over free-flow time.
    """
    edges = live_edges(table(spark, data_dir, "road_segments"), _current_speeds(spark, data_dir, now, max_age_s))
    live = cheapest_paths(edges, _hubs(spark))
    free = cheapest_routes(spark, data_dir).select("origin", "destination",
                                                   F.col("travel_s").alias("free_flow_s"))
    return (live.join(free, ["origin", "destination"], "left")
            .select("origin", "destination", "travel_s", "free_flow_s", "hops", "prev_node",
                    (F.col("travel_s") / F.col("free_flow_s")).alias("delay_ratio")))


def suggested_routes(segments: DataFrame, hubs: DataFrame) -> DataFrame:
    """Fastest route between every two hubs now, and the time it saves over the usual one.

    ``segments(src, dst, free_s, live_s)``.  The usual route has the least free-flow time and,
    among equals, the least time now.  One whole number orders by both: nanoseconds of free flow
    above eighteen digits for the nanoseconds of now, which add up side by side.
    """
    digits = F.lit(10 ** 18).cast("decimal(19,0)")
    nanos = lambda c: F.round(F.col(c) * 1e9).cast("decimal(18,0)")
    both = (nanos("free_s") * digits + nanos("live_s")).cast("decimal(38,0)")
    ends = hubs.select(F.col("node").alias("destination"))
    fastest = cheapest_paths(segments.select("src", "dst", F.col("live_s").alias("cost")), hubs)
    usual = cheapest_paths(segments.select("src", "dst", both.alias("cost")), hubs).select(
        "origin", "destination", ((F.col("travel_s") % digits).cast("double") / 1e9).alias("usual_s"))
    pairs = fastest.join(ends, "destination", "left_semi")
    return (pairs.join(usual, ["origin", "destination"]).join(node_lists(fastest, pairs.select("origin", "destination")), ["origin", "destination"])
            .select("origin", "destination", "route", "travel_s", "usual_s",
                    (F.col("usual_s") - F.col("travel_s")).alias("saved_s")))


def alternative_routes(spark: SparkSession, data_dir: str, now: str = NOW, max_age_s: int = 900) -> DataFrame:
    """Fastest hub-to-hub routes in current traffic, node by node, beside the usual ones."""
    timed = timed_segments(table(spark, data_dir, "road_segments"), _current_speeds(spark, data_dir, now, max_age_s))
    return suggested_routes(timed.checkpoint(), _hubs(spark))
