"""Zone windows as sums that can be added up: each batch of readings contributes its own.

Adding is the same in any order, so a window's value does not depend on how its readings were
cut into batches.  A sum holds a count, a mean, the squared deviations from it and the vehicles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corsia.functions.time import add_seconds, bucket_start, utc_date
from corsia.operators.traffic import WINDOW_COLUMNS

SUM = "struct<n: bigint, mean: double, spread: double, vehicles: bigint>"
SUMS_SCHEMA = f"zone_id string, window_start timestamp, every {SUM}, on_time {SUM}, day date"


def _sum_of(chosen: Column) -> Column:
    speed = F.when(chosen, F.col("avg_speed_kmh"))
    return F.struct(F.count(speed).alias("n"), F.avg(speed).alias("mean"), (F.var_pop(speed) * F.count(speed)).alias("spread"),
                    F.sum(F.when(chosen, F.col("vehicle_count"))).alias("vehicles"))


def sums_of_changes(changes: DataFrame, width_s: int, lateness_s: int) -> DataFrame:
    """What a batch adds to each zone window: ``every`` reading that is new, and those newly ``on_time``.

    ``changes`` are clean readings with ``known_since``, the earliest arrival known before this batch (null for a new
    reading).  A reading is on time if one of its deliveries arrived at most ``lateness_s`` after its window's end.
    """
    last = add_seconds(F.col("window_start"), width_s + lateness_s)
    before = F.col("known_since")
    on_time = (F.col("received_at") <= last) & (before.isNull() | (before > last))
    return (changes.where(F.col("zone_id").isNotNull()).withColumn("window_start", bucket_start("timestamp", width_s))
            .where(before.isNull() | on_time).groupBy("zone_id", "window_start")
            .agg(_sum_of(before.isNull()).alias("every"), _sum_of(on_time).alias("on_time"))
            .withColumn("day", utc_date("window_start")))


def added_up(sums: DataFrame, which: str, keys: list[str]) -> DataFrame:
    """Count, mean speed, vehicles and sample deviation per ``keys`` of all ``which`` sums, without empty ones."""
    part = F.col(which)
    spread = F.aggregate("_parts", F.lit(0.0), lambda total, p: total + p["spread"] + p["n"] * F.pow(p["mean"] - F.col("avg_speed"), F.lit(2)))
    return (sums.where(part["n"] > 0).groupBy(*keys)
            .agg(F.sum(part["n"]).alias("reading_count"), (F.sum(part["n"] * part["mean"]) / F.sum(part["n"])).alias("avg_speed"),
                 F.sum(part["vehicles"]).alias("total_vehicles"), F.collect_list(part).alias("_parts"))
            .withColumn("speed_stddev", F.when(F.col("reading_count") > 1, F.sqrt(spread / (F.col("reading_count") - 1))))
            .drop("_parts"))


def summed_windows(sums: DataFrame, which: str, width_s: int = 300) -> DataFrame:
    """The zone windows that the sums add up to."""
    return (added_up(sums, which, ["zone_id", "window_start"])
            .withColumn("window_end", add_seconds("window_start", width_s)).select(*WINDOW_COLUMNS))


def summed_hours(sums: DataFrame) -> DataFrame:
    """Hourly traffic per zone of all readings, each weighing the same; ``window_count`` counts their windows."""
    part = F.col("every")
    return (sums.where(part["n"] > 0).groupBy("zone_id", bucket_start("window_start", 3600).alias("hour_start"))
            .agg(F.sum(part["n"]).alias("reading_count"), (F.sum(part["n"] * part["mean"]) / F.sum(part["n"])).alias("avg_speed"),
                 F.sum(part["vehicles"]).alias("total_vehicles"), F.count_distinct("window_start").alias("window_count")))
