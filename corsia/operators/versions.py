"""Change logs of versioned entities and the current state derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(log: DataFrame, key: str, version: str, cols: list[str],
                     count_name: str = "versions") -> DataFrame:
    """One row per ``key``: ``cols`` of its greatest ``version`` and the number of distinct versions.

    Exact repeats count once; an older or repeated version never wins over a
    newer one, so replaying changes leaves the result unchanged.  Should two
    different rows share a version, the greater row wins, so the pick is stable.
    """
    row = F.struct(F.col(version), *[F.col(c) for c in cols])
    return (log.groupBy(key)
            .agg(F.max_by(row, row).alias("_v"),
                 F.count_distinct(version).alias(count_name))
            .select(key, F.col(f"_v.{version}").alias(version),
                    *[F.col(f"_v.{c}").alias(c) for c in cols], count_name))


def registry_current(updates: DataFrame) -> DataFrame:
    """Current sensor registry: latest version per sensor with its position."""
    flat = updates.select("sensor_id", "updated_at", "zone_id", "node_id",
                          F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
                          "status", "firmware")
    return current_versions(flat, "sensor_id", "updated_at",
                            ["zone_id", "node_id", "lat", "lon", "status", "firmware"])


def incident_current(reports: DataFrame) -> DataFrame:
    """Current incidents: highest version per report with its category normalised."""
    cols = ["reported_at", "updated_at", "zone_id", "category", "severity", "status", "source",
            "description"]
    out = current_versions(reports, "report_id", "version", cols)
    return (out.withColumn("category", F.lower(F.trim("category")))
            .select("report_id", "version", "reported_at", "updated_at", "zone_id", "category",
                    "severity", "status", "source", "description", "versions"))


def zone_incident_summary(current: DataFrame) -> DataFrame:
    """Per zone: incidents still open or confirmed, their worst severity, and closed ones."""
    live = F.lower(F.trim("status")).isin("open", "confirmed")
    return current.groupBy("zone_id").agg(
        F.count_if(live).alias("open_incidents"),
        F.max(F.when(live, F.col("severity"))).alias("max_open_severity"),
        F.count_if(~live).alias("closed_incidents"),
        F.max("updated_at").alias("last_update"))
