"""Exercises on the traffic tables: PM10 text lines and the road-graph matrix-vector product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.operators import aggregates as agg
from corsia.operators import matrix as mx
from corsia.plans.common import table
from corsia.workspace import run_dir


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.parse_station_readings(table(spark, data_dir, "pm10_lines"))


def parse_pm10_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).where("_ok").select("station_id", "day", "pm10")


def pm10_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected line counts of the PM10 feed."""
    return _parsed(spark, data_dir).agg(F.count_if("_ok").alias("kept_lines"),
                                        F.count_if(~F.col("_ok")).alias("rejected_lines"))


def pm10_exceedance_count(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    return agg.exceedance_count(parse_pm10_lines(spark, data_dir), "station_id", "pm10", threshold)


def pm10_exceedance_days(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Exceedance days per station, written as a report table and read back."""
    report = agg.exceedance_days(parse_pm10_lines(spark, data_dir), "station_id", "day", "pm10",
                                 threshold)
    folder = f"{run_dir(spark, 'pm10_exceedance_days')}/report"
    report.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def road_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells (segments per node pair), vector (sensors per node) and the node list."""
    seg = table(spark, data_dir, "road_segments")
    cells = (seg.groupBy(F.col("from_node").alias("i"), F.col("to_node").alias("j"))
             .agg(F.count_distinct("segment_id").cast("double").alias("m")))
    nodes = (seg.select(F.col("from_node").alias("i"))
             .union(seg.select(F.col("to_node").alias("i"))).where(F.col("i").isNotNull()))
    sensors = (table(spark, data_dir, "sensor_updates").where(F.col("node_id").isNotNull())
               .groupBy(F.col("node_id").alias("j"))
               .agg(F.count_distinct("sensor_id").cast("double").alias("v")))
    return cells, sensors, nodes


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, vector, nodes = road_matrix(spark, data_dir)
    return mx.matrix_vector_product(cells, vector, nodes).select(
        F.col("i").alias("node_id"), "x")


# Expected results, as DuckDB SQL.
PM10_PARSED_SQL = """
WITH f AS (
  SELECT string_split(line, ',') AS p FROM pm10_lines
), t AS (
  SELECT len(p) AS n, trim(p[1]) AS station_id, trim(p[2]) AS d, trim(p[3]) AS v FROM f
), parsed AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS day,
         CASE WHEN regexp_full_match(v, '[+]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(v AS DOUBLE) END AS pm10,
         n
  FROM t
), readings AS (
  SELECT station_id, day, pm10 FROM parsed
  WHERE n = 3 AND length(station_id) > 0 AND day IS NOT NULL AND pm10 IS NOT NULL AND pm10 >= 0
    AND NOT isnan(pm10)
)"""

PARSE_PM10_LINES_SQL = PM10_PARSED_SQL + "\nSELECT * FROM readings"

PM10_EXCEEDANCE_COUNT_SQL = PM10_PARSED_SQL + """
SELECT station_id, count(*) AS exceedances FROM readings WHERE pm10 > 50 GROUP BY station_id"""

PM10_EXCEEDANCE_DAYS_SQL = PM10_PARSED_SQL + """
SELECT station_id, count(DISTINCT day) AS exceedance_days FROM readings WHERE pm10 > 50
GROUP BY station_id"""

MATRIX_VECTOR_PRODUCT_SQL = """
WITH cells AS (
  SELECT from_node AS i, to_node AS j, count(DISTINCT segment_id) AS m FROM road_segments GROUP BY ALL
), vec AS (
  SELECT node_id AS j, count(DISTINCT sensor_id) AS v FROM sensor_updates
  WHERE node_id IS NOT NULL GROUP BY ALL
), nodes AS (
  SELECT from_node AS i FROM road_segments UNION SELECT to_node FROM road_segments
)
SELECT n.i AS node_id, coalesce(CAST(sum(c.m * v.v) AS DOUBLE), 0.0) AS x
FROM nodes n LEFT JOIN cells c ON c.i = n.i LEFT JOIN vec v ON v.j = c.j
WHERE n.i IS NOT NULL GROUP BY n.i"""
