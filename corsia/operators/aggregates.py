"""Global and per-group statistics of the course exercises: max, mean, distinct, exceedances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_max(df: DataFrame, col: str, name: str = "max_value") -> DataFrame:
    """Largest non-null value; one row, null for empty input."""
    return df.agg(F.max(col).alias(name))


def global_mean(df: DataFrame, col: str) -> DataFrame:
    """``total`` (exact decimal sum), ``n`` (non-null count) and ``mean = total / n``.

    Sum and count are combined per task before one row per task is shuffled.
    """
    total = F.sum(F.col(col).cast("decimal(38,0)"))
    n = F.count(col)
    return (df.agg(total.alias("total"), n.alias("n"))
            .withColumn("mean", F.try_divide(F.col("total").cast("double"),
                                             F.when(F.col("n") > 0, F.col("n")))))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each non-null value once."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def count_distinct_values(df: DataFrame, col: str, name: str = "distinct_values") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(col).alias(name))


def distinct_per_scope(df: DataFrame, scope: str, col: str, name: str) -> DataFrame:
    """Exact distinct count per ``scope`` value plus a total row with ``scope`` null."""
    return df.rollup(scope).agg(F.count_distinct(col).alias(name))


def exceedance_count(df: DataFrame, key: str, col: str, threshold: float = 50.0,
                     name: str = "exceedances") -> DataFrame:
    """Readings strictly above ``threshold`` per key; keys with none are absent."""
    return df.where(F.col(col) > threshold).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def exceedance_days(df: DataFrame, key: str, day: str, col: str, threshold: float = 50.0,
                    name: str = "exceedance_days") -> DataFrame:
    """Distinct days with a reading strictly above ``threshold`` per key."""
    return df.where(F.col(col) > threshold).groupBy(key).agg(F.count_distinct(day).alias(name))


def integer_stats(values: DataFrame, col: str = "value") -> DataFrame:
    """Max, mean, distinct count and number of parsed integers in one row."""
    return values.agg(F.max(col).alias("max_value"), F.avg(col).alias("mean_value"),
                      F.count_distinct(col).alias("distinct_values"),
                      F.count(col).alias("parsed_lines"))


def parse_station_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed ``(station_id, day, pm10)`` rows from ``station,date,value`` text lines.

    A line is kept when it has exactly three comma-separated fields and, after
    trimming, a non-empty station, a valid ``yyyy-MM-dd`` date and a finite
    decimal value of at least 0.  Repeated lines each give a row.
    """
    parts = F.split(F.col(line), ",", -1)
    station, day_text, value_text = (F.btrim(F.get(parts, i), F.lit(" \t\r")) for i in range(3))
    day = F.when(day_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(day_text, "yyyy-MM-dd"))
    value = F.when(value_text.rlike(r"^[+]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"),
                   value_text.try_cast("double"))
    fields = lines.select(F.size(parts).alias("_n"), station.alias("station_id"),
                          day.alias("day"), value.alias("pm10"))
    ok = ((F.col("_n") == 3) & (F.length("station_id") > 0) & F.col("day").isNotNull()
          & F.col("pm10").isNotNull() & (F.col("pm10") >= 0) & ~F.isnan("pm10"))
    return fields.withColumn("_ok", F.coalesce(ok, F.lit(False)))
