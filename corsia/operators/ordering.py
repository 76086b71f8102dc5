"""Positions and ranks over a total order without funnelling rows into one task.

A global ``row_number()`` or a ``rank()`` over a hot group runs in a single
task.  Here the rows are range-partitioned by the sort, each partition numbers
its own rows, and a table with one row per partition supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _prefix_before(df: DataFrame, order: list[Column], weight: Column) -> DataFrame:
    """``df`` with ``_before``: the total ``weight`` of all rows earlier in ``order``.

    ``order`` must be total (no ties) for the result to be deterministic.
    """
    sorted_rows = (df.withColumn("_w", weight).orderBy(*order)
                   .select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
                   .checkpoint())
    in_part = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, -1)
    local = sorted_rows.withColumn("_local", F.coalesce(F.sum("_w").over(in_part), F.lit(0)))
    totals = sorted_rows.groupBy("_pid").agg(F.sum("_w").alias("_pw"))
    # One row per partition: small by construction, so one task may order it.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn("_before", F.col("_off") + F.col("_local"))
            .drop("_w", "_pid", "_mid", "_local", "_off"))


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based place in the total ``order``."""
    out = _prefix_before(df, order, F.lit(1).cast("long"))
    return out.withColumn(name, (F.col("_before") + 1).cast("long")).drop("_before")


def rank_within(df: DataFrame, group: str, value: str, name: str = "rank",
                descending: bool = True) -> DataFrame:
    """SQL ``RANK()`` of ``value`` within ``group``: ties share a rank and leave gaps.

    Nulls rank after every value and share one rank.  Rows are first reduced to
    distinct (group, value) counts; a running total over those in the global
    order gives each value the number of rows ranked before it.
    """
    v = F.col(value)
    vorder = v.desc_nulls_last() if descending else v.asc_nulls_last()
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    before = _prefix_before(counts, [F.col(group).asc_nulls_first(), vorder], F.col("_n"))
    first = before.groupBy(group).agg(F.min("_before").alias("_start")).withColumnRenamed(group, "_fg")
    ranks = (before.join(first, F.col(group).eqNullSafe(F.col("_fg")))
             .select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                     (F.col("_before") - F.col("_start") + 1).cast("int").alias(name)))
    cond = df[group].eqNullSafe(ranks["_g"]) & df[value].eqNullSafe(ranks["_v"])
    return df.join(ranks, cond, "left").drop("_g", "_v")
