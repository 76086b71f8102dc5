"""Joins Spark has no single operator for: as-of lookups and interval overlaps.

Both are an equi-join plus a range test, so Catalyst plans them as hash or
sort-merge joins: Spark broadcasts a side by its size in bytes, or shuffles on the key
and splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corsia.functions.time import add_seconds


def validity_ranges(versions: DataFrame, key: str, time: str, cols: list[str]) -> DataFrame:
    """Version rows as ``[_valid_from, _valid_to)`` ranges per key.

    Exact repeats collapse first; ``_valid_to`` is null for the latest version.
    """
    w = Window.partitionBy(key).orderBy(time)
    return (versions.select(key, time, *cols).dropDuplicates([key, time])
            .select(F.col(key), F.col(time).alias("_valid_from"),
                    F.lead(time).over(w).alias("_valid_to"), *[F.col(c) for c in cols]))


def latest_version_at(left: DataFrame, versions: DataFrame, left_key: Column | str,
                      left_time: str, key: str, time: str, cols: list[str]) -> DataFrame:
    """Each left row with ``cols`` of the version of its key in force at ``left_time``.

    That is the version with the greatest ``time`` at or before ``left_time``;
    the columns are null when the key is unknown or has no version that early.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    ranges = validity_ranges(versions, key, time, cols).withColumnRenamed(key, "_vkey")
    t = F.col(left_time)
    cond = ((lk == F.col("_vkey")) & (t >= F.col("_valid_from"))
            & (F.col("_valid_to").isNull() | (t < F.col("_valid_to"))))
    return left.join(ranges, cond, "left").drop("_vkey", "_valid_from", "_valid_to")


def latest_within(left: DataFrame, obs: DataFrame, left_keys: list[str], left_time: str,
                  obs_time: str, cols: list[str], tolerance_s: int) -> DataFrame:
    """Each left row with the observation of greatest ``obs_time`` in ``[t - tolerance, t]``.

    Observations are bucketed by the tolerance, so each left row meets only its
    own and the previous bucket: an equi-join, not a range scan.  Identical
    repeats of an observation are harmless.  Columns are null when none qualifies.
    """
    width = tolerance_s * 1_000_000
    ob = (obs.select(F.col(obs_time).alias("_obs_time"), *cols)
          .withColumn("_bucket", F.floor(F.unix_micros("_obs_time") / width)))
    probe_bucket = F.floor(F.unix_micros(F.col(left_time)) / width)
    probes = (left.select(*left_keys, left_time)
              .withColumn("_bucket", F.explode(F.array(probe_bucket, probe_bucket - 1))))
    t = F.col(left_time)
    hits = (probes.join(ob, "_bucket")
            .where((F.col("_obs_time") <= t) & (F.col("_obs_time") >= add_seconds(t, -tolerance_s)))
            .groupBy(*left_keys)
            .agg(F.max("_obs_time").alias(obs_time),
                 *[F.max_by(c, F.col("_obs_time")).alias(c) for c in cols]))
    return left.join(hits, left_keys, "left")


def _bins(start: Column, end: Column, width_s: int) -> Column:
    """The time bins that ``[start, end)`` touches."""
    width = width_s * 1_000_000
    first, last = F.floor(F.unix_micros(start) / width), F.floor((F.unix_micros(end) - 1) / width)
    return F.explode(F.sequence(first, F.greatest(first, last)))


def count_overlapping(left: DataFrame, left_keys: list[str], zone: str, start: str, end: str,
                      intervals: DataFrame, i_zone: str, i_start: str, i_end: str, i_id: str,
                      bin_s: int = 86400) -> DataFrame:
    """Left rows with ``overlap_count``: distinct interval ids of the same zone overlapping them.

    An interval overlaps ``[start, end)`` when it starts before ``end`` and has
    no end yet or ends after ``start``.  Intervals ending before they start and
    null zones are ignored.

    Both sides are dealt into time bins and meet by zone and bin, so a zone's history is
    spread over tasks.  Intervals are first cut to the time that the left rows span, which bounds the bins of
    those that are very long or have no end.
    """
    span = left.agg(F.struct(F.min(start).alias("first"), F.max(end).alias("last"))).scalar()
    iv = (intervals
          .where(F.col(i_zone).isNotNull()
                 & (F.col(i_end).isNull() | (F.col(i_end) >= F.col(i_start))))
          .select(F.col(i_zone).alias("_izone"), F.col(i_start).alias("_istart"),
                  F.col(i_end).alias("_iend"), F.col(i_id).alias("_iid"))
          .dropDuplicates().withColumn("_span", span)
          .withColumn("_from", F.greatest("_istart", "_span.first")).withColumn("_to", F.least("_iend", "_span.last"))
          .where(F.col("_from") <= F.col("_to"))
          .select("_izone", "_istart", "_iend", "_iid", _bins(F.col("_from"), F.col("_to"), bin_s).alias("_ibin")))
    rows = left.select(*left_keys, *[c for c in (zone, start, end) if c not in left_keys], _bins(F.col(start), F.col(end), bin_s).alias("_bin"))
    cond = ((F.col(zone) == F.col("_izone")) & (F.col("_bin") == F.col("_ibin")) & (F.col("_istart") < F.col(end))
            & (F.col("_iend").isNull() | (F.col("_iend") > F.col(start))))
    hits = rows.join(iv, cond).groupBy(*left_keys).agg(F.count_distinct("_iid").alias("overlap_count"))
    return (left.join(hits, left_keys, "left")
            .withColumn("overlap_count", F.coalesce("overlap_count", F.lit(0)).cast("long")))


def split_hot_keys(left: DataFrame, right: DataFrame, key: str, spread_by: list[str], rows_per_part: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a further key ``_part``, so that no task gets all rows of a frequent value.

    The left rows of a value are dealt by ``spread_by`` over as many parts as hold about ``rows_per_part`` each; the right rows
    are repeated for each part.  Values with fewer left rows have one part, values without any no right rows.
    """
    parts = left.groupBy(key).agg(F.ceil(F.count("*") / rows_per_part).alias("_parts"))
    dealt = left.join(parts, key).withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.col("_parts"))).drop("_parts")
    repeated = right.join(parts, key).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    return dealt, repeated
