"""Lasting tables kept by day, of which a run writes only the days that changed.

A small record names the folder that holds each day.  Committing a new record is the one step that readers see, so
they never meet half a change; dropping a day only takes it off the record.  Folders that no record names any
more are left to the storage's own expiry rules.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.functions.time import utc_instant
from corsia.operators.stores import current_table, replace_table

_RECORD = "day date, folder string"


def day_folders(spark: SparkSession, table: str) -> dict[dt.date, str]:
    """The folder of every day that the table holds."""
    record = current_table(spark, f"{table}/record")
    return {} if record is None else {r["day"]: r["folder"] for r in record.collect()}


def commit_days(spark: SparkSession, table: str, folders: dict[dt.date, str]) -> None:
    """Make ``folders`` the whole content of the table; the same content as before is not committed again."""
    if folders != day_folders(spark, table):
        replace_table(spark, f"{table}/record", spark.createDataFrame(sorted(folders.items()), _RECORD).coalesce(1))


def read_days(spark: SparkSession, table: str, schema: str, before: dt.date | None = None) -> DataFrame:
    """The rows of the table, or of its days earlier than ``before``; only their folders are listed."""
    folders = [f for day, f in sorted(day_folders(spark, table).items()) if before is None or day < before]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _write(rows: DataFrame, table: str) -> dict[dt.date, str]:
    """Write ``rows`` by their ``day``, and say where each day is."""
    folder = f"{table}/days/{time.time_ns():020d}"
    rows.repartition("day").write.partitionBy("day").parquet(folder)
    written = rows.sparkSession.read.schema(rows.schema).parquet(folder).select("day").distinct().collect()
    return {r["day"]: f"{folder}/day={r['day']}" for r in written}


def replace_days(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the days that ``rows`` hold; ``day`` is kept in the folder names alone."""
    commit_days(spark, table, day_folders(spark, table) | _write(rows, table))


def expire_days(spark: SparkSession, table: str, folders: dict[dt.date, str], schema: str, time_column: str, bound: dt.datetime) -> None:
    """Make ``folders`` the table's content without rows before ``bound`` (UTC).

    Days that end before it are dropped unread; at most the day that ``bound`` cuts is rewritten.
    """
    kept = {day: f for day, f in folders.items() if day >= bound.date()}
    if bound.time() != dt.time() and bound.date() in kept:
        rows = spark.read.schema(schema).parquet(kept.pop(bound.date())).where(F.col(time_column) >= utc_instant(bound.isoformat()))
        kept |= _write(rows.withColumn("day", F.lit(bound.date())), table)
    commit_days(spark, table, kept)
