"""Durable tables kept as Parquet folders: append-once, keyed upserts, retention.

Nothing here deletes a folder it did not create in the same run: archives only
grow, a replayed micro-batch is recognised by its commit marker or by its keys,
and a table that is rewritten gets a new version beside the old ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.workspace import path_exists


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def append_new_rows(spark: SparkSession, rows: DataFrame, table: str, keys: list[str],
                    partition_by: list[str] | None = None) -> None:
    """Append the rows whose key is not yet in ``table``.

    Replaying the same rows adds nothing, so a micro-batch rerun after a crash
    is harmless.  When the table is partitioned and the partition columns are
    part of ``keys``, the stored keys are first narrowed to the partitions the
    new rows fall in by a broadcast semi-join, so dynamic partition pruning
    reads only those partitions instead of the whole archive.
    """
    existing = read_if_exists(spark, table, rows.schema)
    if existing is None:
        fresh = rows
    else:
        stored = existing.select(*keys)
        if partition_by and set(partition_by) <= set(keys):
            # One row per partition the batch touches (a few days), a bounded side.
            touched = rows.select(*partition_by).distinct()
            stored = stored.join(F.broadcast(touched), partition_by, "left_semi")
        fresh = rows.join(stored, keys, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)


def write_batch_once(spark: SparkSession, rows: DataFrame, folder: str, batch_id: int,
                     partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's rows under ``batch_id=<id>`` unless that batch committed before."""
    target = f"{folder}/batch_id={batch_id}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    writer = rows.write.mode("overwrite")  # what a failed attempt at this batch left behind
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """The complete versions of a table kept by ``replace_table``, oldest first."""
    if not path_exists(spark, table):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [p for p in sorted(str(f.getPath()) for f in found) if path_exists(spark, f"{p}/_SUCCESS")]


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest complete version of a lasting table, or None before its first."""
    versions = committed_versions(spark, table)
    return spark.read.parquet(versions[-1]) if versions else None


def replace_table(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Replace a lasting table as a whole and return it.

    The rows become its next version, so readers of the last one are not disturbed and a failed
    write changes nothing.  Old versions are left to the storage's own expiry rules.
    """
    target = f"{table}/{time.time_ns():020d}"
    rows.write.parquet(target)
    return spark.read.parquet(target)


def upsert(spark: SparkSession, table: str, rows: DataFrame, keys: list[str],
           order: list[str] | None = None) -> DataFrame:
    """Merge ``rows`` into the lasting keyed ``table`` and return it.

    Without ``order`` a new row replaces the stored row of its key; with it the
    row with the greatest ``order`` wins, so an older row never overwrites a
    newer one.
    """
    existing = current_table(spark, table)
    if existing is None:
        merged = rows if order is None else latest_per_key(rows, keys, order)
    elif order is None:
        merged = existing.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    else:
        merged = latest_per_key(existing.unionByName(rows), keys, order)
    return replace_table(spark, table, merged)
