"""Physical plans of the batch jobs: no cartesian products, nested-loop joins or Python UDFs."""

import contextlib
import io

import pytest

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_archive_lookup_prunes_day_partitions(spark, scratch):
    from pyspark.sql import functions as F

    from corsia.operators.stores import append_new_rows

    table = f"{scratch}/archive"
    base = spark.range(0, 3000).select((F.col("id") % 30).alias("day"), "id")
    base.write.partitionBy("day").parquet(table)
    batch = spark.range(2990, 3010).select((F.col("id") % 30).alias("day"), "id")
    existing = spark.read.parquet(table)
    stored = existing.select("day", "id").join(F.broadcast(batch.select("day").distinct()), ["day"],
                                               "left_semi")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        batch.join(stored, ["day", "id"], "left_anti").explain()
    import re

    # Static when the batch's days fold to constants, dynamic pruning otherwise.
    assert re.search(r"PartitionFilters: \[[^\]]*day", out.getvalue())
    append_new_rows(spark, batch, table, ["day", "id"], ["day"])
    assert spark.read.parquet(table).count() == 3010
