"""Streams over landed tables that are folders, or files that were replaced by longer ones."""

import os
import threading

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corsia.operators.stores import current_table, replace_table, upsert
from corsia.operators.traffic import earliest_delivery
from corsia.plans import ingest


def _land(spark, source, folder, rows=None):
    """A data folder with the sensor tables; the readings are one file or, without a limit, a folder."""
    target = f"{folder}/sensor_readings.parquet"
    if rows is None:
        spark.read.parquet(f"{source}/sensor_readings.parquet").repartition(3).write.parquet(target)
    else:
        pq.write_table(pq.read_table(f"{source}/sensor_readings.parquet").slice(0, rows), target)


def _updates(spark, source, folder):
    spark.read.parquet(f"{source}/sensor_updates.parquet").write.mode("overwrite").parquet(f"{folder}/sensor_updates.parquet")


def test_a_folder_and_a_replaced_file_give_what_one_file_gives(spark, small_dir, scratch, tmp_path):
    want = sorted(map(str, ingest.ingest_sensor_readings(spark, small_dir).collect()))
    _updates(spark, small_dir, scratch)
    _land(spark, small_dir, scratch)
    assert sorted(map(str, ingest.ingest_sensor_readings(spark, scratch).collect())) == want
    grown = str(tmp_path)
    _updates(spark, small_dir, grown)
    _land(spark, small_dir, grown, rows=1000)
    assert ingest.ingest_sensor_readings(spark, grown).count() < len(want)
    _land(spark, small_dir, grown, rows=10**9)
    assert sorted(map(str, ingest.ingest_sensor_readings(spark, grown).collect())) == want


def test_a_backlog_of_many_files_is_one_batch(spark, small_dir, scratch):
    _updates(spark, small_dir, scratch)
    spark.read.parquet(f"{small_dir}/sensor_readings.parquet").limit(700).repartition(70).write.parquet(f"{scratch}/sensor_readings.parquet")
    quarantine = ingest.run_sensor_ingest(spark, scratch)["quarantine"]
    assert [name for name in os.listdir(quarantine) if name.startswith("batch_id=")] == ["batch_id=0"]


def test_more_readings_are_compared_in_more_tasks_each_with_its_own_time(spark):
    at = F.timestamp_seconds(F.lit(1_741_000_000) + F.col("id") % 4000 * 300)
    # Readings made up for this test: 4000 of them, each delivered twice.
    rows = spark.range(8000).select(
        F.concat(F.lit("TS-"), F.col("id") % 4000 % 7).alias("_key"), at.alias("timestamp"), (at + F.expr("make_interval(0, 0, 0, 0, 0, 0, id)")).alias("received_at"),
        F.struct(F.lit(44.9).alias("lat"), F.lit(10.6).alias("lon")).alias("location"),
        F.struct(F.lit(1).alias("vehicle_count"), F.lit(50.0).alias("avg_speed_kmh"), F.lit(5.0).alias("occupancy_percentage")).alias("measurements"))
    found = earliest_delivery(rows, rows_per_task=200).withColumn("task", F.spark_partition_id()).persist()
    assert found.count() == 4000 and found.where(F.unix_seconds("received_at") - F.unix_seconds("timestamp") >= 4000).isEmpty()
    tasks = found.groupBy("task").agg(F.count("*").alias("n"), (F.max("timestamp") - F.min("timestamp")).cast("long").alias("seconds")).collect()
    assert len(tasks) >= 30 and max(t["n"] for t in tasks) <= 200 and max(t["seconds"] for t in tasks) <= 200 * 300


def test_two_jobs_may_ask_for_one_archive_at_once(spark, small_dir):
    counts = []
    jobs = [threading.Thread(target=lambda: counts.append(ingest.ingest_sensor_readings(spark, small_dir).count())) for _ in range(2)]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    assert len(counts) == 2 and counts[0] == counts[1]


def test_lasting_tables_merge(spark, scratch):
    table, rows = f"{scratch}/kept", lambda *r: spark.createDataFrame(list(r), "k long, v long")
    upsert(spark, table, rows((1, 1), (2, 5)), ["k"], ["v"])
    upsert(spark, table, rows((2, 4), (3, 3)), ["k"], ["v"])
    assert sorted(current_table(spark, table).collect()) == [(1, 1), (2, 5), (3, 3)]
    assert sorted(replace_table(spark, table, rows((9, 9))).collect()) == [(9, 9)]
