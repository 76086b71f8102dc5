"""Streaming sources: landed files or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corsia.workspace import landed_version


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    The file source reads folders, so a single landed file is selected with a
    glob filter over its folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if landed_version(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_topic_stream(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as rows shaped like the landed ``device_messages`` table.

    Needs the Kafka connector on the classpath.  ``max_offsets_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
