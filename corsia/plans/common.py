"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corsia.sources.files import read_table
from corsia.workspace import use_utc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A project table; traffic jobs evaluate calendar fields in UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name)
