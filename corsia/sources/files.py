"""Batch sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps in CSV keep microseconds and their UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for null in a CSV field; an empty field is empty text.
CSV_NULL = "\\N"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A table from tuples with a full schema (DDL or StructType) or names only."""
    return spark.createDataFrame(rows, schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = True) -> DataFrame:
    """Headed CSV; types are inferred when no schema is given.

    Quotes are escaped by doubling, so text with commas, quotes or line breaks
    survives a round trip with ``write_csv``.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("nullValue", CSV_NULL)
              .option("multiLine", multi_line)
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Headed CSV folder; ``single_file`` makes the last stage one task and one file.

    Nulls have a mark of their own, so empty text and outer spaces read back as they were.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("escape", '"').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One JSON object per line; inferred fields come out in alphabetical order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_integer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text with one integer per line as ``value bigint``.

    Blank lines and lines that are not an integer after trimming give no row.
    """
    text = spark.read.text(path)
    token = F.trim(F.col("value"))
    return (text.where(token.rlike(r"^[+-]?[0-9]+$"))
            .select(token.try_cast("long").alias("value"))
            .where(F.col("value").isNotNull()))


def read_sensor_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``station,date,value`` text read with a declared positional schema.

    Fields stay text; ``corsia.operators.aggregates.parse_station_readings``
    types and validates them.
    """
    schema = "station_id STRING, day STRING, value STRING, extra STRING"
    return (spark.read.schema(schema).option("header", False)
            .option("mode", "PERMISSIVE").csv(path))


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
