"""Shared helpers: Arrow text batches, and tables written once and read many times."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from corsia.workspace import run_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def small_batches(spark: SparkSession) -> None:
    """Let this session hand rows to Python in Arrow batches of 4 MB.

    Spark and each Python worker hold whole batches, and ten thousand long texts, the usual batch, take far more.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of this run under the shared root and read it back.

    Cuts the lineage: later steps read the files, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
