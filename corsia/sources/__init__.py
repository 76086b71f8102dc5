"""Readers and writers: Parquet tables, CSV, JSON lines, text lines, topic streams."""

from corsia.sources.files import (
    from_rows,
    read_csv,
    read_integer_lines,
    read_json_lines,
    read_sensor_lines,
    read_table,
    sql_over_views,
    write_csv,
)
from corsia.sources.streams import read_table_stream, read_topic_stream

__all__ = [
    "from_rows", "read_csv", "read_integer_lines", "read_json_lines", "read_sensor_lines",
    "read_table", "read_table_stream", "read_topic_stream", "sql_over_views", "write_csv",
]
