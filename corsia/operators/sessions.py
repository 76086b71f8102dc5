"""Runs of rows that follow one another closely, such as trips and congestion episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corsia.functions.time import add_seconds


def with_session(rows: DataFrame, keys: list[str], start: str, end: str, gap_s: int, name: str = "session_start") -> DataFrame:
    """``rows`` with the ``start`` of the first row of their session.

    In the order of ``start``, a row continues its key's session if it starts at most ``gap_s`` after the previous row's ``end``.
    """
    order = Window.partitionBy(*keys).orderBy(start)
    before = F.lag(end).over(order)
    opens = before.isNull() | (F.col(start) > add_seconds(before, gap_s))
    return (rows.withColumn("_opens", F.when(opens, F.col(start)))
            .withColumn(name, F.max("_opens").over(order)).drop("_opens"))
