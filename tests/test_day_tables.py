"""Tables kept by day: what a run rewrites, what retention drops, and the state at any time."""

import datetime as dt
import os

import pytest

from corsia.operators.day_tables import commit_days, day_folders, expire_days, read_days, replace_days
from corsia.operators.stores import committed_versions

SCHEMA = "at timestamp, v long"


def _rows(spark, *rows):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), v, dt.date.fromisoformat(t[:10])) for t, v in rows],
                                 f"{SCHEMA}, day date")


def _values(spark, table, **kw):
    return sorted(r.v for r in read_days(spark, table, SCHEMA, **kw).collect())


def test_only_changed_days_are_written_and_expired_ones_leave(spark, scratch):
    assert _values(spark, scratch) == []
    replace_days(spark, scratch, _rows(spark, ("2025-03-01T10:00:00", 1), ("2025-03-02T10:00:00", 2), ("2025-03-02T20:00:00", 3)))
    before = day_folders(spark, scratch)
    replace_days(spark, scratch, _rows(spark, ("2025-03-03T00:00:00", 4), ("2025-03-01T11:00:00", 5)))
    after = day_folders(spark, scratch)
    second = dt.date(2025, 3, 2)
    assert after[second] == before[second] and _values(spark, scratch) == [2, 3, 4, 5]
    assert _values(spark, scratch, before=dt.date(2025, 3, 3)) == [2, 3, 5]

    # The bound cuts the second day: the first is dropped, the second rewritten, the third left alone.
    expire_days(spark, scratch, after, SCHEMA, "at", dt.datetime(2025, 3, 2, 12, tzinfo=dt.timezone.utc))
    assert _values(spark, scratch) == [3, 4] and day_folders(spark, scratch)[dt.date(2025, 3, 3)] == after[dt.date(2025, 3, 3)]
    versions = committed_versions(spark, f"{scratch}/record")
    expire_days(spark, scratch, day_folders(spark, scratch), SCHEMA, "at", dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc))
    assert committed_versions(spark, f"{scratch}/record") == versions
    commit_days(spark, scratch, {})
    assert _values(spark, scratch) == []
