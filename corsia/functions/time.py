"""UTC calendar fields and time buckets that do not depend on the session zone.

The expressions work on epoch seconds/microseconds, so an hour, a date or a
five-minute bucket is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / _DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(epoch_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_weekday(ts) -> Column:
    """Day of week in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(epoch_seconds(ts) / _DAY) + 3, F.lit(7)).cast("int")


def utc_month(ts) -> Column:
    """Month 1-12 of the UTC date."""
    return F.month(utc_date(ts)).cast("int")


def bucket_start(ts, seconds: int) -> Column:
    """Start of the tumbling bucket of ``seconds`` containing ``ts``, aligned to 1970-01-01 UTC.

    Works in microseconds, so a reading exactly on a boundary opens the bucket.
    """
    micros = F.unix_micros(_col(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def add_seconds(ts, seconds) -> Column:
    """``ts`` shifted by a number of seconds (a column or a constant)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + s.cast("long") * F.lit(1_000_000).cast("long"))


def parse_duration(text: str) -> int:
    """Seconds in a duration such as '15 minutes', '7 days' or '1 hour'."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": _DAY, "week": 7 * _DAY}
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * units[unit])


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO-8601 UTC instant such as '2025-03-17T00:00:00Z'."""
    from datetime import datetime, timezone

    t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def iso_utc(ts) -> Column:
    """ISO-8601 text of a timestamp in UTC with a trailing Z (session zone must be UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
