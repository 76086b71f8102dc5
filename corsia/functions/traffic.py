"""Traffic rules as column expressions: sensor keys, congestion alerts and index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Congestion rule: a window with mean speed under 20 km/h and a spread over
# 10 km/h raises an alert; under 10 km/h it is severe.
SLOW_KMH = 20.0
SPREAD_KMH = 10.0
SEVERE_KMH = 10.0


def sensor_key(col="sensor_id") -> Column:
    """Canonical sensor id: trimmed and upper-cased, so spelling variants agree."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def is_congested(avg_speed="avg_speed", spread="speed_stddev",
                 slow: float = SLOW_KMH, min_spread: float = SPREAD_KMH) -> Column:
    """Mean under ``slow`` and spread over ``min_spread``; a null spread never qualifies."""
    a = F.col(avg_speed) if isinstance(avg_speed, str) else avg_speed
    s = F.col(spread) if isinstance(spread, str) else spread
    return F.coalesce((a < slow) & (s > min_spread), F.lit(False))


def alert_level(avg_speed="avg_speed", spread="speed_stddev", slow: float = SLOW_KMH,
                min_spread: float = SPREAD_KMH, severe: float = SEVERE_KMH) -> Column:
    """'severe' or 'moderate' for a congested window, null otherwise."""
    a = F.col(avg_speed) if isinstance(avg_speed, str) else avg_speed
    return F.when(is_congested(avg_speed, spread, slow, min_spread),
                  F.when(a < severe, "severe").otherwise("moderate"))


def congestion_index(current="avg_speed", free_flow="free_flow_kmh",
                     spread="speed_stddev", mean="avg_speed") -> Column:
    """``1 - (current / free_flow) * (1 + spread / mean)``, unclamped.

    A null spread counts as 0; a zero or null divisor gives null.
    """
    cur = F.col(current) if isinstance(current, str) else current
    ff = F.col(free_flow) if isinstance(free_flow, str) else free_flow
    sd = F.coalesce(F.col(spread) if isinstance(spread, str) else spread, F.lit(0.0))
    mu = F.col(mean) if isinstance(mean, str) else mean
    ratio = F.try_divide(cur, F.when(ff != 0, ff))
    boost = F.lit(1.0) + F.try_divide(sd, F.when(mu != 0, mu))
    return F.when(mu != 0, F.lit(1.0) - ratio * boost)


def level_rank(level) -> Column:
    """Order of alert levels: moderate 1, severe 2, anything else null."""
    lv = F.lower(F.trim(F.col(level) if isinstance(level, str) else level))
    return F.when(lv == "moderate", 1).when(lv == "severe", 2)
