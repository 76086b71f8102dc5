"""Weather and event context of zone windows, forecast features and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.functions.time import utc_instant
from corsia.operators import forecast as fc
from corsia.operators.joins import count_overlapping, latest_within
from corsia.plans.common import table
from corsia.plans.traffic import indexed, windows
from corsia.workspace import run_dir

GRID_START = "2025-03-03T00:00:00Z"
GRID_END = "2025-03-17T00:00:00Z"
CUTOFF = "2025-03-17T00:00:00Z"
SPLIT_AT = "2025-03-14T00:00:00Z"


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "weather_obs").select(
        "observed_at", "temp_c", "rain_mm", F.lower("condition").alias("condition"))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    w = windows(spark, data_dir).select("zone_id", "window_start", "window_end")
    out = latest_within(w, weather(spark, data_dir), ["zone_id", "window_start"], "window_end",
                        "observed_at", ["temp_c", "rain_mm", "condition"], 900)
    return out.select("zone_id", "window_start", "observed_at", "temp_c", "rain_mm", "condition")


def flag_special_events(spark: SparkSession, data_dir: str) -> DataFrame:
    w = windows(spark, data_dir).select("zone_id", "window_start", "window_end")
    out = count_overlapping(w, ["zone_id", "window_start"], "zone_id", "window_start", "window_end",
                            table(spark, data_dir, "special_events"), "zone_id", "starts_at",
                            "ends_at", "event_id")
    return out.select("zone_id", "window_start", F.col("overlap_count").alias("event_count"),
                      (F.col("overlap_count") > 0).alias("has_event"))


def forecast_features(spark: SparkSession, data_dir: str, start: str = GRID_START,
                      end: str = GRID_END) -> DataFrame:
    lo, hi = utc_instant(start), utc_instant(end)
    grid = fc.slot_grid(table(spark, data_dir, "zones"), lo, hi)
    return fc.forecast_features(grid, fc.slot_starts(spark, lo, hi), indexed(spark, data_dir),
                                weather(spark, data_dir), table(spark, data_dir, "special_events"))


def forecast_arima(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    grid = fc.slot_grid(table(spark, data_dir, "zones"), utc_instant(GRID_START), utc_instant(GRID_END))
    return fc.arima_110_drift(fc.index_history(grid, indexed(spark, data_dir)), utc_instant(cutoff))


def forecast_forest(spark: SparkSession, data_dir: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Forests trained before ``split_at``, saved, and applied to the slots after it."""
    feats = forecast_features(spark, data_dir).checkpoint()
    models = fc.fit_forests(feats, utc_instant(split_at))
    folder = run_dir(spark, "forecast_forest")
    for name, model in models.items():
        model.write().overwrite().save(f"{folder}/{name}")
    test = feats.where((F.col("window_start") >= utc_instant(split_at)) & F.col("ci").isNotNull())
    return fc.forest_predictions(models, test)


def blended(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
            weight: float = 0.5) -> DataFrame:
    """Blended forecasts per zone with the slot they start from."""
    feats = forecast_features(spark, data_dir).checkpoint()
    arima = fc.arima_110_drift(feats, utc_instant(cutoff)).checkpoint()
    models = fc.fit_forests(feats, utc_instant(cutoff), known_targets=True)
    at_last = feats.join(arima.select("zone_id", F.col("last_window_start").alias("window_start")),
                         ["zone_id", "window_start"])
    return fc.blend(arima, fc.forest_predictions(models, at_last), weight)


def forecast_blend(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                   weight: float = 0.5) -> DataFrame:
    return blended(spark, data_dir, cutoff, weight).select("zone_id", "next_15min", "next_30min")


def rolling_forecasts(spark: SparkSession, data_dir: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Both parts of the forecast of every window from ``split_at`` on; see the operator."""
    return fc.rolling_forecasts(forecast_features(spark, data_dir).checkpoint(), utc_instant(split_at))


def compare_forecast_models(spark: SparkSession, data_dir: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Errors of ARIMA, forest, their mean and a standstill forecast, per horizon, after ``split_at``."""
    return fc.forecast_errors(rolling_forecasts(spark, data_dir, split_at))


# Expected results, as DuckDB SQL.
def _windows_sql() -> str:
    from corsia.plans.traffic import INDEXED_SQL

    return INDEXED_SQL


ATTACH_WEATHER_SQL = _windows_sql() + """, obs AS (
  SELECT DISTINCT observed_at, temp_c, rain_mm, lower(condition) AS condition FROM weather_obs
), matched AS (
  SELECT w.zone_id, w.window_start, w.window_end, o.observed_at, o.temp_c, o.rain_mm, o.condition
  FROM zone_windows w ASOF LEFT JOIN obs o ON w.window_end >= o.observed_at
)
SELECT zone_id, window_start,
       CASE WHEN observed_at >= window_end - INTERVAL 15 MINUTE THEN observed_at END AS observed_at,
       CASE WHEN observed_at >= window_end - INTERVAL 15 MINUTE THEN temp_c END AS temp_c,
       CASE WHEN observed_at >= window_end - INTERVAL 15 MINUTE THEN rain_mm END AS rain_mm,
       CASE WHEN observed_at >= window_end - INTERVAL 15 MINUTE THEN condition END AS condition
FROM matched"""

FLAG_SPECIAL_EVENTS_SQL = _windows_sql() + """, ev AS (
  SELECT DISTINCT event_id, zone_id, starts_at, ends_at FROM special_events
  WHERE zone_id IS NOT NULL AND (ends_at IS NULL OR ends_at >= starts_at)
)
SELECT w.zone_id, w.window_start, count(DISTINCT e.event_id) AS event_count,
       count(DISTINCT e.event_id) > 0 AS has_event
FROM zone_windows w LEFT JOIN ev e ON e.zone_id = w.zone_id AND e.starts_at < w.window_end
  AND (e.ends_at IS NULL OR e.ends_at > w.window_start)
GROUP BY w.zone_id, w.window_start"""

FEATURES_SQL = _windows_sql() + """, grid AS (
  SELECT z.zone_id, t.window_start, t.window_start + INTERVAL 5 MINUTE AS window_end
  FROM zones z, (SELECT range AS window_start FROM range(TIMESTAMPTZ '2025-03-03 00:00:00+00',
                 TIMESTAMPTZ '2025-03-17 00:00:00+00', INTERVAL 5 MINUTE)) t
), cells AS (
  SELECT g.*, i.congestion_index AS ci FROM grid g
  LEFT JOIN indexed i ON i.zone_id = g.zone_id AND i.window_start = g.window_start
), obs AS (SELECT DISTINCT observed_at, rain_mm FROM weather_obs),
rain AS (
  SELECT c.zone_id, c.window_start,
         CASE WHEN o.observed_at >= c.window_end - INTERVAL 15 MINUTE THEN o.rain_mm END AS rain_mm
  FROM cells c ASOF LEFT JOIN obs o ON c.window_end >= o.observed_at
), ev AS (
  SELECT DISTINCT event_id, zone_id, starts_at, ends_at FROM special_events
  WHERE zone_id IS NOT NULL AND (ends_at IS NULL OR ends_at >= starts_at)
), flagged AS (
  SELECT c.zone_id, c.window_start, count(e.event_id) > 0 AS has_event FROM cells c
  LEFT JOIN ev e ON e.zone_id = c.zone_id AND e.starts_at < c.window_end
    AND (e.ends_at IS NULL OR e.ends_at > c.window_start)
  GROUP BY ALL
), features AS (
  SELECT c.zone_id, c.window_start, c.ci,
         lag(c.ci, 1) OVER w AS ci_lag1, lag(c.ci, 2) OVER w AS ci_lag2, lag(c.ci, 3) OVER w AS ci_lag3,
         lag(c.ci, 2016) OVER w AS ci_week_ago,
         CAST(hour(timezone('UTC', c.window_start)) AS INTEGER) AS hour,
         CAST(isodow(timezone('UTC', c.window_start)) - 1 AS INTEGER) AS weekday,
         CAST(month(timezone('UTC', c.window_start)) AS INTEGER) AS month,
         r.rain_mm, f.has_event,
         lead(c.ci, 3) OVER w AS target_15, lead(c.ci, 6) OVER w AS target_30
  FROM cells c JOIN rain r USING (zone_id, window_start) JOIN flagged f USING (zone_id, window_start)
  WINDOW w AS (PARTITION BY c.zone_id ORDER BY c.window_start)
)"""

FORECAST_FEATURES_SQL = FEATURES_SQL + "\nSELECT * FROM features"

FORECAST_ARIMA_SQL = FEATURES_SQL + """, dif AS (
  SELECT zone_id, window_start, ci, ci - ci_lag1 AS d, ci_lag1 - ci_lag2 AS d_prev FROM features
  WHERE window_start < TIMESTAMPTZ '2025-03-17 00:00:00+00' AND ci - ci_lag1 IS NOT NULL
), fit AS (
  SELECT zone_id, count(d_prev) AS pairs, regr_slope(d, d_prev) AS slope,
         regr_intercept(d, d_prev) AS icpt, regr_sxx(d, d_prev) AS sxx, avg(d) AS mean_d,
         max(window_start) AS last_window_start, arg_max(ci, window_start) AS ci_t,
         arg_max(d, window_start) AS d_t
  FROM dif GROUP BY zone_id
), par AS (
  SELECT zone_id, last_window_start, ci_t, d_t,
         CASE WHEN pairs >= 2 AND sxx > 0 AND NOT isnan(slope) THEN slope ELSE 0.0 END AS phi,
         CASE WHEN pairs >= 2 AND sxx > 0 AND NOT isnan(slope) THEN icpt ELSE mean_d END AS drift
  FROM fit
), e AS (
  SELECT *, drift + phi * d_t AS e1 FROM par
), e2 AS (SELECT *, drift + phi * e1 AS e2 FROM e),
e3 AS (SELECT *, drift + phi * e2 AS e3 FROM e2),
e4 AS (SELECT *, drift + phi * e3 AS e4 FROM e3),
e5 AS (SELECT *, drift + phi * e4 AS e5 FROM e4),
e6 AS (SELECT *, drift + phi * e5 AS e6 FROM e5)
SELECT zone_id, last_window_start, phi, drift, ci_t + e1 + e2 + e3 AS next_15min,
       ci_t + e1 + e2 + e3 + e4 + e5 + e6 AS next_30min
FROM e6"""
