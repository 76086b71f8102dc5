"""Forecast features on a complete zone x slot grid, ARIMA(1,1,0) with drift, forests, blending."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corsia.functions.time import add_seconds, utc_hour, utc_month, utc_weekday
from corsia.operators.joins import count_overlapping, latest_within

SLOT_S = 300
WEEK_SLOTS = 2016


def _slots(start, end, slot_s: int) -> F.Column:
    last = add_seconds(end, -slot_s)
    return F.sequence(start, last, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(slot_s)))


def slot_grid(zones: DataFrame, start, end, slot_s: int = SLOT_S) -> DataFrame:
    """Every zone times every slot start in ``[start, end)``.

    Each zone row generates its own slots with ``sequence`` and ``explode``, so
    the grid is built in parallel without a join.
    """
    return zones.select("zone_id", F.explode(_slots(start, end, slot_s)).alias("window_start"))


def slot_starts(spark, start, end, slot_s: int = SLOT_S) -> DataFrame:
    """The slot starts of ``[start, end)`` alone: one row per slot, whatever the zones."""
    return spark.range(1).select(F.explode(_slots(start, end, slot_s)).alias("window_start"))


def index_history(grid: DataFrame, indexed: DataFrame) -> DataFrame:
    """The congestion index ``ci`` of every grid cell with its last three values, last week's, and those to forecast.

    Lags and leads count grid slots, not rows with data, because the grid is
    complete.  A zone's series is bounded by the grid span, so ordering it per
    zone stays small whatever the volume of readings.
    """
    ci = indexed.select("zone_id", "window_start", F.col("congestion_index").alias("ci"))
    w = Window.partitionBy("zone_id").orderBy("window_start")
    return grid.join(ci, ["zone_id", "window_start"], "left").select(
        "zone_id", "window_start", "ci",
        F.lag("ci", 1).over(w).alias("ci_lag1"), F.lag("ci", 2).over(w).alias("ci_lag2"),
        F.lag("ci", 3).over(w).alias("ci_lag3"), F.lag("ci", WEEK_SLOTS).over(w).alias("ci_week_ago"),
        F.lead("ci", 3).over(w).alias("target_15"), F.lead("ci", 6).over(w).alias("target_30"))


def forecast_features(grid: DataFrame, slots: DataFrame, indexed: DataFrame, weather: DataFrame,
                      events: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """History, weather, event and calendar features per grid cell, with 15 and 30 minute targets.

    Weather is city-wide, so it is looked up once per slot and joined to the grid by slot.
    """
    hist = index_history(grid, indexed)
    ends = slots.withColumn("window_end", add_seconds("window_start", slot_s))
    rain = latest_within(ends, weather.select("observed_at", "rain_mm"), ["window_start"],
                         "window_end", "observed_at", ["rain_mm"], 900).select("window_start", "rain_mm")
    cells = grid.withColumn("window_end", add_seconds("window_start", slot_s))
    flags = count_overlapping(cells, ["zone_id", "window_start"], "zone_id", "window_start",
                              "window_end", events, "zone_id", "starts_at", "ends_at", "event_id")
    out = (hist.join(rain, "window_start", "left")
           .join(flags.select("zone_id", "window_start", "overlap_count"), ["zone_id", "window_start"],
                 "left"))
    return out.select(
        "zone_id", "window_start", "ci", "ci_lag1", "ci_lag2", "ci_lag3", "ci_week_ago",
        utc_hour("window_start").alias("hour"), utc_weekday("window_start").alias("weekday"),
        utc_month("window_start").alias("month"), "rain_mm",
        (F.col("overlap_count") > 0).alias("has_event"), "target_15", "target_30")


def _steps_ahead(ci: str, d: str, steps: tuple[int, int]) -> list[F.Column]:
    """The index ``steps`` slots after one with index ``ci`` and last difference ``d``."""
    e, total, found = F.col("drift") + F.col("phi") * F.col(d), F.lit(0.0), []
    for k in range(1, max(steps) + 1):
        total = total + e
        if k in steps:
            found.append(F.col(ci) + total)
        e = F.col("drift") + F.col("phi") * e
    return found


def arima_110_drift(history: DataFrame, cutoff, steps: tuple[int, int] = (3, 6)) -> DataFrame:
    """Per-zone ARIMA(1,1,0) with drift fitted by least squares, forecast past the last slot.

    ``d_t = drift + phi * d_{t-1}`` on first differences; ``regr_slope`` and
    ``regr_intercept`` fit every zone in one aggregation.  With fewer than two
    pairs or a constant regressor, ``phi`` is 0 and ``drift`` the mean difference.
    The recurrence for the horizon is unrolled in columns.  ``history`` is that of
    ``index_history``.
    """
    rows = history.where(F.col("window_start") < cutoff).select(
        "zone_id", "window_start", "ci", (F.col("ci") - F.col("ci_lag1")).alias("d"),
        (F.col("ci_lag1") - F.col("ci_lag2")).alias("d_prev"))
    pair = F.col("d").isNotNull() & F.col("d_prev").isNotNull()
    dd, dp = F.when(pair, F.col("d")), F.when(pair, F.col("d_prev"))
    fit = (rows.where(F.col("d").isNotNull()).groupBy("zone_id").agg(
        F.count_if(pair).alias("_pairs"), F.regr_slope(dd, dp).alias("_slope"),
        F.regr_intercept(dd, dp).alias("_icpt"), F.regr_sxx(dd, dp).alias("_sxx"),
        F.avg("d").alias("_mean"),
        F.max_by(F.struct("window_start", "ci", "d"), F.col("window_start")).alias("_last")))
    usable = (F.col("_pairs") >= 2) & (F.col("_sxx") > 0) & F.col("_slope").isNotNull()
    phi = F.when(usable, F.col("_slope")).otherwise(F.lit(0.0))
    drift = F.when(usable, F.col("_icpt")).otherwise(F.col("_mean"))
    out = fit.select("zone_id", F.col("_last.window_start").alias("last_window_start"),
                     phi.alias("phi"), drift.alias("drift"), F.col("_last.ci").alias("_ci"),
                     F.col("_last.d").alias("_d"))
    near, far = _steps_ahead("_ci", "_d", steps)
    return out.select("zone_id", "last_window_start", "phi", "drift",
                      near.alias("next_15min"), far.alias("next_30min"))


def rolling_forecasts(features: DataFrame, split_at) -> DataFrame:
    """Both forecasts of every slot from ``split_at`` on, each made from that slot itself.

    ``arima_15`` and ``arima_30`` continue the slot with the recurrence fitted before
    ``split_at``, and are null when the slot or the one before has no index or the zone no fit.
    ``pred_15`` and ``pred_30`` come from forests trained before ``split_at``.  The slot's
    ``ci`` and the targets it was to forecast come along.
    """
    later = features.where((F.col("window_start") >= split_at) & F.col("ci").isNotNull())
    fit = arima_110_drift(features, split_at).select("zone_id", "phi", "drift")
    near, far = _steps_ahead("ci", "_d", (3, 6))
    arima = (later.withColumn("_d", F.col("ci") - F.col("ci_lag1")).join(fit, "zone_id", "left")
             .select("zone_id", "window_start", "ci", "target_15", "target_30",
                     near.alias("arima_15"), far.alias("arima_30")))
    return arima.join(forest_predictions(fit_forests(features, split_at), later), ["zone_id", "window_start"])


def mean_or_other(a: str, b: str) -> F.Column:
    """The mean of two forecasts; a missing one yields the other."""
    return F.coalesce((F.col(a) + F.col(b)) / 2, F.col(a), F.col(b))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Count, RMSE, MAE and R squared of every model per horizon, over the same rows.

    A row counts for a horizon when its target and both forecasts exist.  One aggregation
    without keys measures everything, so a model without rows still has its line.
    """
    lines = []
    for minutes in (15, 30):
        target, arima, forest = (F.col(f"{c}_{minutes}") for c in ("target", "arima", "pred"))
        counted = target.isNotNull() & arima.isNotNull() & forest.isNotNull()
        models = {"arima": arima, "forest": forest, "blend": (arima + forest) / 2, "persistence": F.col("ci")}
        for name, value in models.items():
            error = F.when(counted, value - target)
            n, squares = F.count(error), F.sum(error * error)
            spread = F.var_pop(F.when(counted, target)) * n
            lines.append(F.struct(
                F.lit(name).alias("model"), F.lit(minutes).alias("horizon_min"), n.alias("n"),
                F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                (F.lit(1.0) - F.try_divide(squares, spread)).alias("r2")))
    return forecasts.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))


FOREST_FEATURES = ["ci", "ci_lag1", "ci_lag2", "ci_lag3", "ci_week_ago", "hour", "weekday",
                   "rain_mm", "has_event"]
# Stand-in for a missing value: below any index or rainfall, so a tree split
# separates missing from present values.
MISSING = -9.0


def forest_inputs(features: DataFrame) -> DataFrame:
    filled = features.select("*", *[
        F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"_f_{c}") for c in FOREST_FEATURES])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in FOREST_FEATURES],
                           outputCol="features").transform(filled)


def fit_forests(features: DataFrame, split_at, seed: int = 42, num_trees: int = 20,
                max_depth: int = 6, known_targets: bool = False) -> dict:
    """One random forest per horizon, trained on slots before ``split_at`` with a target.

    With ``known_targets`` the target's own slot must lie before ``split_at`` too, as when
    forecasting from that moment on.
    """
    rows = forest_inputs(features.where(F.col("window_start") < split_at))
    models = {}
    for target, ahead in (("target_15", 900), ("target_30", 1800)):
        data = rows.where(add_seconds("window_start", ahead) < split_at) if known_targets else rows
        rf = RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed)
        models[target] = rf.fit(data.where(F.col(target).isNotNull()))
    return models


def forest_predictions(models: dict, rows: DataFrame) -> DataFrame:
    data = forest_inputs(rows)
    p15 = models["target_15"].setPredictionCol("pred_15").transform(data)
    both = models["target_30"].setPredictionCol("pred_30").transform(p15)
    return both.select("zone_id", "window_start", "pred_15", "pred_30")


def blend(arima: DataFrame, forest: DataFrame, weight: float = 0.5) -> DataFrame:
    """Weighted mean of the two forecasts per zone; a missing one yields the other."""
    joined = arima.join(forest.withColumnRenamed("window_start", "last_window_start"),
                        ["zone_id", "last_window_start"], "left")

    def mix(a: str, f: str) -> F.Column:
        return F.coalesce(F.lit(weight) * F.col(a) + F.lit(1 - weight) * F.col(f), F.col(a), F.col(f))

    return joined.select("zone_id", "last_window_start",
                         mix("next_15min", "pred_15").alias("next_15min"),
                         mix("next_30min", "pred_30").alias("next_30min"))
