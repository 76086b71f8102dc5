"""Jobs whose output is not fixed exactly: error bounds, model laws and document round trips."""

import json

import pytest
from pyspark.sql import functions as F

from corsia.operators import ml
from corsia.plans import forecasting, houses, ingest, routes, traffic
from corsia.plans.common import table
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def mid_dir():
    return f"{data_root()}/sf0.01"


def test_unified_feeds_match_sql(spark, small_dir):
    assert_matches(ingest.unify_traffic_feeds(spark, small_dir), ingest.UNIFY_TRAFFIC_FEEDS_SQL, small_dir)
    assert_matches(ingest.multi_feed_zone_stats(spark, small_dir), ingest.MULTI_FEED_ZONE_STATS_SQL,
                   small_dir)


def test_unified_count_is_the_sum_of_its_inputs(spark, small_dir):
    total = ingest.unify_traffic_feeds(spark, small_dir).count()
    assert total == traffic.clean(spark, small_dir).count() + ingest.device_positions(spark, small_dir).count()


def test_approx_devices_within_error_bounds(spark, mid_dir):
    est = ingest.approx_active_devices(spark, mid_dir)
    pos = ingest.device_positions(spark, mid_dir).where(F.col("zone_id").isNotNull())
    from corsia.functions.time import bucket_start
    exact = pos.groupBy("zone_id", bucket_start("ts", 3600).alias("hour_start"), "feed").agg(
        F.count_distinct("device_id").alias("exact"))
    both = est.join(exact, ["zone_id", "hour_start", "feed"], "full_outer").collect()
    assert all(r.exact is not None and r.approx_devices is not None for r in both)
    rel = [abs(r.approx_devices - r.exact) / r.exact for r in both]
    assert max(rel) <= 0.15 and sum(x <= 0.05 for x in rel) >= 0.95 * len(rel)
    assert all(r.approx_devices == r.exact for r in both if r.exact <= 100)


def test_speed_quantiles_within_rank_error(spark, small_dir):
    got = {(r.zone_id, r.hour_start): r for r in traffic.approx_speed_quantiles(spark, small_dir).collect()}
    rows = traffic.clean(spark, small_dir).where(F.col("zone_id").isNotNull()).select(
        "zone_id", "timestamp", "avg_speed_kmh").collect()
    groups = {}
    for r in rows:
        h = r.timestamp.replace(minute=0, second=0, microsecond=0)
        groups.setdefault((r.zone_id, h), []).append(r.avg_speed_kmh)
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key].reading_count == n
        for q, col in ((0.5, "p50_speed"), (0.85, "p85_speed")):
            lo = vals[max(0, int(-(-(q - 0.01) * n // 1)) - 1)]
            hi = vals[min(n - 1, int(-(-(q + 0.01) * n // 1)) - 1)]
            assert lo <= got[key][col] <= hi and got[key][col] in vals


def test_regressors_meet_the_r2_law(spark, mid_dir):
    out = {r.model: r for r in houses.compare_house_models(spark, mid_dir).collect()}
    assert out["linear"].r2 >= 0.85 and out["tree"].r2 >= 0.70
    train, _ = houses.sides(spark, mid_dir)
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    preds = houses.house_tree_model(spark, mid_dir)
    assert preds.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    assert preds.select("prediction").distinct().count() <= 32


def test_forest_predictions_stay_in_training_range_and_repeat(spark, small_dir):
    first = forecasting.forecast_forest(spark, small_dir)
    again = forecasting.forecast_forest(spark, small_dir)
    key = lambda r: (r.zone_id, r.window_start)
    assert sorted(first.collect(), key=key) == sorted(again.collect(), key=key)
    feats = forecasting.forecast_features(spark, small_dir).where(
        F.col("window_start") < F.lit("2025-03-14T00:00:00Z").cast("timestamp"))
    lo15, hi15, lo30, hi30 = feats.agg(F.min("target_15"), F.max("target_15"), F.min("target_30"),
                                       F.max("target_30")).first()
    for r in first.collect():
        assert lo15 - 1e-12 <= r.pred_15 <= hi15 + 1e-12 and lo30 - 1e-12 <= r.pred_30 <= hi30 + 1e-12


def test_blend_lies_between_its_inputs(spark, small_dir):
    from corsia.functions.time import utc_instant
    from corsia.operators import forecast as fc

    feats = forecasting.forecast_features(spark, small_dir).checkpoint()
    arima = fc.arima_110_drift(feats, utc_instant(forecasting.CUTOFF))
    models = fc.fit_forests(feats, utc_instant(forecasting.CUTOFF))
    at_last = feats.join(arima.select("zone_id", F.col("last_window_start").alias("window_start")),
                         ["zone_id", "window_start"])
    forest = fc.forest_predictions(models, at_last)
    mixed = fc.blend(arima, forest).join(arima.select("zone_id", F.col("next_15min").alias("a")), "zone_id")
    rows = mixed.join(forest.select("zone_id", F.col("pred_15").alias("f")), "zone_id", "left").collect()
    for r in rows:
        vals = [v for v in (r.a, r.f) if v is not None]
        if vals:
            assert min(vals) - 1e-12 <= r.next_15min <= max(vals) + 1e-12


def test_forecast_errors_follow_their_laws(spark):
    # Made-up forecasts: the second row lacks one part and must not count.
    rows = [("A", 0.5, 0.6, 0.7, 0.4, 0.4, 0.8, 0.8), ("A", 0.5, 0.9, None, None, 0.1, 0.8, 0.8), ("B", 0.2, 0.2, None, 0.3, 0.3, 0.1, 0.1)]
    made = spark.createDataFrame(rows, "zone_id string, ci double, target_15 double, target_30 double, "
                                 "arima_15 double, arima_30 double, pred_15 double, pred_30 double")
    found = {(r.model, r.horizon_min): r for r in forecasting.fc.forecast_errors(made).collect()}
    assert len(found) == 8 and {r.n for k, r in found.items() if k[1] == 15} == {2}
    assert found["persistence", 15].mae == pytest.approx(0.05) and found["arima", 15].mae == pytest.approx(0.15)
    assert found["blend", 15].rmse == pytest.approx(0.0)
    assert found["arima", 30].n == 1 and found["arima", 30].r2 is None
    empty = forecasting.fc.forecast_errors(made.limit(0)).collect()
    assert len(empty) == 8 and all(r.n == 0 and r.rmse is None and r.r2 is None for r in empty)


def test_suggested_routes_are_paths_and_save_time(spark):
    # A made-up town: 1-3-2 is usual and jammed, 1-4-2 takes as long when free, 1-2 is slow.
    timed = [(1, 3, 10.0, 90.0), (3, 2, 10.0, 10.0), (1, 4, 10.0, 40.0), (4, 2, 10.0, 10.0), (1, 2, 30.0, 30.0), (2, 1, 5.0, 5.0), (2, 1, 5.0, 6.0)]
    segments = spark.createDataFrame(timed, "src long, dst long, free_s double, live_s double")
    hubs = spark.createDataFrame([(1,), (2,), (9,)], "node long")
    found = {(r.origin, r.destination): r for r in routes.suggested_routes(segments, hubs).collect()}
    assert set(found) == {(1, 2), (2, 1)}
    assert found[1, 2].route == [1, 2] and found[1, 2].usual_s == pytest.approx(50) and found[1, 2].saved_s == pytest.approx(20)
    assert found[2, 1].route == [2, 1] and found[2, 1].saved_s == pytest.approx(0)


def test_registered_routes_add_up(spark, small_dir):
    live = {(r.origin, r.destination): r.travel_s for r in routes.live_route_times(spark, small_dir).collect()}
    rows = routes.alternative_routes(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.travel_s == pytest.approx(live[r.origin, r.destination]) and r.saved_s > -1e-6
        assert r.route[0] == r.origin and r.route[-1] == r.destination and len(set(r.route)) == len(r.route)
        assert all(live[r.origin, a] < live[r.origin, b] for a, b in zip(r.route[1:], r.route[2:], strict=False))


def test_standing_traffic_crawls(spark):
    from corsia.streaming.routes import live_edges

    segments = spark.createDataFrame([(1, 2, 100.0, 50, "Z")], "from_node long, to_node long, length_m double, speed_limit_kmh int, zone_id string")
    still = spark.createDataFrame([("Z", 0.0)], "zone_id string, avg_speed double")
    assert live_edges(segments, still).first().cost == pytest.approx(72.0)


def test_live_routes_are_never_faster_than_free_flow(spark, small_dir):
    rows = routes.live_route_times(spark, small_dir).collect()
    assert rows and all(r.travel_s >= r.free_flow_s - 1e-9 for r in rows)


def test_scoring_unsold_houses_needs_no_label(spark, small_dir):
    out = houses.score_unsold_houses(spark, small_dir)
    n = houses.ml.unlabelled_rows(table(spark, small_dir, "house_sales"), houses.FEATURES, "price").count()
    assert out.count() == n and out.select("prediction").distinct().count() > 1
