"""Streams against their batch form, restarts, routes against Dijkstra, and model laws."""

import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from corsia.operators import ml
from corsia.operators import traffic as tr
from corsia.operators.routing import cheapest_paths
from corsia.plans import houses, ingest, traffic
from corsia.plans.common import table
from corsia.streaming.ingest import start_sensor_ingest
from tests.oracle import rows_of


def test_ingest_stream_equals_batch(spark, small_dir):
    streamed = ingest.ingest_sensor_readings(spark, small_dir)
    assert rows_of(streamed.collect()) == rows_of(traffic.clean_batch(spark, small_dir).collect())


def test_valid_and_quarantined_partition_the_deliveries(spark, small_dir):
    delivered = table(spark, small_dir, "sensor_readings").count()
    rejected = ingest.quarantine_sensor_readings(spark, small_dir).count()
    checked = tr.with_rejection_reason(table(spark, small_dir, "sensor_readings"),
                                       table(spark, small_dir, "sensor_updates"))
    assert checked.where(F.col("reason").isNull()).count() + rejected == delivered


def test_device_stream_equals_batch_and_partitions_input(spark, small_dir):
    streamed = ingest.parse_device_messages(spark, small_dir)
    batch = ingest.device_positions_batch(spark, small_dir)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    checked_ok = (table(spark, small_dir, "device_messages").count()
                  - ingest.quarantine_device_messages(spark, small_dir).count())
    from corsia.operators.devices import parse_messages
    assert parse_messages(table(spark, small_dir, "device_messages")).where("reason is null").count() == checked_ok


def test_restart_over_new_files_adds_no_duplicates(spark, small_dir, scratch):
    readings = table(spark, small_dir, "sensor_readings")
    land = f"{scratch}/landed"
    first, second = readings.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{land}/part=1")
    # The second file repeats some rows of the first, as re-deliveries do.
    second.unionByName(first.limit(50)).write.parquet(f"{land}/part=2")
    reg = lambda: table(spark, small_dir, "sensor_updates")
    paths = {k: f"{scratch}/{k}" for k in ("archive", "quarantine", "checkpoint")}

    def run(glob):
        stream = (spark.readStream.schema(tr.READING_SCHEMA).option("pathGlobFilter", "*.parquet")
                  .option("recursiveFileLookup", "true").parquet(glob))
        start_sensor_ingest(spark, stream, reg, paths["archive"], paths["quarantine"],
                            paths["checkpoint"]).awaitTermination()

    run(f"{land}/part=1")
    n1 = spark.read.parquet(paths["archive"]).count()
    run(f"{land}/part=1")
    assert spark.read.parquet(paths["archive"]).count() == n1
    both = spark.read.parquet(f"{land}/part=*")
    want = tr.clean_readings(both, reg())
    stream = (spark.readStream.schema(tr.READING_SCHEMA).option("pathGlobFilter", "*.parquet")
              .option("recursiveFileLookup", "true").parquet(land))
    start_sensor_ingest(spark, stream, reg, paths["archive"], paths["quarantine"],
                        f"{scratch}/checkpoint2").awaitTermination()
    got = spark.read.parquet(paths["archive"]).select(*tr.CLEAN_COLUMNS)
    assert got.count() == got.dropDuplicates(["sensor_id", "timestamp"]).count() == want.count()


def _dijkstra(edges, origin):
    adj = defaultdict(list)
    for a, b, c in edges:
        adj[a].append((b, c))
    dist, pq = {origin: 0.0}, [(0.0, origin)]
    while pq:
        c, u = heapq.heappop(pq)
        if c > dist[u]:
            continue
        for v, w in adj[u]:
            if c + w < dist.get(v, float("inf")):
                dist[v] = c + w
                heapq.heappush(pq, (c + w, v))
    return dist


def test_cheapest_paths_match_dijkstra(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(40), rnd.randrange(40), round(rnd.uniform(1, 20), 3)) for _ in range(160)]
    edges += edges[:10] + [(1, 2, 0.5), (1, 2, 7.0)]
    df = spark.createDataFrame(edges, "src long, dst long, cost double")
    origins = spark.createDataFrame([(0,), (1,), (2,)], "node long")
    got = {(r.origin, r.destination): r for r in cheapest_paths(df, origins).collect()}
    want = {}
    for o in (0, 1, 2):
        for v, c in _dijkstra(edges, o).items():
            if v != o:
                want[(o, v)] = c
    assert set(got) == set(want)
    best = {}
    for a, b, c in edges:
        best[(a, b)] = min(c, best.get((a, b), float("inf")))
    for k, r in got.items():
        assert abs(r.travel_s - want[k]) < 1e-9
        dist = _dijkstra(edges, k[0])
        assert abs(dist[r.prev_node] + best[(r.prev_node, k[1])] - r.travel_s) < 1e-9


def test_fused_metrics_match_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    rnd = random.Random(2)
    rows = [(float(rnd.random() < 0.4), float(rnd.random() < 0.5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = ml.classification_metrics(df).first()
    for name, metric in (("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")):
        assert abs(ours[name] - MulticlassClassificationEvaluator(metricName=metric).evaluate(df)) < 1e-9
    reg = spark.createDataFrame([(float(i), i + rnd.gauss(0, 2)) for i in range(100)], "label double, prediction double")
    r = ml.regression_metrics(reg).first()
    for name in ("rmse", "mae", "r2"):
        assert abs(r[name] - RegressionEvaluator(metricName=name).evaluate(reg)) < 1e-9


def test_house_regressors_keep_their_laws(spark, small_dir):
    out = {r.model: r for r in houses.compare_house_models(spark, small_dir).collect()}
    assert set(out) == {"linear", "tree"}
    for r in out.values():
        assert r.rmse >= r.mae >= 0


def test_route_refresh_follows_finished_windows(spark, scratch):
    import datetime as dt

    from corsia.streaming.routes import latest_routes, start_route_refresh
    utc = dt.timezone.utc
    t = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=utc)
    # A made-up three-node road: 1 -> 2 -> 3 in zone A, and a direct 1 -> 3 in zone B.
    seg = spark.createDataFrame([(1, 1, 2, 500.0, 50, "A"), (2, 2, 3, 500.0, 50, "A"),
                                 (3, 1, 3, 1500.0, 50, "B")],
                                "segment_id long, from_node long, to_node long, length_m double, speed_limit_kmh int, zone_id string")
    hubs = spark.createDataFrame([(1,)], "node long")
    schema = "zone_id string, window_start timestamp, window_end timestamp, avg_speed double"
    land = f"{scratch}/final"
    spark.createDataFrame([("A", t("2025-03-03T08:00:00"), t("2025-03-03T08:05:00"), 50.0)], schema) \
        .write.parquet(f"{land}/b=1")
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(land)
    args = (lambda: seg, hubs, f"{scratch}/speeds", f"{scratch}/routes", f"{scratch}/ck")
    start_route_refresh(spark, stream(), *args).awaitTermination()
    first = {r.destination: r.travel_s for r in latest_routes(spark, f"{scratch}/routes").collect()}
    assert abs(first[3] - 72.0) < 1e-9
    # Zone A slows to 10 km/h: the direct road through zone B becomes the faster one.
    spark.createDataFrame([("A", t("2025-03-03T08:05:00"), t("2025-03-03T08:10:00"), 10.0)], schema) \
        .write.parquet(f"{land}/b=2")
    start_route_refresh(spark, stream(), *args).awaitTermination()
    second = {r.destination: r.travel_s for r in latest_routes(spark, f"{scratch}/routes").collect()}
    assert abs(second[3] - 108.0) < 1e-9 and abs(second[2] - 180.0) < 1e-9


def test_history_and_alerts_read_only_their_days(spark, small_dir):
    one_day = traffic.zone_history(spark, small_dir, start="2025-03-05T00:00:00Z", end="2025-03-05T12:00:00Z")
    whole = traffic.windows(spark, small_dir).where(
        "zone_id = 'ZN-01' and window_start >= '2025-03-05 00:00:00' and window_start < '2025-03-05 12:00:00'")
    assert rows_of(one_day.collect()) == rows_of(whole.collect()) != []
    for rows in (one_day, traffic.active_alerts(spark, small_dir)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0] and ">=" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_active_alerts_reach_back_over_midnight(spark, small_dir, monkeypatch):
    # Made-up readings: zone A was congested just before midnight, zone B an hour earlier.
    rows = spark.sql("""
        select zone, to_timestamp(at) as timestamp, to_date(at) as day, speed as avg_speed_kmh, 1L as vehicle_count, zone as zone_id
        from values ('A', '2025-03-04 23:56:00', 5D), ('A', '2025-03-04 23:57:00', 30D),
                    ('B', '2025-03-04 22:56:00', 5D), ('B', '2025-03-04 22:57:00', 30D) as t(zone, at, speed)""")
    monkeypatch.setattr(traffic, "clean", lambda *_: rows)
    found = traffic.active_alerts(spark, small_dir, "2025-03-05T00:05:00Z").collect()
    assert [(r.zone_id, r.avg_speed, r.alert_level) for r in found] == [("A", 17.5, "moderate")]


def test_ranking_publisher_ranks_each_finished_window(spark, scratch):
    import datetime as dt

    from corsia.streaming.windows import start_ranking_publisher
    from corsia.operators.traffic import rank_zones, with_congestion_index
    utc = dt.timezone.utc
    t = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=utc)
    zones = spark.createDataFrame([("A", 50.0), ("B", 50.0), ("C", 40.0)], "zone_id string, free_flow_kmh double")
    schema = ("zone_id string, window_start timestamp, window_end timestamp, reading_count long, "
              "avg_speed double, total_vehicles long, speed_stddev double")
    rows = [("A", t("2025-03-03T08:00:00"), t("2025-03-03T08:05:00"), 2, 20.0, 5, 4.0),
            ("B", t("2025-03-03T08:00:00"), t("2025-03-03T08:05:00"), 2, 30.0, 5, None),
            ("C", t("2025-03-03T08:00:00"), t("2025-03-03T08:05:00"), 2, 10.0, 5, 2.0)]
    df = spark.createDataFrame(rows, schema)
    df.write.parquet(f"{scratch}/final")
    stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/final")
    start_ranking_publisher(spark, stream, lambda: zones, f"{scratch}/rank", f"{scratch}/ck", k=2).awaitTermination()
    got = sorted((r.rank, r.zone_id) for r in spark.read.parquet(f"{scratch}/rank").collect())
    want = sorted((r.rank, r.zone_id) for r in rank_zones(with_congestion_index(df, zones), 2).collect())
    assert got == want and [z for _, z in got] == ["C", "A"]
