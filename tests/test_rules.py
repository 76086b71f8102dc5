"""Operators on small made-up rows, including the odd cases the rules single out."""

import itertools
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corsia.functions.hashing import split_side, unit_hash
from corsia.functions.time import bucket_start, utc_hour, utc_weekday
from corsia.functions.traffic import alert_level, congestion_index
from corsia.operators import aggregates as agg
from corsia.operators import relational as rel
from corsia.operators import traffic as tr
from corsia.operators.devices import parse_messages
from corsia.operators.joins import count_overlapping, latest_within
from corsia.operators.matrix import matrix_vector_product
from corsia.operators.ordering import rank_within, with_positions
from corsia.sources.files import read_integer_lines

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.mark.parametrize("speeds,level", [
    ([5.0], None), ([5.0, 5.0], None), ([1.0, 17.0], "severe"), ([5.0, 25.0], "moderate"),
    ([10.0, 30.0], None)])
def test_congestion_rule(spark, speeds, level):
    rows = [("Z", ts("2025-03-03T08:00:00"), s) for s in speeds]
    df = spark.createDataFrame(rows, "zone_id string, timestamp timestamp, avg_speed_kmh double")
    w = tr.window_aggregates(df.withColumn("vehicle_count", F.lit(1)))
    assert w.select(alert_level()).first()[0] == level


def test_congestion_index_example(spark):
    df = spark.createDataFrame([(30.0, 60.0, 6.0)], "avg_speed double, free_flow_kmh double, speed_stddev double")
    assert df.select(congestion_index()).first()[0] == pytest.approx(0.4)
    zero = spark.createDataFrame([(0.0, 60.0, None)], "avg_speed double, free_flow_kmh double, speed_stddev double")
    assert zero.select(congestion_index()).first()[0] is None


def test_window_boundary_opens_next_window(spark):
    df = spark.createDataFrame([(ts("2025-03-03T08:05:00"),), (ts("2025-03-03T08:04:59.999999"),)], "t timestamp")
    got = [r[0] for r in df.select(bucket_start("t", 300)).collect()]
    assert got[0].minute == 5 and got[1].minute == 0


def test_utc_calendar_fields_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2025-03-03T01:30:00"),)], "t timestamp")
        hour, weekday = df.select(utc_hour("t"), utc_weekday("t")).first()
        assert (hour, weekday) == (1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_readings_at_the_threshold_do_not_exceed_it(spark):
    lines = ["north,2024-05-01,50", "north,2024-05-02,50.1", "harbour,2024-05-01,88", "harbour,2024-05-02,12",
             "park,2024-05-01,50.0"]
    df = agg.parse_station_readings(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = agg.exceedance_count(df.where("_ok"), "station_id", "pm10").collect()
    assert sorted(tuple(r) for r in got) == [("harbour", 1), ("north", 1)]


def test_pm10_days_versus_readings(spark):
    lines = ["a,2024-03-01,60", "a,2024-03-01,70", "a,2024-03-02,51", "a,2024-03-03,50",
             "b,2024-03-01,10", "a, 2024-03-04 , 80 ", "a,2024-02-30,99", "a,2024-03-05,NaN",
             "a,2024-03-06,-1", "a,2024-03-07,", "station,date,pm10", "# note", "", "a,2024-03-08,90,x",
             "a,2024-03-01,60"]
    df = agg.parse_station_readings(spark.createDataFrame([(x,) for x in lines], "line string"))
    kept = df.where("_ok")
    counts = dict(agg.exceedance_count(kept, "station_id", "pm10").collect())
    days = dict(agg.exceedance_days(kept, "station_id", "day", "pm10").collect())
    assert counts == {"a": 5} and days == {"a": 3}
    assert df.where(~F.col("_ok")).count() == 8


def test_bucket_bounds(spark):
    df = spark.createDataFrame([(99.0,), (100.0,), (300.0,), (300.01,), (None,)], "p double")
    got = [r[0] for r in df.select(rel.bucket_by_range("p", 100, 300)).collect()]
    assert got == ["small", "medium", "medium", "large", "large"]


def test_rank_with_ties_and_nulls_matches_sql_rank(spark):
    rows = [(i, "A" if i % 3 else "B", float(v) if v is not None else None)
            for i, v in enumerate([5, 3, 5, None, 1, 3, None, 9, 5, 2])]
    df = spark.createDataFrame(rows, "k long, g string, v double")
    got = dict(rank_within(df, "g", "v", "r").select("k", "r").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = dict(df.select("k", F.rank().over(w)).collect())
    assert got == want


def test_positions_are_a_permutation_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), "id").repartition(7)
    out = with_positions(df, [F.col("v").desc(), F.col("id")]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 1001))
    assert [r.v for r in out] == sorted((r.v for r in out), reverse=True)


def test_filter_above_mean_and_having(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("y", 10.0), ("y", None)], "g string, v double")
    assert sorted(r.v for r in rel.filter_above_mean(df, "v").collect()) == [10.0]
    out = rel.group_having(df, "g", "v", 1.0, {"count": "n", "mean": "m", "max": "hi", "min": "lo"}).collect()
    assert [(r.g, r.n, r.m) for r in out] == [("y", 2, 10.0), ("x", 2, 1.5)]


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.01)], "g string, v double")
    out = rel.group_having(df, "g", "v", 0, {"count": "n", "mean": "m", "max": "hi", "min": "lo"}).first()
    assert out.m == 1.01


def test_matrix_vector_product_fills_zero_rows(spark):
    cells = spark.createDataFrame([(1, 1, 2.0), (1, 3, 1.0), (3, 2, 4.0)], "i long, j long, m double")
    vec = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "j long, v double")
    rows = spark.range(1, 4).withColumnRenamed("id", "i")
    got = dict(matrix_vector_product(cells, vec, rows).collect())
    assert got == {1: 5.0, 2: 0.0, 3: 8.0}


def test_integer_lines(spark, scratch):
    path = f"{scratch}/ints.txt"
    with open(path, "w") as fh:
        fh.write("4\n-2\n\n 4 \nten\n10\n1.5\n")
    out = agg.integer_stats(read_integer_lines(spark, path)).first()
    assert (out.max_value, out.mean_value, out.distinct_values, out.parsed_lines) == (10, 4.0, 3, 4)
    empty = f"{scratch}/empty.txt"
    open(empty, "w").close()
    e = agg.integer_stats(read_integer_lines(spark, empty)).first()
    assert (e.max_value, e.mean_value, e.distinct_values, e.parsed_lines) == (None, None, 0, 0)


def _readings(spark, rows):
    schema = tr.READING_SCHEMA
    return spark.createDataFrame(rows, schema)


def test_reading_validation_reasons(spark):
    reg = spark.createDataFrame([("TS-1", ts("2024-01-01T00:00:00"), "ZN-01")],
                                "sensor_id string, updated_at timestamp, zone_id string")
    t, late = ts("2025-03-03T08:00:00"), ts("2025-03-03T08:00:05")
    nth = itertools.count()  # the vehicle count tells the rows apart
    m = lambda s, o=50.0: (next(nth), s, o)
    rows = [(" ts-1 ", t, None, m(30.0), late), ("TS-1", None, None, m(30.0), late),
            ("TS-1", ts("1970-01-01T00:00:00"), None, m(30.0), late),
            ("TS-1", late, None, m(30.0), t), ("TS-9", t, None, m(30.0), late),
            ("TS-1", t, None, m(-1.0), late), ("TS-1", t, None, m(255.0), late),
            ("TS-1", t, None, m(None), late), ("TS-1", t, None, m(30.0, 120.0), late),
            ("TS-1", t, None, m(30.0, None), late)]
    found = tr.with_rejection_reason(_readings(spark, rows), reg).collect()
    got = [r.reason for r in sorted(found, key=lambda r: r.measurements.vehicle_count)]
    assert got == [None, "bad_timestamp", "bad_timestamp", "bad_timestamp", "unknown_sensor",
                   "bad_speed", "bad_speed", "bad_speed", "bad_occupancy", None]


def test_clean_readings_dedup_keeps_first_delivery_and_zone_in_force(spark):
    reg = spark.createDataFrame([("TS-1", ts("2024-01-01T00:00:00"), "ZN-01"),
                                 ("TS-1", ts("2025-03-03T09:00:00"), "ZN-02"),
                                 ("TS-1", ts("2025-03-03T09:00:00"), "ZN-02")],
                                "sensor_id string, updated_at timestamp, zone_id string")
    a, b = ts("2025-03-03T08:00:00"), ts("2025-03-03T09:00:00")
    rows = [("TS-1", a, None, (1, 30.0, 10.0), ts("2025-03-03T08:00:09")),
            ("ts-1", a, None, (1, 30.0, 10.0), ts("2025-03-03T08:00:02")),
            ("TS-1", b, None, (1, 30.0, 10.0), ts("2025-03-03T09:00:01"))]
    out = {r.timestamp: r for r in tr.clean_readings(_readings(spark, rows), reg).collect()}
    assert len(out) == 2
    assert out[a.replace(tzinfo=None)].received_at.second == 2
    assert out[a.replace(tzinfo=None)].zone_id == "ZN-01"
    assert out[b.replace(tzinfo=None)].zone_id == "ZN-02"


def test_device_message_reasons(spark):
    # Made-up bus and phone messages covering each rejection reason.
    payloads = [
        ("gps-tracking", '{"bus_id":"B1","ts":"2025-03-03T08:00:00Z","lat":44.9,"lon":10.6,"speed_kmh":"12.5","zone":"ZN-01"}'),
        ("gps-tracking", '{"bus_id":"B1","ts":"2025-03-03T08:00:00Z","lat":44.9'),
        ("gps-tracking", "null"), ("gps-tracking", ""), ("gps-tracking", "{}"),
        ("mobile-app", '{"user":"u1","ts":1741000000000,"pos":{"lat":0.0,"lon":0.0},"mode":"car"}'),
        ("mobile-app", '{"user":"u1","ts":1741000000000,"pos":{"lat":44.9,"lon":10.6},"speed":30,"mode":null}'),
        ("mobile-app", '{"user":"u1","ts":1741000000000,"speed":30}'),
        ("mobile-app", "[1,2]"),
        ("mobile-app", '{"user":"u2","ts":99999999999999999,"pos":{"lat":44.9,"lon":10.6}}')]
    rows = [(tp, 0, i, ts("2025-03-03T08:00:01"), None, p) for i, (tp, p) in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, received_at timestamp, msg_key string, payload string")
    out = parse_messages(df).orderBy("msg_offset").collect()
    assert [r.reason for r in out] == [None, "malformed", "malformed", "malformed", "missing_field",
                                       "bad_position", None, "missing_field", "malformed",
                                       "missing_field"]
    assert out[0].speed_kmh == 12.5 and out[0].feed == "bus" and out[6].mode is None


def test_weather_asof_within_tolerance(spark):
    wins = spark.createDataFrame([("Z", 1, ts("2025-03-03T08:15:00")), ("Z", 2, ts("2025-03-03T09:00:00")),
                                  ("Z", 3, ts("2025-03-03T08:14:00"))],
                                 "zone_id string, k int, window_end timestamp")
    obs = spark.createDataFrame([(ts("2025-03-03T08:00:00"), 1.0), (ts("2025-03-03T08:15:00"), 2.0),
                                 (ts("2025-03-03T08:15:00"), 2.0), (ts("2025-03-03T08:40:00"), 3.0)],
                                "observed_at timestamp, rain_mm double")
    got = dict(latest_within(wins, obs, ["zone_id", "k"], "window_end", "observed_at", ["rain_mm"], 900)
               .select("k", "rain_mm").collect())
    assert got == {1: 2.0, 2: None, 3: 1.0}


def test_event_overlap_rules(spark):
    wins = spark.createDataFrame([("Z", ts("2025-03-03T08:00:00"), ts("2025-03-03T08:05:00"))],
                                 "zone_id string, window_start timestamp, window_end timestamp")
    ev = spark.createDataFrame([
        (1, "Z", ts("2025-03-03T07:00:00"), None), (2, "Z", ts("2025-03-03T08:05:00"), None),
        (3, "Z", ts("2025-03-03T07:00:00"), ts("2025-03-03T08:00:00")),
        (4, "Z", ts("2025-03-03T08:04:00"), ts("2025-03-03T07:00:00")),
        (5, None, ts("2025-03-03T07:00:00"), None), (1, "Z", ts("2025-03-03T07:00:00"), None),
        (6, "Z", ts("2025-03-03T07:59:00"), ts("2025-03-03T08:00:01"))],
        "event_id long, zone_id string, starts_at timestamp, ends_at timestamp")
    out = count_overlapping(wins, ["zone_id", "window_start"], "zone_id", "window_start", "window_end",
                            ev, "zone_id", "starts_at", "ends_at", "event_id").first()
    assert out.overlap_count == 2


def test_split_is_stable_and_keyed(spark):
    a = spark.range(0, 2000).select(F.col("id").alias("k"))
    s1 = dict(a.select("k", split_side("k")).collect())
    s2 = dict(a.repartition(5).orderBy(F.rand(3)).select("k", split_side("k")).collect())
    assert s1 == s2
    share = sum(v == "train" for v in s1.values()) / len(s1)
    assert 0.65 < share < 0.75
    import hashlib
    h = int(hashlib.md5(b"42:17").hexdigest()[:8], 16) / 2 ** 32
    assert a.where("k = 17").select(unit_hash("k")).first()[0] == pytest.approx(h)
