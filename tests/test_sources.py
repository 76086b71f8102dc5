"""Sources and sinks on small made-up files."""

import glob
import json
import os

from corsia.operators import relational as rel
from corsia.sources.files import (from_rows, read_csv, read_json_lines, read_sensor_lines,
                                  sql_over_views, write_csv)


def test_rows_with_names_only_infer_types(spark):
    df = from_rows(spark, [(1, 2.5, "a"), (2, None, "b")], ["k", "x", "s"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]


def test_json_lines_infer_fields_alphabetically(spark, scratch):
    # Made-up bicycle counters.
    path = f"{scratch}/counters.json"
    with open(path, "w") as fh:
        for row in ({"street": "Canal Walk", "bikes": 12, "open": True}, {"wind": 3.5, "street": None, "bikes": 7}):
            fh.write(json.dumps(row) + "\n")
    df = read_json_lines(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("bikes", "bigint"), ("open", "boolean"), ("street", "string"), ("wind", "double")]
    assert sorted(df.select("bikes", "wind").collect()) == [(7, 3.5), (12, None)]


def test_csv_single_file_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up product names with commas, quotes and a line break.
    rows = [(1, 'Desk, "oak"', 120.5), (2, "Lamp\nwhite", None), (3, None, 9.0)]
    df = spark.createDataFrame(rows, "id int, name string, price double")
    out = f"{scratch}/csv"
    write_csv(df, out, single_file=True, mode="overwrite")
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    back = read_csv(spark, out)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "string", "double"]
    assert sorted(back.collect()) == sorted(spark.createDataFrame(rows, back.schema).collect())


def test_sql_over_views_and_sorts(spark):
    df = spark.createDataFrame([("a", 30.0), ("b", None), ("c", 10.0)], "n string, v double")
    out = sql_over_views(spark, "SELECT n FROM t WHERE v > 5 ORDER BY v DESC", t=df).collect()
    assert [r.n for r in out] == ["a", "c"]
    asc = [r.n for r in rel.sort_rows(df, df.v.asc()).collect()]
    desc = [r.n for r in rel.sort_rows(df, df.v.desc()).collect()]
    assert asc == ["b", "c", "a"] and desc == ["a", "c", "b"]


def test_positional_station_lines(spark, scratch):
    path = f"{scratch}/pm10.txt"
    with open(path, "w") as fh:
        fh.write("s1,2023-01-01,55\ns2,2023-01-02,60,x\n")
    rows = read_sensor_lines(spark, path).collect()
    assert [(r.station_id, r.day, r.value, r.extra) for r in rows] == [
        ("s1", "2023-01-01", "55", None), ("s2", "2023-01-02", "60", "x")]
