"""Compare a DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        return round(float(v), 6)
    except (TypeError, ValueError):
        return str(v)


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


def assert_matches(df, sql: str, data_dir: str):
    got = rows_of(df.collect())
    want = duck_rows(sql, data_dir)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, [r for r in got if r not in want][:3]
