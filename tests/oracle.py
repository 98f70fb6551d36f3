"""Compare a Spark result with check SQL run by DuckDB over the same tables."""

import json
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "web_events devices player_seasons teams games game_details clickstream "
    "clickstream_dumps schools programs puzzle_rows rides"
).split()


def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = spark_rows(df)
    want = sql_rows(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols, (df.columns, cols)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, (i, g, w)
    return got
