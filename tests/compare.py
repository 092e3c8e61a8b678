"""Order-insensitive comparison of Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "feed_payloads", "raw_weather", "raw_air_quality", "raw_news", "raw_countries", "raw_tfl_bikepoints",
    "raw_bank_holidays", "raw_crime", "pipeline_runs",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, columns=None, sort_arrays=False, digits=9):
    columns = columns or df.columns
    out = []
    for r in df.select(*columns).collect():
        vals = []
        for v in r:
            if sort_arrays and isinstance(v, list):
                v = sorted(v, key=lambda x: (x is None, x))
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return Counter(out)


def rows_of_duck(con, sql, columns, sort_arrays=False, digits=9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    out = []
    for r in res.fetchall():
        vals = []
        for i in idx:
            v = r[i]
            if sort_arrays and isinstance(v, list):
                v = sorted(v, key=lambda x: (x is None, x))
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return Counter(out)


def assert_same(df, con, sql, sort_arrays=True, digits=9):
    columns = df.columns
    got = rows_of_spark(df, columns, sort_arrays, digits)
    want = rows_of_duck(con, sql, columns, sort_arrays, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )
