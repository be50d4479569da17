"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb

TABLES = ("flight_records", "flight_responses", "request_log", "weather_hourly", "weather_daily",
          "date_ranges", "served_departures", "boards", "routes", "served_airlines")


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _json_text(v: str):
    """JSON texts compare by value, since equal values may be written differently."""
    if v[:1] in ("{", "["):
        try:
            return "json:" + json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _norm(v):
    if isinstance(v, str):
        return _json_text(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, dt.date)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, sql: str, base_dir: str, rel_tol: float = 1e-6):
    """Assert the Spark DataFrame and the DuckDB statement give the same columns and multiset of rows."""
    cols, expected = duck_rows(sql, base_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
