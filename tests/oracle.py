"""Helpers that run reference SQL in DuckDB over the Parquet tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["staging_trips", "staging_events", "staging_mode_transitions", "vehicle_updates",
          "upload_manifests", "metric_targets", "regression_windows", "known_regressions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(recs, columns)


def assert_same(spark_df, con, sql, columns=None, rel=1e-6):
    columns = columns or spark_df.columns
    a = spark_rows(spark_df, columns)
    b = duck_rows(con, sql, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for cx, cy, name in zip(x, y, columns):
            if isinstance(cx, float) and isinstance(cy, (float, int)):
                assert math.isclose(cx, cy, rel_tol=rel, abs_tol=1e-6), (name, x, y)
            else:
                assert cx == cy, (name, x, y)
