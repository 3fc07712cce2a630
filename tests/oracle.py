"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["rated_movies", "movie_genres", "rating_feed", "rating_posts", "like_edits",
          "patient_records", "patient_requests"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in columns))
    return out


def rows_of_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same(df, con, sql: str, columns=None, tol: float = 1e-6):
    columns = columns or df.columns
    got = sorted(rows_of_spark(df, columns), key=repr)
    want = sorted(rows_of_duck(con, sql, columns), key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"{g} != {w}"


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b
